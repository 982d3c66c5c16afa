"""A lifecycle table kept current by entity equals the one computed from all batches after every run."""

import pytest
from pyspark.sql import functions as F

from sightline.plans.store import DatasetStore
from sightline.plans.tracker import Tracker
from sightline.plans.upkeep import LifecycleUpkeep
from tests.builders import Log, datasets
from tests.conftest import ts


@pytest.fixture
def registers(spark):
    return datasets(spark, [("reg", "R", "UTC", "k", True, 10)])


@pytest.fixture
def upkeep(spark, scratch, registers):
    store = DatasetStore(spark, f"{scratch}/store")
    store.init_tables()
    return LifecycleUpkeep(store, registers, f"{scratch}/lifecycle")


def rows(df):
    return sorted(str(tuple(r)) for r in df.select("dataset", "entity_id", "json_data", "dt_inclusion", "dt_exclusion").collect())


def test_only_changed_entities_are_recomputed(spark, upkeep, registers):
    log = Log()
    for day in (1, 3):
        log.batch(['{"k":"a"}', '{"k":"b"}', '{"k":"c"}', '"no key"'], ts(f"2026-02-0{day} 10:00"))
    log.batch(['{"k":"a","v":2}', '{"k":"d"}'], ts("2026-02-04 10:00"))  # a new last date
    log.batch(['{"k":"c"}'], ts("2026-02-04 11:00"))  # the same date again
    log.batch(['{"k":"b"}'], ts("2026-02-02 10:00"))  # a late date inside the first islands
    log.batch(['{"k":"e"}', "{broken"], ts("2026-02-05 10:00"))  # made-up invalid item for the test
    items = log.df(spark)
    recomputed = []
    for upto in (2, 3, 4, 5, 6, 6):
        part = items.filter(F.col("batch_id") <= upto)
        recomputed.append(upkeep.run(part))
        assert rows(upkeep.lifecycle()) == rows(Tracker.from_items(part, registers).lifecycle())
    # The late date splits the islands of a, c and the record without a key; b was there.
    assert recomputed == [4, 2, 1, 4, 0, 0]


def test_interrupted_runs_and_deletions(spark, upkeep, registers, monkeypatch):
    log = Log()
    for day in (1, 2, 3):
        log.batch(['{"k":"a","v":%d}' % day, '{"k":"b%d"}' % day], ts(f"2026-02-0{day} 10:00"))
    items = log.df(spark)
    upkeep.run(items.filter("batch_id = 1"))
    with monkeypatch.context() as m:
        m.setattr(upkeep, "_write", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            upkeep.run(items.filter("batch_id <= 2"))
    monkeypatch.setattr("sightline.plans.upkeep.MERGE_AFTER", 0)
    assert upkeep.run(items) == 3  # a, and what the interrupted run had stored
    want = Tracker.from_items(items, registers).lifecycle()
    assert rows(upkeep.lifecycle()) == rows(want)

    gone = upkeep.store.table("records").filter("json_data LIKE '%b2%'").select(F.lit(1).alias("deletion_id"), "dataset", "hash")
    upkeep.store.delete(gone)
    upkeep.run(items.limit(0))
    assert rows(upkeep.lifecycle()) == rows(want.filter("entity_id <> 'b2'"))
