"""Stored dataset: ingest replay, first write wins, quarantine, enrichment, deletion, bound SQL."""

import pytest
from pyspark.sql import functions as F

from sightline.plans.store import CacheDisabled, DatasetStore
from tests.builders import Log, datasets
from tests.conftest import ts

AB = '{"a":1,"b":2}'


def counts(store):
    return store.table("records").count(), store.table("sightings").count()


def test_ingest_steps(spark, scratch):
    store = DatasetStore(spark, f"{scratch}/store")
    store.init_tables()
    log = Log()
    log.batch([AB, AB, '{"b":2,"a":1}'], ts("2026-02-01 10:00"), page=1)
    store.ingest(log.df(spark))
    assert counts(store) == (2, 3)

    second = Log()
    second.next_item, second.next_batch = 100, 2
    second.batch([AB, '{"a": 1,"b":2}'], ts("2026-02-02 10:00"), page=7)
    store.ingest(second.df(spark))
    pages = sorted(r.page_number for r in store.table("records").collect())
    assert pages == [1, 1, 7] and counts(store) == (3, 5)

    store.ingest(second.df(spark))  # replay with the same batch id
    assert counts(store) == (3, 5)
    store.ingest(spark.createDataFrame([], log.df(spark).schema))  # empty batch
    assert counts(store) == (3, 5)

    bad = Log()
    bad.next_item, bad.next_batch = 200, 3
    bad.batch(['{"c":3}', "{broken"], ts("2026-02-03 10:00"))  # made-up broken item for the test
    store.ingest(bad.df(spark))
    assert counts(store) == (3, 5)
    assert store.table("quarantine").select("batch_id").distinct().count() == 1


def test_enrich_fills_only_missing_keys(spark, scratch):
    store = DatasetStore(spark, f"{scratch}/store")
    store.init_tables()
    log = Log()
    log.batch(['{"k":"A"}', '{"k":""}', '{"k":"%s"}' % ("x" * 65)], ts("2026-02-01 10:00"))
    store.ingest(log.df(spark))
    ds = datasets(spark, [("reg", "Register", "UTC", "k", True, 100)])
    assert store.enrich(ds) == 1
    assert store.enrich(ds) == 0
    assert store.enrich(ds, key=F.lit("z")) == 2
    keys = sorted(r.person_hash for r in store.table("entity_keys").collect())
    assert keys == ["A", "z", "z"]


def test_delete_cascades_and_is_idempotent(spark, scratch):
    store = DatasetStore(spark, f"{scratch}/store")
    store.init_tables()
    log = Log()
    log.batch(['{"x":1}', '{"y":1}'], ts("2026-02-01 10:00"))
    log.batch(['{"x":1}'], ts("2026-02-02 10:00"))
    store.ingest(log.df(spark))
    ds = datasets(spark)
    store.enrich(ds, key=F.lit("k"))
    x = store.table("records").filter(F.col("json_data") == '{"x":1}').first().hash
    req = spark.createDataFrame([(1, "reg", x, ts("2026-03-01 00:00")), (2, "reg", x, ts("2026-03-01 00:00")), (3, "reg", "nope", ts("2026-03-01 00:00"))],
                                "deletion_id BIGINT, dataset STRING, hash STRING, requested_at TIMESTAMP")
    rep = {r.hash: (r.requests, r.found, r.sightings_removed) for r in store.delete(req).collect()}
    assert rep == {x: (2, True, 2), "nope": (1, False, 0)}
    assert counts(store) == (1, 1) and store.table("entity_keys").count() == 1
    again = {r.hash: (r.found, r.sightings_removed) for r in store.delete(req).collect()}
    assert again == {x: (False, 0), "nope": (False, 0)} and counts(store) == (1, 1)


def test_sql_exec_and_view(spark, scratch):
    store = DatasetStore(spark, f"{scratch}/store", name="reg_store")
    store.init_tables()
    log = Log()
    log.batch(['{"x":1}'], ts("2026-02-01 10:00"))
    store.ingest(log.df(spark))
    out = store.sql_exec(
        "INSERT INTO reg_store_entity_keys SELECT dataset, hash, :key AS person_hash FROM reg_store_records WHERE dataset = :ds",
        {"key": "K", "ds": "reg"},
    )
    assert out is None
    assert [r.person_hash for r in store.table("entity_keys").collect()] == ["K"]
    view = store.publish_lifecycle(datasets(spark), "reg_lifecycle")
    assert spark.table("reg_lifecycle").count() == view.count() == 1


def test_cache_disabled_store_refuses(spark, scratch):
    store = DatasetStore(spark, f"{scratch}/store")
    store.init_tables()
    with pytest.raises(CacheDisabled):
        store.cache()
