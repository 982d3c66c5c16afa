"""Stored tables: published views, caller code for exports, responses and keys, and jobs that write."""

import pytest
from pyspark.sql import functions as F

from sightline import jobs
from sightline.operators import reports as R
from sightline.plans.store import DatasetStore
from tests.builders import Log, datasets
from tests.conftest import ts


@pytest.fixture
def store(spark, scratch):
    store = DatasetStore(spark, f"{scratch}/store", with_cache=True)
    store.init_tables()
    return store


def day(n, items, first=1):
    log = Log()
    log.next_item, log.next_batch = 100 * n + first, n
    log.batch(items, ts(f"2026-02-0{n} 10:00"))
    return log


def test_another_session_reads_the_view_and_later_batches(spark, store):
    keyed = datasets(spark, [("reg", "Register", "UTC", "k", True, 100)])
    store.ingest(day(1, ['{"k":"a","v":1}', '{"k":"b"}']).df(spark))
    store.enrich(keyed)
    store.publish_register("register_of_test", "reg")
    other = spark.newSession()
    read = lambda: {r.entity_id: (r.json_data, str(r.dt_inclusion), r.dt_exclusion and str(r.dt_exclusion)) for r in other.table("register_of_test").collect()}
    assert read() == {"a": ('{"k":"a","v":1}', "2026-02-01", None), "b": ('{"k":"b"}', "2026-02-01", None)}
    store.ingest(day(2, ['{"k":"a","v":2}']).df(spark))
    store.enrich(keyed)
    assert read() == {"a": ('{"k":"a","v":2}', "2026-02-01", None), "b": ('{"k":"b"}', "2026-02-01", "2026-02-02")}
    gone = store.table("records").filter("json_data = '{\"k\":\"b\"}'").select(F.lit(1).alias("deletion_id"), "dataset", "hash")
    store.delete(gone)
    assert set(read()) == {"a"}


def test_published_view_equals_the_lifecycle(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    store, registers = jobs.ingested(spark, root), spark.read.parquet(f"{root}/datasets.parquet")
    store.enrich(registers)
    life = jobs.lifecycle_view(spark, root).collect()
    for r in registers.collect()[:4]:
        store.publish_register("one_register", r.dataset, r.snapshot_tz)
        want = [(x.entity_id, x.json_data, x.dt_inclusion, x.dt_exclusion) for x in life if x.dataset == r.dataset]
        assert sorted(map(str, want)) == sorted(str(tuple(x)) for x in spark.table("one_register").collect())


def test_export_by_name_with_caller_code(spark, store, scratch):
    store.ingest(day(1, ['{"s":"x","n":1.50}', '{"s":"revoked"}', "null", "[1]", '{"n":"b\\"c","s":"y"}']).df(spark))
    store.publish_register("register_to_export", "reg")
    got = R.export_view(
        spark, "register_to_export", f"{scratch}/new/folder", ["n", "s", "n"],
        keep=lambda p: p.get("s") != "revoked", compute={"s": lambda p: p.get("s", "none").upper(), "unused": lambda p: 1 / 0},
    )
    assert got.columns[-3:] == ["n", "s", "n (2)"]
    want = {'{"s":"x","n":1.50}': ("1.50", "X"), "null": (None, "NONE"), "[1]": (None, None), '{"n":"b\\"c","s":"y"}': ('b"c', "Y")}
    assert {r.json_data: (r.n, r.s) for r in got.collect()} == want
    files = spark.read.csv(f"{scratch}/new/folder", header=True, escape='"', multiLine=True)
    assert files.columns == [*R.BASE_LABELS, "n", "s", "n (2)"]
    assert {r[0]: (r.n, r.s) for r in files.collect()} == want
    R.export_view(spark, "register_to_export", f"{scratch}/none", ["n"], keep=lambda p: False).collect()


def test_responses_are_asked_for_once(spark, store):
    registers = datasets(spark, [("reg", "Register", "UTC", None, True, 9), ("off", "Other", "UTC", None, False, 9)])
    calls = spark.sparkContext.accumulator(0)

    def answer(text):
        calls.add(1)
        return {"a": '{"n":1}', "b": "not JSON", "c": None}.get(text)

    payloads = spark.createDataFrame([("reg", t) for t in "aaabcd"] + [("off", "a")], "dataset string, json_data string")
    known = payloads.filter("json_data = 'd'").select(
        F.lit(1).cast("long").alias("write_id"), "dataset", F.sha2("json_data", 256).alias("hash"),
        F.lit("null").alias("response"), F.current_timestamp().alias("written_at"),
    )
    store.cache_put(known, registers)
    read = lambda: sorted((str(r.response), r.computed) for r in store.fill_responses(payloads, registers, answer).collect())
    assert read() == [("None", True), ("None", True), ("null", False), ('{"n":1}', True)]
    assert calls.value == 3
    assert read() == [("None", True), ("None", True), ("null", False), ('{"n":1}', False)]
    assert calls.value == 5  # only those without a usable answer
    assert store.cache().count() == 2


def test_callback_keys_fill_only_what_is_pending(spark, store):
    keyed = datasets(spark, [("reg", "Register", "UTC", "k", True, 100)])
    texts = ['{"k":"own"}', '{"name":"Caf\\u00e9","region":"r"}', '{"name":"Cafe\\u0301","region":"r"}', '{"name":"x"}', "[1]"]
    store.ingest(day(1, texts).df(spark))
    assert store.enrich(keyed) == 1
    seen = spark.sparkContext.accumulator(0)

    def key(text):
        seen.add(1)
        return jobs.name_and_region_key(text)

    assert store.enrich(keyed, key) == 2 and seen.value == 4
    assert store.enrich(keyed, key) == 0 and seen.value == 6
    assert store.table("entity_keys").select("person_hash").distinct().count() == 2


def test_load_equals_ingest(spark, store, scratch):
    items = day(1, ["1", "1", "[2]"]).df(spark).unionByName(day(2, ["1", "{broken"]).df(spark)).unionByName(day(3, ["[2]", "3"]).df(spark))
    store.load(items.unionByName(items))
    step_by_step = DatasetStore(spark, f"{scratch}/other")
    step_by_step.init_tables()
    step_by_step.ingest(items)
    for table in ("records", "sightings", "quarantine"):
        rows = [sorted(map(str, s.table(table).collect())) for s in (store, step_by_step)]
        assert rows[0] == rows[1] and rows[0]
    with pytest.raises(ValueError):
        store.load(items)


def test_queries_leave_no_cached_tables(spark, data_dir):
    spark.catalog.clearCache()
    jobs.lifecycle_view(spark, f"{data_dir}/sf0.001").count()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 0
