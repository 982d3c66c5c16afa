"""Jobs over one small register, worked out by hand.

Three snapshots: company `a` changes its status and uid on the second and stays, `b` is there twice and
on the second date in two spellings, the others are seen once. The third snapshot arrives two days late.
"""

import hashlib
from datetime import date

import pytest
from pyspark.sql import functions as F

from sightline import jobs
from sightline.plans.store import DatasetStore
from tests.builders import Log, datasets
from tests.conftest import ts

A1, A2 = '{"k":"a","uid":1,"status":"active"}', '{"k":"a","uid":9,"status":"revoked"}'
B1, B2 = '{"k":"b","uid":2,"status":"active"}', '{"status":"active", "uid":2,"k":"b"}'
C, D, E = '{"name":"x"}', "[1]", "null"
D1, D2, D3 = (date(2026, 2, n) for n in (1, 2, 3))
CUTOFF = ts("2026-02-04 00:00")


def key(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("register"))
    log = Log()
    log.batch([A1, B1, C, D, E], ts("2026-02-01 10:00"))
    log.batch([A2, B1, B2], ts("2026-02-02 10:00"))
    log.batch([A2], ts("2026-02-03 10:00"), received_at=ts("2026-02-05 10:00"))
    at = ts("2026-02-06 00:00")
    tables = {
        "dump_items": log.df(spark),
        "datasets": datasets(spark, [("reg", "Register", "UTC", "k", True, 100)]),
        "record_deletions": spark.createDataFrame(
            [(1, "reg", key(A2), at), (2, "reg", key(A2), at), (3, "reg", key("unknown"), at), (4, "other", key(B1), at), (5, "reg", None, at)],
            "deletion_id bigint, dataset string, hash string, requested_at timestamp",
        ),
        "response_writes": spark.createDataFrame(
            [(1, "reg", key(A2), '{"n":1}', at), (2, "reg", key(A2), '{"n":2}', at), (3, "reg", key("gone"), "3", at)],
            "write_id bigint, dataset string, hash string, response string, written_at timestamp",
        ),
        "value_maps": spark.createDataFrame(
            [(1, "status_labels", "active", "Active"), (2, "other", "revoked", "no")],
            "entry_id bigint, map_name string, from_value string, to_value string",
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


LIFE = ("entity_id", "json_data", "dt_inclusion", "dt_exclusion")
ONCE = {(key(t), t, D1, D2) for t in (C, D, E)}


def test_records_keys_and_values(spark, root):
    assert rows(jobs.pending_records(spark, root), "hash", "reason") == {(key(C), "missing"), (key(D), "not_object"), (key(E), "not_object")}
    assert rows(jobs.key_conflicts(spark, root), "person_hash", "n_uids", "n_records") == {("a", 2, 2)}
    assert rows(jobs.equivalent_payloads(spark, root), "first_hash", "n_records") == {(min(key(B1), key(B2)), 2)}
    labels = {(key(t), "Active") for t in (A1, B1, B2)} | {(key(A2), ""), (key(C), "")}
    assert rows(jobs.value_lookup(spark, root), "hash", "value") == labels


def test_snapshots(spark, root):
    assert rows(jobs.late_batches(spark, root), "batch_id") == {(3,)}
    assert rows(jobs.partial_dumps(spark, root), "dump_dt", "entities", "prev_entities", "ratio") == {(D2, 2, 5, 0.4)}
    assert rows(jobs.status_transitions(spark, root), "month", "old_status", "new_status", "n") == {(D1, "active", "revoked", 1)}


def test_lifecycles(spark, root):
    assert rows(jobs.view_scan(spark, root), *LIFE) == ONCE | {("a", A2, D1, None), ("b", B2, D1, D3)}
    assert rows(jobs.lifecycle_as_of(spark, root, CUTOFF), *LIFE) == ONCE | {("a", A2, D1, None), ("b", B2, D1, None)}
    assert rows(jobs.lifecycle_changes(spark, root, CUTOFF), "entity_id", "old_exclusion", "new_exclusion") == {("b", None, D3)}
    by_content = {(key(A1), A1, D1, D2), (key(A2), A2, D2, None), (key(B1), B1, D1, D3), (key(B2), B2, D2, D3)}
    assert rows(jobs.lifecycle_by_content(spark, root), *LIFE) == ONCE | by_content
    assert rows(jobs.lifecycle_after_deletes(spark, root), *LIFE) == ONCE | {("a", A1, D1, D2), ("b", B2, D1, None)}


def test_responses(spark, root):
    assert rows(jobs.orphan_responses(spark, root), "hash") == {(key("gone"),)}
    answered = jobs.current_responses(spark, root).filter("response IS NOT NULL")
    assert rows(answered, "entity_id", "response") == {("a", '{"n":2}')}


def test_erasing_an_entity_takes_all_its_versions(spark, root, scratch):
    counts = ("entity_id", "requests", "records", "sightings", "responses")
    assert rows(jobs.erase_entities(spark, root), *counts) == {("a", 2, 2, 3, 1)}

    read = lambda name: spark.read.parquet(f"{root}/{name}.parquet")
    store = DatasetStore(spark, f"{scratch}/store", with_cache=True)
    store.init_tables()
    store.load(read("dump_items"))
    store.enrich(read("datasets"))
    store.cache_put(read("response_writes"), read("datasets"))
    # An erasure that stopped halfway: one version and its sightings are gone, its key is not.
    store._rewrite(store.table("records").filter(F.col("hash") != key(A2)), "records")
    assert rows(store.erase(read("record_deletions")), *counts) == {("a", 2, 1, 3, 1)}
    for table in ("records", "sightings", "entity_keys", "responses"):
        assert store.table(table).filter(F.col("hash").isin(key(A1), key(A2))).count() == 0
    assert store.cache().count() == 1
    assert rows(store.tracker(read("datasets")).lifecycle(), *LIFE) == ONCE | {("b", B2, D1, None)}
    assert store.erase(read("record_deletions")).count() == 0
