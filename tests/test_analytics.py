"""Analytics without a SQL statement, checked against plain-Python references on the small tables:
transitive key closure (union-find), version reverts, and the error bounds of the sketches."""

import json
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sightline import jobs
from sightline.operators import entities
from sightline.operators import ingest as I
from sightline.operators.forecast import dropout_forecast
from sightline.sources.tables import read_items


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def medium(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _uid(text):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    if not isinstance(value, dict):
        return None
    uid = value.get("uid")
    return uid if isinstance(uid, int) and not isinstance(uid, bool) else None


def test_key_closure_matches_union_find(spark, small):
    t = jobs.tracker(spark, small)
    records = t.records.select("dataset", "hash", "json_data").collect()
    keys = {(r.dataset, r.hash): r.person_hash for r in t.keys.collect()}
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    groups = defaultdict(list)
    for r in records:
        node = (r.dataset, r.hash)
        parent[node] = node
        key = keys.get(node)
        if key is not None:
            groups[(r.dataset, "key", key)].append(node)
        uid = _uid(r.json_data)
        if uid is not None:
            groups[(r.dataset, "uid", uid)].append(node)
    for members in groups.values():
        for m in members[1:]:
            union(members[0], m)
    comp = defaultdict(list)
    for node in parent:
        comp[find(node)].append(node)
    want = {}
    for members in comp.values():
        smallest = min(h for _, h in members)
        for ds, h in members:
            want[(ds, h)] = (smallest, len(members))
    got = {(r.dataset, r.hash): (r.component, r.component_size) for r in jobs.entity_key_closure(spark, small).collect()}
    assert got == want
    assert any(size > 1 for _, size in want.values())


def test_key_closure_follows_long_chains(spark):
    """Each record shares its key with one neighbour and its uid with the other."""
    n = 2000
    hashes = [f"{i:064x}" for i in range(n)]
    records = spark.createDataFrame(
        [("reg", h, json.dumps({"uid": (i + 1) // 2})) for i, h in enumerate(hashes)] + [("other", hashes[5], '{"uid": 1}')],
        "dataset STRING, hash STRING, json_data STRING",
    )
    keys = spark.createDataFrame([("reg", h, str(i // 2)) for i, h in enumerate(hashes)], "dataset STRING, hash STRING, person_hash STRING")
    got = entities.key_closure(records, keys).groupBy("dataset", "component", "component_size").count().collect()
    assert sorted(map(tuple, got)) == [("other", hashes[5], 1, 1), ("reg", hashes[0], n, n)]


def test_version_reverts_match_python(spark, small):
    days = defaultdict(list)
    for r in jobs.daily_presence(spark, small).collect():
        days[(r.dataset, r.entity_id)].append((r.dump_dt, r.hash))
    want = set()
    for (ds, ent), seq in days.items():
        seq.sort()
        first = {}
        for d, h in seq:
            first.setdefault(h, d)
        for (prev_dt, old), (dt, new) in zip(seq, seq[1:]):
            if old != new and first[new] < prev_dt:
                want.add((ds, ent, dt, new, first[new]))
    got = {(r.dataset, r.entity_id, r.dump_dt, r.new_hash, r.first_dt) for r in jobs.version_reverts(spark, small).collect()}
    assert got == want


def test_distinct_sketch_within_bounds(spark, medium):
    exact = {(r.dataset, r.dump_dt): r.entities for r in jobs.snapshot_population(spark, medium).collect()}
    est = {(r.dataset, r.dump_dt): r.entities_est for r in jobs.approx_snapshot_distinct(spark, medium).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        if n <= 1000:
            assert est[k] == n
        else:
            assert abs(est[k] - n) <= 0.1 * n


def test_lag_sketch_within_rank_error(spark, medium):
    lags = defaultdict(list)
    for r in I.batch_lags(read_items(spark, medium)).collect():
        if r.lag is not None:
            lags[r.dataset].append(float(r.lag))
    got = {r.dataset: (r.p50_est, r.p95_est) for r in jobs.approx_lag_quantiles(spark, medium).collect()}
    assert set(got) == set(lags)
    for ds, values in lags.items():
        values.sort()
        n = len(values)
        slack = max(math.ceil(0.01 * n), 1)
        for p, est in zip((0.5, 0.95), got[ds]):
            target = max(math.ceil(p * n), 1)
            low = sum(v < est for v in values) + 1
            high = sum(v <= est for v in values)
            assert high >= low, "the estimate is one of the lags"
            assert low <= target + slack and high >= target - slack


def test_heavy_hitters_within_bounds(spark, medium):
    counts = defaultdict(dict)
    for r in jobs.record_activity(spark, medium).collect():
        counts[r.dataset][r.hash] = r.n_sightings
    got = defaultdict(dict)
    for r in jobs.approx_top_records(spark, medium).collect():
        got[r.dataset][r.hash] = r.count_est
    for ds, per_hash in counts.items():
        total = sum(per_hash.values())
        eps = 0.001 * total
        ranked = sorted(per_hash.values(), reverse=True)
        kth = ranked[min(10, len(ranked)) - 1]
        assert len(got[ds]) <= 10
        for h, n in per_hash.items():
            if n > kth + eps:
                assert h in got[ds]
        for h, c in got[ds].items():
            assert per_hash[h] >= kth - eps and abs(c - per_hash[h]) <= eps


def test_dropout_forecast_beats_base_rate_on_held_out_date(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    present = defaultdict(lambda: defaultdict(set))
    for r in jobs.daily_presence(spark, root).select("dataset", "entity_id", "dump_id").collect():
        present[r.dataset][r.dump_id].add(r.entity_id)
    n_dates = {r.dataset: r.n for r in jobs.snapshot_dates(spark, root).groupBy("dataset").count().withColumnRenamed("count", "n").collect()}
    rows = {(r.dataset, r.entity_id): (r.p_leave, r.left) for r in jobs.dropout_forecast(spark, root).collect()}
    want_keys = set()
    base = {}
    for ds, n in n_dates.items():
        if n < 4:
            continue
        days = present[ds]
        want_keys |= {(ds, e) for e in days[n - 1]}
        seen = gone = 0
        for i in range(1, n - 1):
            seen += len(days[i])
            gone += len(days[i] - days[i + 1])
        base[ds] = gone / seen
        for e in days[n - 1]:
            assert rows[(ds, e)][1] == (e not in days[n])
    assert set(rows) == want_keys

    def loss(p, y):
        p = min(max(p, 0.001), 0.999)
        return -math.log(p) if y else -math.log(1 - p)

    assert all(0.0 <= p <= 1.0 for p, _ in rows.values())
    model = sum(loss(p, y) for p, y in rows.values()) / len(rows)
    baseline = sum(loss(base[ds], y) for (ds, _), (_, y) in rows.items()) / len(rows)
    assert model <= baseline


def test_dropout_forecast_computes_presence_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        seen.add(1)
        return text

    days = {f"e{i}": [d for d in range(1, 13) if (d * i + d) % 7 != 3] for i in range(30)}
    rows = [("reg", e, None, d, f"v{d // 5}", 1) for e, dates in days.items() for d in dates]
    presence = spark.createDataFrame(rows, "dataset string, entity_id string, dump_dt date, dump_id long, hash string, n_sightings long")
    cal = spark.createDataFrame([("reg", d) for d in range(1, 13)], "dataset string, dump_id long")
    got = dropout_forecast(presence.withColumn("hash", counted("hash")), cal).collect()
    assert {r["entity_id"]: r["left"] for r in got} == {e: 12 not in dates for e, dates in days.items() if 11 in dates}
    assert seen.value == len(rows)
