"""Response cache: last accepted write wins, misses, disabled registers, reads as of a time."""

import random
from datetime import datetime, timedelta, timezone

from sightline.operators import cache as C
from sightline.plans.store import DatasetStore
from tests.builders import datasets
from tests.conftest import ts

WRITES = "write_id BIGINT, dataset STRING, hash STRING, response STRING, written_at TIMESTAMP"
LOOKUPS = "lookup_id BIGINT, dataset STRING, hash STRING, asked_at TIMESTAMP"
KEY = "a1b2c3d4e5f6g7h8i9j0"


def test_put_get_overwrite_miss(spark, scratch):
    ds = datasets(spark, [("reg", "R", "UTC", None, True, 10), ("off", "O", "UTC", None, False, 10)])
    store = DatasetStore(spark, f"{scratch}/s", with_cache=True)
    store.init_tables()
    first = '{"summary": "test response", "tokens_used": 42}'
    store.cache_put(spark.createDataFrame([(1, "reg", KEY, first, ts("2026-01-01 00:00"))], WRITES), ds)
    look = spark.createDataFrame([(1, "reg", KEY, ts("2026-01-02 00:00")), (2, "reg", "non_existent_hash", ts("2026-01-02 00:00"))], LOOKUPS)
    got = {r.lookup_id: (r.status, r.response) for r in store.cache_get(look, ds).collect()}
    assert got == {1: ("hit", first), 2: ("miss", None)}
    second = '{"summary": "updated response", "tokens_used": 100}'
    rejected = store.cache_put(spark.createDataFrame([(2, "reg", KEY, second, ts("2025-12-01 00:00")), (3, "off", KEY, second, ts("2026-01-01 00:00")),
                                                      (4, "reg", "k2", None, ts("2026-01-01 00:00")), (5, "reg", "k3", "{bad", ts("2026-01-01 00:00"))], WRITES), ds)
    assert {r.write_id: r.reason for r in rejected.collect()} == {3: "disabled", 4: "null", 5: "invalid"}
    got = {r.lookup_id: (r.status, r.response) for r in store.cache_get(look, ds).collect()}
    assert got[1] == ("hit", second)
    store.cache_put(spark.createDataFrame([(2, "reg", KEY, second, ts("2025-12-01 00:00"))], WRITES), ds)  # replay
    assert store.table("responses").count() == 2


def test_lookup_as_of_matches_brute_force(spark):
    rnd = random.Random(7)
    base = datetime(2026, 1, 1, tzinfo=timezone.utc)
    keys = ["k1", "k2", "K1", " k1", "hot"]
    writes = []
    for i in range(1, 400):
        k = "hot" if rnd.random() < 0.4 else rnd.choice(keys)
        resp = rnd.choice(['{"v":%d}' % i, None, "[x", "null"])
        writes.append((i, rnd.choice(["reg", "off"]), k, resp, base + timedelta(hours=rnd.randint(0, 200))))
    lookups = [(j, rnd.choice(["reg", "off"]), rnd.choice(keys + [None, ""]), base + timedelta(hours=rnd.randint(0, 220), minutes=rnd.randint(0, 59)))
               for j in range(1, 300)]
    ds = datasets(spark, [("reg", "R", "UTC", None, True, 10), ("off", "O", "UTC", None, False, 10)])
    w = spark.createDataFrame(writes, WRITES)
    acc = C.accepted_writes(w, ds)
    got = {r.lookup_id: (r.status, r.response) for r in C.lookup_as_of(spark.createDataFrame(lookups, LOOKUPS), acc, ds).collect()}
    ok = [x for x in writes if x[1] == "reg" and x[3] is not None and x[3] != "[x"]
    for lid, dset, k, at in lookups:
        if dset == "off":
            want = ("disabled", None)
        else:
            cand = [x for x in ok if x[1] == dset and x[2] == k and k not in (None, "") and x[4] <= at]
            want = ("hit", max(cand)[3]) if cand else ("miss", None)
        assert got[lid] == want, (lid, dset, k, at)
