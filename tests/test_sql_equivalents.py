"""Each job against a plain SQL statement of the same result, run on DuckDB over the same tables.

The statements state the definitions directly (real as-of joins, ordered scans), so a match
checks the distributed plan shapes of the jobs: pre-aggregation, bracketed percentiles, island
arithmetic and broadcast fallbacks. Both the small generated tables and the copy with NULLs,
repeated rows and repeated keys are used.
"""

import datetime as _dt
import decimal
import math
import os
from collections import Counter

import pytest

from sightline import jobs
from sightline.operators import sql_equivalents as S

duckdb = pytest.importorskip("duckdb")

CASES = [
    ("content_hash", jobs.content_hash, S.CONTENT_HASH),
    ("ingest_timestamp", jobs.ingest_timestamp, S.INGEST_TIMESTAMP),
    ("batch_quarantine", jobs.batch_quarantine, S.BATCH_QUARANTINE),
    ("batch_ingest", jobs.batch_ingest, S.BATCH_INGEST),
    ("ingest_sightings", jobs.ingest_sightings, S.INGEST_SIGHTINGS),
    ("in_page_repeats", jobs.in_page_repeats, S.IN_PAGE_REPEATS),
    ("batch_ingest_stats", jobs.batch_ingest_stats, S.BATCH_INGEST_STATS),
    ("record_activity", jobs.record_activity, S.RECORD_ACTIVITY),
    ("record_pages", jobs.record_pages, S.RECORD_PAGES),
    ("enrich_entities", jobs.enrich_entities, S.ENRICH_ENTITIES),
    ("entity_id", jobs.entity_id, S.ENTITY_ID),
    ("entity_versions", jobs.entity_versions, S.ENTITY_VERSIONS),
    ("snapshot_dates", jobs.snapshot_dates, S.SNAPSHOT_DATES),
    ("daily_presence", jobs.daily_presence, S.DAILY_PRESENCE),
    ("presence_islands", jobs.presence_islands, S.PRESENCE_ISLANDS),
    ("entity_history", jobs.entity_history, S.ENTITY_HISTORY),
    ("lifecycle_view", jobs.lifecycle_view, S.LIFECYCLE_VIEW),
    ("sampled_lifecycle", jobs.sampled_lifecycle, S.SAMPLED_LIFECYCLE),
    ("snapshot_population", jobs.snapshot_population, S.SNAPSHOT_POPULATION),
    ("snapshot_churn", jobs.snapshot_churn, S.SNAPSHOT_CHURN),
    ("missing_snapshot_days", jobs.missing_snapshot_days, S.MISSING_SNAPSHOT_DAYS),
    ("island_length_histogram", jobs.island_length_histogram, S.ISLAND_LENGTH_HISTOGRAM),
    ("returning_entities", jobs.returning_entities, S.RETURNING_ENTITIES),
    ("payload_changes", jobs.payload_changes, S.PAYLOAD_CHANGES),
    ("same_day_versions", jobs.same_day_versions, S.SAME_DAY_VERSIONS),
    ("top_sighted_records", jobs.top_sighted_records, S.TOP_SIGHTED_RECORDS),
    ("dataset_overview", jobs.dataset_overview, S.DATASET_OVERVIEW),
    ("arrival_lag", jobs.arrival_lag, S.ARRIVAL_LAG),
    ("cascade_delete", jobs.cascade_delete, S.CASCADE_DELETE),
    ("cache_upsert", jobs.cache_upsert, S.CACHE_UPSERT),
    ("cache_rejected_writes", jobs.cache_rejected_writes, S.CACHE_REJECTED_WRITES),
    ("cache_lookup", jobs.cache_lookup, S.CACHE_LOOKUP),
    ("cache_lookup_as_of", jobs.cache_lookup_as_of, S.CACHE_LOOKUP_AS_OF),
    ("cache_misses", jobs.cache_misses, S.CACHE_MISSES),
    ("cache_hit_rate", jobs.cache_hit_rate, S.CACHE_HIT_RATE),
    ("report_layout", jobs.report_layout, S.REPORT_LAYOUT),
]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, _dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is missing")
    return folder, _duck(folder)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, tables, name, job, sql):
    folder, con = tables
    df = job(spark, folder)
    cols = df.columns
    got = Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in cols]
    want = Counter(tuple(_norm(r[i]) for i in idx) for r in rel.fetchall())
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
