"""Plain SQL statements of what the jobs compute, for checking them on a second engine.

The statements are written for DuckDB over views named like the input tables (`dump_items`,
`datasets`, ...). They follow the definitions directly, without the distributed plan shapes of
the Spark jobs: the lifecycle payload is found with a real as-of join, percentiles with an
ordered scan, and so on. Session time zone must be UTC.
"""

# A text is one strict JSON value when the engine's parser accepts it, and, with string
# literals blanked out, it holds no letters beyond true/false/null and exponent marks, and no
# comma before a closing bracket (the parser accepts NaN, Infinity and trailing commas).
_STRICT_JSON = r"""(
  {t} IS NOT NULL AND json_valid({t})
  AND NOT regexp_matches(
        regexp_replace(regexp_replace({t}, '"(\\.|[^"\\])*"', '""', 'g'), 'true|false|null', '', 'g'),
        '[a-df-zA-DF-Z]|,\s*[\]\}}]')
)"""


def strict_json(t: str) -> str:
    return _STRICT_JSON.format(t=t)


# The last top-level member named by key expression {k} of JSON text {t} (NULL if absent).
_LAST_MEMBER = (
    "CASE WHEN json_type({t}) = 'OBJECT' THEN "
    "list_reverse(json_extract({t}, '$.*'))[list_position(list_reverse(json_keys({t})), {k})] END"
)


def last_member(t: str, k: str) -> str:
    return _LAST_MEMBER.format(t=t, k=k)


_KEY = last_member("r.json_data", "d.key_field")

BASE = f"""
WITH delivered AS (
  SELECT DISTINCT item_id, batch_id, dataset, page_number, dt, received_at, json_data FROM dump_items
),
judged AS (
  SELECT *, {strict_json('json_data')} AS valid FROM delivered
),
verdicts AS (
  SELECT batch_id, max(dataset) AS dataset, max(dt) AS dt, max(received_at) AS received_at,
         count(*) AS n_items,
         count(*) FILTER (WHERE NOT valid) AS bad_items,
         min(item_id) FILTER (WHERE NOT valid) AS first_bad_item
  FROM judged GROUP BY batch_id
),
accepted AS (
  SELECT j.item_id, j.batch_id, j.dataset, j.page_number, coalesce(j.dt, j.received_at) AS instant,
         j.json_data, sha256(j.json_data) AS hash
  FROM judged j JOIN verdicts v USING (batch_id) WHERE v.bad_items = 0
),
records AS (
  SELECT dataset, hash, any_value(json_data) AS json_data,
         first(page_number ORDER BY batch_id, item_id) AS page_number,
         first(item_id ORDER BY batch_id, item_id) AS first_item,
         first(batch_id ORDER BY batch_id, item_id) AS first_batch,
         count(*) AS n_sightings
  FROM accepted GROUP BY dataset, hash
),
probed AS (
  SELECT r.dataset, r.hash, d.key_field, {_KEY} AS member FROM records r LEFT JOIN datasets d USING (dataset)
),
keys AS (
  SELECT dataset, hash, member ->> '$' AS person_hash FROM probed
  WHERE key_field IS NOT NULL AND json_type(member) = 'VARCHAR'
    AND length(member ->> '$') BETWEEN 1 AND 64
),
emap AS (
  SELECT r.dataset, r.hash, coalesce(k.person_hash, r.hash) AS entity_id, k.person_hash IS NOT NULL AS keyed
  FROM records r LEFT JOIN keys k USING (dataset, hash)
),
dated AS (
  SELECT a.*, e.entity_id, (a.instant AT TIME ZONE coalesce(d.snapshot_tz, 'UTC'))::DATE AS dump_dt
  FROM accepted a JOIN emap e USING (dataset, hash) LEFT JOIN datasets d USING (dataset)
),
cal AS (
  SELECT dataset, dump_dt,
         row_number() OVER (PARTITION BY dataset ORDER BY dump_dt) AS dump_id,
         lead(dump_dt) OVER (PARTITION BY dataset ORDER BY dump_dt) AS next_dump_dt,
         n_sightings
  FROM (SELECT dataset, dump_dt, count(*) AS n_sightings FROM dated GROUP BY ALL)
),
presence AS (SELECT DISTINCT dataset, entity_id, dump_dt FROM dated),
grouped AS (
  SELECT p.*, c.dump_id,
         c.dump_id - row_number() OVER (PARTITION BY p.dataset, p.entity_id ORDER BY p.dump_dt) AS grp
  FROM presence p JOIN cal c USING (dataset, dump_dt)
),
islands AS (
  SELECT dataset, entity_id, min(dump_dt) AS island_start_dt, max(dump_dt) AS island_end_dt,
         count(*) AS n_snapshots, min(dump_id) AS start_id, max(dump_id) AS end_id
  FROM grouped GROUP BY dataset, entity_id, grp
),
ranked AS (
  SELECT i.*, row_number() OVER (PARTITION BY i.dataset, i.entity_id ORDER BY i.island_end_dt DESC) AS island_rank,
         c.next_dump_dt AS dt_exclusion
  FROM islands i JOIN cal c ON c.dataset = i.dataset AND c.dump_dt = i.island_end_dt
),
island_payload AS (
  SELECT r.dataset, r.entity_id, r.island_start_dt,
         first(d.json_data ORDER BY d.instant DESC, d.batch_id DESC, d.item_id DESC) AS json_data
  FROM ranked r JOIN dated d
    ON d.dataset = r.dataset AND d.entity_id = r.entity_id AND d.dump_dt <= r.island_end_dt
  GROUP BY ALL
),
lifecycle AS (
  SELECT r.dataset, r.entity_id, a.json_data, r.island_start_dt AS dt_inclusion, r.dt_exclusion
  FROM ranked r JOIN island_payload a USING (dataset, entity_id, island_start_dt) WHERE r.island_rank = 1
)
"""

CONTENT_HASH = """
SELECT DISTINCT item_id, dataset, sha256(json_data) AS hash FROM dump_items
"""

INGEST_TIMESTAMP = """
WITH b AS (SELECT batch_id, max(dataset) AS dataset, max(dt) AS dt, max(received_at) AS received_at FROM dump_items GROUP BY batch_id)
SELECT batch_id, dataset, coalesce(dt, received_at) AS instant, dt IS NOT NULL AS stamped,
       CAST(floor((epoch_us(received_at) - epoch_us(coalesce(dt, received_at))) / 1000000) AS BIGINT) AS lag_seconds
FROM b
"""

BATCH_QUARANTINE = BASE + """
SELECT batch_id, dataset, n_items, bad_items, first_bad_item FROM verdicts WHERE bad_items > 0
"""

BATCH_INGEST = BASE + """
SELECT dataset, hash, json_data, page_number, first_item, n_sightings FROM records
"""

INGEST_SIGHTINGS = BASE + """
SELECT item_id, dataset, hash, batch_id, page_number, instant FROM accepted
"""

IN_PAGE_REPEATS = BASE + """
SELECT batch_id, hash, any_value(dataset) AS dataset, count(*) AS copies
FROM accepted GROUP BY batch_id, hash HAVING count(*) >= 2
"""

BATCH_INGEST_STATS = BASE + """
SELECT a.batch_id, any_value(a.dataset) AS dataset, count(*) AS items,
       (SELECT count(*) FROM records r WHERE r.first_batch = a.batch_id) AS new_records,
       count(*) FILTER (WHERE r.first_batch < a.batch_id) AS seen_items
FROM accepted a JOIN records r USING (dataset, hash) GROUP BY a.batch_id
"""

RECORD_ACTIVITY = BASE + """
SELECT dataset, hash, min(instant) AS first_instant, max(instant) AS last_instant,
       count(*) AS n_sightings, count(DISTINCT dump_dt) AS n_snapshots
FROM dated GROUP BY dataset, hash
"""

ENRICH_ENTITIES = BASE + """
SELECT dataset, hash, person_hash FROM keys
"""

ENTITY_ID = BASE + """
SELECT dataset, hash, entity_id, keyed FROM emap
"""

SNAPSHOT_DATES = BASE + """
SELECT dataset, dump_dt, dump_id, next_dump_dt, n_sightings FROM cal
"""

DAILY_PRESENCE = BASE + """
SELECT d.dataset, d.entity_id, d.dump_dt, c.dump_id,
       first(d.hash ORDER BY d.instant DESC, d.batch_id DESC, d.item_id DESC) AS hash,
       count(*) AS n_sightings
FROM dated d JOIN cal c USING (dataset, dump_dt) GROUP BY d.dataset, d.entity_id, d.dump_dt, c.dump_id
"""

PRESENCE_ISLANDS = BASE + """
SELECT dataset, entity_id, island_start_dt, island_end_dt, n_snapshots, island_rank, dt_exclusion FROM ranked
"""

ENTITY_HISTORY = BASE + """
SELECT r.dataset, r.entity_id, r.island_start_dt, r.dt_exclusion, a.json_data
FROM ranked r JOIN island_payload a USING (dataset, entity_id, island_start_dt)
"""

LIFECYCLE_VIEW = BASE + """
SELECT dataset, entity_id, json_data, dt_inclusion, dt_exclusion FROM lifecycle
"""

SAMPLED_LIFECYCLE = BASE + """
SELECT dataset, entity_id, json_data, dt_inclusion, dt_exclusion FROM lifecycle
WHERE substr(sha256(dataset || '/' || entity_id), 1, 2) < '1a'
"""

SNAPSHOT_POPULATION = BASE + """
SELECT c.dataset, c.dump_dt,
       (SELECT count(DISTINCT entity_id) FROM dated d WHERE d.dataset = c.dataset AND d.dump_dt = c.dump_dt) AS entities,
       (SELECT count(DISTINCT hash) FROM dated d WHERE d.dataset = c.dataset AND d.dump_dt = c.dump_dt) AS records,
       c.n_sightings AS sightings
FROM cal c
"""

SNAPSHOT_CHURN = BASE + """
SELECT c.dataset, c.dump_dt,
       (SELECT count(*) FROM ranked r WHERE r.dataset = c.dataset AND r.island_start_dt = c.dump_dt) AS entered,
       (SELECT count(*) FROM ranked r WHERE r.dataset = c.dataset AND r.dt_exclusion = c.dump_dt) AS "left",
       (SELECT count(*) FROM presence p WHERE p.dataset = c.dataset AND p.dump_dt = c.dump_dt) AS present
FROM cal c
"""

MISSING_SNAPSHOT_DAYS = BASE + """
SELECT dataset, CAST(day AS DATE) AS day, CAST(dump_dt + 1 AS DATE) AS gap_start,
       CAST(next_dump_dt - dump_dt - 1 AS BIGINT) AS gap_days
FROM cal, generate_series(CAST(dump_dt + 1 AS TIMESTAMP), CAST(next_dump_dt - 1 AS TIMESTAMP), INTERVAL 1 DAY) AS g(day)
WHERE next_dump_dt - dump_dt > 1
"""

ISLAND_LENGTH_HISTOGRAM = BASE + """
SELECT dataset, n_snapshots, dt_exclusion IS NULL AS ongoing, count(*) AS islands FROM ranked GROUP BY ALL
"""

RETURNING_ENTITIES = BASE + """
SELECT dataset, entity_id, returned_dt, left_dt, away_snapshots FROM (
  SELECT dataset, entity_id, island_start_dt AS returned_dt,
         lag(dt_exclusion) OVER w AS left_dt,
         start_id - lag(end_id) OVER w - 1 AS away_snapshots,
         row_number() OVER w AS k
  FROM ranked WINDOW w AS (PARTITION BY dataset, entity_id ORDER BY island_start_dt)
) WHERE k > 1
"""

PAYLOAD_CHANGES = "WITH dp AS (" + DAILY_PRESENCE + """)
SELECT dataset, entity_id, dump_dt, prev_dt, old_hash, new_hash FROM (
  SELECT dataset, entity_id, dump_dt, lag(dump_dt) OVER w AS prev_dt, lag(hash) OVER w AS old_hash, hash AS new_hash
  FROM dp WINDOW w AS (PARTITION BY dataset, entity_id ORDER BY dump_dt)
) WHERE prev_dt IS NOT NULL AND old_hash <> new_hash
"""

SAME_DAY_VERSIONS = BASE + """
SELECT dataset, entity_id, dump_dt, count(DISTINCT hash) AS n_hashes,
       first(hash ORDER BY instant DESC, batch_id DESC, item_id DESC) AS winner
FROM dated GROUP BY ALL HAVING count(DISTINCT hash) >= 2
"""

ENTITY_VERSIONS = BASE + """
SELECT dataset, entity_id, count(DISTINCT hash) AS n_records, count(*) AS n_sightings,
       min(instant) AS first_instant, max(instant) AS last_instant
FROM dated GROUP BY ALL
"""

TOP_SIGHTED_RECORDS = BASE + """
SELECT dataset, CAST(rank AS INTEGER) AS rank, hash, n_sightings FROM (
  SELECT dataset, hash, n_sightings,
         row_number() OVER (PARTITION BY dataset ORDER BY n_sightings DESC, hash) AS rank
  FROM records
) WHERE rank <= 10
"""

RECORD_PAGES = BASE + """
SELECT a.dataset, a.hash, any_value(r.page_number) AS stored_page, count(DISTINCT a.page_number) AS n_pages,
       first(a.page_number ORDER BY a.batch_id DESC, a.item_id DESC) AS last_page
FROM accepted a JOIN records r USING (dataset, hash)
GROUP BY a.dataset, a.hash HAVING count(DISTINCT a.page_number) >= 2
"""

DATASET_OVERVIEW = BASE + """
SELECT d.dataset,
       (SELECT count(*) FROM verdicts v WHERE v.dataset = d.dataset) AS batches,
       (SELECT count(*) FROM verdicts v WHERE v.dataset = d.dataset AND v.bad_items > 0) AS rejected_batches,
       (SELECT count(*) FROM records r WHERE r.dataset = d.dataset) AS records,
       (SELECT count(*) FROM accepted a WHERE a.dataset = d.dataset) AS sightings,
       (SELECT count(*) FROM lifecycle l WHERE l.dataset = d.dataset) AS entities,
       (SELECT count(*) FROM lifecycle l WHERE l.dataset = d.dataset AND l.dt_exclusion IS NULL) AS present,
       (SELECT count(*) FROM cal c WHERE c.dataset = d.dataset) AS snapshots,
       (SELECT min(dump_dt) FROM cal c WHERE c.dataset = d.dataset) AS first_dt,
       (SELECT max(dump_dt) FROM cal c WHERE c.dataset = d.dataset) AS last_dt
FROM datasets d
"""

ARRIVAL_LAG = """
WITH b AS (SELECT batch_id, max(dataset) AS dataset, max(dt) AS dt, max(received_at) AS received_at FROM dump_items GROUP BY batch_id),
l AS (SELECT dataset, (epoch_us(received_at) - epoch_us(dt)) / 1e6 AS lag FROM b WHERE dt IS NOT NULL),
r AS (SELECT dataset, lag, row_number() OVER (PARTITION BY dataset ORDER BY lag) AS k, count(*) OVER (PARTITION BY dataset) AS n FROM l)
SELECT b.dataset, count(*) AS batches, count(*) FILTER (WHERE dt IS NULL) AS unstamped,
       (SELECT min(lag) FROM r WHERE r.dataset = b.dataset AND r.k >= ceil(0.50 * r.n)) AS p50,
       (SELECT min(lag) FROM r WHERE r.dataset = b.dataset AND r.k >= ceil(0.95 * r.n)) AS p95,
       (SELECT max(lag) FROM l WHERE l.dataset = b.dataset) AS max_lag
FROM b GROUP BY b.dataset
"""

CASCADE_DELETE = BASE + """
SELECT q.dataset, q.hash, count(*) AS requests,
       bool_or(r.hash IS NOT NULL) AS found,
       coalesce(any_value(s.n), 0) AS sightings_removed
FROM record_deletions q
LEFT JOIN records r USING (dataset, hash)
LEFT JOIN (SELECT dataset, hash, count(*) AS n FROM accepted GROUP BY ALL) s USING (dataset, hash)
GROUP BY q.dataset, q.hash
"""

_CACHE = f"""
WITH judged AS (
  SELECT w.*, CASE WHEN NOT coalesce(d.cache_enabled, false) THEN 'disabled'
                   WHEN w.response IS NULL THEN 'null'
                   WHEN NOT {strict_json('w.response')} THEN 'invalid' END AS reason
  FROM response_writes w LEFT JOIN datasets d USING (dataset)
),
accepted_writes AS (SELECT * FROM judged WHERE reason IS NULL),
cache AS (
  SELECT dataset, hash, first(response ORDER BY write_id DESC) AS response, max(write_id) AS write_id, count(*) AS n_writes
  FROM accepted_writes GROUP BY dataset, hash
),
answers AS (
  SELECT l.lookup_id, l.dataset, l.hash, l.asked_at,
         CASE WHEN NOT coalesce(d.cache_enabled, false) THEN 'disabled'
              WHEN l.hash IS NOT NULL AND l.hash <> '' AND c.hash IS NOT NULL THEN 'hit' ELSE 'miss' END AS status,
         c.response AS cached_response
  FROM response_lookups l LEFT JOIN datasets d USING (dataset) LEFT JOIN cache c USING (dataset, hash)
)
"""

CACHE_UPSERT = _CACHE + """
SELECT dataset, hash, response, write_id, n_writes FROM cache
"""

CACHE_REJECTED_WRITES = _CACHE + """
SELECT write_id, dataset, hash, reason FROM judged WHERE reason IS NOT NULL
"""

CACHE_LOOKUP = _CACHE + """
SELECT lookup_id, dataset, hash, status, CASE WHEN status = 'hit' THEN cached_response END AS response FROM answers
"""

CACHE_LOOKUP_AS_OF = _CACHE + """
SELECT l.lookup_id,
       CASE WHEN NOT coalesce(d.cache_enabled, false) THEN 'disabled'
            WHEN best.write_id IS NOT NULL THEN 'hit' ELSE 'miss' END AS status,
       CASE WHEN coalesce(d.cache_enabled, false) THEN best.response END AS response
FROM response_lookups l LEFT JOIN datasets d USING (dataset)
LEFT JOIN LATERAL (
  SELECT w.write_id, w.response FROM accepted_writes w
  WHERE w.dataset = l.dataset AND w.hash = l.hash AND l.hash <> '' AND w.written_at <= l.asked_at
  ORDER BY w.write_id DESC LIMIT 1
) best ON true
"""

CACHE_MISSES = _CACHE + """
SELECT dataset, hash, count(*) AS n_lookups, min(asked_at) AS first_asked FROM answers WHERE status = 'miss' GROUP BY ALL
"""

CACHE_HIT_RATE = _CACHE + """
SELECT dataset, count(*) AS lookups, count(*) FILTER (WHERE status = 'hit') AS hits,
       count(*) FILTER (WHERE status = 'miss') AS misses, count(*) FILTER (WHERE status = 'disabled') AS disabled,
       CASE WHEN count(*) FILTER (WHERE status IN ('hit', 'miss')) > 0
            THEN count(*) FILTER (WHERE status = 'hit') / count(*) FILTER (WHERE status IN ('hit', 'miss')) END AS hit_rate
FROM answers GROUP BY dataset
"""

REPORT_LAYOUT = """
SELECT report_id, 1 AS position, 'JSON' AS column_name FROM report_specs
UNION ALL SELECT report_id, 2, 'Дата включения записи' FROM report_specs
UNION ALL SELECT report_id, 3, 'Дата исключения записи' FROM report_specs
UNION ALL SELECT report_id, CAST(3 + generate_subscripts(extract_keys, 1) AS INTEGER), unnest(extract_keys) FROM report_specs
"""
