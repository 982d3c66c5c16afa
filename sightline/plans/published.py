"""A register's lifecycle as a lasting view that reads the stored tables by itself.

The view belongs to the catalog, so any session that shares it can read the lifecycle by name. It is
worked out anew on every read, so batches ingested later count.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")

LIFECYCLE = """
WITH sighted AS (
  SELECT coalesce(k.person_hash, s.hash) AS entity_id, struct(s.instant, s.batch_id, s.item_id, s.hash) AS seen,
         CAST(convert_timezone('{session_zone}', '{zone}', CAST(s.instant AS TIMESTAMP_NTZ)) AS DATE) AS dump_dt
  FROM parquet.`{sightings}` s
  LEFT JOIN parquet.`{entity_keys}` k ON k.hash = s.hash AND CAST(k.dataset AS STRING) = {dataset}
  WHERE CAST(s.dataset AS STRING) = {dataset}
), days AS (
  SELECT entity_id, dump_dt, max(seen) AS seen FROM sighted GROUP BY entity_id, dump_dt
), calendar AS (
  SELECT dump_dt, row_number() OVER (ORDER BY dump_dt) AS dump_id, lead(dump_dt) OVER (ORDER BY dump_dt) AS next_dt
  FROM (SELECT DISTINCT dump_dt FROM sighted)
), runs AS (
  SELECT d.*, c.next_dt, c.dump_id - row_number() OVER (PARTITION BY d.entity_id ORDER BY d.dump_dt) AS run
  FROM days d JOIN calendar c ON c.dump_dt = d.dump_dt
), spans AS (
  SELECT entity_id, min(dump_dt) AS dt_inclusion, max(struct(dump_dt, next_dt, seen)) AS last FROM runs GROUP BY entity_id, run
), latest AS (
  SELECT entity_id, max(struct(last, dt_inclusion)) AS span FROM spans GROUP BY entity_id
)
SELECT l.entity_id, r.json_data, l.span.dt_inclusion AS dt_inclusion, l.span.last.next_dt AS dt_exclusion
FROM latest l JOIN parquet.`{records}` r ON r.hash = l.span.last.seen.hash AND CAST(r.dataset AS STRING) = {dataset}
"""


def publish(spark: SparkSession, view: str, dataset: str, zone: str, tables: dict[str, str]) -> None:
    """Create or replace the view with one row per entity: entity_id, json_data, dt_inclusion, dt_exclusion.

    `tables` has the folders of records, sightings and entity_keys.
    """
    if not all(map(_NAME.match, view.split("."))):
        raise ValueError(f"view names are identifiers, got {view!r}")
    if not re.fullmatch(r"[A-Za-z0-9_+:/-]+", zone):
        raise ValueError(f"not a time zone: {zone!r}")
    literal = "'" + dataset.replace("\\", "\\\\").replace("'", "\\'") + "'"
    body = LIFECYCLE.format(
        dataset=literal, zone=zone, session_zone=spark.conf.get("spark.sql.session.timeZone"),
        **{name: path.replace("`", "``") for name, path in tables.items()},
    )
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {body}")
