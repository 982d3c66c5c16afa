"""Lifecycle: snapshot calendar, daily presence, islands of presence and the latest island.

A dataset's calendar is the set of dates on which anything was sighted, the dates taken in the
dataset's snapshot zone. An entity is present on a calendar date when any of its records was
sighted that date. An island is a maximal run of consecutive calendar dates (consecutive in the
calendar, not in days) with presence. The lifecycle reports each entity's latest island: its first
date (inclusion), the next calendar date after its last one (exclusion, NULL while it lasts) and
the payload of its newest sighting, greatest by (instant, batch_id, item_id).

Plan shape: sightings are pre-aggregated per record and date, joined to the entity keys and
pre-aggregated again per entity and date (partial aggregation before each shuffle, so hot records
or hot keys are folded map-side). The entity days are then shuffled once on (dataset, entity_id);
the islands window, the island aggregate and the island rank all reuse that partitioning, so no
further shuffle happens until payload text is joined on at the very end. The calendar is small (datasets
times dates); it is materialised, its size checked, and only then broadcast.

The newest sighting on or before an island's last date is always on that date, because the
entity is present on it and snapshot dates grow with instants. So the as-of payload lookup
reduces to a maximum inside the island, with no range join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions.time import local_date, session_zone
from sightline.plans.sizing import broadcast_if_small

NEWEST = ["instant", "batch_id", "item_id"]


def dated_sightings(sightings: DataFrame, datasets: DataFrame, zone: str | None = None) -> DataFrame:
    """Sightings with their snapshot date `dump_dt`, in each dataset's zone or in `zone`."""
    spark = sightings.sparkSession
    if zone is not None:
        tz = F.lit(zone)
        s = sightings
    else:
        s = sightings.join(datasets.select("dataset", "snapshot_tz"), "dataset", "left")
        tz = F.coalesce(F.col("snapshot_tz"), F.lit("UTC"))
    return s.withColumn("dump_dt", local_date(F.col("instant"), tz, session_zone(spark))).drop("snapshot_tz")


def calendar(dated: DataFrame) -> DataFrame:
    """Each dataset's snapshot dates, numbered from 1, each with its successor.

    The window is partitioned by dataset over one row per date, so each task holds one
    dataset's calendar only.
    """
    return number_calendar(dated.groupBy("dataset", "dump_dt").agg(F.count("*").alias("n_sightings")))


def counted_calendar(dated_counts: DataFrame) -> DataFrame:
    """The calendar from dated instants that carry their number of sightings in `n_items`."""
    return number_calendar(
        dated_counts.groupBy("dataset", "dump_dt").agg(F.sum("n_items").cast("long").alias("n_sightings"))
    )


def number_calendar(days: DataFrame) -> DataFrame:
    """Number a dataset's distinct snapshot dates and give each its successor."""
    w = Window.partitionBy("dataset").orderBy("dump_dt")
    return days.select(
        "dataset",
        "dump_dt",
        F.row_number().over(w).cast("long").alias("dump_id"),
        F.lead("dump_dt").over(w).alias("next_dump_dt"),
        "n_sightings",
    )


def record_days(dated: DataFrame) -> DataFrame:
    """One row per (dataset, hash, dump_dt): the newest sighting that date and the count."""
    return dated.groupBy("dataset", "hash", "dump_dt").agg(
        F.max(F.struct(*NEWEST)).alias("newest"), F.count("*").alias("n_sightings")
    )


def single_sightings(dated: DataFrame) -> DataFrame:
    """Sightings in the form of `record_days`, one row each. `entity_days` folds them with a shuffle less;
    its `n_hashes` then counts sightings."""
    return dated.select("dataset", "hash", "dump_dt", F.struct(*NEWEST).alias("newest"), F.lit(1).cast("long").alias("n_sightings"))


def entity_days(rdays: DataFrame, emap: DataFrame | None) -> DataFrame:
    """One row per (dataset, entity_id, dump_dt).

    `emap` maps (dataset, hash) to entity_id; without it every record is its own entity. The
    aggregate is partial before its shuffle, so an entity key shared by a huge number of records
    is folded map-side; what is shuffled afterwards is at most one row per entity and date.
    """
    if emap is None:
        keyed = rdays.withColumn("entity_id", F.col("hash"))
    else:
        keyed = rdays.join(emap.select("dataset", "hash", "entity_id"), ["dataset", "hash"], "left").withColumn(
            "entity_id", F.coalesce("entity_id", "hash")
        )
    top = F.struct(
        F.col("newest.instant").alias("instant"),
        F.col("newest.batch_id").alias("batch_id"),
        F.col("newest.item_id").alias("item_id"),
        F.col("hash").alias("hash"),
    )
    return (
        keyed.groupBy("dataset", "entity_id", "dump_dt")
        .agg(F.max(top).alias("top"), F.sum("n_sightings").cast("long").alias("n_sightings"), F.count("*").alias("n_hashes"))
    )


def with_calendar(edays: DataFrame, cal: DataFrame) -> DataFrame:
    """Attach dump_id and next_dump_dt to entity days through a size-checked broadcast."""
    small = broadcast_if_small(cal.select("dataset", "dump_dt", "dump_id", "next_dump_dt"))
    return edays.join(small, ["dataset", "dump_dt"])


def daily_presence(pdays: DataFrame) -> DataFrame:
    return pdays.select(
        "dataset", "entity_id", "dump_dt", "dump_id", F.col("top.hash").alias("hash"), "n_sightings"
    )


def islands(pdays: DataFrame) -> DataFrame:
    """Every island of every entity, ranked newest first, with its newest sighting.

    `dump_id - row_number()` is constant along a run of consecutive calendar dates.
    """
    by_entity = Window.partitionBy("dataset", "entity_id").orderBy("dump_dt")
    labelled = pdays.withColumn("grp", F.col("dump_id") - F.row_number().over(by_entity))
    isl = labelled.groupBy("dataset", "entity_id", "grp").agg(
        F.min("dump_dt").alias("island_start_dt"),
        F.max("dump_dt").alias("island_end_dt"),
        F.count("*").alias("n_snapshots"),
        F.min("dump_id").alias("start_id"),
        F.max("dump_id").alias("end_id"),
        F.max_by("next_dump_dt", "dump_dt").alias("dt_exclusion"),
        F.max("top").alias("top"),
    )
    newest_first = Window.partitionBy("dataset", "entity_id").orderBy(F.desc("island_end_dt"))
    return isl.withColumn("island_rank", F.row_number().over(newest_first).cast("long")).drop("grp")


def presence_islands(isl: DataFrame) -> DataFrame:
    return isl.select(
        "dataset", "entity_id", "island_start_dt", "island_end_dt", "n_snapshots", "island_rank", "dt_exclusion"
    )


def latest_islands(isl: DataFrame) -> DataFrame:
    return isl.filter(F.col("island_rank") == 1)


def attach_payload(rows: DataFrame, recs: DataFrame) -> DataFrame:
    """Join the payload text of `top.hash` on last, so text never rides the entity shuffles."""
    texts = recs.select("dataset", F.col("hash").alias("_h"), "json_data")
    return rows.withColumn("_h", F.col("top.hash")).join(texts, ["dataset", "_h"], "left").drop("_h")


def lifecycle(isl: DataFrame, recs: DataFrame) -> DataFrame:
    """One row per entity: its latest island's dates and newest payload."""
    latest = attach_payload(latest_islands(isl), recs)
    return latest.select(
        "dataset", "entity_id", "json_data", F.col("island_start_dt").alias("dt_inclusion"), "dt_exclusion"
    )


def entity_history(isl: DataFrame, recs: DataFrame) -> DataFrame:
    """Every island with the payload the entity showed at the island's end."""
    return attach_payload(isl, recs).select("dataset", "entity_id", "island_start_dt", "dt_exclusion", "json_data")
