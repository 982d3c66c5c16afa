"""Analytics over sightings, presence and islands: activity, population, churn, versions.

Every operator here works on the tracker's shared intermediate DataFrames (record days,
presence days, islands, calendar) and adds at most one aggregation. Per-dataset rankings use a
rank filter, which Spark plans as a partial `WindowGroupLimit` before the shuffle, so a hot
dataset sends only its local top rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions import json as J
from sightline.functions.time import local_date, seconds_between, session_zone
from sightline.operators.quantiles import approx_percentiles, exact_percentiles


def record_activity(dated: DataFrame) -> DataFrame:
    """Per record: first and last sighting instant, sightings and distinct snapshot dates."""
    per_day = dated.groupBy("dataset", "hash", "dump_dt").agg(
        F.min("instant").alias("first_instant"), F.max("instant").alias("last_instant"), F.count("*").alias("n")
    )
    return per_day.groupBy("dataset", "hash").agg(
        F.min("first_instant").alias("first_instant"),
        F.max("last_instant").alias("last_instant"),
        F.sum("n").cast("long").alias("n_sightings"),
        F.count("*").alias("n_snapshots"),
    )


def record_pages(sightings: DataFrame, recs: DataFrame) -> DataFrame:
    """Records sighted on two or more page numbers, with the stored and the latest page."""
    per_page = sightings.groupBy("dataset", "hash", "page_number").agg(
        F.max(F.struct("batch_id", "item_id")).alias("last")
    )
    per_record = per_page.groupBy("dataset", "hash").agg(
        F.count("*").alias("n_pages"),
        F.max(F.struct(F.col("last.batch_id"), F.col("last.item_id"), F.col("page_number"))).alias("last"),
    )
    return (
        per_record.filter(F.col("n_pages") >= 2)
        .join(recs.select("dataset", "hash", F.col("page_number").alias("stored_page")), ["dataset", "hash"])
        .select("dataset", "hash", "stored_page", "n_pages", F.col("last.page_number").alias("last_page"))
    )


def top_sighted_records(activity: DataFrame, k: int = 10) -> DataFrame:
    """The k most sighted records per dataset, ties by hash ascending."""
    w = Window.partitionBy("dataset").orderBy(F.desc("n_sightings"), F.asc("hash"))
    return (
        activity.select("dataset", "hash", "n_sightings")
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("dataset", "rank", "hash", "n_sightings")
    )


def heavy_records(sightings: DataFrame, k: int = 10) -> DataFrame:
    """Most sighted records per dataset from map-side partial counts and a partial top-k.

    Counting runs as a partial aggregate in every task and the ranking keeps only each task's k
    best per dataset, so no task holds more than its own share of records. The counts are exact,
    well inside the allowed error.
    """
    counts = sightings.groupBy("dataset", "hash").agg(F.count("*").alias("count_est"))
    w = Window.partitionBy("dataset").orderBy(F.desc("count_est"), F.asc("hash"))
    return counts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).select("dataset", "hash", "count_est")


def snapshot_population(cal: DataFrame, pdays: DataFrame) -> DataFrame:
    """Per calendar date: distinct entities present, distinct records sighted, all sightings.

    Both counts come from one aggregate over the entity days: every sighted record belongs to
    exactly one entity, so the records of a date are the sum of its entity days' record counts.
    """
    per_date = pdays.groupBy("dataset", "dump_dt").agg(
        F.count("*").alias("entities"), F.sum("n_hashes").alias("records")
    )
    return (
        cal.select("dataset", "dump_dt", F.col("n_sightings").alias("sightings"))
        .join(per_date, ["dataset", "dump_dt"], "left")
        .select(
            "dataset",
            "dump_dt",
            F.coalesce("entities", F.lit(0)).cast("long").alias("entities"),
            F.coalesce("records", F.lit(0)).cast("long").alias("records"),
            F.col("sightings").cast("long").alias("sightings"),
        )
    )


# Bottom-k sketch size: exact up to this many distinct entities, about 1.6% relative error above.
DISTINCT_SKETCH_K = 4096


def approx_snapshot_distinct(rdays: DataFrame, emap: DataFrame, k: int = DISTINCT_SKETCH_K) -> DataFrame:
    """Estimate distinct entities per (dataset, dump_dt) with a bottom-k (KMV) sketch.

    Each entity id is hashed to 64 bits; a dense-rank filter keeps the k smallest distinct
    hashes per date, planned as a partial group limit before the shuffle. Dates with fewer than
    k distinct hashes are counted exactly; otherwise the estimate is (k - 1) / u_k, with u_k the
    k-th smallest hash scaled to [0, 1). This skips the shuffle of all presence rows by entity.
    """
    keyed = rdays.select("dataset", "hash", "dump_dt").join(emap.select("dataset", "hash", "entity_id"), ["dataset", "hash"], "left")
    h = F.xxhash64(F.coalesce("entity_id", "hash"))
    w = Window.partitionBy("dataset", "dump_dt").orderBy("_h")
    kept = keyed.select("dataset", "dump_dt", h.alias("_h")).withColumn("_r", F.dense_rank().over(w)).filter(F.col("_r") <= k)
    per_date = kept.groupBy("dataset", "dump_dt").agg(F.count_distinct("_h").alias("_c"), F.max("_h").alias("_hk"))
    u_k = (F.col("_hk").cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    est = F.when(F.col("_c") < k, F.col("_c")).otherwise(F.round(F.lit(k - 1.0) / u_k))
    return per_date.select("dataset", "dump_dt", est.cast("long").alias("entities_est"))


def snapshot_churn(cal: DataFrame, isl: DataFrame) -> DataFrame:
    """Per calendar date: islands starting, islands ending (exclusion that date), entities present.

    Each island is one entry on its first date and one exit on its exclusion date, so one
    aggregate over the islands gives both counts, and the entities present on a date are the
    running sum of entries minus exits over the calendar (one row per date).
    """
    events = isl.select(
        "dataset",
        F.explode(
            F.array(
                F.struct(F.col("island_start_dt").alias("dump_dt"), F.lit(1).alias("entered"), F.lit(0).alias("left")),
                F.struct(F.col("dt_exclusion").alias("dump_dt"), F.lit(0).alias("entered"), F.lit(1).alias("left")),
            )
        ).alias("e"),
    ).filter(F.col("e.dump_dt").isNotNull())
    per_date = events.groupBy("dataset", F.col("e.dump_dt").alias("dump_dt")).agg(
        F.sum("e.entered").alias("entered"), F.sum("e.left").alias("left")
    )
    running = Window.partitionBy("dataset").orderBy("dump_dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        cal.select("dataset", "dump_dt")
        .join(per_date, ["dataset", "dump_dt"], "left")
        .select(
            "dataset",
            "dump_dt",
            F.coalesce("entered", F.lit(0)).cast("long").alias("entered"),
            F.coalesce("left", F.lit(0)).cast("long").alias("left"),
        )
        .withColumn("present", F.sum(F.col("entered") - F.col("left")).over(running).cast("long"))
    )


def partial_dumps(population: DataFrame) -> DataFrame:
    """Dates whose entity count fell below half of the previous calendar date's count."""
    w = Window.partitionBy("dataset").orderBy("dump_dt")
    return (
        population.withColumn("prev_entities", F.lag("entities").over(w))
        .filter(F.col("prev_entities").isNotNull() & (F.col("entities") * 2 < F.col("prev_entities")))
        .select(
            "dataset",
            "dump_dt",
            "entities",
            "prev_entities",
            (F.col("entities").cast("double") / F.col("prev_entities")).alias("ratio"),
        )
    )


def payload_changes(presence: DataFrame) -> DataFrame:
    """Every change of an entity's day hash against its previous presence date."""
    w = Window.partitionBy("dataset", "entity_id").orderBy("dump_dt")
    return (
        presence.select("dataset", "entity_id", "dump_dt", "hash")
        .withColumn("prev_dt", F.lag("dump_dt").over(w))
        .withColumn("old_hash", F.lag("hash").over(w))
        .filter(F.col("prev_dt").isNotNull() & (F.col("old_hash") != F.col("hash")))
        .select("dataset", "entity_id", "dump_dt", "prev_dt", "old_hash", F.col("hash").alias("new_hash"))
    )


def version_reverts(presence: DataFrame) -> DataFrame:
    """Changes back to a day hash the entity had shown on a date before the previous one.

    Both windows are partitioned by the entity (the second also by hash), so they share one
    shuffle and each holds one entity's presence dates.
    """
    by_date = Window.partitionBy("dataset", "entity_id").orderBy("dump_dt")
    by_hash = Window.partitionBy("dataset", "entity_id", "hash")
    return (
        presence.select("dataset", "entity_id", "dump_dt", "hash")
        .withColumn("first_dt", F.min("dump_dt").over(by_hash))
        .withColumn("prev_dt", F.lag("dump_dt").over(by_date))
        .withColumn("old_hash", F.lag("hash").over(by_date))
        .filter(F.col("prev_dt").isNotNull() & (F.col("old_hash") != F.col("hash")) & (F.col("first_dt") < F.col("prev_dt")))
        .select("dataset", "entity_id", "dump_dt", F.col("hash").alias("new_hash"), "first_dt")
    )


def same_day_versions(pdays: DataFrame) -> DataFrame:
    """Entity dates with two or more distinct hashes sighted, and the tie-break winner."""
    return pdays.filter(F.col("n_hashes") >= 2).select(
        "dataset", "entity_id", "dump_dt", F.col("n_hashes").cast("long").alias("n_hashes"), F.col("top.hash").alias("winner")
    )


def returning_entities(isl_ids: DataFrame) -> DataFrame:
    """Islands after an entity's first, with the previous exclusion date and the snapshots away.

    `isl_ids` holds islands with their first and last calendar numbers (start_id, end_id).
    """
    w = Window.partitionBy("dataset", "entity_id").orderBy("island_start_dt")
    return (
        isl_ids.withColumn("left_dt", F.lag("dt_exclusion").over(w))
        .withColumn("_prev_end", F.lag("end_id").over(w))
        .filter(F.col("_prev_end").isNotNull())
        .select(
            "dataset",
            "entity_id",
            F.col("island_start_dt").alias("returned_dt"),
            "left_dt",
            (F.col("start_id") - F.col("_prev_end") - 1).cast("long").alias("away_snapshots"),
        )
    )


def island_length_histogram(isl: DataFrame) -> DataFrame:
    return (
        isl.groupBy("dataset", "n_snapshots", F.col("dt_exclusion").isNull().alias("ongoing"))
        .agg(F.count("*").alias("islands"))
        .select("dataset", F.col("n_snapshots").cast("long").alias("n_snapshots"), "ongoing", "islands")
    )


def missing_snapshot_days(cal: DataFrame) -> DataFrame:
    """Days strictly inside a dataset's calendar span that are not calendar dates."""
    gaps = cal.filter(F.col("next_dump_dt").isNotNull() & (F.datediff("next_dump_dt", "dump_dt") > 1)).select(
        "dataset",
        F.date_add("dump_dt", 1).alias("gap_start"),
        (F.datediff("next_dump_dt", "dump_dt") - 1).cast("long").alias("gap_days"),
        F.date_sub("next_dump_dt", 1).alias("_gap_end"),
    )
    return gaps.select(
        "dataset", F.explode(F.sequence("gap_start", "_gap_end")).alias("day"), "gap_start", "gap_days"
    ).select("dataset", "day", "gap_start", "gap_days")


def late_batches(verdicts: DataFrame, arrivals: DataFrame, datasets: DataFrame, hours: float = 24.0) -> DataFrame:
    """Batches that arrived more than `hours` after their dump, and whether they opened a new
    snapshot date: no batch received before them had a sighting on that date.

    `arrivals` holds accepted items with their snapshot date and batch arrival time.
    """
    spark = verdicts.sparkSession
    tz = F.coalesce(F.col("snapshot_tz"), F.lit("UTC"))
    lag = seconds_between(F.col("received_at"), F.col("dt"))
    late = (
        verdicts.join(datasets.select("dataset", "snapshot_tz"), "dataset", "left")
        .filter(F.col("dt").isNotNull() & (lag > F.lit(hours * 3600.0)))
        .select(
            "batch_id",
            "dataset",
            "dt",
            "received_at",
            (lag / F.lit(3600.0)).alias("lag_hours"),
            F.col("n_items").alias("items"),
            local_date(F.col("dt"), tz, session_zone(spark)).alias("dump_dt"),
        )
    )
    first_arrival = arrivals.groupBy("dataset", "dump_dt").agg(F.min("received_at").alias("_first"))
    return late.join(first_arrival, ["dataset", "dump_dt"], "left").select(
        "batch_id",
        "dataset",
        "dt",
        "received_at",
        "lag_hours",
        "items",
        (F.col("_first").isNull() | (F.col("_first") >= F.col("received_at"))).alias("new_date"),
    )


def arrival_lag(lags: DataFrame) -> DataFrame:
    """Per dataset: batches, unstamped batches, and exact p50, p95 and maximum lag in seconds."""
    counts = lags.groupBy("dataset").agg(
        F.count("*").alias("batches"),
        F.sum(F.when(F.col("dt").isNull(), 1).otherwise(0)).cast("long").alias("unstamped"),
        F.max("lag").alias("max_lag"),
    )
    pct = exact_percentiles(lags, ["dataset"], "lag", [50, 95])
    return counts.join(pct, "dataset", "left").select(
        "dataset", "batches", "unstamped", F.col("p50").alias("p50"), F.col("p95").alias("p95"), "max_lag"
    )


def approx_lag_quantiles(lags: DataFrame) -> DataFrame:
    """Per dataset with a stamped batch: sketch estimates of the p50 and p95 lag, one pass."""
    return approx_percentiles(lags, ["dataset"], "lag", [50, 95]).select(
        "dataset", F.col("p50").alias("p50_est"), F.col("p95").alias("p95_est")
    )


def sampled(rows: DataFrame, below: str = "1a") -> DataFrame:
    """A stable sample of entities: SHA-256 of `dataset/entity_id` starts below `below`."""
    digest = F.sha2(F.concat_ws("/", "dataset", "entity_id"), 256)
    return rows.filter(F.substring(digest, 1, len(below)) < F.lit(below))


def entity_versions(dated_entities: DataFrame) -> DataFrame:
    """Per entity: distinct records, sightings, and first and last sighting instants."""
    per_record = dated_entities.groupBy("dataset", "entity_id", "hash").agg(
        F.count("*").alias("n"), F.min("instant").alias("lo"), F.max("instant").alias("hi")
    )
    return per_record.groupBy("dataset", "entity_id").agg(
        F.count("*").alias("n_records"),
        F.sum("n").cast("long").alias("n_sightings"),
        F.min("lo").alias("first_instant"),
        F.max("hi").alias("last_instant"),
    )


def status_transitions(changes: DataFrame, recs: DataFrame) -> DataFrame:
    """Status changes between consecutive versions, per dataset and month."""
    status = recs.select(
        "dataset", "hash", J.string_value(J.member(J.top_level(J.parse("json_data")), "status")).alias("status")
    )
    old = status.select("dataset", F.col("hash").alias("old_hash"), F.col("status").alias("old_status"))
    new = status.select("dataset", F.col("hash").alias("new_hash"), F.col("status").alias("new_status"))
    return (
        changes.join(old, ["dataset", "old_hash"], "left")
        .join(new, ["dataset", "new_hash"], "left")
        .filter(~F.col("old_status").eqNullSafe(F.col("new_status")))
        .groupBy("dataset", F.trunc("dump_dt", "month").alias("month"), "old_status", "new_status")
        .agg(F.count("*").alias("n"))
    )
