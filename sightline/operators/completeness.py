"""How much of each announced dump was loaded: missing pages and the share loaded per snapshot date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.operators.lifecycle import dated_sightings


def pages_to_refetch(items: DataFrame, quarantine: DataFrame, dumps: DataFrame, dump_batches: DataFrame) -> DataFrame:
    """Announced pages that no accepted batch of their dump delivers, with the reason."""
    pages = items.select("batch_id", "page_number").distinct().join(dump_batches, "batch_id")
    rejected = quarantine.select("batch_id", F.lit(True).alias("rejected"))
    delivered = pages.join(rejected, "batch_id", "left").groupBy("dump_id", "page_number").agg(
        F.max(F.col("rejected").isNull()).alias("loaded")
    )
    announced = dumps.filter("total_pages > 0").select(
        "dump_id", F.explode(F.sequence(F.lit(1), "total_pages")).alias("page_number"), "dataset", "started_at"
    )
    return announced.join(delivered, ["dump_id", "page_number"], "left").filter("loaded IS NULL OR NOT loaded").select(
        "dump_id", "page_number", "dataset", "started_at",
        F.when(F.col("loaded").isNull(), "missing").otherwise("rejected").alias("reason"),
    )


def snapshot_completeness(dated: DataFrame, datasets: DataFrame, dumps: DataFrame, dump_batches: DataFrame) -> DataFrame:
    """Per snapshot date, announced and loaded pages of the dumps sighted on it.

    A dump without sightings counts on the local date on which it started.
    """
    pages = dated.select("dataset", "batch_id", "page_number", "dump_dt").distinct().join(dump_batches, "batch_id")
    announced = F.when(F.col("page_number").between(F.lit(1), F.col("total_pages")), F.col("page_number"))
    sighted = (
        pages.join(dumps.select("dump_id", "dataset", "total_pages"), ["dump_id", "dataset"])
        .groupBy("dataset", "dump_id", "dump_dt", "total_pages")
        .agg(F.count_distinct(announced).alias("loaded"))
    )
    unseen = dumps.join(sighted.select("dump_id"), "dump_id", "left_anti").withColumn("instant", F.col("started_at"))
    unseen = dated_sightings(unseen, datasets).withColumn("loaded", F.lit(0).cast("long")).select(*sighted.columns)
    per_date = sighted.unionByName(unseen).groupBy("dataset", "dump_dt").agg(
        F.sum("total_pages").cast("long").alias("pages_expected"), F.sum("loaded").cast("long").alias("pages_loaded")
    )
    return per_date.withColumn("share", F.when(F.col("pages_expected") > 0, F.col("pages_loaded") / F.col("pages_expected")))
