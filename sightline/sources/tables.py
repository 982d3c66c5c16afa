"""Parquet inputs: one file or folder per table under a root path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "dump_items",
    "datasets",
    "response_writes",
    "response_lookups",
    "record_deletions",
    "report_specs",
    "value_maps",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read `<root>/<name>.parquet`; projections and filters reach the scan."""
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan over the cluster's cores when it has fewer splits than cores.

    A small table stored as one large row group reads as one split, so every per-row step
    before the first shuffle (payload parsing, hashing) would run in a single task. Such a scan
    is repartitioned round-robin; a large table, with many splits, is returned unchanged.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(want) if df.rdd.getNumPartitions() < want else df


def read_items(spark: SparkSession, root: str) -> DataFrame:
    """The delivery log, spread over the cluster's cores."""
    return spread(read_table(spark, root, "dump_items"))
