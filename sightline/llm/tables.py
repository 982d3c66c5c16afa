"""Helpers the corpus operators share: inputs, intermediate tables and text expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.session import work_folder
from sightline.sources.tables import read_table

# Words are maximal runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The `documents` table below a folder of tables."""
    return read_table(spark, root, "documents")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table to the cluster's shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs the tasks that were running, not the work before.
    """
    path = work_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, the measure of how finely work is split."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucket(column: str, count: int) -> Column:
    """An evenly spread bucket from 0 to count - 1 that depends on the value alone."""
    return F.pmod(F.xxhash64(column), F.lit(count)).cast("int")
