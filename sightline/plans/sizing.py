"""Derived tables that are written before use, and size checks before broadcasting them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.session import work_folder

# Broadcast a derived table only when it has at most this many rows; beyond it the join stays a
# shuffle join. Override per session with `sightline.broadcast.maxRows`.
DEFAULT_BROADCAST_MAX_ROWS = 1_000_000


def written(df: DataFrame, label: str) -> DataFrame:
    """Write a derived table to the shared checkpoint folder and read it back.

    It is computed once, whatever the plan does with it, survives lost executors and holds no
    memory after the query.
    """
    path = work_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Write `df` and return it with a broadcast hint if it is small enough.

    Spark's own size estimate of an aggregate is its input size, so derived tables such as the
    snapshot calendar would never be broadcast on estimates alone.
    """
    limit = max_rows or int(df.sparkSession.conf.get("sightline.broadcast.maxRows", str(DEFAULT_BROADCAST_MAX_ROWS)))
    kept = written(df, "sized")
    return F.broadcast(kept) if kept.count() <= limit else kept
