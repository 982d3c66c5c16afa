"""As-of lookup: for each probe row, the greatest value among matching rows at or before it.

Spark has no as-of join. A window over each key, ordered by time, would gather a hot key in one
task. Time is therefore cut into buckets: each (key, bucket) is handled by its own window, and a
second window over one row per (key, bucket) carries the maximum of all earlier buckets. Both
windows are bounded by the rows of one key within one bucket, or by the number of buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600


def max_at_or_before(
    probes: DataFrame,
    facts: DataFrame,
    keys: list[str],
    probe_time: str,
    fact_time: str,
    fact_value: str,
    probe_id: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Return (probe_id, value): max(fact_value) over facts with equal keys and
    fact_time <= probe_time; NULL when there is none. Keys compare with `=`, so NULL keys never
    match."""
    width = F.lit(bucket_seconds * 1_000_000)
    p = probes.select(
        F.col(probe_id).alias("_pid"), *keys, F.col(probe_time).alias("_t"),
    ).withColumn("_b", F.floor(F.unix_micros("_t") / width))
    f = facts.select(*keys, F.col(fact_time).alias("_t"), F.col(fact_value).alias("_v")).withColumn(
        "_b", F.floor(F.unix_micros("_t") / width)
    )

    # Maximum over all buckets strictly before each probe bucket.
    bucket_max = f.groupBy(*keys, "_b").agg(F.max("_v").alias("_bm")).withColumn("_mark", F.lit(1))
    marks = p.select(*keys, "_b").distinct().withColumn("_bm", F.lit(None).cast(f.schema["_v"].dataType)).withColumn(
        "_mark", F.lit(0)
    )
    w_chain = Window.partitionBy(*keys).orderBy("_b", "_mark").rowsBetween(Window.unboundedPreceding, -1)
    prior = (
        bucket_max.unionByName(marks)
        .withColumn("_prior", F.max("_bm").over(w_chain))
        .filter(F.col("_mark") == 0)
        .select(*keys, "_b", "_prior")
    )

    # Running maximum inside each probe's own bucket; facts sort before probes at equal times.
    events = f.select(*keys, "_b", "_t", "_v", F.lit(0).alias("_kind"), F.lit(None).cast(p.schema["_pid"].dataType).alias("_pid")).unionByName(
        p.select(*keys, "_b", "_t", F.lit(None).cast(f.schema["_v"].dataType).alias("_v"), F.lit(1).alias("_kind"), "_pid")
    )
    w_in = Window.partitionBy(*keys, "_b").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = events.withColumn("_run", F.max("_v").over(w_in)).filter(F.col("_kind") == 1)
    return inside.join(prior, keys + ["_b"], "left").select(
        F.col("_pid").alias(probe_id), F.greatest("_run", "_prior").alias("value")
    )
