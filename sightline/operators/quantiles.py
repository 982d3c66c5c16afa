"""Exact and approximate percentiles per group, without gathering a group in one task.

`exact_percentiles` returns, per group and percent p, the smallest value L such that at least
p% of the group's values are <= L. A plain window sort per group would put a hot group in one
task. Instead a bounded-memory sketch (`percentile_approx`, rank error at most n/accuracy)
brackets the answer: values below the bracket are only counted, and the few inside it are
counted per distinct value and ranked. The bracket holds about 2*delta of the group's rows, and
the sketch's guarantee makes sure it contains the answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SKETCH_ACCURACY = 100_000
BRACKET = 0.0005  # half-width of the bracket in rank fraction; above 1/SKETCH_ACCURACY


def approx_percentiles(df: DataFrame, group: list[str], value: str, percents: list[float], accuracy: int = 10_000) -> DataFrame:
    """One row per group with `p<percent>` columns from Spark's bounded-memory sketch."""
    fracs = [p / 100.0 for p in percents]
    q = F.percentile_approx(value, fracs, accuracy)
    out = df.filter(F.col(value).isNotNull()).groupBy(*group).agg(q.alias("_q"))
    return out.select(*group, *[F.col("_q")[i].alias(_name(p)) for i, p in enumerate(percents)])


def _name(p: float) -> str:
    return f"p{p:g}".replace(".", "_")


def exact_percentiles(df: DataFrame, group: list[str], value: str, percents: list[float]) -> DataFrame:
    """One row per group with a non-NULL value, with exact `p<percent>` columns."""
    vals = df.select(*group, F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    fracs = [p / 100.0 for p in percents]
    lo_fracs = [max(f - BRACKET, 0.0) for f in fracs]
    hi_fracs = [min(f + BRACKET, 1.0) for f in fracs]
    stats = vals.groupBy(*group).agg(
        F.count("*").alias("_n"),
        F.percentile_approx("_v", lo_fracs, SKETCH_ACCURACY).alias("_lo"),
        F.percentile_approx("_v", hi_fracs, SKETCH_ACCURACY).alias("_hi"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
    )
    targets = stats.select(
        *group,
        "_n",
        F.explode(
            F.arrays_zip(
                F.array(*[F.lit(float(p)) for p in percents]).alias("p"),
                F.array(*[F.lit(f) for f in fracs]).alias("f"),
                F.col("_lo").alias("lo"),
                F.col("_hi").alias("hi"),
            )
        ).alias("_t"),
        "_min",
        "_max",
    ).select(
        *group,
        F.col("_t.p").alias("_p"),
        F.greatest(F.ceil(F.col("_t.f") * F.col("_n")), F.lit(1)).cast("long").alias("_rank"),
        F.when(F.col("_t.f") - BRACKET <= 0, F.col("_min")).otherwise(F.col("_t.lo")).alias("_lo"),
        F.when(F.col("_t.f") + BRACKET >= 1, F.col("_max")).otherwise(F.col("_t.hi")).alias("_hi"),
    )
    # Per target: rows below the bracket are counted; rows inside it are counted per value.
    joined = vals.join(targets, group)
    below = joined.filter(F.col("_v") < F.col("_lo")).groupBy(*group, "_p").agg(F.count("*").alias("_below"))
    inside = (
        joined.filter((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
        .groupBy(*group, "_p", "_rank", "_v")
        .agg(F.count("*").alias("_c"))
    )
    w = Window.partitionBy(*group, "_p").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        inside.join(below, group + ["_p"], "left")
        .withColumn("_cum", F.coalesce("_below", F.lit(0)) + F.sum("_c").over(w))
        .filter(F.col("_cum") >= F.col("_rank"))
        .groupBy(*group, "_p")
        .agg(F.min("_v").alias("_ans"))
    )
    wide = ranked.groupBy(*group).pivot("_p", [float(p) for p in percents]).agg(F.first("_ans"))
    return wide.select(*group, *[F.col(f"`{float(p)}`").alias(_name(p)) for p in percents])
