"""Mixing sources to target weights that change over the course of training.

Every source follows a schedule: a weight that runs in straight lines between knots spread evenly
over training time, 0 to 1. The integral of the schedule is the source's share of all words. Its
documents, in hashed order, then demand words one after another, and inverting the cumulative
demand gives the time at which each is due. Sorting by that time yields the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.tables import WORD, partitions, stored

# Weight schedules of the sources in code point order, repeating. They average 5, 2 and 1: the
# first kind of source leads early, the second grows later, the third stays level.
SCHEDULES = ((7.0, 5.0, 3.0), (1.0, 2.0, 3.0), (1.0, 1.0, 1.0))
MAX_REPEATS = 3.0


def _segments(schedule: Sequence[float]) -> list[tuple[float, ...]]:
    """(start, width, weight at start, weight at end, share of demand before, share within) by stretch."""
    width = 1.0 / (len(schedule) - 1)
    areas = [(a + b) / 2 * width for a, b in zip(schedule, schedule[1:])]
    total = sum(areas)
    return [
        (i * width, width, float(schedule[i]), float(schedule[i + 1]), sum(areas[:i]) / total, area / total)
        for i, area in enumerate(areas)
    ]


def _area(schedule: Sequence[float]) -> float:
    """The integral of a schedule over training time."""
    return sum((a + b) / 2 for a, b in zip(schedule, schedule[1:])) / (len(schedule) - 1)


def source_targets(sizes: DataFrame, schedules: Sequence[Sequence[float]], max_repeats: float) -> DataFrame:
    """Per source its size, target in words and schedule number.

    The targets share the words of all sources by integrated weight. A target stops at
    `max_repeats` times its source, and the excess goes to the others by weight: with sources
    ordered by words per weight, the capped ones are a prefix, found from running sums. The table
    has one row per source.
    """
    weights = F.array(*[F.lit(_area(x)) for x in schedules])
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = by_source.withColumn(
        "kind", ((F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(schedules)).cast("int")
    ).withColumn("weight", F.element_at(weights, F.col("kind") + 1))
    cap = max_repeats * F.col("source_size")
    everywhere = Window.partitionBy()
    before = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rate = (F.col("total") - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / (
        F.col("weights") - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    return (
        ranked.withColumn("total", F.sum("source_size").over(everywhere))
        .withColumn("weights", F.sum("weight").over(everywhere))
        .withColumn("rate", rate)
        .withColumn("fits", F.col("rate") * F.col("weight") <= cap)
        .withColumn("rate", F.min_by("rate", F.when(F.col("fits"), F.col("source_size") / F.col("weight"))).over(everywhere))
        .select("source", "kind", "source_size", F.coalesce(F.least(cap, F.col("rate") * F.col("weight")), cap).alias("target"))
    )


def _due(share: Column, kind: Column, schedules: Sequence[Sequence[float]]) -> Column:
    """The training time by which the given share of a source's words has been demanded."""
    names = ("start", "width", "first", "last", "before", "within")
    table = F.array(
        *[F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, s)]) for s in _segments(x)]) for x in schedules]
    )
    own = F.element_at(table, kind + 1)
    seg = F.coalesce(F.element_at(F.filter(own, lambda s: (share >= s["before"]) & (s["within"] > 0)), -1), own[0])
    part = F.greatest(F.lit(0.0), F.least(F.lit(1.0), (share - seg["before"]) / seg["within"]))
    # The demand within a stretch grows as first * u + (last - first) * u^2 / 2; this is its inverse.
    root = F.sqrt(seg["first"] ** 2 + part * (seg["last"] ** 2 - seg["first"] ** 2))
    return seg["start"] + seg["width"] * part * (seg["first"] + seg["last"]) / (seg["first"] + root)


def plan_mix(
    docs: DataFrame,
    schedules: Sequence[Sequence[float]] = SCHEDULES,
    max_repeats: float = MAX_REPEATS,
    row_key: Sequence[str] = (),
) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken, positions; sorted by first position.

    `positions` holds the training time, from 0 to 1, of every use of the document. A source is
    used whole as often as its target allows; the rest is filled with documents in hashed order,
    so the words taken differ from the target by at most half a document. Documents without words
    are never used: taken is 0 and positions is empty. A null source is a source of its own. Equal
    inputs give equal plans. Rows that repeat a doc_id count separately; columns named in `row_key`
    tell them apart and are returned after doc_id.

    Running sums go over (source, bucket) groups and then over their totals, so that a source with
    a third of all rows is spread over many tasks.
    """
    hashed = F.xxhash64("doc_id", F.lit("order"))
    # Buckets are stretches of the hashed order, so their number doesn't change it.
    bits = (16 * partitions(docs.sparkSession) - 1).bit_length()
    sizes = stored(
        docs.select(
            "doc_id", *row_key, "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
        ).withColumn("bucket", F.shiftrightunsigned(hashed, 64 - bits).cast("int")),
        "sizes",
    )
    groups = sizes.groupBy("source", "bucket").agg(F.sum("size").alias("group_size"))
    offsets = groups.withColumn(
        "offset",
        F.sum("group_size").over(
            Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - F.col("group_size"),
    )
    targets = source_targets(groups.withColumnRenamed("group_size", "size"), schedules, max_repeats)
    placed = offsets.alias("o").join(targets.alias("t"), F.col("o.source").eqNullSafe(F.col("t.source"))).select(
        F.col("o.source").alias("of_source"), F.col("bucket").alias("of_bucket"), "offset", "source_size", "target", "kind"
    )
    running = F.sum("size").over(
        Window.partitionBy("source", "bucket")
        .orderBy(hashed, "doc_id", *row_key)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rows = (
        sizes.withColumn("before", running - F.col("size"))
        .join(placed, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("bucket") == F.col("of_bucket")))
        .withColumn("before", F.col("before") + F.col("offset"))
    )
    words = F.nullif("source_size", F.lit(0))
    whole = F.floor(F.col("target") / words + 1e-9)
    rest = F.col("target") - whole * F.col("source_size")
    uses = F.when(F.col("size") == 0, 0).otherwise(
        whole + F.when(F.col("before") + F.col("size") / 2 < rest, 1).otherwise(0)
    )
    share = lambda n: (n * F.col("source_size") + F.col("before")) / F.nullif("target", F.lit(0.0))
    passes = F.filter(F.sequence(F.lit(0), F.lit(int(max_repeats))), lambda n: n < F.col("uses"))
    return (
        rows.withColumn("uses", uses.cast("int"))
        .select(
            "doc_id", *row_key, "size", "source_size", "target", (F.col("uses") * F.col("size")).alias("taken"),
            F.transform(passes, lambda n: _due(share(n), F.col("kind"), schedules)).alias("positions"),
        )
        .orderBy(F.array_min("positions").asc_nulls_last(), "doc_id", *row_key)
    )


def mix(docs: DataFrame, schedules: Sequence[Sequence[float]] = SCHEDULES, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """The documents in training order, with their own columns, each as often as the plan uses it.

    `position` grows along the training order, with gaps. It keeps the order where that of rows is
    lost, as in a table of several files. A column that is already called so is replaced.
    """
    # Written out, so that the plan and the texts see the same row numbers.
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "mix-rows")
    due = plan_mix(rows, schedules, max_repeats, ["__row"]).select(
        F.col("__row").alias("__of"), F.explode("positions").alias("__due")
    )
    return (
        rows.join(due, F.col("__row") == F.col("__of"))
        .orderBy("__due", "doc_id", "__row")
        .select(*[rows[c] for c in docs.columns if c != "position"], F.monotonically_increasing_id().alias("position"))
    )
