"""Dropout forecast: which entities present on the last-but-one snapshot will be gone next.

For each dataset with at least four calendar dates, let L be the last date and P the one before.
Training uses only presence on or before P: every entity present on a date d whose successor d'
is at most P is an example, labelled by its absence on d'. Features describe the entity's history
up to d, computed with windows over each entity's presence dates:

* the length of its current run and the number of runs it had (returns),
* the share of the dataset's snapshots so far on which it was present, and its age in snapshots,
* whether its payload changed that day and whether it had just returned after a gap,
* whether it first appeared that day, and the dataset's base dropout rate (as a logit).

A logistic regression (Spark ML, trained on the executors) scores entities present on P. Its
probability is blended with the per-dataset base rate, p = w * model + (1 - w) * base, with the
weight w chosen on the last few training pairs (up to P) by a model fitted on earlier pairs
only. A weight is taken only when its gain over the base rate on those pairs exceeds two standard
errors; otherwise w = 0 and the base rate is predicted. The label `left` comes from the full data and is
never used for fitting.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.plans.sizing import written

FEATURES = ["f_new", "f_streak", "f_runs", "f_share", "f_age", "f_changed", "f_returned", "f_base"]
VALIDATION_PAIRS = 5
EPS = 1e-3
BLEND_WEIGHTS = [0.0, 0.25, 0.5, 0.75, 1.0]


def _clip(p: F.Column) -> F.Column:
    return F.least(F.greatest(p, F.lit(EPS)), F.lit(1 - EPS))


def _logloss(p: F.Column, y: F.Column) -> F.Column:
    q = _clip(p)
    return -(F.when(y, F.log(q)).otherwise(F.log(1 - q)))


def _history(presence: DataFrame) -> DataFrame:
    """Per entity and presence date: history features and the absence label for the next date."""
    w = Window.partitionBy("dataset", "entity_id").orderBy("dump_id")
    run = Window.partitionBy("dataset", "entity_id", "grp")
    h = (
        presence.withColumn("_n", F.row_number().over(w))
        .withColumn("grp", F.col("dump_id") - F.col("_n"))
        .withColumn("_prev_id", F.lag("dump_id").over(w))
        .withColumn("_prev_hash", F.lag("hash").over(w))
        .withColumn("_next_id", F.lead("dump_id").over(w))
        .withColumn("_run_start", F.min("dump_id").over(run))
        .withColumn("_first", F.min("dump_id").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("_runs", F.sum(F.when(F.col("_prev_id").isNull() | (F.col("_prev_id") != F.col("dump_id") - 1), 1).otherwise(0)).over(w))
    )
    return h.select(
        "dataset",
        "entity_id",
        "dump_id",
        (F.col("_next_id").isNull() | (F.col("_next_id") != F.col("dump_id") + 1)).alias("absent_next"),
        (F.col("_n") == 1).cast("double").alias("f_new"),
        F.log1p(F.col("dump_id") - F.col("_run_start") + 1).alias("f_streak"),
        F.log1p(F.col("_runs") - 1).alias("f_runs"),
        (F.col("_n") / F.col("dump_id")).alias("f_share"),
        F.log1p(F.col("dump_id") - F.col("_first")).alias("f_age"),
        (F.col("_prev_hash").isNotNull() & (F.col("_prev_hash") != F.col("hash"))).cast("double").alias("f_changed"),
        (F.col("_prev_id").isNotNull() & (F.col("_prev_id") != F.col("dump_id") - 1)).cast("double").alias("f_returned"),
    )


def _with_base(examples: DataFrame, base: DataFrame) -> DataFrame:
    p = _clip(F.col("base_rate"))
    return examples.join(base, "dataset").withColumn("f_base", F.log(p / (1 - p)))


def _fit(train: DataFrame):
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.05, elasticNetParam=0.0, maxIter=50)
    pipe = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), lr])
    return pipe.fit(train.withColumn("label", F.col("absent_next").cast("double")))


def _score(model, rows: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    return model.transform(rows).withColumn("p_model", vector_to_array("probability")[1])


def dropout_forecast(presence: DataFrame, cal: DataFrame) -> DataFrame:
    """(dataset, entity_id, p_leave, left) for entities present on each dataset's date P."""
    sizes = cal.groupBy("dataset").agg(F.max("dump_id").alias("n_dates")).filter(F.col("n_dates") >= 4)
    # Features look back only, and labels one date ahead, so rows before P know nothing of L. The fits below
    # read the rows many times; only those on P need their entity.
    on_p = F.col("dump_id") == F.col("n_dates") - 1
    hist = _history(presence).join(sizes, "dataset").filter(F.col("dump_id") < F.col("n_dates"))
    hist = written(hist.withColumn("entity_id", F.when(on_p, F.col("entity_id"))), "history")
    train_all = hist.filter(F.col("dump_id") <= F.col("n_dates") - 2)

    def base_of(rows: DataFrame) -> DataFrame:
        return rows.groupBy("dataset").agg(F.avg(F.col("absent_next").cast("double")).alias("base_rate"))

    # Validate on the last pairs up to P with a model fitted on earlier pairs only.
    cut = F.col("n_dates") - 2 - VALIDATION_PAIRS
    early = train_all.filter(F.col("dump_id") <= cut)
    valid = train_all.filter(F.col("dump_id") > cut)
    base_early = base_of(early)
    weight = 0.0
    if early.limit(1).count() and valid.limit(1).count():
        m = _fit(_with_base(early, base_early))
        v = _score(m, _with_base(valid, base_early))
        base_loss = _logloss(F.col("base_rate"), F.col("absent_next"))
        diffs = [
            _logloss(F.lit(w) * F.col("p_model") + F.lit(1 - w) * F.col("base_rate"), F.col("absent_next")) - base_loss
            for w in BLEND_WEIGHTS
        ]
        stats = v.agg(
            F.count("*").alias("n"),
            *[F.avg(d).alias(f"m{i}") for i, d in enumerate(diffs)],
            *[F.stddev_samp(d).alias(f"s{i}") for i, d in enumerate(diffs)],
        ).first()
        # A blend is used only when it beats the base rate by more than two standard errors.
        best_mean = 0.0
        for i, w in enumerate(BLEND_WEIGHTS):
            m, sd = stats[f"m{i}"], stats[f"s{i}"]
            if w == 0 or m is None or sd is None:
                continue
            if m + 2 * sd / math.sqrt(stats["n"]) < 0 and m < best_mean:
                best_mean, weight = m, w

    base_all = base_of(train_all)
    features_p = hist.filter(on_p).withColumnRenamed("absent_next", "left")
    scored_rows = _with_base(features_p, base_all)
    if weight > 0 and train_all.limit(1).count():
        scored = _score(_fit(_with_base(train_all, base_all)), scored_rows).withColumn(
            "p_leave", F.lit(weight) * F.col("p_model") + F.lit(1 - weight) * F.col("base_rate")
        )
    else:
        scored = scored_rows.withColumn("p_leave", F.col("base_rate"))
    return scored.select("dataset", "entity_id", F.col("p_leave").cast("double").alias("p_leave"), "left")


def log_loss(pred: DataFrame) -> float:
    row = pred.agg(F.avg(_logloss(F.col("p_leave"), F.col("left")))).first()
    return float(row[0]) if row[0] is not None else math.nan
