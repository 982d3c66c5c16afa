"""Response cache: keyed JSON responses per dataset, last accepted write wins.

Keys are opaque caller strings compared exactly. A write is accepted when the dataset's cache
is on and the response is exactly one JSON value. The cache is an append-only log of writes;
reading it keeps, per key, the accepted write with the greatest write_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions import json as J
from sightline.operators.asof import max_at_or_before
from sightline.session import configure_for


def _judged(writes: DataFrame, datasets: DataFrame) -> DataFrame:
    configure_for(writes)
    flags = datasets.select("dataset", "cache_enabled")
    reason = (
        F.when(~F.coalesce(F.col("cache_enabled"), F.lit(False)), F.lit("disabled"))
        .when(F.col("response").isNull(), F.lit("null"))
        .when(~J.is_strict_json("response"), F.lit("invalid"))
    )
    return writes.join(flags, "dataset", "left").withColumn("reason", reason)


def accepted_writes(writes: DataFrame, datasets: DataFrame) -> DataFrame:
    return _judged(writes, datasets).filter(F.col("reason").isNull()).drop("reason", "cache_enabled")


def rejected_writes(writes: DataFrame, datasets: DataFrame) -> DataFrame:
    return _judged(writes, datasets).filter(F.col("reason").isNotNull()).select("write_id", "dataset", "hash", "reason")


def current_cache(accepted: DataFrame) -> DataFrame:
    """One row per key: the response and write_id of its greatest accepted write_id, and the
    number of accepted writes."""
    return accepted.groupBy("dataset", "hash").agg(
        F.max_by("response", "write_id").alias("response"),
        F.max("write_id").alias("write_id"),
        F.count("*").alias("n_writes"),
    )


def lookup(lookups: DataFrame, cache: DataFrame, datasets: DataFrame) -> DataFrame:
    """Answer bulk reads: 'disabled' when the cache is off, else 'hit' or 'miss'."""
    flags = datasets.select("dataset", "cache_enabled")
    entries = cache.select("dataset", "hash", F.col("response").alias("_resp"), F.lit(True).alias("_found"))
    j = lookups.join(flags, "dataset", "left").join(entries, ["dataset", "hash"], "left")
    blank = F.col("hash").isNull() | (F.col("hash") == F.lit(""))
    status = (
        F.when(~F.coalesce(F.col("cache_enabled"), F.lit(False)), F.lit("disabled"))
        .when(~blank & F.coalesce(F.col("_found"), F.lit(False)), F.lit("hit"))
        .otherwise(F.lit("miss"))
    )
    return j.withColumn("status", status).select(
        "lookup_id",
        "dataset",
        "hash",
        "asked_at",
        "status",
        F.when(F.col("status") == "hit", F.col("_resp")).alias("response"),
    )


def lookup_as_of(lookups: DataFrame, accepted: DataFrame, datasets: DataFrame) -> DataFrame:
    """Answer each read with what the cache held when asked: among accepted writes with
    written_at <= asked_at, the greatest write_id wins."""
    flags = datasets.select("dataset", "cache_enabled")
    probes = lookups.filter(F.col("hash").isNotNull() & (F.col("hash") != F.lit("")))
    best = max_at_or_before(probes, accepted, ["dataset", "hash"], "asked_at", "written_at", "write_id", "lookup_id")
    responses = accepted.select(F.col("write_id").alias("value"), F.col("response").alias("_resp"))
    answered = best.join(responses, "value", "left").select("lookup_id", "value", "_resp")
    j = lookups.join(flags, "dataset", "left").join(answered, "lookup_id", "left")
    status = (
        F.when(~F.coalesce(F.col("cache_enabled"), F.lit(False)), F.lit("disabled"))
        .when(F.col("value").isNotNull(), F.lit("hit"))
        .otherwise(F.lit("miss"))
    )
    return j.withColumn("status", status).select(
        "lookup_id", "status", F.when(F.col("status") == "hit", F.col("_resp")).alias("response")
    )


def misses(answers: DataFrame) -> DataFrame:
    """Keys asked for but not cached: lookups and first request time per (dataset, hash)."""
    return (
        answers.filter(F.col("status") == "miss")
        .groupBy("dataset", "hash")
        .agg(F.count("*").alias("n_lookups"), F.min("asked_at").alias("first_asked"))
    )


def hit_rate(answers: DataFrame) -> DataFrame:
    def n(status: str) -> F.Column:
        return F.sum(F.when(F.col("status") == status, 1).otherwise(0)).cast("long")

    agg = answers.groupBy("dataset").agg(
        F.count("*").alias("lookups"), n("hit").alias("hits"), n("miss").alias("misses"), n("disabled").alias("disabled")
    )
    denom = F.col("hits") + F.col("misses")
    return agg.withColumn("hit_rate", F.when(denom > 0, F.col("hits").cast("double") / denom))


def orphans(cache: DataFrame, recs: DataFrame) -> DataFrame:
    """Cache entries whose key is not the content hash of any record of the same dataset."""
    return cache.join(recs.select("dataset", "hash"), ["dataset", "hash"], "left_anti").select("dataset", "hash", "write_id")


def responses_for(rows: DataFrame, cache: DataFrame) -> DataFrame:
    """Attach to lifecycle rows the cached response for the content hash of their payload."""
    entries = cache.select("dataset", "hash", "response")
    return (
        rows.withColumn("hash", F.sha2(F.col("json_data"), 256))
        .join(entries, ["dataset", "hash"], "left")
        .select("dataset", "entity_id", "hash", F.col("response").isNotNull().alias("cached"), "response")
    )


def token_usage(cache: DataFrame) -> DataFrame:
    """Per dataset: entries, entries with an integer `tokens_used`, and their sum."""
    configure_for(cache)
    tokens = J.integer_text(J.member(J.top_level(J.parse("response")), "tokens_used")).cast("decimal(38,0)")
    return (
        cache.select("dataset", tokens.alias("_t"))
        .groupBy("dataset")
        .agg(
            F.count("*").alias("entries"),
            F.count("_t").alias("counted"),
            F.coalesce(F.sum("_t"), F.lit(0)).cast("long").alias("tokens"),
        )
    )
