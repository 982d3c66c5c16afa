"""Payload-level operators: JSON value equality, dictionary lookups, deletions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions import json as J
from sightline.session import configure_for


def normalized(recs: DataFrame) -> DataFrame:
    """Per record: its JSON kind and the SHA-256 of a canonical form of its value."""
    configure_for(recs)
    return recs.select(
        "dataset",
        "hash",
        J.kind("json_data").alias("kind"),
        F.sha2(J.canonical("json_data"), 256).alias("normal_hash"),
    )


def equivalent_groups(norm: DataFrame) -> DataFrame:
    """Groups of two or more records of a dataset holding the same JSON value."""
    return (
        norm.groupBy("dataset", "normal_hash")
        .agg(F.count("*").alias("n_records"), F.sort_array(F.collect_list("hash")).alias("hashes"))
        .filter(F.col("n_records") >= 2)
        .select("dataset", F.col("hashes")[0].alias("first_hash"), "n_records", "hashes")
    )


def value_lookup(recs: DataFrame, value_maps: DataFrame, map_name: str = "status_labels", key: str = "status") -> DataFrame:
    """Map top-level string member `key` of object payloads through dictionary `map_name`;
    the empty string when missing, not a string, or unmapped."""
    configure_for(recs)
    members = J.top_level(J.parse("json_data"))
    objs = recs.select("dataset", "hash", members.alias("_m")).filter(F.col("_m").isNotNull())
    src = J.string_value(J.member(F.col("_m"), key))
    entries = value_maps.filter(F.col("map_name") == map_name).select(F.col("from_value").alias("_src"), "to_value")
    return (
        objs.withColumn("_src", src)
        .join(entries, "_src", "left")
        .select("dataset", "hash", F.coalesce("to_value", F.lit("")).alias("value"))
    )


def deletion_report(requests: DataFrame, recs: DataFrame, sightings: DataFrame) -> DataFrame:
    """Per distinct requested (dataset, hash): request rows, whether it exists, sightings removed."""
    asked = requests.groupBy("dataset", "hash").agg(F.count("*").alias("requests"))
    found = recs.select("dataset", "hash", F.lit(True).alias("_found"))
    counts = sightings.join(asked.select("dataset", "hash"), ["dataset", "hash"], "left_semi").groupBy("dataset", "hash").agg(
        F.count("*").alias("_n")
    )
    return (
        asked.join(found, ["dataset", "hash"], "left")
        .join(counts, ["dataset", "hash"], "left")
        .select(
            "dataset",
            "hash",
            "requests",
            F.coalesce("_found", F.lit(False)).alias("found"),
            F.coalesce("_n", F.lit(0)).cast("long").alias("sightings_removed"),
        )
    )


def without_deleted(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Rows of records, sightings or entity keys whose (dataset, hash) is not requested."""
    return df.join(requests.select("dataset", "hash").distinct(), ["dataset", "hash"], "left_anti")
