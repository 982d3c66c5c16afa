"""Entity keys: merge versions of one register entry into one entity.

A record's entity key comes from its payload: the top-level member named by the dataset's
`key_field`, when it is a JSON string of 1 to 64 characters. Keys only fill records that have
none, so re-running enrichment adds nothing. A record without a key is its own entity, named by
its content hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions import json as J
from sightline.plans.components import connected_components
from sightline.session import configure_for

KEY_MAX_CHARS = 64

KEY_SCHEMA = "dataset STRING, hash STRING, person_hash STRING"


def _key_probe(recs: DataFrame, datasets: DataFrame) -> DataFrame:
    """Records with their dataset's key field and the member it names."""
    configure_for(recs)
    fields = datasets.select("dataset", "key_field")
    members = J.top_level(J.parse("json_data"))
    value = J.member(members, F.col("key_field"))
    return (
        recs.select("dataset", "hash", "json_data")
        .join(fields, "dataset", "left")
        .select(
            "dataset",
            "hash",
            "key_field",
            members.isNotNull().alias("is_object"),
            value.alias("value"),
        )
        .withColumn("key", J.string_value(F.col("value")))
    )


def _usable(key: F.Column) -> F.Column:
    n = F.length(key)
    return key.isNotNull() & (n >= 1) & (n <= KEY_MAX_CHARS)


def derive_keys(recs: DataFrame, datasets: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """New entity keys for records that have none yet: one row per (dataset, hash) keyed now.

    The usable key is an array of one or no elements and is exploded, so a payload is parsed once; a filter
    on the key would parse it again for each condition.
    """
    configure_for(recs)
    rows = recs.select("dataset", "hash", "json_data")
    if existing is not None:
        rows = rows.join(existing.select("dataset", "hash"), ["dataset", "hash"], "left_anti")
    value = J.member(J.top_level(J.parse("json_data")), F.col("key_field"))
    keys = F.filter(F.transform(F.array(value), J.string_value), _usable)
    fields = datasets.filter("key_field IS NOT NULL").select("dataset", "key_field")
    return rows.join(fields, "dataset").select("dataset", "hash", F.explode(keys).alias("person_hash"))


def derive_keys_with(recs: DataFrame, key: F.Column, existing: DataFrame | None = None) -> DataFrame:
    """New entity keys from a caller's key expression over the record columns.

    `key` may be any Column, including an Arrow UDF call. An empty or NULL result means "no key
    yet": the record stays pending and is offered again next run. Keys longer than 64 characters
    are refused likewise.
    """
    candidates = recs
    if existing is not None:
        candidates = candidates.join(existing.select("dataset", "hash"), ["dataset", "hash"], "left_anti")
    keyed = candidates.select("dataset", "hash", F.nullif(key, F.lit("")).alias("person_hash"))
    return keyed.filter(_usable(F.col("person_hash")))


def pending_records(recs: DataFrame, datasets: DataFrame, keys: DataFrame) -> DataFrame:
    """Records without an entity key, with the first reason that applies."""
    probe = _key_probe(recs, datasets).join(keys.select("dataset", "hash"), ["dataset", "hash"], "left_anti")
    n = F.length("key")
    reason = (
        F.when(F.col("key_field").isNull(), F.lit("no_key_field"))
        .when(~F.col("is_object"), F.lit("not_object"))
        .when(F.col("value").isNull(), F.lit("missing"))
        .when(F.col("key").isNull(), F.lit("not_string"))
        .when(n == 0, F.lit("empty"))
        .when(n > KEY_MAX_CHARS, F.lit("too_long"))
    )
    return probe.select("dataset", "hash", reason.alias("reason"))


def entity_map(recs: DataFrame, keys: DataFrame) -> DataFrame:
    """Every record's entity: its key when it has one, else its own hash."""
    return recs.select("dataset", "hash").join(keys.select("dataset", "hash", "person_hash"), ["dataset", "hash"], "left").select(
        "dataset",
        "hash",
        F.coalesce("person_hash", "hash").alias("entity_id"),
        F.col("person_hash").isNotNull().alias("keyed"),
    )


def uids(recs: DataFrame) -> DataFrame:
    """The exact integer `uid` of each object payload, when it has one."""
    configure_for(recs)
    return recs.select("dataset", "hash", J.integer_member("json_data", "uid").alias("uid"))


def key_conflicts(recs: DataFrame, keys: DataFrame) -> DataFrame:
    """Entity keys whose records carry two or more distinct integer uids."""
    keyed = keys.select("dataset", "hash", "person_hash").join(uids(recs), ["dataset", "hash"])
    per_uid = keyed.groupBy("dataset", "person_hash", "uid").agg(F.count("*").alias("n"))
    return (
        per_uid.groupBy("dataset", "person_hash")
        .agg(F.count("uid").alias("n_uids"), F.sum("n").cast("long").alias("n_records"))
        .filter(F.col("n_uids") >= 2)
    )


def key_closure(recs: DataFrame, keys: DataFrame) -> DataFrame:
    """Connected components of records linked by a shared entity key or a shared integer uid.

    Records and the values that link them are the nodes of one graph. A component is named after its
    smallest record hash; link values start with a letter beyond the hexadecimal digits, so they
    never come first.
    """
    by_key = keys.select("dataset", "hash", F.concat(F.lit("k:"), "person_hash").alias("link"))
    by_uid = uids(recs).filter(F.col("uid").isNotNull()).select("dataset", "hash", F.concat(F.lit("u:"), "uid").alias("link"))
    node = lambda name: F.struct("dataset", F.col(name).alias("name"))
    found = connected_components(by_key.unionByName(by_uid).select(node("hash").alias("a"), node("link").alias("b")))
    labels = found.select(F.col("node.dataset").alias("dataset"), F.col("node.name").alias("hash"), F.col("component.name").alias("label"))

    assigned = recs.select("dataset", "hash").join(labels, ["dataset", "hash"], "left").select(
        "dataset", "hash", F.coalesce("label", "hash").alias("component")
    )
    sizes = assigned.groupBy("dataset", "component").agg(F.count("*").alias("component_size"))
    return assigned.join(sizes, ["dataset", "component"]).select("dataset", "hash", "component", "component_size")
