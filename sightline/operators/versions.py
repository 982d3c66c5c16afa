"""How entities' payloads changed over time: validity intervals, changed fields, changed keys."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.functions import json as J


def register_versions(presence_days: DataFrame, records: DataFrame) -> DataFrame:
    """Every version of every entity with the dates on which it was valid.

    A version is a run of calendar dates, one after the other, on which the entity shows the same
    payload. It is valid until the next calendar date, or still. The rows valid on a date are the
    register as it stood then.
    """
    by_date = Window.partitionBy("dataset", "entity_id").orderBy("dump_dt")
    days = presence_days.select("dataset", "entity_id", "dump_dt", "dump_id", "next_dump_dt", F.col("top.hash").alias("hash"))
    goes_on = (F.lag("dump_id").over(by_date) == F.col("dump_id") - 1) & (F.lag("hash").over(by_date) == F.col("hash"))
    numbered = days.withColumn("starts", (~F.coalesce(goes_on, F.lit(False))).cast("int")).withColumn("version", F.sum("starts").over(by_date))
    versions = numbered.groupBy("dataset", "entity_id", "version", "hash").agg(
        F.min("dump_dt").alias("valid_from"), F.max_by("next_dump_dt", "dump_dt").alias("valid_to")
    )
    return versions.join(records.select("dataset", "hash", "json_data"), ["dataset", "hash"]).select(
        "dataset", "entity_id", "valid_from", "valid_to", "hash", "json_data"
    )


def field_changes(changes: DataFrame, records: DataFrame) -> DataFrame:
    """The top-level payload fields that each payload change added, removed or altered.

    Values compare as JSON values and are returned as canonical text. A payload that is not an object
    has no fields.
    """
    fields = records.select("dataset", "hash", J.canonical_members("json_data").alias("fields"))
    side = lambda name: fields.select("dataset", F.col("hash").alias(f"{name}_hash"), F.col("fields").alias(name))
    both = changes.join(side("old"), ["dataset", "old_hash"]).join(side("new"), ["dataset", "new_hash"])
    names = F.array_union(F.map_keys("old"), F.map_keys("new"))
    rows = both.select("dataset", "entity_id", "dump_dt", "old", "new", F.explode(names).alias("field")).select(
        "dataset", "entity_id", "dump_dt", "field",
        F.try_element_at("old", F.col("field")).alias("old_value"), F.try_element_at("new", F.col("field")).alias("new_value"),
    )
    change = F.when(F.col("old_value").isNull(), "added").when(F.col("new_value").isNull(), "removed").otherwise("altered")
    return rows.filter(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(
        "dataset", "entity_id", "dump_dt", "field", change.alias("change"), "old_value", "new_value"
    )


@F.pandas_udf(T.StringType())
def _composed(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: unicodedata.normalize("NFC", t) if isinstance(t, str) else None)


def composed(text: Column) -> Column:
    """Text in Unicode form NFC. Only texts with characters beyond ASCII leave the JVM."""
    other = text.rlike(r"[^\x00-\x7F]")
    return F.when(other, _composed(F.when(other, text))).otherwise(text)


def key_changes(sightings: DataFrame, uids: DataFrame, keys: DataFrame) -> DataFrame:
    """Changes of the entity key between one sighting of a payload uid and the next.

    `uids` has dataset, hash and uid. The sightings of each uid are compared within every hour, and
    then the first of each hour with the last one before, so that a uid with very many is spread.
    """
    keyed = (
        sightings.join(uids.filter("uid IS NOT NULL"), ["dataset", "hash"])
        .join(keys.select("dataset", "hash", "person_hash"), ["dataset", "hash"], "left")
        .select("dataset", "uid", "person_hash", F.struct("instant", "batch_id", "item_id").alias("at"), F.date_trunc("hour", "instant").alias("hour"))
    )
    state = F.struct("at", F.col("person_hash").alias("key"))
    within = Window.partitionBy("dataset", "uid", "hour").orderBy("at")
    steps = keyed.withColumn("now", state).withColumn("before", F.lag("now").over(within)).filter("before IS NOT NULL")
    hours = keyed.groupBy("dataset", "uid", "hour").agg(F.min_by(state, "at").alias("now"), F.max_by(state, "at").alias("last"))
    borders = hours.withColumn("before", F.lag("last").over(Window.partitionBy("dataset", "uid").orderBy("hour"))).filter("before IS NOT NULL")
    columns = ["dataset", "uid", "now", "before"]
    changes = steps.select(*columns).unionByName(borders.select(*columns)).filter("NOT now.key <=> before.key")
    found = changes.groupBy("dataset", "uid", F.col("before.key").alias("old_key"), F.col("now.key").alias("new_key")).agg(
        F.count("*").alias("changes"), F.min("now.at.instant").alias("first_change")
    )
    plain = lambda key: F.lower(composed(F.trim(F.col(key))))
    return found.withColumn("spelling_only", F.coalesce(plain("old_key") == plain("new_key"), F.lit(False)))


def doubtful_exclusions(lifecycle: DataFrame, calendar: DataFrame, completeness: DataFrame) -> DataFrame:
    """Departures first seen on a date that wasn't loaded in full, and the next complete date, which confirms them."""
    known = calendar.select("dataset", "dump_dt").join(completeness.select("dataset", "dump_dt", "share"), ["dataset", "dump_dt"], "left")
    later = Window.partitionBy("dataset").orderBy("dump_dt").rowsBetween(1, Window.unboundedFollowing)
    dates = known.withColumn("confirmed_dt", F.min(F.when(F.col("share") == 1, F.col("dump_dt"))).over(later))
    doubtful = dates.filter("share IS NULL OR share <> 1").withColumnRenamed("dump_dt", "dt_exclusion")
    return lifecycle.select("dataset", "entity_id", "dt_exclusion").join(doubtful, ["dataset", "dt_exclusion"]).select(
        "dataset", "entity_id", "dt_exclusion", "share", "confirmed_dt"
    )
