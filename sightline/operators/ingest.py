"""Ingest: validate delivered batches, hash items, derive records and sightings.

Input is the delivery log of raw items, one row per delivered item with the columns
`item_id, batch_id, dataset, page_number, dt, received_at, json_data`. A batch (one page) is
judged as a whole: one invalid item rejects it. Accepted items are hashed on their exact text;
each distinct (dataset, hash) is stored once, the first delivery winning, and every accepted item
is logged as a sighting.

Each distinct text is parsed once, for the batch verdicts, which are small (one row per batch) and
kept. Sightings and the calendar are built from narrow columns and the hash; only the records
aggregate moves payload text, once, folded by partial aggregation. Batch-level aggregates use
partial aggregation too, so a huge batch or a hot dataset never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions import json as J
from sightline.functions.time import seconds_between
from sightline.plans.sizing import written
from sightline.session import configure_for

ITEM_COLUMNS = ["item_id", "batch_id", "dataset", "page_number", "dt", "received_at", "json_data"]
ITEM_SCHEMA = (
    "item_id BIGINT, batch_id BIGINT, dataset STRING, page_number INT, "
    "dt TIMESTAMP, received_at TIMESTAMP, json_data STRING"
)


def content_hash(text) -> F.Column:
    """Record identity: lower-case hex SHA-256 of the UTF-8 bytes of the text exactly as given."""
    c = F.col(text) if isinstance(text, str) else text
    return F.sha2(c, 256)


def delivered_items(items: DataFrame) -> DataFrame:
    """Distinct delivered rows with a validity flag; redelivered identical rows count once."""
    configure_for(items)
    return items.select(*ITEM_COLUMNS).distinct().withColumn("valid", J.is_strict_json("json_data"))


def refused_hashes(items: DataFrame) -> DataFrame:
    """The content hashes of delivered texts that aren't one JSON value.

    A register lists most of its entries in every dump, so each distinct text is parsed once. The text to
    parse depends on the count, or Spark would filter, and so parse, before it groups.
    """
    texts = items.filter("json_data IS NOT NULL").groupBy("json_data").agg(F.count("*").alias("n"))
    judged = J.with_validity(texts.select("json_data", F.when(F.col("n") > 0, F.col("json_data")).alias("text")), "text")
    return judged.filter(~F.col("valid")).select(content_hash("json_data").alias("hash"))


def judged_items(items: DataFrame) -> DataFrame:
    """One narrow row per distinct delivered item with its validity; the shuffle that removes
    redelivered copies carries no payloads."""
    configure_for(items)
    refused = written(refused_hashes(items), "refused").withColumn("refused", F.lit(True))
    hashed = items.select("item_id", "batch_id", "dataset", "dt", "received_at", content_hash("json_data").alias("hash"))
    valid = F.col("hash").isNotNull() & F.col("refused").isNull()
    return hashed.join(refused, "hash", "left").select("item_id", "batch_id", "dataset", "dt", "received_at", valid.alias("valid")).distinct()


def item_hashes(items: DataFrame) -> DataFrame:
    """One row per distinct item_id: dataset and the content hash (NULL for a NULL item)."""
    return items.select("item_id", "dataset", "json_data").distinct().select(
        "item_id", "dataset", content_hash("json_data").alias("hash")
    )


def batch_stamps(delivered: DataFrame) -> DataFrame:
    """One row per (batch, dataset, dt, received_at) among the distinct delivered items: item
    count, invalid item count and first invalid item.

    Rows of a batch normally share their stamps, so this is about one row per batch. It holds
    all that the batch verdicts and the snapshot calendar need, so neither reads the items again.
    """
    return delivered.groupBy("batch_id", "dataset", "dt", "received_at").agg(
        F.count("*").alias("n_items"),
        F.sum(F.when(~F.col("valid"), 1).otherwise(0)).cast("long").alias("bad_items"),
        F.min(F.when(~F.col("valid"), F.col("item_id"))).alias("first_bad_item"),
    )


def verdicts_from_stamps(stamps: DataFrame) -> DataFrame:
    """One row per batch: its stamps, item count, invalid item count and first invalid item.

    A batch's dt and received_at are the greatest over its rows, so one unstamped row does not
    unstamp the batch.
    """
    return stamps.groupBy("batch_id").agg(
        F.max("dataset").alias("dataset"),
        F.max("dt").alias("dt"),
        F.max("received_at").alias("received_at"),
        F.sum("n_items").cast("long").alias("n_items"),
        F.sum("bad_items").cast("long").alias("bad_items"),
        F.min("first_bad_item").alias("first_bad_item"),
    )


def batch_verdicts(delivered: DataFrame) -> DataFrame:
    """Per-batch verdicts straight from the distinct delivered items."""
    return verdicts_from_stamps(batch_stamps(delivered))


def quarantine(verdicts: DataFrame) -> DataFrame:
    """Rejected batches: those with at least one invalid item."""
    return verdicts.filter(F.col("bad_items") > 0).select("batch_id", "dataset", "n_items", "bad_items", "first_bad_item")


def quarantined_rows(delivered: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The delivered rows of rejected batches, for the quarantine table."""
    rejected = quarantine(verdicts).select("batch_id")
    return delivered.join(rejected, "batch_id", "left_semi").select(*ITEM_COLUMNS, "valid")


def accepted_batches(verdicts: DataFrame) -> DataFrame:
    """Accepted batches with their sighting instant and item count."""
    return verdicts.filter(F.col("bad_items") == 0).select(
        "batch_id", "dataset", F.coalesce("dt", "received_at").alias("instant"), "n_items"
    )


def _rejected(verdicts: DataFrame) -> DataFrame:
    return quarantine(verdicts).select("batch_id")


def accepted_items(items: DataFrame, verdicts: DataFrame, copies: bool = False) -> DataFrame:
    """Distinct items of accepted batches, with their hash and sighting instant, no payload.

    The instant is the source's dump time, or the arrival time when the item carries none. With `copies`,
    redelivered copies stay in, which saves a shuffle where nothing is counted.
    """
    narrow = items.select(
        "item_id", "batch_id", "dataset", "page_number", "dt", "received_at", content_hash("json_data").alias("hash")
    )
    narrow = narrow if copies else narrow.distinct()
    return narrow.join(_rejected(verdicts), "batch_id", "left_anti").select(
        "item_id", "batch_id", "dataset", "page_number", F.coalesce("dt", "received_at").alias("instant"), "received_at", "hash"
    )


def accepted_stamps(stamps: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Sighting instants of accepted batches with their item counts, from the batch stamps."""
    return stamps.join(_rejected(verdicts), "batch_id", "left_anti").select(
        "dataset", F.coalesce("dt", "received_at").alias("instant"), "n_items"
    )


def sightings(accepted: DataFrame) -> DataFrame:
    """The sightings log: one row per accepted item. Needs no shuffle beyond the items'."""
    return accepted.select("item_id", "dataset", "hash", "batch_id", "page_number", "instant")


def records(items: DataFrame, verdicts: DataFrame) -> DataFrame:
    """One row per distinct (dataset, hash) of accepted batches: its text, and the page, item and
    batch of its first delivery, the smallest (batch_id, item_id).

    This is the only step that moves payload text. Redelivered copies need no removal here (the
    smallest position is the same), and partial aggregation folds repeats before the shuffle.
    Grouping on the text as well as the hash keeps the aggregate hash-based; equal hashes mean
    equal text.
    """
    first = F.min(F.struct("batch_id", "item_id", "page_number")).alias("first")
    rows = items.filter(F.col("json_data").isNotNull()).join(_rejected(verdicts), "batch_id", "left_anti")
    return (
        rows.select("dataset", "batch_id", "item_id", "page_number", "json_data", content_hash("json_data").alias("hash"))
        .groupBy("dataset", "hash", "json_data")
        .agg(first)
        .select(
            "dataset",
            "hash",
            "json_data",
            F.col("first.page_number").alias("page_number"),
            F.col("first.item_id").alias("first_item"),
            F.col("first.batch_id").alias("first_batch"),
        )
    )


def with_sighting_counts(recs: DataFrame, sights: DataFrame) -> DataFrame:
    """Records with their number of sightings."""
    counts = sights.groupBy("dataset", "hash").agg(F.count("*").alias("n_sightings"))
    return recs.join(counts, ["dataset", "hash"], "left").withColumn("n_sightings", F.coalesce("n_sightings", F.lit(0)).cast("long"))


def _batches(items: DataFrame) -> DataFrame:
    """One row per batch: its dataset and greatest dt and received_at over its rows."""
    return items.groupBy("batch_id").agg(
        F.max("dataset").alias("dataset"), F.max("dt").alias("dt"), F.max("received_at").alias("received_at")
    )


def batch_instants(items: DataFrame) -> DataFrame:
    """One row per batch: its sighting instant, whether the source stamped it, and the lag from
    the dump to its arrival in whole seconds (rounded down; 0 when unstamped)."""
    batches = _batches(items)
    instant = F.coalesce("dt", "received_at")
    micros = F.unix_micros("received_at") - F.unix_micros(instant)
    return batches.select(
        "batch_id",
        "dataset",
        instant.alias("instant"),
        F.col("dt").isNotNull().alias("stamped"),
        F.floor(micros / F.lit(1_000_000)).cast("long").alias("lag_seconds"),
    )


def batch_lags(items: DataFrame) -> DataFrame:
    """Distinct batches with their exact dump-to-arrival lag in seconds (NULL when unstamped)."""
    batches = _batches(items)
    return batches.withColumn("lag", seconds_between(F.col("received_at"), F.col("dt")))


def batch_ingest_stats(accepted: DataFrame, recs: DataFrame) -> DataFrame:
    """Per accepted batch: its items, the records it stored first, and the items whose record an
    earlier batch had already stored."""
    firsts = recs.select("dataset", "hash", "first_batch")
    per_item = accepted.select("batch_id", "dataset", "hash").join(firsts, ["dataset", "hash"])
    return per_item.groupBy("batch_id").agg(
        F.first("dataset").alias("dataset"),
        F.count("*").alias("items"),
        F.sum(F.when(F.col("first_batch") < F.col("batch_id"), 1).otherwise(0)).cast("long").alias("seen_items"),
    ).join(
        recs.groupBy(F.col("first_batch").alias("batch_id")).agg(F.count("*").alias("new_records")),
        "batch_id",
        "left",
    ).select(
        "batch_id", "dataset", "items", F.coalesce("new_records", F.lit(0)).cast("long").alias("new_records"), "seen_items"
    )


def in_page_repeats(accepted: DataFrame) -> DataFrame:
    """Items listed more than once on one page: (batch_id, hash) under two or more item_ids."""
    return (
        accepted.groupBy("batch_id", "hash")
        .agg(F.first("dataset").alias("dataset"), F.count("*").alias("copies"))
        .filter(F.col("copies") >= 2)
        .select("batch_id", "hash", "dataset", "copies")
    )
