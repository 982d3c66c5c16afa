"""Ready-made jobs over a folder of input tables.

Each job takes a SparkSession and the folder that holds the input tables
(`dump_items.parquet`, `datasets.parquet`, ...) and returns a lazy DataFrame. Jobs derive
records, sightings and entity keys from the delivery log on the fly. Jobs that are about stored tables
fill a new `DatasetStore` below the checkpoint folder and return what they wrote there.
"""

from __future__ import annotations

import hashlib
import unicodedata
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.callbacks import payload_dict
from sightline.operators import activity as A
from sightline.operators import cache as C
from sightline.operators import completeness
from sightline.operators import entities as E
from sightline.operators import ingest as I
from sightline.operators import lifecycle as L
from sightline.operators import payloads as P
from sightline.operators import quantiles as Q
from sightline.operators import reports as R
from sightline.operators import versions as V
from sightline.operators.report_files import check_files
from sightline.plans.sizing import written
from sightline.plans.store import DatasetStore
from sightline.plans.tracker import Tracker
from sightline.session import configure, work_folder
from sightline.sources.json_lines import read_dump_files, write_dump_files
from sightline.sources.tables import read_items, read_table


def tracker(spark: SparkSession, root: str, **kw) -> Tracker:
    configure(spark)
    return Tracker.from_items(read_items(spark, root), read_table(spark, root, "datasets"), **kw)


def ingested(spark: SparkSession, root: str, with_cache: bool = False) -> DatasetStore:
    """A new store that holds the whole delivery log."""
    store = DatasetStore(spark, work_folder(spark, "store"), with_cache=with_cache)
    store.init_tables()
    store.load(_items(spark, root))
    return store


# ---------------------------------------------------------------------------- lifecycle


def lifecycle_view(spark: SparkSession, root: str) -> DataFrame:
    """Each entity's latest unbroken run of snapshots, with its newest payload."""
    return tracker(spark, root).lifecycle()


def lifecycle_by_content(spark: SparkSession, root: str) -> DataFrame:
    """The lifecycle with every distinct payload as its own entity."""
    return tracker(spark, root, by_content=True).lifecycle()


def lifecycle_in_zone(spark: SparkSession, root: str, zone: str = "UTC") -> DataFrame:
    """The lifecycle with snapshot dates taken in one zone for every dataset."""
    return tracker(spark, root, zone=zone).lifecycle()


def snapshot_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each dataset's snapshot calendar."""
    return tracker(spark, root).calendar


def daily_presence(spark: SparkSession, root: str) -> DataFrame:
    """One row per entity and snapshot date, with that day's newest version."""
    return tracker(spark, root).daily_presence()


def presence_islands(spark: SparkSession, root: str) -> DataFrame:
    """Every island of every entity, newest first."""
    return tracker(spark, root).presence_islands()


def entity_history(spark: SparkSession, root: str) -> DataFrame:
    """Every island with the payload shown at its end."""
    return tracker(spark, root).entity_history()


# ---------------------------------------------------------------------------- ingest


def _items(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return read_items(spark, root)


def content_hash(spark: SparkSession, root: str) -> DataFrame:
    """The record identity of every delivered item, valid or not."""
    return I.item_hashes(_items(spark, root))


def ingest_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Each batch's single sighting instant and its arrival lag."""
    return I.batch_instants(_items(spark, root))


def batch_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Batches rejected as a whole, with the first offending item, from the quarantine table."""
    return I.quarantine(I.batch_verdicts(ingested(spark, root).table("quarantine")))


def batch_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Records stored by ingest: one per distinct (dataset, hash), first delivery winning."""
    store = ingested(spark, root)
    return I.with_sighting_counts(store.table("records"), store.table("sightings")).select("dataset", "hash", "json_data", "page_number", "first_item", "n_sightings")


def ingest_sightings(spark: SparkSession, root: str) -> DataFrame:
    """The stored sightings log: one row per accepted item."""
    return ingested(spark, root).table("sightings")


def batch_ingest_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted batch: items, records it stored first, items of already stored records."""
    t = tracker(spark, root)
    return I.batch_ingest_stats(t.accepted, t.records)


def in_page_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Items listed more than once on one page."""
    return I.in_page_repeats(tracker(spark, root).accepted)


def record_pages(spark: SparkSession, root: str) -> DataFrame:
    """Records sighted on more than one page number."""
    t = tracker(spark, root)
    return A.record_pages(t.sightings, t.records)


def record_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per record: first and last sighting, sightings and snapshot dates."""
    return A.record_activity(tracker(spark, root).dated)


def late_batches(spark: SparkSession, root: str, hours: float = 24.0) -> DataFrame:
    """Batches that arrived more than `hours` after their dump."""
    t = tracker(spark, root)
    arrivals = L.dated_sightings(t.accepted.select("dataset", "instant", "received_at"), t.datasets)
    return A.late_batches(t.verdicts, arrivals, t.datasets, hours)


def arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset: exact distribution of dump-to-arrival lag."""
    return A.arrival_lag(I.batch_lags(_items(spark, root)))


def approx_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset: one-pass sketch estimates of lag percentiles."""
    return A.approx_lag_quantiles(I.batch_lags(_items(spark, root)))


def top_sighted_records(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most sighted records per dataset."""
    return A.top_sighted_records(A.record_activity(tracker(spark, root).dated), k)


def approx_top_records(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Heavy hitters per dataset from partial counts and a partial top-k."""
    return A.heavy_records(tracker(spark, root).sightings, k)


# ---------------------------------------------------------------------------- entities


def enrich_entities(spark: SparkSession, root: str) -> DataFrame:
    """Entity keys backfilled from each payload's register key, as stored."""
    store = ingested(spark, root)
    store.enrich(read_table(spark, root, "datasets"))
    return store.table("entity_keys")


def name_and_region_key(text: str) -> str:
    """An entity key from a payload's name, in Unicode form NFC, and region; empty unless both are given."""
    payload = payload_dict(text) or {}
    name, region = payload.get("name"), payload.get("region")
    if not (isinstance(name, str) and isinstance(region, str) and name and region):
        return ""
    return hashlib.sha256(f"{unicodedata.normalize('NFC', name)}\n{region}".encode(errors="surrogatepass")).hexdigest()


def callback_entity_keys(spark: SparkSession, root: str, key: Callable[[str], str | None] = name_and_region_key) -> DataFrame:
    """Keys that the caller's code finds for records without a register key, appended to the stored ones."""
    store, datasets = ingested(spark, root), read_table(spark, root, "datasets")
    store.enrich(datasets)
    known = written(store.table("entity_keys"), "known-keys")
    store.enrich(datasets, key)
    return store.table("entity_keys").join(known, ["dataset", "hash"], "left_anti")


def key_changes(spark: SparkSession, root: str) -> DataFrame:
    """Payload uids whose register key changed between sightings, which splits their entity."""
    t = tracker(spark, root)
    return V.key_changes(t.sightings, E.uids(t.records), t.keys)


def pending_records(spark: SparkSession, root: str) -> DataFrame:
    """Records still without an entity key, with the reason."""
    t = tracker(spark, root)
    return E.pending_records(t.records, t.datasets, t.keys)


def entity_id(spark: SparkSession, root: str) -> DataFrame:
    """Every record's entity."""
    return tracker(spark, root).entity_map


def entity_versions(spark: SparkSession, root: str) -> DataFrame:
    """Per entity: versions, sightings, first and last sighting."""
    t = tracker(spark, root)
    dated = t.sightings.join(t.entity_map.select("dataset", "hash", "entity_id"), ["dataset", "hash"])
    return A.entity_versions(dated)


def key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Entity keys shared by payloads with different uids."""
    t = tracker(spark, root)
    return E.key_conflicts(t.records, t.keys)


def entity_key_closure(spark: SparkSession, root: str) -> DataFrame:
    """Records merged transitively through shared keys and uids."""
    t = tracker(spark, root)
    return E.key_closure(t.records, t.keys)


def json_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Each record's JSON kind and the hash of its canonical value."""
    return P.normalized(tracker(spark, root).records)


def equivalent_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Records of a dataset that hold the same JSON value written differently."""
    return P.equivalent_groups(P.normalized(tracker(spark, root).records))


# ---------------------------------------------------------------------------- snapshots


def snapshot_population(spark: SparkSession, root: str) -> DataFrame:
    """Entities, records and sightings per snapshot."""
    t = tracker(spark, root)
    return A.snapshot_population(t.calendar, t.presence_days)


def approx_snapshot_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimate of distinct entities per snapshot."""
    t = tracker(spark, root)
    return A.approx_snapshot_distinct(t.record_days, t.entity_map)


def snapshot_churn(spark: SparkSession, root: str) -> DataFrame:
    """Entities entering, leaving and present per snapshot."""
    t = tracker(spark, root)
    return A.snapshot_churn(t.calendar, t.islands)


def partial_dumps(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots whose population collapsed against the previous one."""
    return A.partial_dumps(snapshot_population(spark, root))


def pages_to_refetch(spark: SparkSession, root: str) -> DataFrame:
    """Announced pages of every dump that were never loaded: the work list for fetching them again."""
    t = tracker(spark, root)
    return completeness.pages_to_refetch(t.items, t.quarantine, read_table(spark, root, "dumps"), read_table(spark, root, "dump_batches"))


def snapshot_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot date, the share of the announced pages that was loaded."""
    t = tracker(spark, root)
    return completeness.snapshot_completeness(t.dated, t.datasets, read_table(spark, root, "dumps"), read_table(spark, root, "dump_batches"))


def missing_snapshot_days(spark: SparkSession, root: str) -> DataFrame:
    """Days inside each dataset's span with no snapshot."""
    return A.missing_snapshot_days(tracker(spark, root).calendar)


def payload_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change of an entity's day payload."""
    return A.payload_changes(tracker(spark, root).daily_presence())


def field_changes(spark: SparkSession, root: str) -> DataFrame:
    """The payload fields that each new version of an entity added, removed or altered."""
    t = tracker(spark, root)
    return V.field_changes(A.payload_changes(t.daily_presence()), t.records)


def register_versions(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The table of all entity versions with their validity dates, written to `folder`."""
    t, path = tracker(spark, root), folder or work_folder(spark, "versions")
    versions = V.register_versions(t.presence_days, t.records)
    versions.write.partitionBy("dataset").parquet(path)
    return spark.read.schema(versions.schema).parquet(path).select(*versions.columns)


def doubtful_exclusions(spark: SparkSession, root: str) -> DataFrame:
    """Departures first seen on a date that wasn't loaded in full, and the date that confirms them."""
    t = tracker(spark, root)
    loaded = completeness.snapshot_completeness(t.dated, t.datasets, read_table(spark, root, "dumps"), read_table(spark, root, "dump_batches"))
    return V.doubtful_exclusions(t.lifecycle(), t.calendar, loaded)


def version_reverts(spark: SparkSession, root: str) -> DataFrame:
    """Changes back to a payload shown before."""
    return A.version_reverts(tracker(spark, root).daily_presence())


def same_day_versions(spark: SparkSession, root: str) -> DataFrame:
    """Entity dates with more than one payload sighted."""
    return A.same_day_versions(tracker(spark, root).presence_days)


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Status changes between consecutive versions, per dataset and month."""
    t = tracker(spark, root)
    return A.status_transitions(A.payload_changes(t.daily_presence()), t.records)


def returning_entities(spark: SparkSession, root: str) -> DataFrame:
    """Entities that left and came back."""
    return A.returning_entities(tracker(spark, root).islands)


def island_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Islands by length, finished and ongoing."""
    return A.island_length_histogram(tracker(spark, root).islands)


def sampled_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """A stable one-in-ten sample of lifecycle rows."""
    return A.sampled(lifecycle_view(spark, root))


def dataset_overview(spark: SparkSession, root: str) -> DataFrame:
    """One summary line per dataset."""
    t = tracker(spark, root)
    v = t.verdicts.groupBy("dataset").agg(
        F.count("*").alias("batches"), F.sum(F.when(F.col("bad_items") > 0, 1).otherwise(0)).cast("long").alias("rejected_batches")
    )
    recs = t.records.groupBy("dataset").agg(F.count("*").alias("records"))
    ents = L.latest_islands(t.islands).groupBy("dataset").agg(
        F.count("*").alias("entities"), F.sum(F.when(F.col("dt_exclusion").isNull(), 1).otherwise(0)).cast("long").alias("present")
    )
    # The calendar counts every sighting on its date, so its sum is the dataset's sightings.
    cal = t.calendar.groupBy("dataset").agg(
        F.count("dump_dt").alias("snapshots"),
        F.min("dump_dt").alias("first_dt"),
        F.max("dump_dt").alias("last_dt"),
        F.sum("n_sightings").cast("long").alias("sightings"),
    )
    zero = F.lit(0).cast("long")
    counts = ("batches", "rejected_batches", "records", "sightings", "entities", "present", "snapshots")
    return (
        t.datasets.select("dataset")
        .join(v, "dataset", "left")
        .join(recs, "dataset", "left")
        .join(ents, "dataset", "left")
        .join(cal, "dataset", "left")
        .select("dataset", *[F.coalesce(c, zero).alias(c) for c in counts], "first_dt", "last_dt")
    )


# ---------------------------------------------------------------------------- history


def _cutoff(spark: SparkSession, root: str) -> object:
    """Default cutoff: the lower median received_at of all distinct batches."""
    batches = _items(spark, root).select("batch_id", "received_at").distinct().withColumn("_k", F.lit(1))
    micros = batches.select("_k", F.unix_micros("received_at").alias("_us"))
    row = Q.exact_percentiles(micros, ["_k"], "_us", [50]).first()
    return spark.range(1).select(F.timestamp_micros(F.lit(row["p50"])).alias("t")).first()["t"]


def lifecycle_as_of(spark: SparkSession, root: str, cutoff=None) -> DataFrame:
    """The lifecycle from only the batches received by `cutoff`."""
    t = cutoff if cutoff is not None else _cutoff(spark, root)
    items = _items(spark, root).filter(F.col("received_at") <= F.lit(t))
    return Tracker.from_items(items, read_table(spark, root, "datasets")).lifecycle()


def lifecycle_changes(spark: SparkSession, root: str, cutoff=None) -> DataFrame:
    """Lifecycle rows that differ between `cutoff` and the full data."""
    t = cutoff if cutoff is not None else _cutoff(spark, root)
    old = lifecycle_as_of(spark, root, t).select(
        "dataset", "entity_id", F.col("json_data").alias("_oj"),
        F.col("dt_inclusion").alias("old_inclusion"), F.col("dt_exclusion").alias("old_exclusion"),
    ).withColumn("_had", F.lit(True))
    new = lifecycle_view(spark, root).select(
        "dataset", "entity_id", F.col("json_data").alias("_nj"),
        F.col("dt_inclusion").alias("new_inclusion"), F.col("dt_exclusion").alias("new_exclusion"),
    )
    j = new.join(old, ["dataset", "entity_id"], "left")
    payload = ~F.col("_oj").eqNullSafe(F.col("_nj"))
    dates = ~F.col("old_inclusion").eqNullSafe(F.col("new_inclusion")) | ~F.col("old_exclusion").eqNullSafe(F.col("new_exclusion"))
    change = (
        F.when(F.col("_had").isNull(), F.lit("new"))
        .when(payload & dates, F.lit("both"))
        .when(payload, F.lit("payload"))
        .when(dates, F.lit("dates"))
    )
    return j.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        "dataset", "entity_id", "change", "old_inclusion", "old_exclusion", "new_inclusion", "new_exclusion"
    )


def cascade_delete(spark: SparkSession, root: str) -> DataFrame:
    """Delete the requested records from the stored tables: per record, requests, found, sightings removed."""
    store = ingested(spark, root)
    store.enrich(read_table(spark, root, "datasets"))
    return store.delete(read_table(spark, root, "record_deletions"))


def erase_entities(spark: SparkSession, root: str) -> DataFrame:
    """Erase the whole entities behind the requested records from the stored tables and the response
    cache: per entity, the requests that named it and the records, sightings and responses it had."""
    store, datasets = ingested(spark, root, with_cache=True), read_table(spark, root, "datasets")
    store.enrich(datasets)
    store.cache_put(read_table(spark, root, "response_writes"), datasets)
    return store.erase(read_table(spark, root, "record_deletions"))


def lifecycle_after_deletes(spark: SparkSession, root: str) -> DataFrame:
    """The lifecycle recomputed after all deletion requests are applied."""
    t = tracker(spark, root)
    req = read_table(spark, root, "record_deletions")
    after = Tracker.from_tables(
        P.without_deleted(t.records, req), P.without_deleted(t.sightings, req), P.without_deleted(t.keys, req), t.datasets
    )
    return after.lifecycle()


# ---------------------------------------------------------------------------- cache


def _writes(spark: SparkSession, root: str):
    configure(spark)
    return read_table(spark, root, "response_writes"), read_table(spark, root, "datasets")


def cache_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The stored cache after applying all writes: last accepted write per key."""
    store = DatasetStore(spark, work_folder(spark, "store"), with_cache=True)
    store.init_tables()
    store.cache_put(*_writes(spark, root))
    return store.cache()


def payload_length(text: str) -> str:
    """A response that states how many characters a payload has."""
    return f'{{"length":{len(text)}}}'


def fill_responses(spark: SparkSession, root: str, answer: Callable[[str], str | None] = payload_length) -> DataFrame:
    """Every current payload's cached response; the caller's code answers those that had none."""
    store = DatasetStore(spark, work_folder(spark, "store"), with_cache=True)
    store.init_tables()
    writes, datasets = _writes(spark, root)
    store.cache_put(writes, datasets)
    return store.fill_responses(lifecycle_view(spark, root), datasets, answer)


def cache_rejected_writes(spark: SparkSession, root: str) -> DataFrame:
    """Refused cache writes with the reason."""
    w, d = _writes(spark, root)
    return C.rejected_writes(w, d)


def _answers(spark: SparkSession, root: str) -> DataFrame:
    w, d = _writes(spark, root)
    return C.lookup(read_table(spark, root, "response_lookups"), C.current_cache(C.accepted_writes(w, d)), d)


def cache_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Bulk cache reads against the final cache."""
    return _answers(spark, root).select("lookup_id", "dataset", "hash", "status", "response")


def cache_lookup_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Bulk cache reads answered with what the cache held when asked."""
    w, d = _writes(spark, root)
    return C.lookup_as_of(read_table(spark, root, "response_lookups"), C.accepted_writes(w, d), d)


def cache_misses(spark: SparkSession, root: str) -> DataFrame:
    """Keys asked for and not cached."""
    return C.misses(_answers(spark, root))


def cache_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset: hits, misses and refused reads."""
    return C.hit_rate(_answers(spark, root))


def orphan_responses(spark: SparkSession, root: str) -> DataFrame:
    """Cache entries whose key is no record's content hash."""
    return C.orphans(cache_upsert(spark, root), tracker(spark, root).records)


def current_responses(spark: SparkSession, root: str) -> DataFrame:
    """Each entity's current payload with its cached response."""
    return C.responses_for(lifecycle_view(spark, root), cache_upsert(spark, root))


def cache_token_usage(spark: SparkSession, root: str) -> DataFrame:
    """Token counts recorded in cached responses, per dataset."""
    return C.token_usage(cache_upsert(spark, root))


# ---------------------------------------------------------------------------- reports


def _report_rows(spark: SparkSession, root: str) -> DataFrame:
    return R.report_rows(lifecycle_view(spark, root), read_table(spark, root, "report_specs"))


def view_scan(spark: SparkSession, root: str, dataset: str | None = None) -> DataFrame:
    """One dataset's lifecycle: the three base report columns and the entity."""
    if dataset is None:
        top = _items(spark, root).groupBy("dataset").count().orderBy(F.desc("count"), "dataset").first()
        dataset = top["dataset"]
    return lifecycle_view(spark, root).filter(F.col("dataset") == dataset).select("entity_id", "json_data", "dt_inclusion", "dt_exclusion")


def largest_dataset(items: DataFrame) -> str:
    """The dataset with most delivered rows, of several the first by name."""
    return items.groupBy("dataset").count().orderBy(F.desc("count"), "dataset").first()["dataset"]


def full_address(payload: dict) -> str:
    """City and street of a payload's address; empty unless both are given."""
    address = payload.get("address")
    parts = [address.get("city"), address.get("street")] if isinstance(address, dict) else [None]
    return ", ".join(parts) if all(isinstance(x, str) for x in parts) else ""


def named_view_export(
    spark: SparkSession,
    root: str,
    dataset: str | None = None,
    columns: Sequence[str] = ("name", "status", "full_address"),
    keep: Callable[[dict], bool] | None = None,
    compute: Mapping[str, Callable[[dict], Any]] | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Publish a register's lifecycle as a lasting view and export a report from it by name.

    By default it is the largest register, revoked entries are dropped, and `full_address` is computed.
    """
    store, datasets = ingested(spark, root), read_table(spark, root, "datasets")
    store.enrich(datasets)
    dataset = dataset or largest_dataset(_items(spark, root))
    zone = datasets.filter(F.col("dataset") == dataset).select("snapshot_tz").first()
    view = f"register_{uuid.uuid4().hex[:12]}"
    store.publish_register(view, dataset, zone[0] if zone else "UTC")
    return R.export_view(
        spark, view, folder or work_folder(spark, "report"), columns, keep or _keep_not_revoked, compute or {"full_address": full_address}
    )


def report_filter(spark: SparkSession, root: str) -> DataFrame:
    """Each report's rows kept by its payload filter."""
    return R.filtered(_report_rows(spark, root)).select("report_id", "entity_id", "json_data")


def report_layout(spark: SparkSession, root: str) -> DataFrame:
    """Each report's ordered header."""
    return R.layout(read_table(spark, root, "report_specs"))


def json_extract(spark: SparkSession, root: str) -> DataFrame:
    """Extra payload columns of every report row."""
    return R.extracted(R.filtered(_report_rows(spark, root)))


def computed_columns(spark: SparkSession, root: str) -> DataFrame:
    """Each report's computed lookup column."""
    return R.computed(R.filtered(_report_rows(spark, root)), read_table(spark, root, "value_maps"))


def _exported(spark: SparkSession, root: str, out: str, fmt: str) -> tuple[DataFrame, DataFrame]:
    """Write every report below `out`; returns the list of report folders and the rows written.

    The rows are worked out once and kept as a table that all writes and readers share.
    """
    rows = R.wide_rows(R.filtered(_report_rows(spark, root)), read_table(spark, root, "value_maps"))
    staged = f"{out.rstrip('/')}/_rows"
    rows.write.mode("overwrite").partitionBy("report_id").parquet(staged)
    rows = spark.read.schema("entity_id STRING, names ARRAY<STRING>, cells ARRAY<STRING>, report_id BIGINT").parquet(staged)
    return R.export_reports(rows, R.layout(read_table(spark, root, "report_specs")), out, fmt), rows


def report_export(spark: SparkSession, root: str, folder: str | None = None, fmt: str = "csv") -> DataFrame:
    """Build every report and write each to its own folder under `folder` (a new folder under
    the checkpoint folder when not given); returns the written cells in long form."""
    return R.long_cells(_exported(spark, root, folder or work_folder(spark, "reports"), fmt)[1])


def report_files(spark: SparkSession, root: str) -> DataFrame:
    """Export every report, read its files back and count rows, wrong headers and changed rows."""
    exported, rows = _exported(spark, root, work_folder(spark, "reports"), "csv")
    return check_files(exported, rows, R.layout(read_table(spark, root, "report_specs")))


def report_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per report: kept, dropped, undecodable and departed rows."""
    return R.row_counts(_report_rows(spark, root), read_table(spark, root, "report_specs"))


def value_lookup(spark: SparkSession, root: str, map_name: str = "status_labels", key: str = "status") -> DataFrame:
    """A payload string mapped through a dictionary, per record."""
    return P.value_lookup(tracker(spark, root).records, read_table(spark, root, "value_maps"), map_name, key)


# ---------------------------------------------------------------------------- store and connectors


def init_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create a store's tables (with the response cache) and list them with their row counts
    after ingesting the delivery log."""
    store = DatasetStore(spark, work_folder(spark, "store"), with_cache=True)
    store.init_tables()
    store.ingest(_items(spark, root))
    rows = [(t, store.view_name(t), store.table(t).count()) for t in store.tables]
    return spark.createDataFrame(rows, "table STRING, view STRING, rows BIGINT")


def sql_exec(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the delivery log into a store, then run bound SQL against its views: add a
    caller-chosen key to every unkeyed record of the largest dataset. Returns the keys table."""
    items = _items(spark, root)
    store = DatasetStore(spark, work_folder(spark, "store"), name="tracked")
    store.init_tables()
    store.ingest(items)
    top = items.groupBy("dataset").count().orderBy(F.desc("count"), "dataset").first()["dataset"]
    store.sql_exec(
        "INSERT INTO tracked_entity_keys "
        "SELECT r.dataset, r.hash, :key FROM tracked_records r "
        "LEFT ANTI JOIN tracked_entity_keys k ON k.dataset = r.dataset AND k.hash = r.hash "
        "WHERE r.dataset = :dataset",
        {"key": "manual", "dataset": top},
    )
    return store.table("entity_keys")


def jdbc_tables(spark: SparkSession, root: str, url: str | None = None, properties: dict | None = None) -> DataFrame:
    """Append records, sightings and cache entries to a database over JDBC and read the records
    back with partitioned range scans. Without a URL an in-process Derby database is used."""
    import uuid

    from sightline.sources.jdbc import append_jdbc, read_jdbc

    if url is None:
        url = f"jdbc:derby:memory:sightline{uuid.uuid4().hex[:8]};create=true"
        properties = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    t = tracker(spark, root)
    append_jdbc(t.records.select("dataset", "hash", "json_data", "page_number", "first_item"), url, "tracked_records", properties)
    append_jdbc(t.sightings, url, "tracked_sightings", properties)
    append_jdbc(cache_upsert(spark, root), url, "tracked_responses", properties)
    back = read_jdbc(spark, url, "tracked_records", "first_item", properties=properties)
    counts = read_jdbc(spark, url, "tracked_sightings", "item_id", properties=properties).groupBy("dataset", "hash").agg(
        F.count("*").alias("n_sightings")
    )
    return back.join(counts, ["dataset", "hash"], "left")


def json_source(spark: SparkSession, root: str) -> DataFrame:
    """Write the delivery log as JSON Lines dump files, one per page, and read them back."""
    folder = work_folder(spark, "dumps")
    write_dump_files(_items(spark, root), folder)
    return read_dump_files(spark, folder)


# Example caller code for the hooks: a status filter and a status label, as plain Python.
STATUS_LABELS = {"active": "Действует", "suspended": "Приостановлена", "revoked": "Аннулирована", "pending": "На рассмотрении"}


def _keep_not_revoked(payload: dict) -> bool:
    return payload.get("status") != "revoked"


def _status_label(payload: dict) -> str:
    s = payload.get("status")
    return STATUS_LABELS.get(s, "") if isinstance(s, str) else ""


def filter_udf(spark: SparkSession, root: str) -> DataFrame:
    """Report rows kept by caller Python code: drop payloads whose status is 'revoked'."""
    rows = _report_rows(spark, root)
    return R.filter_with(rows, _keep_not_revoked).select("report_id", "entity_id", "json_data")


def apply_udf(spark: SparkSession, root: str) -> DataFrame:
    """A report cell computed by caller Python code from the whole payload: a status label."""
    rows = _report_rows(spark, root)
    return R.apply_with(rows, "status_label", _status_label).select("report_id", "entity_id", "status_label")


# ---------------------------------------------------------------------------- similarity and forecast


def similar_entity_pairs(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """Pairs of entities whose current payloads are nearly equal, with exact similarity."""
    from sightline.operators.similarity import similar_pairs, tokens

    t = tracker(spark, root)
    return similar_pairs(tokens(t.lifecycle(), t.datasets), threshold)


def dropout_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each entity present on the last-but-one snapshot is gone on the last."""
    from sightline.operators.forecast import dropout_forecast as forecast

    t = tracker(spark, root)
    return forecast(t.daily_presence(), t.calendar)
