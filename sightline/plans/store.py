"""A stored, tracked dataset: Parquet tables in one folder, written by replay-safe jobs.

Tables (each a folder of Parquet files, partitioned by `dataset` where it helps pruning):

| table       | columns                                                            | written by   |
| ----------- | ------------------------------------------------------------------ | ------------ |
| records     | dataset, hash, json_data, page_number, first_item, first_batch     | ingest       |
| sightings   | item_id, dataset, hash, batch_id, page_number, instant             | ingest       |
| entity_keys | dataset, hash, person_hash                                         | enrich       |
| quarantine  | item_id, batch_id, dataset, page_number, dt, received_at, json_data, valid | ingest |
| responses   | dataset, hash, response, write_id, written_at (only with a cache)  | cache writes |

Normal use only appends, so no row-level update is needed. Ingest skips batches it has already
written (as sightings or as quarantine), so replaying a batch changes nothing, and it adds only
records whose (dataset, hash) is new, so the first write wins. Records are written before
sightings: a crash in between leaves records without sightings, which no query shows and the
replay completes. Deletion rewrites a table into a new version folder; readers take the newest
version whose write committed (it has a `_SUCCESS` marker), so a failed rewrite is never seen.

One writer per store is assumed.
"""

from __future__ import annotations

import re

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions import json as J
from sightline.functions.callbacks import text_function

from sightline.operators import cache as C
from sightline.operators import entities as E
from sightline.operators import ingest as I
from sightline.operators import payloads as P
from sightline.plans.published import publish
from sightline.plans.sizing import broadcast_if_small, written
from sightline.plans.tracker import Tracker
from sightline.session import checkpoint_dir, configure
from sightline.sources import fs

SCHEMAS = {
    "records": "dataset STRING, hash STRING, json_data STRING, page_number INT, first_item BIGINT, first_batch BIGINT",
    "sightings": "item_id BIGINT, dataset STRING, hash STRING, batch_id BIGINT, page_number INT, instant TIMESTAMP",
    "entity_keys": E.KEY_SCHEMA,
    "quarantine": I.ITEM_SCHEMA + ", valid BOOLEAN",
    "responses": "dataset STRING, hash STRING, response STRING, write_id BIGINT, written_at TIMESTAMP",
    "published": "view STRING, dataset STRING, zone STRING",
}
PARTITIONS = {"records": ["dataset"], "sightings": ["dataset"]}

BROADCAST_BATCHES = 4_000_000  # one number each

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


class CacheDisabled(RuntimeError):
    """Raised when a store without a response cache is asked to read or write one."""


class DatasetStore:
    def __init__(self, spark: SparkSession, path: str, name: str = "tracked", with_cache: bool = False):
        if not _NAME.match(name):
            raise ValueError(f"store name must be an identifier, got {name!r}")
        self.spark = configure(spark)
        checkpoint_dir(spark)
        self.path = path.rstrip("/")
        self.name = name
        self.with_cache = with_cache

    # ------------------------------------------------------------------ layout

    @property
    def tables(self) -> list[str]:
        names = ["records", "sightings", "entity_keys", "quarantine"]
        return names + (["responses"] if self.with_cache else [])

    def _versions(self, table: str) -> list[int]:
        base = f"{self.path}/{table}"
        out = []
        for d in fs.list_dirs(self.spark, base):
            if d.startswith("v") and d[1:].isdigit() and fs.exists(self.spark, f"{base}/{d}/_SUCCESS"):
                out.append(int(d[1:]))
        return sorted(out)

    def location(self, table: str) -> str:
        versions = self._versions(table)
        if not versions:
            raise FileNotFoundError(f"table {table} of {self.path} does not exist; run init_tables()")
        return f"{self.path}/{table}/v{versions[-1]}"

    def view_name(self, table: str) -> str:
        return f"{self.name}_{table}"

    def init_tables(self) -> None:
        """Create the store's tables if absent and register them as SQL views."""
        for t in self.tables:
            if not self._versions(t):
                self._write(self.spark.createDataFrame([], SCHEMAS[t]), t, version=1, mode="overwrite")
        self.register_views()

    def register_views(self) -> None:
        """Expose each table as `<name>_<table>`; the views accept INSERT INTO."""
        for t in self.tables:
            self.spark.sql(
                f"CREATE OR REPLACE TEMPORARY VIEW `{self.view_name(t)}` ({SCHEMAS[t]}) "
                f"USING parquet OPTIONS (path '{self.location(t)}')"
            )

    def table(self, name: str) -> DataFrame:
        if name == "responses" and not self.with_cache:
            raise CacheDisabled("this store has no response cache")
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.location(name)).select(*self._columns(name))

    def _columns(self, table: str) -> list[str]:
        return [f.split()[0] for f in SCHEMAS[table].split(", ")]

    def _write(self, df: DataFrame, table: str, version: int | None = None, mode: str = "append") -> None:
        path = f"{self.path}/{table}/v{version}" if version is not None else self.location(table)
        rows = df.select(*self._columns(table))
        if table in PARTITIONS:  # a few files for each partition; large partitions are split over tasks
            rows.hint("rebalance", *PARTITIONS[table]).write.mode(mode).partitionBy(*PARTITIONS[table]).parquet(path)
            if version is not None:  # a file without rows, so that readers find the columns of an empty table
                rows.drop("dataset").limit(0).write.mode("overwrite").parquet(f"{path}/dataset=__HIVE_DEFAULT_PARTITION__")
        else:
            rows.write.mode(mode).parquet(path)

    def _rewrite(self, df: DataFrame, table: str) -> None:
        """Write `df` as the next version of `table`; it becomes current once committed."""
        nxt = self._versions(table)[-1] + 1
        self._write(df, table, version=nxt, mode="overwrite")
        if self._versions("published"):  # published views read a table's newest version
            for row in self.table("published").collect():
                self._publish(row["view"], row["dataset"], row["zone"])

    # ------------------------------------------------------------------ ingest

    def _rows_of(self, lo: int, hi: int) -> DataFrame:
        """Positions (batch_id, item_id) of stored rows, accepted or quarantined, between two batches."""
        stored = [self.table(t).filter(F.col("batch_id").between(lo, hi)) for t in ("sightings", "quarantine")]
        return stored[0].select("batch_id", "item_id").unionByName(stored[1].select("batch_id", "item_id")).distinct()

    def unseen(self, items: DataFrame) -> DataFrame:
        """The delivered rows that are not stored yet.

        Positions alone tell which batches are stored in full, so payload texts need no shuffle. Only
        the rows of batches that are stored in part are compared one by one.
        """
        items, position = items.select(*I.ITEM_COLUMNS), ["batch_id", "item_id"]
        bounds = items.agg(F.min("batch_id").alias("lo"), F.max("batch_id").alias("hi")).first()
        known = written(self._rows_of(bounds["lo"] or 0, bounds["hi"] or 0), "stored-rows")
        if known.isEmpty():
            return items
        more = items.select(*position).join(known, position, "left_anti").select("batch_id")
        whole = broadcast_if_small(known.select("batch_id").distinct().join(more, "batch_id", "left_anti"), BROADCAST_BATCHES)
        part = broadcast_if_small(known.join(whole, "batch_id", "left_anti"))
        return items.join(whole, "batch_id", "left_anti").join(part, position, "left_anti").select(*I.ITEM_COLUMNS)

    def _delivered_again(self, batches: DataFrame) -> DataFrame:
        """The stored rows of some batches in the form in which they were delivered."""
        texts = self.table("records").select("dataset", "hash", "json_data")
        sights = self.table("sightings").join(batches, "batch_id", "left_semi").join(texts, ["dataset", "hash"])
        accepted = sights.withColumn("dt", F.col("instant")).withColumn("received_at", F.col("instant"))
        rejected = self.table("quarantine").join(batches, "batch_id", "left_semi")
        return accepted.select(*I.ITEM_COLUMNS).unionByName(rejected.select(*I.ITEM_COLUMNS))

    def _rebuild_records(self, texts: DataFrame, sights: DataFrame) -> None:
        """Rewrite the records that still have sightings, each with its smallest position."""
        first = F.min(F.struct("batch_id", "item_id", "page_number")).alias("first")
        firsts = sights.groupBy("dataset", "hash").agg(first)
        records = texts.select("dataset", "hash", "json_data").join(firsts, ["dataset", "hash"]).select(
            "dataset", "hash", "json_data", F.col("first.page_number").alias("page_number"),
            F.col("first.item_id").alias("first_item"), F.col("first.batch_id").alias("first_batch"),
        )
        self._rewrite(records, "records")
        self.register_views()

    def _settle(self) -> None:
        """Take back the sightings of batches that are in quarantine: a late row made them invalid."""
        rejected = self.table("quarantine").select("batch_id").distinct()
        sights = self.table("sightings")
        if sights.join(rejected, "batch_id", "left_semi").limit(1).count():
            left = sights.join(rejected, "batch_id", "left_anti")
            self._rebuild_records(self.table("records"), left)
            self._rewrite(left, "sightings")
            self.register_views()

    def load(self, items: DataFrame) -> None:
        """Fill a new store from a whole delivery log; payload texts are moved once.

        `ingest` does the same for logs that arrive bit by bit, and completes a load that was interrupted.
        """
        if any(self.table(t).limit(1).count() for t in ("records", "sightings", "quarantine")):
            raise ValueError("the store already has rows; use ingest()")
        verdicts = written(I.verdicts_from_stamps(I.batch_stamps(I.judged_items(items))), "verdicts")
        rejected = items.join(I.quarantine(verdicts).select("batch_id"), "batch_id", "left_semi")
        self._write(I.delivered_items(rejected), "quarantine")
        self._write(I.records(items, verdicts), "records")
        self._write(I.sightings(I.accepted_items(items, verdicts)), "sightings")
        self.register_views()

    def ingest(self, items: DataFrame) -> dict:
        """Validate, quarantine and store a delivery of items, in any order and any split.

        Rows already stored add nothing. When more rows of a stored batch arrive, the batch is
        judged again as a whole, and a record seen earlier in the log than before gets its new
        first position. Quarantine is written before records and records before sightings, so a
        repeated run completes one that was interrupted. Returns counts of what was written.
        """
        return self.ingest_unseen(self.unseen(items).checkpoint())

    def ingest_unseen(self, fresh: DataFrame) -> dict:
        """`ingest` for rows that `unseen` returned, written or checkpointed since."""
        nothing = {"batches": 0, "records": 0, "sightings": 0, "quarantined": 0}
        self._settle()
        bounds = fresh.agg(F.min("batch_id").alias("lo"), F.max("batch_id").alias("hi")).first()
        if bounds["lo"] is None:
            return nothing
        known = self._rows_of(bounds["lo"], bounds["hi"])
        split = fresh.select("batch_id").distinct().join(known, "batch_id", "left_semi").checkpoint()
        late = not split.isEmpty()
        whole = fresh.unionByName(self._delivered_again(split)).checkpoint() if late else fresh
        verdicts = I.batch_verdicts(I.judged_items(whole)).checkpoint()

        rejected = I.quarantined_rows(I.delivered_items(whole.join(I.quarantine(verdicts).select("batch_id"), "batch_id", "left_semi")), verdicts)
        held = self.table("quarantine").select("batch_id", "item_id")
        rejected = rejected.join(held, ["batch_id", "item_id"], "left_anti").checkpoint()
        self._write(rejected, "quarantine")

        before = self.table("records").select("dataset", "hash", F.struct("first_batch", "first_item").alias("was"))
        found = I.records(fresh, verdicts).join(before, ["dataset", "hash"], "left").checkpoint()
        new_records = found.filter("was IS NULL")
        self._write(new_records, "records")
        sights = I.sightings(I.accepted_items(fresh, verdicts)).checkpoint()
        if not found.filter(F.struct("first_batch", "first_item") < F.col("was")).isEmpty():
            self._rebuild_records(self.table("records"), self.table("sightings").unionByName(sights))
        self._write(sights, "sightings")
        if late:  # other batches have no stored sightings to take back
            self._settle()
        written_rows = {"batches": verdicts, "records": new_records, "sightings": sights, "quarantined": rejected.select("batch_id").distinct()}
        counts = reduce(DataFrame.unionByName, [rows.select(F.lit(name).alias("name")) for name, rows in written_rows.items()])
        return nothing | {r["name"]: r["count"] for r in counts.groupBy("name").count().collect()}

    # ------------------------------------------------------------------ entities

    def enrich(self, datasets: DataFrame, key: Column | Callable[[str], str | None] | None = None) -> int:
        """Append entity keys for records that have none. `key` may be a Column over the record
        columns, or a Python function of the payload text; by default the dataset's key field is
        read from the payload. Records with a key never reach the function, and its answers are
        written before they are used, so it runs once for each. Returns the number of keys added."""
        recs, existing = self.table("records"), self.table("entity_keys")
        if key is None:
            new = E.derive_keys(recs, datasets, existing)
        elif isinstance(key, Column):
            new = E.derive_keys_with(recs, key, existing)
        else:
            pending = recs.join(existing.select("dataset", "hash"), ["dataset", "hash"], "left_anti")
            answers = written(pending.select("dataset", "hash", text_function(key)("json_data").alias("answer")), "key-answers")
            new = E.derive_keys_with(answers, F.col("answer"))
        new = written(new, "new-keys")
        n = new.count()
        if n:
            self._write(new, "entity_keys")
        return n

    def delete(self, requests: DataFrame) -> DataFrame:
        """Delete the requested records with their sightings and entity keys; returns the report
        of what was removed. Repeating it removes nothing more."""
        recs, sights, keys = self.table("records"), self.table("sightings"), self.table("entity_keys")
        report = P.deletion_report(requests, recs, sights).checkpoint()
        req = requests.select("dataset", "hash").distinct().checkpoint()
        # Each table is judged on its own, so a repeated run completes one that was interrupted.
        for table, rows in (("sightings", sights), ("entity_keys", keys), ("records", recs)):
            if rows.join(req, ["dataset", "hash"], "left_semi").limit(1).count():
                self._rewrite(P.without_deleted(rows, req), table)
        self.register_views()
        return report

    def erase(self, requests: DataFrame) -> DataFrame:
        """Erase the whole entities of the requested records: all their versions, sightings, entity keys
        and cached responses.

        Returns one row per erased entity: how many requests named it and what it had. Requests that
        name no record do nothing. Entity keys go last, so a repeated run still finds all records of an
        entity whose erasure was interrupted; after a complete one it removes nothing.
        """
        keys = self.table("entity_keys")
        known = self.table("records").select("dataset", "hash").unionByName(keys.select("dataset", "hash")).distinct()
        members = E.entity_map(known, keys)
        named = requests.join(members, ["dataset", "hash"]).groupBy("dataset", "entity_id").agg(F.count("*").alias("requests"))
        doomed = written(members.join(named, ["dataset", "entity_id"]).select("dataset", "hash", "entity_id", "requests"), "erased")

        held = {"records": self.table("records"), "sightings": self.table("sightings")}
        if self.with_cache:
            held["responses"] = self.cache()
        report = doomed
        for name in ("records", "sightings", "responses"):
            rows = held[name] if name in held else self.table("records").limit(0)
            n = rows.join(doomed, ["dataset", "hash"], "left_semi").groupBy("dataset", "hash").agg(F.count("*").alias(name))
            report = report.join(n, ["dataset", "hash"], "left")
        sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("records", "sightings", "responses")]
        report = written(report.groupBy("dataset", "entity_id", "requests").agg(*sums), "erasures")
        for table in [*(["responses"] if self.with_cache else []), "sightings", "records", "entity_keys"]:
            rows = self.table(table)
            if rows.join(doomed, ["dataset", "hash"], "left_semi").limit(1).count():
                self._rewrite(P.without_deleted(rows, doomed), table)
        self.register_views()
        return report

    # ------------------------------------------------------------------ cache

    def cache_put(self, writes: DataFrame, datasets: DataFrame) -> DataFrame:
        """Append accepted cache writes (skipping write_ids already stored); returns the refused
        writes with their reason."""
        if not self.with_cache:
            raise CacheDisabled("this store has no response cache")
        accepted = C.accepted_writes(writes, datasets).select(*[f.split()[0] for f in SCHEMAS["responses"].split(", ")])
        fresh = accepted.join(self.table("responses").select("write_id"), "write_id", "left_anti").checkpoint()
        if fresh.limit(1).count():
            self._write(fresh, "responses")
        return C.rejected_writes(writes, datasets)

    def cache(self) -> DataFrame:
        if not self.with_cache:
            raise CacheDisabled("this store has no response cache")
        return C.current_cache(self.table("responses"))

    def fill_responses(self, payloads: DataFrame, datasets: DataFrame, answer: Callable[[str], str | None]) -> DataFrame:
        """Answer payloads from the cache, asking `answer` once for each text that isn't cached.

        `payloads` has dataset and json_data; registers whose cache is off are left out. Answers that
        are one JSON value are stored under the text's content hash; others give NULL and are asked
        for again next time. Returns dataset, hash, response and computed, one row per text.
        """
        on = datasets.filter("cache_enabled").select("dataset")
        texts = payloads.filter("json_data IS NOT NULL").join(on, "dataset", "left_semi").groupBy(
            "dataset", I.content_hash("json_data").alias("hash")
        )
        cached = self.cache().select("dataset", "hash", F.struct("response").alias("entry"))
        asked = written(texts.agg(F.first("json_data").alias("json_data")).join(cached, ["dataset", "hash"], "left"), "asked")
        answers = asked.filter("entry IS NULL").select("dataset", "hash", text_function(answer)("json_data").alias("response"))
        new = written(answers, "answers").withColumn("response", F.when(J.is_strict_json("response"), F.col("response")))
        last = self.table("responses").agg(F.max("write_id")).first()[0] or 0
        stored = new.filter("response IS NOT NULL").withColumns(
            {"write_id": F.monotonically_increasing_id() + last + 1, "written_at": F.current_timestamp()}
        )
        self._write(stored, "responses")
        hits = asked.filter("entry IS NOT NULL").select("dataset", "hash", "entry.response", F.lit(False).alias("computed"))
        return hits.unionByName(new.withColumn("computed", F.lit(True)))

    def cache_get(self, lookups: DataFrame, datasets: DataFrame) -> DataFrame:
        if not self.with_cache:
            raise CacheDisabled("this store has no response cache")
        return C.lookup(lookups, self.cache(), datasets)

    # ------------------------------------------------------------------ reading

    def tracker(self, datasets: DataFrame, **kw) -> Tracker:
        return Tracker.from_tables(self.table("records"), self.table("sightings"), self.table("entity_keys"), datasets, **kw)

    def publish_lifecycle(self, datasets: DataFrame, view_name: str) -> DataFrame:
        """Create or replace a temporary view with one lifecycle row per entity."""
        if not _NAME.match(view_name):
            raise ValueError(f"view name must be an identifier, got {view_name!r}")
        df = self.tracker(datasets).lifecycle()
        df.createOrReplaceTempView(view_name)
        return df

    def publish_register(self, view: str, dataset: str, zone: str = "UTC") -> None:
        """Publish one register's lifecycle as a lasting view of the catalog.

        It reads the stored tables anew each time, so later batches count. When a table is rewritten,
        for instance by a deletion, the view is published again.
        """
        if not self._versions("published"):
            self._write(self.spark.createDataFrame([], SCHEMAS["published"]), "published", version=1, mode="overwrite")
        self._publish(view, dataset, zone)
        self._write(self.spark.createDataFrame([(view, dataset, zone)], SCHEMAS["published"]), "published")

    def _publish(self, view: str, dataset: str, zone: str) -> None:
        publish(self.spark, view, dataset, zone, {t: self.location(t) for t in ("records", "sightings", "entity_keys")})

    def sql_exec(self, query: str, args: dict | None = None) -> None:
        """Run a caller's SQL statement with named (`:name`) arguments over the store's views.

        Statements run in Spark SQL; INSERT INTO a store view appends to that table. Nothing is
        returned.
        """
        self.register_views()
        self.spark.sql(query, args=args or {})
        return None
