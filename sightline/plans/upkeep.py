"""Keep a lifecycle table current by entity: a run recomputes only what its batches can have changed.

What is stored for an entity is its latest island of presence: first and last date and the hash of its
newest payload. The exclusion date is left out. It is the calendar's next date after the last one, so it
is looked up when the table is read, and a new snapshot date changes no stored row of the entities that
it doesn't mention. New batches can change two kinds of entities:

* those sighted in the batches;
* when a late batch adds a date before a dataset's last one, those whose island spans that date.

Each run appends a part with the rows of these entities, and the newest row of an entity counts. After
`MERGE_AFTER` parts, and when sightings were taken back or deleted, a run writes the whole table anew.

A run notes its batches before it stores them, and its part counts once it is complete. The next run
takes up the batches of one that was interrupted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.operators import entities as E
from sightline.operators import lifecycle as L
from sightline.plans.sizing import broadcast_if_small, written
from sightline.plans.store import DatasetStore
from sightline.sources import fs

MERGE_AFTER = 16
ENTITY = ["dataset", "entity_id"]
STATE_SCHEMA = "dataset STRING, entity_id STRING, start_dt DATE, end_dt DATE, hash STRING"
DATES_SCHEMA = "dataset STRING, dump_dt DATE"


class LifecycleUpkeep:
    """A lifecycle table below `path`, derived from a store that only this object adds batches to.

    Entity keys are read once, when a record is stored. After a change of key fields, call `rebuild`.
    """

    def __init__(self, store: DatasetStore, datasets: DataFrame, path: str):
        self.store = store
        self.spark = store.spark
        self.datasets = datasets
        self.path = path.rstrip("/")

    # ------------------------------------------------------------------ stored parts

    def _parts(self) -> list[tuple[int, str, str]]:
        """The complete parts that count, oldest first: number, kind, and version of the sightings read."""
        names = [d for d in fs.list_dirs(self.spark, f"{self.path}/entities") if fs.exists(self.spark, f"{self.path}/entities/{d}/_SUCCESS")]
        parts = sorted((int(n), kind, version) for n, kind, version in (d.split("-") for d in names))
        whole = max((i for i, part in enumerate(parts) if part[1] == "whole"), default=0)
        return parts[whole:]

    def _state(self, parts: list[tuple[int, str, str]]) -> DataFrame:
        """Each entity's newest row."""
        read = self.spark.read.schema(STATE_SCHEMA)
        tables = [read.parquet(f"{self.path}/entities/{n}-{kind}-{version}").withColumn("part", F.lit(n)) for n, kind, version in parts]
        if len(tables) == 1:
            return tables[0].drop("part")
        newest = F.max(F.struct("part", "start_dt", "end_dt", "hash")).alias("row")
        return reduce(DataFrame.unionByName, tables).groupBy(*ENTITY).agg(newest).select(*ENTITY, "row.start_dt", "row.end_dt", "row.hash")

    def _dates(self, number: int) -> DataFrame:
        return self.spark.read.schema(DATES_SCHEMA).parquet(f"{self.path}/dates/{number}")

    def _version(self) -> str:
        return self.store.location("sightings").rsplit("/", 1)[1]

    def _write(self, number: int, kind: str, dates: DataFrame, rows: DataFrame) -> None:
        dates.write.mode("overwrite").parquet(f"{self.path}/dates/{number}")
        rows.write.mode("overwrite").parquet(f"{self.path}/entities/{number}-{kind}-{self._version()}")

    # ------------------------------------------------------------------ runs

    def run(self, items: DataFrame) -> int:
        """Store the rows of `items` that are not stored yet and bring the table up to date.

        Returns how many entities were recomputed; a repeated run recomputes none.
        """
        parts = self._parts()
        number = parts[-1][0] + 1 if parts else 1
        noted = f"{self.path}/batches/{number}"
        fresh = written(self.store.unseen(items), "fresh")
        fresh.select("batch_id").distinct().write.mode("append").parquet(noted)
        batches = self.spark.read.schema("batch_id BIGINT").parquet(noted).distinct()
        if not batches.isEmpty():
            self.store.ingest_unseen(fresh)
            self.store.enrich(self.datasets)
        if not parts or parts[-1][2] != self._version():
            return self.rebuild()
        if batches.isEmpty():
            return 0

        dates, changed = self._changed(batches, parts)
        rows = written(self._latest_islands(changed, dates), "islands")
        if len(parts) > MERGE_AFTER:
            others = self._state(parts).join(changed, ENTITY, "left_anti")
            self._write(number, "whole", dates, others.unionByName(rows))
        else:
            self._write(number, "part", dates, rows)
        return rows.count()

    def rebuild(self) -> int:
        """Compute the whole table from the stored sightings."""
        parts = self._parts()
        t = self.store.tracker(self.datasets)
        number = parts[-1][0] + 1 if parts else 1
        self._write(number, "whole", t.calendar.select("dataset", "dump_dt"), self._rows(t.islands))
        return self._state(self._parts()).count()

    def _changed(self, batches: DataFrame, parts: list[tuple[int, str, str]]) -> tuple[DataFrame, DataFrame]:
        """All snapshot dates, and the entities that the batches can have changed."""
        sights = self.store.table("sightings").join(batches, "batch_id", "left_semi")
        days = written(L.record_days(L.dated_sightings(sights, self.datasets)).select("dataset", "hash", "dump_dt"), "new-days")
        known = self._dates(parts[-1][0])
        added = days.select("dataset", "dump_dt").distinct().join(known, ["dataset", "dump_dt"], "left_anti")
        dates = written(known.unionByName(added), "dates")
        last = known.groupBy("dataset").agg(F.max("dump_dt").alias("last"))
        between = written(added.join(last, "dataset").filter("dump_dt < last").select("dataset", "dump_dt"), "late-dates")

        changed = E.entity_map(days.select("dataset", "hash").distinct(), self.store.table("entity_keys")).select(*ENTITY)
        if not between.isEmpty():
            state, late = self._state(parts).alias("s"), broadcast_if_small(between).alias("d")
            spans = (F.col("s.dataset") == F.col("d.dataset")) & (F.col("s.start_dt") < F.col("d.dump_dt")) & (F.col("d.dump_dt") < F.col("s.end_dt"))
            changed = changed.unionByName(state.join(late, spans, "left_semi").select(*ENTITY))
        return dates, written(changed.distinct(), "changed")

    def _latest_islands(self, entities: DataFrame, dates: DataFrame) -> DataFrame:
        """The rows of some entities, from all their sightings; those of other entities are not shuffled."""
        keys = self.store.table("entity_keys")
        keyed = keys.withColumnRenamed("person_hash", "entity_id").join(entities, ENTITY, "left_semi").select("dataset", "hash", "entity_id")
        unkeyed = entities.select("dataset", F.col("entity_id").alias("hash"), "entity_id").join(keys, ["dataset", "hash"], "left_anti")
        members = written(keyed.unionByName(unkeyed), "members")
        sights = self.store.table("sightings").join(members, ["dataset", "hash"], "left_semi")
        days = L.entity_days(L.record_days(L.dated_sightings(sights, self.datasets)), members)
        calendar = L.number_calendar(dates.withColumn("n_sightings", F.lit(None).cast("long")))
        return self._rows(L.islands(L.with_calendar(days, calendar)))

    def _rows(self, islands: DataFrame) -> DataFrame:
        return L.latest_islands(islands).select(
            *ENTITY, F.col("island_start_dt").alias("start_dt"), F.col("island_end_dt").alias("end_dt"), F.col("top.hash").alias("hash")
        )

    # ------------------------------------------------------------------ reading

    def lifecycle(self) -> DataFrame:
        """One row per entity: dataset, entity_id, json_data, dt_inclusion and dt_exclusion."""
        parts = self._parts()
        calendar = L.number_calendar(self._dates(parts[-1][0]).withColumn("n_sightings", F.lit(None).cast("long")))
        following = broadcast_if_small(calendar.select("dataset", F.col("dump_dt").alias("end_dt"), F.col("next_dump_dt").alias("dt_exclusion")))
        texts = self.store.table("records").select("dataset", "hash", "json_data")
        dated = self._state(parts).join(following, ["dataset", "end_dt"], "left").join(texts, ["dataset", "hash"], "left")
        return dated.select(*ENTITY, "json_data", F.col("start_dt").alias("dt_inclusion"), "dt_exclusion")
