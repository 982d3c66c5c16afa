"""The tracker: one object that binds the operators to a set of input DataFrames.

A `Tracker` starts either from the raw delivery log (`from_items`), deriving records, sightings
and entity keys on the way, or from stored tables (`from_tables`). Derived DataFrames are built
lazily and shared, so one query plan contains each step once. Three derived tables are written:
the per-batch stamps (about one row per batch), from which the verdicts and the calendar are
derived, the distinct records, which most queries read several times, and the snapshot calendar
(one row per dataset and date), which is broadcast after its size is checked.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from sightline.operators import entities as E
from sightline.operators import ingest as I
from sightline.operators import lifecycle as L
from sightline.plans.sizing import written


class Tracker:
    def __init__(
        self,
        datasets: DataFrame,
        *,
        items: DataFrame | None = None,
        records: DataFrame | None = None,
        sightings: DataFrame | None = None,
        keys: DataFrame | None = None,
        zone: str | None = None,
        by_content: bool = False,
    ):
        self.datasets = datasets
        self.items = items
        self._records = records
        self._sightings = sightings
        self._keys = keys
        self.zone = zone
        self.by_content = by_content

    # ----------------------------------------------------------------- construction

    @classmethod
    def from_items(cls, items: DataFrame, datasets: DataFrame, **kw) -> "Tracker":
        """Derive everything from the delivery log; entity keys come from enrichment."""
        return cls(datasets, items=items, **kw)

    @classmethod
    def from_tables(cls, records: DataFrame, sightings: DataFrame, keys: DataFrame, datasets: DataFrame, **kw) -> "Tracker":
        """Read stored records, sightings and entity keys."""
        return cls(datasets, records=records, sightings=sightings, keys=keys, **kw)

    def with_options(self, *, zone: str | None = None, by_content: bool | None = None) -> "Tracker":
        t = Tracker(
            self.datasets,
            items=self.items,
            records=self._records,
            sightings=self._sightings,
            keys=self._keys,
            zone=zone if zone is not None else self.zone,
            by_content=self.by_content if by_content is None else by_content,
        )
        if self.items is not None:
            t.__dict__["stamps"] = self.stamps
        return t

    # ----------------------------------------------------------------- ingest

    @cached_property
    def stamps(self) -> DataFrame:
        """Per-batch stamps and validity counts, the one place payloads are parsed; written (about
        one row per batch) because the verdicts and the calendar are both derived from it."""
        return written(I.batch_stamps(I.judged_items(self.items)), "stamps")

    @cached_property
    def verdicts(self) -> DataFrame:
        """Per-batch verdicts, written too (one row per batch): sightings, records and the calendar
        all filter on them."""
        return written(I.verdicts_from_stamps(self.stamps), "verdicts")

    @cached_property
    def quarantine(self) -> DataFrame:
        return I.quarantine(self.verdicts)

    @cached_property
    def accepted(self) -> DataFrame:
        return I.accepted_items(self.items, self.verdicts)

    @cached_property
    def records(self) -> DataFrame:
        """Written, so that payload texts are shuffled once: entity keys, the entity map and the payloads
        joined on at the end all read them."""
        if self._records is not None:
            return self._records
        return written(I.records(self.items, self.verdicts), "records")

    @cached_property
    def records_with_counts(self) -> DataFrame:
        return I.with_sighting_counts(self.records, self.sightings)

    @cached_property
    def sightings(self) -> DataFrame:
        if self._sightings is not None:
            return self._sightings
        return I.sightings(self.accepted)

    # ----------------------------------------------------------------- entities

    @cached_property
    def keys(self) -> DataFrame:
        if self._keys is not None:
            return self._keys
        return E.derive_keys(self.records, self.datasets)

    @cached_property
    def entity_map(self) -> DataFrame:
        return E.entity_map(self.records, self.keys)

    # ----------------------------------------------------------------- lifecycle

    @cached_property
    def dated(self) -> DataFrame:
        return L.dated_sightings(self.sightings, self.datasets, self.zone)

    @cached_property
    def calendar(self) -> DataFrame:
        """dataset, dump_dt, dump_id, next_dump_dt, n_sightings."""
        if self.items is not None and self._sightings is None:
            return L.counted_calendar(L.dated_sightings(I.accepted_stamps(self.stamps, self.verdicts), self.datasets, self.zone))
        return L.calendar(self.dated)

    @cached_property
    def record_days(self) -> DataFrame:
        return L.record_days(self.dated)

    @cached_property
    def presence_days(self) -> DataFrame:
        """Entity days with calendar numbers, partitioned by (dataset, entity_id)."""
        return self._presence(self.record_days)

    def _presence(self, record_days: DataFrame) -> DataFrame:
        emap = None if self.by_content else self.entity_map
        return L.with_calendar(L.entity_days(record_days, emap), self.calendar)

    @cached_property
    def islands(self) -> DataFrame:
        """Islands have dates and a newest sighting but no counts of sightings, so redelivered copies of
        items may stay in."""
        if self.items is None or self._sightings is not None:
            return L.islands(self.presence_days)
        sighted = I.sightings(I.accepted_items(self.items, self.verdicts, copies=True))
        return L.islands(self._presence(L.single_sightings(L.dated_sightings(sighted, self.datasets, self.zone))))

    def daily_presence(self) -> DataFrame:
        return L.daily_presence(self.presence_days)

    def presence_islands(self) -> DataFrame:
        return L.presence_islands(self.islands)

    def lifecycle(self) -> DataFrame:
        return L.lifecycle(self.islands, self.records)

    def entity_history(self) -> DataFrame:
        return L.entity_history(self.islands, self.records)
