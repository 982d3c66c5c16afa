"""Small inputs built in the tests: delivery logs, registers and cache logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.operators.ingest import ITEM_SCHEMA

DATASETS_SCHEMA = "dataset STRING, title STRING, snapshot_tz STRING, key_field STRING, cache_enabled BOOLEAN, page_size INT"


def datasets(spark: SparkSession, rows=None) -> DataFrame:
    rows = rows or [("reg", "Register", "UTC", None, True, 100)]
    return spark.createDataFrame(rows, DATASETS_SCHEMA)


class Log:
    """Builds a delivery log: each `batch` call adds one page of items with one stamp."""

    def __init__(self, dataset: str = "reg"):
        self.dataset = dataset
        self.rows = []
        self.next_item = 1
        self.next_batch = 1

    def batch(self, items, dt, page=1, received_at=None, dataset=None, batch_id=None):
        b = batch_id if batch_id is not None else self.next_batch
        self.next_batch = max(self.next_batch, b + 1)
        for text in items:
            self.rows.append((self.next_item, b, dataset or self.dataset, page, dt, received_at or dt, text))
            self.next_item += 1
        return b

    def df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, ITEM_SCHEMA)
