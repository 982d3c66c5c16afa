"""Dump files: JSON Lines, one file for each delivered page, read back into the delivery-log schema.

    <folder>/lines/page=<digest of the page's fields>.txt
    <folder>/pages/part-*.parquet

Lines hold nothing but the item texts, in item_id order. The pages table has the fields of each page, its
item ids, and how many line breaks each text has, so that texts with line breaks come back whole. Rows
of a batch that disagree in dt or received_at go to files of their own. SQL NULL items can't be lines
and are left out.

On a disk, tasks create the files themselves, all in one folder: there, Spark's own writer starts processes
for each file to set permissions, and needs a folder for each page. In other stores it writes
`page=<digest>/part-*.txt`.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.plans.sizing import written
from sightline.sources import fs

PAGE = ["dataset", "batch_id", "page_number", "dt", "received_at"]
PAGES_SCHEMA = (
    "page string, dataset string, batch_id bigint, page_number int, dt timestamp, received_at timestamp, "
    "items array<struct<item_id:bigint,breaks:int>>"
)


def _page_writer(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Write each page's text to its file and pass on the page's other columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page, text in zip(batch.column("page"), batch.column("text").cast(pa.binary())):
                with open(os.path.join(folder, f"page={page.as_py()}.txt"), "wb") as file:
                    file.write(text.as_py() + b"\n")
            yield batch.select([name for name in batch.schema.names if name != "text"])

    return run


def write_dump_files(items: DataFrame, path: str) -> None:
    """Write one text file per page below `path`, and the table of their items."""
    spark, lines = items.sparkSession, f"{path.rstrip('/')}/lines"
    rows = items.filter("json_data IS NOT NULL").groupBy(*PAGE).agg(
        F.sort_array(F.collect_list(F.struct("item_id", "json_data"))).alias("rows")  # a page is small
    )
    item = lambda row: F.struct(row["item_id"].alias("item_id"), F.regexp_count(row["json_data"], F.lit("\n")).alias("breaks"))
    pages = rows.select(
        F.sha2(F.to_json(F.struct(*PAGE)), 256).alias("page"), *PAGE,
        F.transform("rows", item).alias("items"), F.array_join("rows.json_data", "\n").alias("text"),
    )
    folder = fs.disk_path(spark, lines)
    if folder:
        os.makedirs(folder)
        listed = pages.mapInArrow(_page_writer(folder), PAGES_SCHEMA)
    else:
        listed = written(pages, "pages")
        listed.select("text", "page").write.partitionBy("page").option("lineSep", "\n").text(lines)
    listed.select("page", *PAGE, "items").write.parquet(f"{path.rstrip('/')}/pages")


def read_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """Read dump files back into the delivery-log columns, one row per item."""
    files = spark.read.schema("value string").option("recursiveFileLookup", True).text(f"{path.rstrip('/')}/lines", wholetext=True)
    files = files.select("value", F.regexp_extract("_metadata.file_path", "page=([0-9a-f]+)[^=]*$", 1).alias("page"))
    pages = spark.read.schema(PAGES_SCHEMA).parquet(f"{path.rstrip('/')}/pages")
    start = lambda i: F.aggregate(F.slice("items", 1, i), F.lit(1), lambda line, item: line + item["breaks"] + 1)
    texts = F.transform(
        "items", lambda item, i: F.struct(item["item_id"].alias("item_id"), F.array_join(F.slice("lines", start(i), item["breaks"] + 1), "\n").alias("text"))
    )
    # Without line breaks in texts, the nth line is the nth item.
    plain = F.arrays_zip(F.col("items.item_id").alias("item_id"), F.slice("lines", F.lit(1), F.size("items")).alias("text"))
    broken = F.exists("items", lambda item: item["breaks"] > 0)
    found = files.join(pages, "page").withColumn("lines", F.split("value", "\n")).select(
        *PAGE, F.explode(F.when(broken, texts).otherwise(plain)).alias("item")
    )
    return found.select(
        "item.item_id", "batch_id", "dataset", "page_number", "dt", "received_at", F.col("item.text").alias("json_data")
    )
