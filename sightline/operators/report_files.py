"""Read exported report files back and compare them with the rows that they should hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.plans.sizing import written
from sightline.sources import fs


def _digest(cells: Column) -> Column:
    """Tells rows apart by their cells as text; NULL, an empty text and a missing last cell are all blank."""
    text = F.to_json(F.transform(cells, lambda c: F.coalesce(c, F.lit(""))))
    return F.sha2(F.regexp_replace(text, r'(,?"")+\]$', "]"), 256)


def check_files(exported: DataFrame, rows: DataFrame, layout_rows: DataFrame) -> DataFrame:
    """One row per report: rows, rows_per_file, headers_ok and changed_rows, all found in its CSV files.

    `exported` has the report_id and path of each report, `rows` the wide rows it was written from.
    Rows are compared as multisets, so their order and their split over files don't matter. A report
    whose files are gone has no rows, no good header, and all its rows changed.
    """
    spark = rows.sparkSession
    header = layout_rows.groupBy("report_id").agg(F.array_sort(F.collect_list(F.struct("position", "column_name")))["column_name"].alias("names"))
    width = header.agg(F.max(F.size("names"))).first()[0] or 0
    folders = [r["path"] for r in exported.select("path").collect()]  # one for each report definition
    columns = [f"c{i}" for i in range(width + 1)]  # one more, to notice added cells
    lines = spark.createDataFrame([], "report_id BIGINT, file STRING, at BIGINT, digest STRING")
    found = [path for path in folders if fs.list_files(spark, path)]
    if found:
        read = spark.read.schema(", ".join(f"{c} STRING" for c in columns)).option("multiLine", True).option("escape", '"').option("lineSep", "\n")
        # A file with quoted line breaks is read by one task from front to back, so `at` grows with its lines.
        lines = read.csv(found).select(
            F.regexp_extract("_metadata.file_path", r"report_(\d+)/[^/]*$", 1).cast("long").alias("report_id"),
            F.col("_metadata.file_path").alias("file"),
            F.monotonically_increasing_id().alias("at"),
            _digest(F.array(*columns)).alias("digest"),
        )
    lines = written(lines, "report-lines")

    files = lines.groupBy("report_id", "file").agg((F.count("*") - 1).alias("n"), F.min_by("digest", "at").alias("first"))
    files = files.join(header.select("report_id", _digest(F.col("names")).alias("header")), "report_id")
    per_report = files.groupBy("report_id").agg(
        F.sum("n").alias("rows"), F.collect_list("n").alias("rows_per_file"), F.every(F.col("first") == F.col("header")).alias("headers_ok")
    )
    # What the report should hold, less what its files hold; a file's first line is no row.
    balance = (
        rows.select("report_id", _digest(F.col("cells")).alias("digest"), F.lit(1).alias("missing"))
        .unionByName(lines.select("report_id", "digest", F.lit(-1).alias("missing")))
        .unionByName(files.select("report_id", F.col("first").alias("digest"), F.lit(1).alias("missing")))
        .groupBy("report_id", "digest").agg(F.sum("missing").alias("missing"))
    )
    changed = balance.filter("missing > 0").groupBy("report_id").agg(F.sum("missing").alias("changed_rows"))
    return exported.select("report_id").join(per_report, "report_id", "left").join(changed, "report_id", "left").select(
        "report_id",
        F.coalesce("rows", F.lit(0).cast("long")).alias("rows"),
        F.coalesce("rows_per_file", F.array().cast("array<bigint>")).alias("rows_per_file"),
        F.coalesce("headers_ok", F.lit(False)).alias("headers_ok"),
        F.coalesce("changed_rows", F.lit(0).cast("long")).alias("changed_rows"),
    )
