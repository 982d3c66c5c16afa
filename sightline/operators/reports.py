"""Reports over the lifecycle: filter rows by payload, lay out base and extra columns, export.

A report definition names a dataset, the extra payload keys to show (in order, repeats allowed),
an optional drop filter (`drop_key` equal to `drop_value`) and an optional computed column that
maps one payload string through a dictionary. The filter fails open: a payload that is not a
JSON object (arrays, scalars, JSON null, SQL NULL) is kept. A computed column is filled for
objects and JSON null and left NULL for anything else.

Payloads are parsed once per row. All reports are built in one distributed job, as rows that hold
their cells in an array; the file export and the long form (report_id, entity_id, position) both
read these rows.

Caller code can stand in for the built-in filter and computed column: `filter_with` and
`apply_with` accept a Column expression, or a Python callable that receives the payload as a
dict and runs in an Arrow-batched UDF.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.functions import json as J
from sightline.functions.callbacks import payload_functions
from sightline.functions.members import respelled_members
from sightline.plans.sizing import written
from sightline.session import configure_for

# Labels of the three base columns of every report: the payload, the record inclusion date and
# the record exclusion date.
BASE_LABELS = ("JSON", "Дата включения записи", "Дата исключения записи")

# Rows per spreadsheet sheet, minus the header row.
SHEET_ROWS = 1_048_575


def _parsed(rows: DataFrame) -> DataFrame:
    configure_for(rows)
    v = J.parse("json_data")
    texts = respelled_members(F.col("json_data"))
    return rows.withColumns({"_members": J.top_level(v), "_texts": texts}).withColumn(
        "_decodable", F.col("_members").isNotNull() | F.col("_texts").isNotNull() | F.coalesce(J.variant_type(v) == F.lit("VOID"), F.lit(False))
    )


def member_cell(key: Column) -> Column:
    """A payload member as report text; numbers keep the digits they are written with."""
    return F.when(F.col("_texts").isNotNull(), F.try_element_at("_texts", key)).otherwise(J.value_text(J.member(F.col("_members"), key)))


def report_rows(lifecycle: DataFrame, specs: DataFrame) -> DataFrame:
    """Every report paired with its dataset's lifecycle rows, payload parsed once."""
    s = specs.select("report_id", "dataset", "extract_keys", "drop_key", "drop_value", "lookup_key", "lookup_map", "lookup_column")
    return _parsed(lifecycle.join(s, "dataset"))


def _dropped(r: DataFrame) -> Column:
    value = J.string_value(J.member(F.col("_members"), F.col("drop_key")))
    return F.col("drop_key").isNotNull() & F.coalesce(value == F.col("drop_value"), F.lit(False))


def filtered(rows: DataFrame) -> DataFrame:
    """Rows kept by each report's drop filter."""
    return rows.filter(~_dropped(rows))


def layout(specs: DataFrame) -> DataFrame:
    """Each report's ordered header: three base labels, then the extract keys as written."""
    base = specs.select("report_id", F.explode(F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(l).alias("column_name")) for i, l in enumerate(BASE_LABELS)])).alias("c"))
    extra = specs.select("report_id", F.posexplode("extract_keys").alias("i", "column_name")).select(
        "report_id", F.struct((F.col("i") + len(BASE_LABELS) + 1).alias("position"), "column_name").alias("c")
    )
    return base.unionByName(extra).select("report_id", F.col("c.position").cast("int").alias("position"), F.col("c.column_name").alias("column_name"))


def _extras(kept: DataFrame) -> DataFrame:
    """One row per kept row and extract key, with its position."""
    return kept.select(
        "*", F.posexplode("extract_keys").alias("_i", "key")
    ).withColumn("position", (F.col("_i") + len(BASE_LABELS) + 1).cast("int"))


def extracted(kept: DataFrame) -> DataFrame:
    """Values of extract keys that are not the report's computed column."""
    ex = _extras(kept).filter(F.col("lookup_column").isNull() | (F.col("key") != F.col("lookup_column")))
    return ex.select("report_id", "entity_id", "position", "key", member_cell(F.col("key")).alias("value"))


def computed(kept: DataFrame, value_maps: DataFrame) -> DataFrame:
    """Values of the computed lookup column at each position holding its name."""
    ex = _extras(kept).filter(F.col("lookup_column").isNotNull() & (F.col("key") == F.col("lookup_column")))
    source = J.string_value(J.member(F.col("_members"), F.col("lookup_key")))
    maps = value_maps.select(F.col("map_name").alias("lookup_map"), F.col("from_value").alias("_src"), F.col("to_value"))
    return (
        ex.withColumn("_src", source)
        .join(maps, ["lookup_map", "_src"], "left")
        .select(
            "report_id",
            "entity_id",
            "position",
            F.when(F.col("_decodable"), F.coalesce("to_value", F.lit(""))).alias("value"),
        )
    )


def _with_mapped(kept: DataFrame, value_maps: DataFrame) -> DataFrame:
    """Rows with `_mapped`, the value of the report's computed column, looked up once per row."""
    maps = value_maps.select(F.col("map_name").alias("lookup_map"), F.col("from_value").alias("_src"), F.col("to_value"))
    source = J.string_value(J.member(F.col("_members"), F.col("lookup_key")))
    return (
        kept.withColumn("_src", source)
        .join(maps, ["lookup_map", "_src"], "left")
        .withColumn("_mapped", F.when(F.col("_decodable"), F.coalesce("to_value", F.lit(""))))
        .drop("_src", "to_value")
    )


def _is_lookup_column(key: Column) -> Column:
    return F.col("lookup_column").isNotNull() & (key == F.col("lookup_column"))


def wide_rows(kept: DataFrame, value_maps: DataFrame) -> DataFrame:
    """One row per kept row: report_id, entity_id, and its column names and cells in the report's order."""
    keys = F.coalesce(F.col("extract_keys"), F.array().cast("array<string>"))
    base = F.array("json_data", F.date_format("dt_inclusion", "yyyy-MM-dd"), F.date_format("dt_exclusion", "yyyy-MM-dd"))
    extra = F.transform(keys, lambda k: F.when(_is_lookup_column(k), F.col("_mapped")).otherwise(member_cell(k)))
    return _with_mapped(kept, value_maps).select(
        "report_id", "entity_id", F.concat(F.array(*map(F.lit, BASE_LABELS)), keys).alias("names"), F.concat(base, extra).alias("cells")
    )


def long_cells(rows: DataFrame) -> DataFrame:
    """Wide rows with one row for each cell: report_id, entity_id, position, column_name, cell."""
    return rows.select("report_id", "entity_id", F.posexplode(F.arrays_zip("names", "cells")).alias("i", "c")).select(
        "report_id", "entity_id", (F.col("i") + 1).alias("position"), F.col("c.names").alias("column_name"), F.col("c.cells").alias("cell")
    )


def row_counts(rows: DataFrame, specs: DataFrame) -> DataFrame:
    """Per report: kept rows, dropped rows, kept rows that do not decode, kept departed rows."""
    flagged = rows.withColumn("_drop", _dropped(rows))
    agg = flagged.groupBy("report_id").agg(
        F.sum(F.when(~F.col("_drop"), 1).otherwise(0)).cast("long").alias("rows"),
        F.sum(F.when(F.col("_drop"), 1).otherwise(0)).cast("long").alias("dropped"),
        F.sum(F.when(~F.col("_drop") & ~F.col("_decodable"), 1).otherwise(0)).cast("long").alias("undecodable"),
        F.sum(F.when(~F.col("_drop") & F.col("dt_exclusion").isNotNull(), 1).otherwise(0)).cast("long").alias("departed"),
    )
    zero = F.lit(0).cast("long")
    return specs.select("report_id", "dataset").join(agg, "report_id", "left").select(
        "report_id",
        "dataset",
        *[F.coalesce(c, zero).alias(c) for c in ("rows", "dropped", "undecodable", "departed")],
    )


# ------------------------------------------------------------------------- caller code


def _payload_dict(text: str | None) -> dict | None:
    """The payload as a dict for callbacks: objects as dicts, JSON null as an empty dict,
    anything else None (the caller is not run)."""
    if text is None:
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    if value is None:
        return {}
    return value if isinstance(value, dict) else None


def python_filter(fn: Callable[[dict], bool]) -> Callable[[Column], Column]:
    """Wrap a Python predicate over the payload dict as an Arrow-batched boolean UDF.

    Rows whose payload does not decode to an object (or JSON null) are kept without calling
    `fn`; the guard sits inside the UDF because Spark does not short-circuit around UDF calls.
    """

    @F.pandas_udf(T.BooleanType())
    def keep(texts: pd.Series) -> pd.Series:
        out = []
        for t in texts:
            d = _payload_dict(t)
            out.append(True if d is None else bool(fn(d)))
        return pd.Series(out, dtype=bool)

    return lambda payload: keep(payload)


def python_cell(fn: Callable[[dict], Any]) -> Callable[[Column], Column]:
    """Wrap a Python function from payload dict to cell value as an Arrow-batched string UDF.

    Payloads that do not decode give NULL without calling `fn`; non-string results are written
    as JSON text.
    """

    @F.pandas_udf(T.StringType())
    def cell(texts: pd.Series) -> pd.Series:
        out = []
        for t in texts:
            d = _payload_dict(t)
            if d is None:
                out.append(None)
                continue
            v = fn(d)
            out.append(v if isinstance(v, str) or v is None else json.dumps(v, ensure_ascii=False))
        return pd.Series(out, dtype=object)

    return lambda payload: cell(payload)


def filter_with(rows: DataFrame, keep: Column | Callable[[dict], bool]) -> DataFrame:
    """Keep rows by a Column predicate or a Python predicate over the payload."""
    if callable(keep) and not isinstance(keep, Column):
        return rows.filter(python_filter(keep)(F.col("json_data")))
    return rows.filter(keep)


def apply_with(rows: DataFrame, name: str, fn: Column | Callable[[dict], Any]) -> DataFrame:
    """Add a computed column from a Column expression or a Python function over the payload."""
    if callable(fn) and not isinstance(fn, Column):
        return rows.withColumn(name, python_cell(fn)(F.col("json_data")))
    return rows.withColumn(name, fn)


# ------------------------------------------------------------------------- export


def unique_names(names: list[str]) -> list[str]:
    """File column names: repeated names get a numeric suffix, since file writers refuse
    duplicate (or case-insensitively equal) column names."""
    seen: dict[str, int] = {}
    out = []
    for n in names:
        k = n.lower()
        seen[k] = seen.get(k, 0) + 1
        out.append(n if seen[k] == 1 else f"{n} ({seen[k]})")
    return out


def write_sheets(rows: DataFrame, header: list[str], n_rows: int, path: str) -> None:
    """Write the `cells` of wide rows as CSV files that begin with the header and fit one spreadsheet sheet each.

    The header is written as a row of its own, because Spark's writers refuse repeated column names.
    No file is empty: as many tasks write as there are sheets.
    """
    names = F.array(*map(F.lit, header))
    if n_rows:
        sheets = -(-n_rows // SHEET_ROWS)
        rows = rows.coalesce(1) if sheets == 1 else rows.repartition(sheets)
        nth_of_task = F.monotonically_increasing_id() % (1 << 33)
        lines = rows.select(F.when(nth_of_task % SHEET_ROWS == 0, F.array(names, "cells")).otherwise(F.array("cells")).alias("lines"))
    else:
        lines = rows.sparkSession.range(1, numPartitions=1).select(F.array(names).alias("lines"))
    table = lines.select(F.explode("lines").alias("line")).select(*[F.col("line")[i].alias(f"c{i}") for i in range(len(header))])
    _csv_writer(table, SHEET_ROWS + 1, header=False).csv(path)


def export_reports(rows: DataFrame, layout_rows: DataFrame, folder: str, fmt: str = "csv", parallel_writes: int = 8) -> DataFrame:
    """Write every report to `<folder>/report_<report_id>`, one folder per report.

    `rows` are wide rows, best read from a table partitioned by report_id: each report is then one
    narrow job over its own partition. Headers come from the report definitions (a fixed, small
    table), so a report without rows still gets one. Returns one row per report: its id, folder and
    number of rows.
    """
    spark = rows.sparkSession
    headers: dict[int, list[str]] = {}
    for r in layout_rows.orderBy("report_id", "position").collect():
        headers.setdefault(int(r["report_id"]), []).append(r["column_name"])
    counts = {r["report_id"]: r["count"] for r in rows.groupBy("report_id").count().collect()}

    def write_one(rid: int) -> tuple[int, str, int]:
        own, names, n = rows.filter(F.col("report_id") == rid), headers[rid], counts.get(rid, 0)
        path = f"{folder.rstrip('/')}/report_{rid}"
        if fmt == "csv":
            write_sheets(own, names, n, path)
        else:
            write_report(own.select(*[F.col("cells")[i].alias(name) for i, name in enumerate(unique_names(names))]), path, fmt)
        return rid, path, n

    # The per-report jobs are independent; a few run at once so small reports share the cluster.
    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        done = list(pool.map(write_one, sorted(headers)))
    return spark.createDataFrame(done, "report_id BIGINT, path STRING, rows BIGINT")


def export_view(
    spark: SparkSession,
    view: str,
    folder: str,
    columns: Sequence[str] = (),
    keep: Callable[[dict], bool] | None = None,
    compute: Mapping[str, Callable[[dict], Any]] | None = None,
    fmt: str = "csv",
) -> DataFrame:
    """Read a published lifecycle by name, filter and widen it with caller code, and write it to `folder`.

    `keep` and the functions of `compute` get the payload as a dict. A column comes from its function
    if it has one, else from the payload member of that name. Payloads that are no objects are kept
    with empty columns. Returns the written rows: entity_id, json_data, both dates, then the columns.
    """
    own = {name: fn for name, fn in (compute or {}).items() if name in columns}
    rows = _parsed(spark.table(view)).withColumn("_called", payload_functions(keep, own)("json_data")).filter("_called.keep")
    place = {name: i for i, name in enumerate(own)}
    cells = [F.col("_called.cells")[place[c]] if c in own else member_cell(F.lit(c)) for c in columns]
    names = unique_names(["entity_id", "json_data", "dt_inclusion", "dt_exclusion", *columns])
    result = written(rows.select(*names[:4], *(cell.alias(name) for cell, name in zip(cells, names[4:]))), "report-rows")
    labels = unique_names([*BASE_LABELS, *columns])
    write_report(result.drop("entity_id").toDF(*labels), folder, fmt)
    return result


def _csv_writer(df: DataFrame, rows_per_file: int, header: bool) -> DataFrameWriter:
    return (
        df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).option("header", header).option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    )


def write_report(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write one report folder; CSV parts carry a header and fit one spreadsheet sheet each."""
    if fmt == "csv":
        _csv_writer(df, SHEET_ROWS, header=True).csv(path)
    elif fmt in ("parquet", "json"):
        df.write.mode("overwrite").option("maxRecordsPerFile", SHEET_ROWS).format(fmt).save(path)
    else:
        raise ValueError(f"unknown report format {fmt!r}")
