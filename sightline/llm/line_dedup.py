"""Removing line runs that an earlier document, or an earlier place in the same one, already holds.

The corpus is read as sequences of line ids, blank lines left out. Prefix doubling ranks every
position by the lines that follow it: first by one line, then by two, four and so on, each time
numbering the sorted pairs of the ranks before. Positions of equal rank form an interval of the
suffix array whose common prefix has that many lines. Doubling goes on until no rank repeats, so
every position ends in the interval with its longest common prefix of these lengths. Neighbouring
positions whose first copies are neighbours too belong to one run, which is read off as a whole.

A line can also repeat between lines that don't. Such a run of one is told from a chance repeat by
the number of documents that hold the line, or by its length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.tables import stored

MIN_LINES = 2
LONG_LINE = 20  # words; such a line doesn't repeat by chance
MIN_DOCS = 4  # nor does a line of any length that this many documents hold


def _is_long(line: Column, words: int) -> Column:
    return F.size(F.split(F.trim(line), r"[\x20\x09-\x0D]+")) >= words


def _ranked(rows: DataFrame, key: list[str]) -> DataFrame:
    """Replace the key columns by `rank`, their place in sorted order; drop positions nothing else equals.

    Only keys that occur twice or more are sorted and numbered. The numbers grow with the keys but
    leave gaps. They are written out, so every later reader sees the same ones.
    """
    keys = [F.col(c).alias(f"key_{i}") for i, c in enumerate(key)]
    rows = rows.select("doc_id", "pos", *keys)
    key = [f"key_{i}" for i in range(len(keys))]
    counts = rows.groupBy(*key).agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "pos")).alias("first"))
    ranks = stored(counts.filter("n > 1").orderBy(*key).withColumn("rank", F.monotonically_increasing_id()), "line-ranks")
    return stored(rows.join(ranks, key).select("doc_id", "pos", "rank", "first"), "line-suffixes")


def _extended(ranked: DataFrame, by: int) -> DataFrame:
    """Pair each position's rank with the rank `by` lines further on, where that is repeated too."""
    order = Window.partitionBy("doc_id").orderBy("pos")
    return ranked.select(
        "doc_id", "pos", "rank", F.when(F.lead("pos", by).over(order) == F.col("pos") + by, F.lead("rank", by).over(order)).alias("next")
    ).filter("next IS NOT NULL")


def numbered_lines(docs: DataFrame, long_line: int = LONG_LINE) -> DataFrame:
    """(doc_id, pos, line, id, long): the lines that aren't blank; `pos` counts these only, `line` all, from 0."""
    lines = F.filter(
        F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("line"), line.alias("text"))),
        lambda x: F.trim(F.translate(x["text"], "\t\r\x0b\x0c", "    ")) != "",
    )
    rows = docs.select(
        "doc_id", F.posexplode(F.transform(lines, lambda x: F.struct(x["line"], F.unhex(F.md5(x["text"])).alias("id"), _is_long(x["text"], long_line).alias("long")))),
    ).select("doc_id", "pos", "col.*")
    return stored(rows, "lines")


def _later(ranked: DataFrame) -> DataFrame:
    return ranked.filter(F.struct("doc_id", "pos") != F.col("first"))


def repeated_runs(single: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """(doc_id, start, end, first_doc, first_start): the runs of `min_lines` or more that an earlier place holds.

    `single` has the ranks of single lines. A run covers the positions from `start` up to `end`, which
    is left out, and equals the lines from `first_start` on in `first_doc`. It can't be continued along
    that copy, and none lies inside another.
    """
    ranked, length, found = single, 1, []
    while not found or not ranked.isEmpty():
        if length >= min_lines:
            found.append(_later(ranked).select("doc_id", "pos", "first", F.lit(length).alias("length")))
        step = length if length >= min_lines else min(length, min_lines - length)
        ranked, length = _ranked(_extended(ranked, step), ["rank", "next"]), length + step

    # One shuffle by document serves all that follows.
    by_doc = Window.partitionBy("doc_id")
    in_order = by_doc.orderBy("pos", F.desc("length"))
    prefixes = reduce(DataFrame.unionByName, found)
    longest = prefixes.withColumn("above", F.lag("pos").over(in_order)).filter("above IS NULL OR above <> pos")
    before = F.lag(F.struct("pos", "first")).over(by_doc.orderBy("pos"))
    goes_on = (
        (before["pos"] == F.col("pos") - 1)
        & (before["first"]["doc_id"] == F.col("first.doc_id"))
        & (before["first"]["pos"] == F.col("first.pos") - 1)
    )
    runs = (
        longest.withColumn("new", F.when(goes_on, 0).otherwise(1))
        .withColumn("run", F.sum("new").over(by_doc.orderBy("pos")))
        .groupBy("doc_id", "run")
        .agg(F.min("pos").alias("start"), F.max(F.col("pos") + F.col("length")).alias("end"), F.min("first").alias("first"))
    )
    earlier = by_doc.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    return (
        runs.withColumn("reached", F.max("end").over(earlier))
        .filter("reached IS NULL OR end > reached")
        .select("doc_id", "start", "end", F.col("first.doc_id").alias("first_doc"), F.col("first.pos").alias("first_start"))
    )


def repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, long_line: int = LONG_LINE, min_docs: int = MIN_DOCS
) -> DataFrame:
    """(doc_id, line): every line, counted from 0, inside a later copy of a run of `min_lines` or more.

    A single line is a run too if at least `min_docs` documents hold it or it has at least
    `long_line` words.
    The first copy is the one with the smallest doc_id, then the earliest in its document, so the
    first occurrence of every line stays. Lines compare by a 128-bit digest.
    """
    rows = numbered_lines(docs, long_line)
    ranked = _ranked(rows, ["id"])
    repeated = _later(ranked).select("doc_id", "pos", "rank")
    holders = ranked.groupBy("rank").agg(F.count_distinct("doc_id").alias("n"))
    common = stored(holders.filter(F.col("n") >= min_docs).select("rank"), "common-lines")
    alone = repeated.join(rows.filter("long"), ["doc_id", "pos"], "left_semi").unionByName(
        repeated.join(common, "rank", "left_semi")
    ).select("doc_id", "pos")
    runs = repeated_runs(ranked, min_lines)
    covered = runs.select("doc_id", F.explode(F.sequence("start", F.col("end") - 1)).alias("pos")).unionByName(alone)
    return rows.join(covered.distinct(), ["doc_id", "pos"], "left_semi").select("doc_id", "line")


def drop_repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """The documents, all columns kept, with later copies of repeated line runs deleted from `text`.

    Blank lines never start, end or break a run, and are kept. A document whose every line is a
    later copy keeps its row, with its blank lines or an empty text. Null texts stay null. Rows
    that repeat a doc_id are read as one document with interleaved lines.
    """
    by_doc = Window.partitionBy("doc_id").orderBy("line")
    gone = repeated_lines(docs, min_lines)
    # Kept stretches of a document lie between neighbouring removed lines.
    kept = (
        gone.withColumn("from", F.coalesce(F.lag("line").over(by_doc) + 1, F.lit(0)))
        .groupBy(F.col("doc_id").alias("__id"))
        .agg(
            F.array_sort(F.collect_list(F.when(F.col("from") < F.col("line"), F.struct("from", F.col("line").alias("to"))))).alias("__kept"),
            (F.max("line") + 1).alias("__tail"),
        )
    )
    lines = F.split("text", "\n")
    spans = F.concat("__kept", F.array(F.struct(F.col("__tail").alias("from"), F.size(lines).alias("to"))))
    text = F.array_join(
        F.flatten(F.transform(spans, lambda s: F.slice(lines, s["from"] + 1, s["to"] - s["from"]))), "\n"
    )
    joined = docs.join(kept, docs["doc_id"] == F.col("__id"), "left")
    return joined.select(
        *[F.when(F.col("__id").isNull(), docs[c]).otherwise(text).alias(c) if c == "text" else docs[c] for c in docs.columns]
    )
