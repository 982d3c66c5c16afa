"""Exact duplicates by merging sorted runs of digests up a tree.

Documents are dealt into runs by their id. Each run is sorted and holds every digest once, with the
smallest id and the number of copies. Rounds then merge a fixed number of neighbouring runs into one:
their rows meet in sorted order, and of neighbours with one digest the smallest id stays. One run is
left in the end, itself spread over the cluster by digest.
The answer goes back down the same tree. In both directions a row meets at most `fan_in` others of
its digest, so a text that a third of all documents share never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.tables import bucket, partitions, stored

KEY = ["digest", "n_bytes"]


def digests(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, n_bytes) of every text with runs of ASCII white space made one space.

    Only runs that are not already a single space are rewritten. A null text counts as empty.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"\x20[\x20\x09-\x0D]+|[\x09-\x0D][\x20\x09-\x0D]*", " ")
    return docs.select("doc_id", text.alias("text")).select(
        "doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), F.octet_length("text").alias("n_bytes")
    )


def _merged(runs: DataFrame) -> DataFrame:
    """One sorted row per run and digest, with the smallest `first` and all copies counted.

    `first` is a struct, which Spark doesn't keep in hash tables: it sorts the rows by run and digest,
    before and after they move, and merges neighbours in one pass that holds a single group.
    """
    return runs.groupBy("run", *KEY).agg(F.min("first").alias("first"), F.sum("copies").alias("copies"))


def find_copies(docs: DataFrame, fan_in: int = 8) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    `keep_id` is the smallest doc_id among equal texts. Digests count as equal only if the texts'
    lengths agree too. Rows that repeat a doc_id are all returned and all counted. An empty table
    gives an empty result; other columns are ignored.
    """
    rounds = 1
    while fan_in**rounds < partitions(docs.sparkSession):
        rounds += 1
    rows = stored(digests(docs).withColumn("run", bucket("doc_id", fan_in**rounds)), "digests")

    level = rows.select("run", *KEY, F.struct("doc_id").alias("first"), F.lit(1).cast("long").alias("copies"))
    levels = []
    for _ in range(rounds):
        levels.append(stored(_merged(level), "runs"))
        level = levels[-1].withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
    levels.append(_merged(level))

    answer = levels.pop()
    for below in reversed(levels):
        parents = answer.withColumnRenamed("run", "parent")
        answer = (
            below.select("run", *KEY, F.floor(F.col("run") / fan_in).cast("int").alias("parent"))
            .join(parents, ["parent", *KEY])
            .drop("parent")
        )
    return rows.join(answer, ["run", *KEY]).select(
        rows["doc_id"],
        F.col("first.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (rows["doc_id"] == F.col("first.doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
