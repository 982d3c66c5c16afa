"""Exact search for the vectors with the greatest inner products, on a bit-sliced index.

The index holds the quantised components of a block of vectors as bitmaps: one per dimension and
binary digit, with one bit per vector. A query's inner products with the whole block are sums of
shifted slices, added with bitmap arithmetic. The greatest are found from the most significant
slice of the sums downward; vectors that tie for the last places are told apart by their ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.tables import stored

SCALE = 1024
BLOCK_ROWS = 1 << 16
QUERIES_AT_ONCE = 50_000


def quantised(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, values): every component as floor(scale * x). Vectors with a null or non-finite one are left out."""
    x = lambda v: v.cast("double")
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(x(v)) & (F.abs(x(v)) < float("inf")))
    values = F.transform("embedding", lambda v: F.floor(x(v) * scale).cast("long"))
    return vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select("vec_id", values.alias("values"))


def _matrix(values: pa.ListArray) -> np.ndarray:
    """The lists as rows of one table; shorter ones are filled up with zeros."""
    sizes = np.asarray(values.value_lengths())
    table = np.zeros((len(values), int(sizes.max(initial=0))), np.int64)
    table[np.arange(table.shape[1]) < sizes[:, None]] = np.asarray(values.flatten())
    return table


def build_index(vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Blocks of quantised vectors: ids in order, and per dimension its least value, digits and slices."""

    def pack(ids: np.ndarray, table: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(ids, kind="stable")
        table = table[order]
        least = table.min(axis=0, initial=0)
        digits = [int(x).bit_length() for x in (table - least).max(axis=0, initial=0)]
        padded = np.zeros((-(-len(ids) // 64) * 64, table.shape[1]), np.int64)
        padded[: len(ids)] = table - least
        slices = [np.packbits((padded[:, d] >> i) & 1).tobytes() for d, n in enumerate(digits) for i in range(n)]
        columns = ([ids[order].tolist()], [least.tolist()], [digits], [b"".join(slices)])
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()))],
            ["ids", "least", "digits", "slices"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            while batch.num_rows:
                room = block_rows - sum(b.num_rows for b in held)
                held.append(batch.slice(0, room))
                batch = batch.slice(room)
                if len(held[-1]) == room:
                    yield whole(held)
                    held = []
        if held:
            yield whole(held)

    def whole(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        return pack(table["vec_id"].to_numpy(), _matrix(table["values"].chunk(0)))

    return vectors.select(F.col("vec_id").cast("long"), "values").mapInArrow(
        run, "ids array<bigint>, least array<bigint>, digits array<int>, slices binary"
    )


def _added(columns: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Add bitmaps by weight: `columns[i]` holds those worth 2^i; the sums' slices come back, lowest first.

    Three bitmaps of a weight make one of the same weight and a carry, until one is left.
    """
    sums, i = [], 0
    while i < len(columns):
        column = columns[i]
        if len(column) > 1 and i + 1 == len(columns):
            columns.append([])
        while len(column) > 1:
            a, b = column.pop(), column.pop()
            odd = a ^ b
            if column:
                c = column.pop()
                columns[i + 1].append((a & b) | (odd & c))
                column.append(odd ^ c)
            else:
                columns[i + 1].append(a & b)
                column.append(odd)
        sums.append(column[0] if column else None)
        i += 1
    return sums


def _greatest(sums: list[np.ndarray], live: np.ndarray, k: int) -> np.ndarray:
    """Places of the k rows with the greatest sums among the live ones; ties go to earlier places."""
    count = lambda rows: int(np.bitwise_count(rows).sum())
    places = lambda rows: np.flatnonzero(np.unpackbits(rows.view(np.uint8)))
    sure, tied = np.zeros_like(live), live
    for part in reversed(sums):
        if part is None:
            continue
        above = sure | (tied & part)
        if count(above) > k:
            tied = tied & part
        else:
            sure, tied = above, tied & ~part
    return np.concatenate([places(sure), places(tied)[: k - count(sure)]])


def search_block(ids: np.ndarray, least: np.ndarray, digits: list[int], slices: bytes, query_id: int, query: np.ndarray, k: int):
    """The ids and scores of a block's k best rows for one query, leaving out rows with the query's own id."""
    n = -(-len(ids) // 64)
    maps = np.frombuffer(slices, np.uint64).reshape(-1, n)
    columns: list[list[np.ndarray]] = [[]]
    base, at = 0, 0
    for d, n_digits in enumerate(digits):
        weight = int(query[d]) if d < len(query) else 0
        base += weight * int(least[d])
        own = maps[at : at + n_digits]
        at += n_digits
        if weight < 0:  # count what is missing to the dimension's greatest possible value instead
            base += weight * ((1 << n_digits) - 1)
            own = ~own
        for shift in range(abs(weight).bit_length()):
            if abs(weight) >> shift & 1:
                for i in range(n_digits):
                    while len(columns) <= shift + i:
                        columns.append([])
                    columns[shift + i].append(own[i])
    live = np.zeros(64 * n, np.uint8)
    live[: len(ids)] = 1
    live[slice(*np.searchsorted(ids, [query_id, query_id + 1]))] = 0
    sums = _added(columns)
    rows = _greatest(sums, np.packbits(live).view(np.uint64), k)
    scores = np.full(len(rows), base, np.int64)
    for i, part in enumerate(sums):
        if part is not None:
            scores += (part.view(np.uint8)[rows >> 3] >> (7 - (rows & 7)) & 1).astype(np.int64) << i
    return ids[rows], scores


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, at_once: int = QUERIES_AT_ONCE) -> DataFrame:
    """For every query vector the k rows with the greatest integer inner products: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding. A query is compared with every row but those of its own
    id; with fewer than k others it gets them all, and ties go to the smaller vec_id. Vectors that
    are null or hold a null or non-finite component take no part; shorter vectors count as filled
    up with zeros. Of query rows with the same vec_id one is used, the smallest vector.

    The index is written once. Queries are sent to it in groups of about `at_once`, which bounds
    what the driver and each task hold.
    """
    index = stored(build_index(quantised(vectors)), "slices")
    asked = stored(quantised(queries).groupBy("vec_id").agg(F.min("values").alias("values")), "queries")
    groups = max(1, -(-asked.count() // at_once))
    found = None
    for group in range(groups):
        rows = asked.filter(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group).toArrow().combine_chunks()
        ids = rows["vec_id"].to_numpy()
        table = _matrix(rows["values"].chunk(0)) if len(ids) else np.zeros((0, 0), np.int64)
        part = index.mapInArrow(_searcher(ids, table, k), "query_id bigint, vec_id bigint, score bigint")
        found = part if found is None else found.unionAll(part)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )


def _searcher(query_ids: np.ndarray, queries: np.ndarray, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                ids, least = np.array(block["ids"], np.int64), np.array(block["least"], np.int64)
                for query_id, query in zip(query_ids.tolist(), queries):
                    got, scores = search_block(ids, least, block["digits"], block["slices"], query_id, query, k)
                    yield pa.RecordBatch.from_pydict(
                        {"query_id": np.full(len(got), query_id, np.int64), "vec_id": got, "score": scores}
                    )

    return run
