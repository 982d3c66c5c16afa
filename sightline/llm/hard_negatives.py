"""Hard negatives for embedding training: rows of another label that score almost as well as a positive.

Inner products become distances: with one more dimension, every vector is as long as the longest, and
a greater product means a smaller distance to the query. A window of scores is then an annulus around
the query.

Vectors lie in a multiway hyperplane tree. Each node has several split points, and a vector belongs to
the closest. Each split point keeps the least and greatest distance to the vectors of every sibling, and
a sibling is skipped if this range misses the query's annulus as seen from the split point. The top
node divides the whole table into cells; each task builds the tree below it for a block of a cell, down
to leaves that are compared in full. Results are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.tables import stored

SCALE = 256
CELLS = 16
BLOCK_ROWS = 8192
QUERIES_AT_ONCE = 20_000
SPLITS = 8
LEAF_ROWS = 256
LOWEST, HIGHEST = -(1 << 62), 1 << 62


def quantised(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, label, values) with components as floor(scale * x), of rows without a null or non-finite part."""
    x = lambda v: v.cast("double")
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(x(v)) & (F.abs(x(v)) < float("inf")))
    values = F.transform("embedding", lambda v: F.floor(x(v) * scale).cast("long")).alias("values")
    known = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite
    return vectors.filter(known).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), values)


def matrix(values: pa.Array, width: int) -> np.ndarray:
    """Lists as the rows of a table, filled up with zeros."""
    sizes = np.asarray(values.value_lengths())
    table = np.zeros((len(values), width), np.int64)
    table[np.arange(width) < sizes[:, None]] = np.asarray(values.flatten())
    return table


class Node:
    """Split points, the ranges of distances from each to every child's vectors, and the child of each vector."""

    def __init__(self, points: np.ndarray, reach: float):
        self.points, self.reach = points.astype(float), reach
        self.norms = (self.points**2).sum(axis=1)
        self.heights = np.sqrt(np.maximum(0, reach - self.norms))

    def distances(self, vectors: np.ndarray, stored_too: bool) -> np.ndarray:
        """Distances of vectors to the split points; a stored vector has a height of its own, a query has none."""
        vectors = vectors.astype(float)
        norms = (vectors**2).sum(axis=1)
        heights = np.sqrt(np.maximum(0, self.reach - norms)) if stored_too else np.zeros(len(vectors))
        apart = norms[:, None] + self.norms - 2 * vectors @ self.points.T + (heights[:, None] - self.heights) ** 2
        return np.sqrt(np.maximum(0, apart))

    def reached(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray, least: np.ndarray, most: np.ndarray):
        """The closest split point of each query, and which children may hold vectors with scores from low to high."""
        own = self.distances(queries, False)
        norms = (queries.astype(float) ** 2).sum(axis=1)
        inner, outer = (np.sqrt(np.maximum(0, self.reach + norms - 2.0 * score)) for score in (high, low))
        slack = 1e-6 * (1 + np.sqrt(self.reach) + np.sqrt(norms))
        nearest = np.maximum(own - outer[:, None], inner[:, None] - own) - slack[:, None]
        farthest = own + outer[:, None] + slack[:, None]
        return own.argmin(axis=1), ((nearest[:, :, None] <= most) & (farthest[:, :, None] >= least)).all(axis=1)


class Search:
    """The k best rows of one block for each query, within its window of scores."""

    def __init__(self, ids, labels, vectors, query_ids, query_labels, queries, low, high, k: int, same_label: bool):
        self.ids, self.labels, self.query_ids, self.query_labels = ids, labels, query_ids, query_labels
        self.k, self.same_label = k, same_label
        bound = int(np.abs(vectors).max(initial=0)) * int(np.abs(queries).max(initial=0)) * vectors.shape[1]
        kind = np.float64 if bound < 1 << 53 else np.int64  # products of floats are faster, and exact up to here
        self.vectors, self.queries = vectors.astype(kind), queries.astype(kind)
        self.low, self.high = low.copy(), high
        self.scores = np.full((len(queries), k), LOWEST)
        self.found = np.full((len(queries), k), -1)
        self.reach = float((vectors.astype(float) ** 2).sum(axis=1).max(initial=0))
        self.visit(np.arange(len(ids)), np.arange(len(queries)))

    def visit(self, rows: np.ndarray, asked: np.ndarray) -> None:
        if not len(asked) or not len(rows):
            return
        if len(rows) <= LEAF_ROWS:
            return self.compare(rows, asked)
        node = Node(self.vectors[rows[np.linspace(0, len(rows) - 1, SPLITS).astype(int)]], self.reach)
        distances = node.distances(self.vectors[rows], True)
        child = distances.argmin(axis=1)
        parts = [np.flatnonzero(child == i) for i in range(SPLITS)]
        if max(map(len, parts)) == len(rows):  # equal vectors can't be split
            for i in range(0, len(rows), LEAF_ROWS):
                self.compare(rows[i : i + LEAF_ROWS], asked)
            return
        least = np.stack([distances[p].min(axis=0, initial=np.inf) for p in parts], axis=1)
        most = np.stack([distances[p].max(axis=0, initial=-np.inf) for p in parts], axis=1)
        home, _ = node.reached(self.queries[asked], self.low[asked], self.high[asked], least, most)
        for i, part in enumerate(parts):
            self.visit(rows[part], asked[home == i])
        for i, part in enumerate(parts):  # by now, most queries have a narrower window
            others = asked[home != i]
            _, reached = node.reached(self.queries[others], self.low[others], self.high[others], least, most)
            self.visit(rows[part], others[reached[:, i]])

    def compare(self, rows: np.ndarray, asked: np.ndarray) -> None:
        scores = self.queries[asked] @ self.vectors[rows].T
        wanted = (scores >= self.low[asked, None]) & (scores <= self.high[asked, None])
        wanted &= (self.labels[rows] == self.query_labels[asked, None]) == self.same_label
        wanted &= self.ids[rows] != self.query_ids[asked, None]
        q, r = np.nonzero(wanted)
        if not len(q):
            return
        changed = np.unique(q)
        query = np.concatenate([asked[q], np.repeat(asked[changed], self.k)])
        score = np.concatenate([scores[q, r].astype(np.int64), self.scores[asked[changed]].ravel()])
        found = np.concatenate([self.ids[rows[r]], self.found[asked[changed]].ravel()])
        order = np.lexsort((found, -score, query))
        query, score, found = query[order], score[order], found[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        best = place < self.k
        self.scores[query[best], place[best]] = score[best]
        self.found[query[best], place[best]] = found[best]
        self.low[asked[changed]] = np.maximum(self.low[asked[changed]], self.scores[asked[changed], -1])


class Index:
    """The vectors in cells around common split points, in blocks of bounded size."""

    def __init__(self, vectors: DataFrame):
        """`vectors` is a stored table of vec_id, label and values."""
        squares = F.aggregate("values", F.lit(0.0), lambda total, v: total + v.cast("double") * v)
        self.n, reach, self.width = vectors.agg(F.count("*"), F.max(squares), F.max(F.size("values"))).first()
        self.width = max(1, self.width or 0)
        splits = vectors.orderBy(F.xxhash64("vec_id"), "values").limit(CELLS).select("values").toArrow()["values"].combine_chunks()
        self.top = top = Node(matrix(splits, self.width), reach or 0.0)
        width = self.width

        def place(batches):
            for batch in batches:
                distances = top.distances(matrix(batch.column("values"), width), True)
                cells = pa.array(distances.argmin(axis=1).astype(np.int32))
                yield batch.append_column("cell", cells).append_column("distances", pa.array(list(distances), pa.list_(pa.float64())))

        placed = vectors.mapInArrow(place, "vec_id bigint, label bigint, values array<bigint>, cell int, distances array<double>")
        ends = [f(F.col("distances")[i]).alias(f"{name}{i}") for i in range(len(splits)) for name, f in (("least", F.min), ("most", F.max))]
        cells = placed.groupBy("cell").agg(F.count("*").alias("n"), *ends).collect()  # one row for each split point
        self.least, self.most = np.full((len(splits), len(splits)), np.inf), np.full((len(splits), len(splits)), -np.inf)
        self.parts = [0] * len(splits)
        for row in cells:
            self.least[:, row.cell] = [row[f"least{i}"] for i in range(len(splits))]
            self.most[:, row.cell] = [row[f"most{i}"] for i in range(len(splits))]
            self.parts[row.cell] = -(-row.n // BLOCK_ROWS)
        parts = F.array(*map(F.lit, self.parts or [1]))[F.col("cell")]
        self.rows = stored(placed.drop("distances").withColumn("part", F.pmod(F.xxhash64("vec_id"), parts).cast("int")), "cells")

    def search(self, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The k best rows of each query: anchor_id, of, vec_id, score and rank.

        `queries` is a stored table of anchor_id, of, label, values, low and high; anchor_id and of name
        a query. Only rows of its label take part, or only those of others, and never the anchor. Each
        query is first answered in its own cell, which narrows the window for all others.
        """
        key = ["anchor_id", "of"]
        order = Window.partitionBy(*key).orderBy(F.desc("score"), "vec_id")
        best = lambda found: found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        near = stored(best(self._answers(queries, True, k, same_label)), "near")
        full = near.filter(F.col("rank") == k).select(*key, F.col("score").alias("least"))
        narrower = queries.join(full, key, "left").withColumn("low", F.greatest("low", "least")).drop("least")
        return best(near.drop("rank").unionByName(self._answers(narrower, False, k, same_label)))

    def _answers(self, queries: DataFrame, home: bool, k: int, same_label: bool) -> DataFrame:
        """Answers from each query's own cell, or from all others that its window reaches."""
        top, least, most, parts, width = self.top, self.least, self.most, np.array(self.parts, np.int64), self.width
        groups = -(-queries.count() // QUERIES_AT_ONCE) or 1

        def route(batches):
            for batch in batches:
                low, high = (batch.column(c).to_numpy() for c in ("low", "high"))
                own, reached = top.reached(matrix(batch.column("values"), width), low, high, least, most)
                at_home = np.arange(len(parts)) == own[:, None]
                query, cell = np.nonzero(at_home if home else reached & ~at_home)
                each = parts[cell]
                part = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
                sent = batch.take(pa.array(np.repeat(query, each)))
                yield sent.append_column("cell", pa.array(np.repeat(cell, each).astype(np.int32))).append_column("part", pa.array(part.astype(np.int32)))

        columns = "anchor_id bigint, of bigint, label bigint, values array<bigint>, low bigint, high bigint"
        routed = queries.select("anchor_id", "of", "label", "values", "low", "high").mapInArrow(route, f"{columns}, cell int, part int")
        routed = routed.withColumn("group", F.pmod(F.xxhash64("anchor_id", "of"), F.lit(groups)).cast("int"))
        rows = self.rows.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))

        def answer(asked: pa.Table, block: pa.Table) -> pa.Table:
            number = lambda table, c: table[c].to_numpy()
            table = lambda t: matrix(t["values"].combine_chunks(), width) if t.num_rows else np.zeros((0, width), np.int64)
            found = Search(
                number(block, "vec_id"), number(block, "label"), table(block),
                number(asked, "anchor_id"), number(asked, "label"), table(asked), number(asked, "low"), number(asked, "high"), k, same_label,
            )
            q, place = np.nonzero(found.scores > LOWEST)
            return pa.table({
                "anchor_id": number(asked, "anchor_id")[q], "of": number(asked, "of")[q],
                "vec_id": found.found[q, place], "score": found.scores[q, place],
            })

        block = ["cell", "part", "group"]
        return routed.groupBy(*block).cogroup(rows.groupBy(*block)).applyInArrow(answer, "anchor_id bigint, of bigint, vec_id bigint, score bigint")


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = SCALE
) -> DataFrame:
    """Per anchor and positive, the best rows of another label that score at most as high as the positive.

    Both tables have vec_id, embedding and label. Scores are inner products of components rounded down
    to 1/scale. An anchor's positives are its best other rows of the same label; a negative scores at
    least `least_percent` of the positive, so positives that score below zero have none. Greater scores
    come first, then smaller ids. Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score. Rows with a null id, label, vector or component, or a component that isn't finite,
    take no part; shorter vectors count as filled up with zeros. Of anchors that share an id one is used.
    """
    index = Index(stored(quantised(vectors, scale), "vectors"))
    own = quantised(anchors, scale).groupBy(F.col("vec_id").alias("anchor_id")).agg(F.min(F.struct("values", "label")).alias("own"))
    own = stored(own.select("anchor_id", "own.*"), "anchors")
    every = own.withColumns({"of": F.lit(0).cast("long"), "low": F.lit(LOWEST), "high": F.lit(HIGHEST)})
    best = index.search(every, positives, True).select("anchor_id", F.col("vec_id").alias("of"), F.col("score").alias("high"))
    windows = best.filter("high >= 0").withColumn("low", F.expr(f"({least_percent} * high + 99) div 100"))
    queries = stored(windows.join(own, "anchor_id"), "windows")
    found = index.search(queries, negatives, False).join(queries.select("anchor_id", "of", "high"), ["anchor_id", "of"])
    return found.select(
        "anchor_id", F.col("of").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        F.col("high").alias("positive_score"), F.col("score").alias("negative_score"),
    )
