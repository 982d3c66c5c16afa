"""A quality classifier: a generalised additive model with pairwise interactions.

Cyclic boosting fits shallow trees to one feature at a time and adds them into that feature's
lookup table; then pairs of features that explain what is left get tables of their own. A score is
the sum of one table entry per feature and pair, so it can be read off feature by feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from sightline.llm.batches import SPACE, flat, runs, slices, span_hashes

TRAINING_ROWS = 20_000
BINS = 32
ROUNDS = 120
PAIRS = 6
RATE = 0.15
THRESHOLD = 0.3

FEATURES = (
    "words", "bytes_per_word", "words_per_line", "capitals", "other_letters", "digits", "points", "symbols",
    "commonest_symbol", "words_with_symbols", "words_without_letters", "repeated_words", "distinct_words", "repeated_lines",
)

_CODES = np.arange(256)
_CAPITAL = (_CODES >= 65) & (_CODES <= 90)
_SMALL = (_CODES >= 97) & (_CODES <= 122)
_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_POINT = np.isin(_CODES, list(b".,;:'\"-()?"))
_SYMBOL = (_CODES > 32) & (_CODES < 127) & ~_CAPITAL & ~_SMALL & ~_DIGIT & ~_POINT
# What a word can hold: 1 a symbol, 2 a letter.
_KINDS = (_SYMBOL + 2 * (_CAPITAL | _SMALL | (_CODES > 127))).astype(np.uint8)


def features(texts: pa.Array) -> np.ndarray:
    """A row of `FEATURES` per text, mostly shares between 0 and 1; all 0 for a null or empty text."""
    data, borders = flat(texts)
    n = len(borders) - 1
    bytes_of = [data[a:b] for a, b in zip(borders[:-1].tolist(), borders[1:].tolist())]
    counts = np.array([np.bincount(x, minlength=256) for x in bytes_of], float).reshape(n, 256)
    starts, ends = runs(~SPACE[data], borders)
    line_starts, line_ends = runs(data != 10, borders)
    hashes = span_hashes(data, np.concatenate([starts, line_starts]), np.concatenate([ends, line_ends]))
    word, line = hashes[: len(starts)], hashes[len(starts) :]
    of, line_of = (np.searchsorted(borders, x, side="right") - 1 for x in (starts, line_starts))
    kinds = np.bitwise_or.reduceat(_KINDS[data], starts) if len(starts) else np.zeros(0, np.uint8)
    repeated = np.zeros(len(word), bool)
    repeated[1:] = (word[1:] == word[:-1]) & (of[1:] == of[:-1])
    per_text = lambda owners: np.bincount(owners, minlength=n).astype(float)

    def distinct(values: np.ndarray, owners: np.ndarray) -> np.ndarray:
        keys = np.sort((owners.astype(np.uint64) << np.uint64(40)) | (values >> np.uint64(24)))
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        return per_text((keys[new] >> np.uint64(40)).astype(np.int64))

    share = lambda part, whole: part / np.maximum(whole, 1)
    size, words, lines = np.diff(borders).astype(float), per_text(of), per_text(line_of)
    return np.stack(
        [
            np.log1p(words),
            share(size, words),
            np.log1p(share(words, lines)),
            share(counts[:, _CAPITAL].sum(axis=1), size),
            share(counts[:, 128:].sum(axis=1), size),
            share(counts[:, _DIGIT].sum(axis=1), size),
            share(counts[:, _POINT].sum(axis=1), words),
            share(counts[:, _SYMBOL].sum(axis=1), size),
            share(counts[:, _SYMBOL].max(axis=1), size),
            share(per_text(of[kinds & 1 > 0]), words),
            share(per_text(of[kinds & 2 == 0]), words),
            share(per_text(of[repeated]), words),
            share(distinct(word, of), words),
            share(lines - distinct(line, line_of), lines),
        ],
        axis=1,
    )


@dataclass
class Model:
    """Bin edges per feature, a table per feature, and a table per pair of features."""

    edges: list[np.ndarray]
    start: float = 0.0
    single: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(self.edges)], axis=1)

    def logits(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(len(bins), self.start)
        for k, table in enumerate(self.single):
            total += table[bins[:, k]]
        for (a, b), table in self.pairs.items():
            total += table[bins[:, a], bins[:, b]]
        return total

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.logits(self.bins(x))))


def _worth(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _cut(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """The gain of the best cut of a row of bins in two, and the first bin after it."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gain = _worth(left_g, left_h) + _worth(g.sum() - left_g, h.sum() - left_h) - _worth(g.sum(), h.sum())
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (0.0, 0)


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """A shallow tree over the bins of one feature, as the value it gives each bin."""
    gain, at = _cut(g, h) if depth else (0.0, 0)
    if gain <= 1e-9:
        return np.full(len(g), g.sum() / (h.sum() + 1.0))
    return np.concatenate([_tree(g[:at], h[:at], depth - 1), _tree(g[at:], h[at:], depth - 1)])


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """A tree that cuts the first feature, then the second on either side; with its gain."""
    best, value = 0.0, np.full(g.shape, g.sum() / (h.sum() + 1.0))
    above_g, above_h = np.cumsum(g, axis=0), np.cumsum(h, axis=0)
    for at in range(1, len(g)):
        halves = [(above_g[at - 1], above_h[at - 1]), (above_g[-1] - above_g[at - 1], above_h[-1] - above_h[at - 1])]
        gain = sum(_cut(*x)[0] + _worth(x[0].sum(), x[1].sum()) for x in halves) - _worth(g.sum(), h.sum())
        if gain > best:
            best = gain
            rows = [_tree(*x, depth=1) for x in halves]
            value = np.concatenate([np.tile(rows[0], (at, 1)), np.tile(rows[1], (len(g) - at, 1))])
    return best, value


def train(x: np.ndarray, y: np.ndarray) -> Model:
    """Fit feature tables in turn, over and over, then the tables of the most useful pairs.

    With no rows, or one class only, the model gives every text the share of good rows it saw,
    drawn a little towards one half.
    """
    model = Model([np.unique(np.quantile(x[:, k], np.arange(1, BINS) / BINS)) if len(x) else np.zeros(0) for k in range(len(FEATURES))])
    good = (y.sum() + 1) / (len(y) + 2)
    model.start = float(np.log(good / (1 - good)))
    sizes = [len(e) + 1 for e in model.edges]
    model.single = [np.zeros(s) for s in sizes]
    if len(np.unique(y)) < 2:
        return model
    bins, logits = model.bins(x), np.full(len(y), model.start)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-logits))
        return y - p, p * (1 - p)

    for _ in range(ROUNDS):
        for k, table in enumerate(model.single):
            g, h = (np.bincount(bins[:, k], v, sizes[k]) for v in slopes())
            step = RATE * _tree(g, h)
            table += step
            logits += step[bins[:, k]]

    def pair_sums(a: int, b: int) -> list[np.ndarray]:
        cell = bins[:, a] * sizes[b] + bins[:, b]
        return [np.bincount(cell, v, sizes[a] * sizes[b]).reshape(sizes[a], sizes[b]) for v in slopes()]

    gains = {pair: _pair_tree(*pair_sums(*pair))[0] for pair in combinations(range(len(sizes)), 2)}
    model.pairs = {(a, b): np.zeros((sizes[a], sizes[b])) for a, b in sorted(gains, key=gains.get)[-PAIRS:]}
    for _ in range(ROUNDS // 4):
        for (a, b), table in model.pairs.items():
            step = RATE * _pair_tree(*pair_sums(a, b))[1]
            table += step
            logits += step[bins[:, a], bins[:, b]]
    return model


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Fit on at most `rows` labelled documents, chosen by a hash of their id.

    `labels` has doc_id and quality (1 for good). The chosen labels are bounded and broadcast to
    the scan of the texts. Rows without a label or without a document are not used.
    """
    usable = labels.filter("quality IS NOT NULL AND doc_id IS NOT NULL")
    ids = usable.agg(F.count_distinct("doc_id")).first()[0]
    # A bound on the hash leaves a few more ids than wanted, so the exact choice sorts few rows at any size.
    share = min(1.0, (rows + 10 * rows**0.5 + 100) / max(1, ids))
    chosen = (
        usable.filter(F.xxhash64("doc_id") <= F.lit(min(2**63 - 1, int(share * 2**64) - 2**63)))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("__quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = pa.array(list(features(part.column("text"))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([rows, part.column("__quality").cast(pa.int32())], ["x", "y"])

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "__quality")
    table = sample.mapInArrow(run, "x array<double>, y int").toArrow()
    x = np.array(table["x"].to_pylist(), float).reshape(-1, len(FEATURES))
    order = np.lexsort(x.T)  # the fit doesn't depend on the order in which rows arrive
    return train(x[order], table["y"].to_numpy()[order].astype(float))


def score(docs: DataFrame, model: Model, column: str = "score") -> DataFrame:
    """The documents with a new column: how likely each text is good, from 0 to 1.

    Null and empty texts get a score like any other. A column of the same name is replaced.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    rest = docs.drop(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            values = pa.array(shipped.value.score(features(part.column("text"))), pa.float64())
            yield pa.RecordBatch.from_arrays([*part.columns, values], [*part.schema.names, column])

    return rest.mapInArrow(run, StructType([*rest.schema, StructField(column, DoubleType())]))


def drop_poor(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents, all columns kept, that score at least the threshold after a fit on the labels."""
    scored = score(docs, fit(docs, labels), "__quality_score")
    return scored.filter(F.col("__quality_score") >= threshold).drop("__quality_score")
