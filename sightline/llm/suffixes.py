"""Removing bytes that lie in a long string which also occurs elsewhere in the corpus.

Whether a string repeats is read off a Burrows-Wheeler transform. Backward extension, breadth
first, goes from the intervals of all strings of one length to those one byte longer, and so meets
the common prefixes of neighbouring suffixes by increasing value. It stops at the minimum length:
suffixes that are still together share at least that much.

No single machine could transform the whole corpus, so the strings are first dealt out. Each string
of the minimum length picks an anchor, the shorter gram in it with the least hash; equal strings
pick equal anchors. Stretches of neighbouring strings with one anchor are cells, and only cells that
meet at an anchor are transformed together. Equal cells are counted instead of compared. An anchor
with too many different cells for one task splits them by longer grams, as often as needed. Cells
that hold their anchor's gram at several places are first cut into parts with one place each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.batches import flat, slices, window_hashes
from sightline.llm.tables import stored

MIN_BYTES = 400
GRAM = 64
BLOCK_BYTES = 1 << 21
TASK_BYTES = 1 << 25


def suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of a text of symbols below 511 in order, and which differ from the one before within 7 symbols.

    Ranks by the first symbols double in length each time; only suffixes that still tie are sorted.
    """
    n, width = len(text), 7
    padded = np.concatenate([text.astype(np.uint64) + np.uint64(1), np.zeros(width, np.uint64)])
    key = np.zeros(n, np.uint64)
    for i in range(width):
        key = (key << np.uint64(9)) | padded[i : i + n]
    order = np.argsort(key, kind="stable")
    new = np.ones(n, bool)
    new[1:] = key[order[1:]] != key[order[:-1]]
    early = new.copy()
    heads = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank = np.empty(n + 1, np.int64)
    rank[order], rank[n] = heads, -1
    while True:
        tied = np.flatnonzero(~new | ~np.append(new[1:], True))
        if not len(tied):
            return order, early
        suffixes = order[tied]
        first, then = rank[suffixes], rank[np.minimum(suffixes + width, n)]
        by = np.argsort(first * (n + 1) + then + 1, kind="stable")
        suffixes, first, then = suffixes[by], first[by], then[by]
        order[tied] = suffixes
        fresh = np.ones(len(tied), bool)
        fresh[1:] = (first[1:] != first[:-1]) | (then[1:] != then[:-1])
        new[tied] = fresh
        rank[suffixes] = np.maximum.accumulate(np.where(fresh, tied, 0))
        width *= 2


def long_prefixes(text: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in order, and which share fewer than `least` (8 or more) symbols with the one before.

    Symbol 0 separates texts; strings with it aren't followed.
    """
    order, apart = suffix_array(text)
    n = len(text)
    before = text[order - 1].astype(np.int64)
    back = np.empty(n, np.int64)
    back[np.argsort(before, kind="stable")] = np.arange(n)  # where the suffix one symbol longer stands
    apart = np.append(apart, True)
    low = np.flatnonzero(apart[:-1])
    high = np.append(low[1:], n)
    for _ in range(7, least):
        wide = high - low > 1
        single = low[~wide]
        single = back[single[before[single] > 0]]
        low, size = low[wide], (high - low)[wide]
        interval = np.repeat(np.arange(len(low)), size)
        at = np.arange(len(interval)) - np.repeat(np.cumsum(size) - size, size) + low[interval]
        at, interval = at[before[at] > 0], interval[before[at] > 0]
        _, first, count = np.unique(interval * 512 + before[at], return_index=True, return_counts=True)
        low = np.concatenate([single, back[at[first]]])
        high = np.concatenate([single + 1, back[at[first]] + count])
        new = ~apart[high]
        low, high = low[new], high[new]
        if not len(low):
            break
        apart[high] = True
    return order, apart[:-1]


def repeated_strings(texts: list[bytes], copies: np.ndarray, least: int) -> list[np.ndarray]:
    """For each text, which of its strings of length `least` occur twice or more, copies of texts counted."""
    sizes = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(sizes)
    symbols = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.uint16) + 1
    symbols[ends - 1] = 0
    order, apart = long_prefixes(symbols, least)
    of = np.repeat(np.arange(len(texts)), sizes)[order]
    heads = np.flatnonzero(apart)
    often = np.add.reduceat(copies[of], heads) > 1
    repeated = np.zeros(len(symbols), bool)
    repeated[order] = np.repeat(often, np.diff(np.append(heads, len(order))))
    return [repeated[end - size : max(end - size, end - least)] for end, size in zip(ends.tolist(), sizes.tolist())]


def _spans(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true marks."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marks, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _places(hashes: np.ndarray, span: int) -> np.ndarray:
    """For every run of `span` hashes the place of the least one, the last of equal ones."""
    n = len(hashes) - span + 1
    low = np.uint64((1 << 31) - 1)
    keys = (hashes & ~low) | (low - np.arange(len(hashes), dtype=np.uint64))
    keys = np.append(keys, np.full(-len(keys) % span, ~np.uint64(0))).reshape(-1, span)
    ahead = np.minimum.accumulate(keys, axis=1).ravel()[span - 1 :][:n]
    behind = np.minimum.accumulate(keys[:, ::-1], axis=1)[:, ::-1].ravel()[:n]
    return (low - (np.minimum(ahead, behind) & low)).astype(np.int64)


def anchors(data: np.ndarray, borders: np.ndarray, least: int, gram: int) -> tuple[np.ndarray, ...]:
    """Stretches of strings of length `least` with one anchor: first and last start, anchor place and hash.

    No string crosses a border. Of equal hashes in a string the last is its anchor. Stretches whose
    neighbouring anchors are equal grams, as in periodic texts, are one; its anchor place is -1.
    """
    span = least - gram + 1
    hashes = window_hashes(data, gram)
    n = len(hashes) - span + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    place = _places(hashes, span)
    inside = np.repeat(borders[1:], np.diff(borders))[:n] - np.arange(n) >= least
    new = np.ones(n, bool)
    new[1:] = (hashes[place[1:]] != hashes[place[:-1]]) | ~inside[:-1]
    starts_text = borders[(borders > 0) & (borders < n)]
    new[starts_text] = True
    new &= inside
    first = np.flatnonzero(new)
    stop = np.flatnonzero(np.append(new[1:] | ~inside[1:], True) & inside)
    place_of = np.where(place[first] == place[stop], place[first], -1)
    return first, stop, place_of, hashes[place[first]]


CELL = "owner string, start bigint, anchor bigint, place int, gram int, copies bigint, bytes binary"


def _cells(docs: DataFrame, least: int, gram: int) -> DataFrame:
    """The cells of anchors that occur twice or more, each with its document and start there.

    A periodic stretch can repeat its own strings, so it is a cell even if no other has its anchor.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, borders = flat(part.column("text"))
            first, stop, place, hashes = anchors(data, borders, least, gram)
            of = np.searchsorted(borders, first, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("owner").take(pa.array(of)), pa.array(first - borders[of]), pa.array(stop - first + least),
                    pa.array(np.where(place < 0, -1, place - first).astype(np.int32)), pa.array(hashes.view(np.int64)),
                ],
                ["owner", "start", "size", "place", "anchor"],
            )

    found = stored(docs.mapInArrow(find, "owner string, start bigint, size bigint, place int, anchor bigint"), "anchors")
    met = found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("place").alias("least_place"))
    shared = met.filter("n > 1 OR least_place < 0").select("anchor")
    wanted = found.join(shared, "anchor").groupBy("owner").agg(F.collect_set(F.struct("start", "size", "place", "anchor")).alias("cells"))
    return docs.join(wanted, "owner").select("owner", "text", F.explode("cells").alias("c")).select(
        "owner", "c.start", "c.anchor", "c.place", F.lit(gram).alias("gram"), F.lit(1).cast("long").alias("copies"),
        F.substring(F.col("text"), F.col("c.start").cast("int") + 1, F.col("c.size").cast("int")).alias("bytes"),
    )


def one_place_parts(data: bytes, least: int, gram: int) -> tuple[dict[bytes, list[int]], tuple[np.ndarray, np.ndarray]]:
    """Cut a cell where the place of its strings' anchor changes.

    Returns the distinct parts, each with its first start, the anchor's place in it and how often it
    occurs, and the runs of starts in parts that an earlier one equals. A periodic stretch has few
    distinct parts, however long it is.
    """
    place = _places(window_hashes(np.frombuffer(data, np.uint8), gram), least - gram + 1)
    edges = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1, [len(place)]])
    parts: dict[bytes, list[int]] = {}
    again = np.zeros(len(place), bool)
    for low, high, at in zip(edges[:-1].tolist(), edges[1:].tolist(), place[edges[:-1]].tolist()):
        part = data[low : high - 1 + least]
        if part in parts:
            parts[part][2] += 1
            again[low:high] = True
        else:
            parts[part] = [low, at - low, 1]
    return parts, _spans(again)


def _split(cells: DataFrame, least: int) -> DataFrame:
    """Halve the strings of each cell by the anchor's place in them; each half shares a longer gram, its new anchor.

    Of equal parts of a cell only the first is followed, counted as often as it occurs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for cell in batch.to_pylist():
                gram, parts = cell["gram"], {cell["bytes"]: (0, cell["place"], 1)}
                if cell["place"] < 0:
                    parts, _ = one_place_parts(cell["bytes"], least, gram)
                for data, (start, at, times) in parts.items():
                    last, middle = len(data) - least, (least - gram + 1) // 2
                    halves = ((0, min(last, at - middle), at - middle, gram + middle), (max(0, at - middle + 1), last, at, least + 1 - middle))
                    for low, high, place, size in halves:
                        if low <= high:
                            anchor = int.from_bytes(hashlib.md5(data[place : place + size]).digest()[:8], "little", signed=True)
                            rows.append((cell["cell"], start + low, anchor, place - low, size, cell["copies"] * times, data[low : high + least]))
                            held += len(rows[-1][-1])
                    if held > BLOCK_BYTES:
                        yield made(rows)
                        rows, held = [], 0
        yield made(rows)

    def made(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[]] * 7
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["owner", "start", "anchor", "place", "gram", "copies", "bytes"])

    return cells.mapInArrow(run, CELL)


def _recurring(cells: DataFrame, least: int) -> DataFrame:
    """(cell, low, high): runs of strings in parts of a cell that an earlier part of it equals."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell in batch.to_pylist():
                _, (low, high) = one_place_parts(cell["bytes"], least, cell["gram"])
                yield pa.RecordBatch.from_arrays([pa.array([cell["cell"]] * len(low), pa.string()), pa.array(low), pa.array(high)], ["cell", "low", "high"])

    return cells.filter("place < 0").mapInArrow(run, "cell string, low bigint, high bigint")


def _compared(cells: DataFrame, least: int) -> DataFrame:
    """(cell, low, high): runs of strings in the cells that repeat among the cells of their anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "cell", "copies", "bytes"))):
                if size > BLOCK_BYTES and row[0] != held[-1][0]:
                    yield compare(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield compare(held)

    def compare(held: list[tuple]) -> pa.RecordBatch:
        _, cells, copies, texts = zip(*held)
        spans = [_spans(x) for x in repeated_strings(list(texts), np.array(copies), least)]
        names = np.repeat(np.arange(len(cells)), [len(low) for low, _ in spans])
        low, high = (np.concatenate([s[i] for s in spans]).astype(np.int64) for i in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(cells, pa.string()).take(pa.array(names)), pa.array(low), pa.array(high)], ["cell", "low", "high"])

    ordered = cells.select("anchor", "cell", "copies", "bytes").repartition("anchor").sortWithinPartitions("anchor")
    return ordered.mapInArrow(run, "cell string, low bigint, high bigint")


def _repeated(cells: DataFrame, least: int) -> DataFrame:
    """(owner, low, high): runs of starts of repeated strings, counted from the owner's start."""
    uses = stored(cells.withColumn("cell", F.md5(F.concat(F.col("anchor").cast("string").cast("binary"), "bytes"))), "cells")
    distinct = stored(
        uses.groupBy("cell", "anchor", "place", "gram", "bytes").agg(F.sum("copies").alias("copies")), "distinct-cells"
    )
    sizes = distinct.groupBy("anchor").agg(
        F.count("*").alias("n"), F.sum(F.octet_length("bytes")).alias("size"), F.min("place").alias("least_place")
    )
    sizes = stored(sizes, "anchor-sizes")
    strings = F.octet_length("bytes").cast("long") - least + 1
    alone = distinct.join(sizes.filter("n = 1 AND least_place >= 0").select("anchor"), "anchor").filter("copies > 1")
    several = (F.col("n") > 1) | (F.col("least_place") < 0)
    too_many = F.col("size") > TASK_BYTES
    found = alone.select("cell", F.lit(0).cast("long").alias("low"), strings.alias("high")).unionByName(
        _compared(distinct.join(sizes.filter(~too_many & several).select("anchor"), "anchor"), least)
    )
    crowded = sizes.filter(too_many & several).select("anchor")
    if crowded.limit(1).count():
        wide = distinct.join(crowded, "anchor")
        inner = _repeated(_split(wide, least), least)
        found = found.unionByName(inner.withColumnRenamed("owner", "cell")).unionByName(_recurring(wide, least))
    found = stored(found, "repeated")
    return uses.select("owner", "start", "cell").join(found, "cell").select(
        "owner", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high")
    )


def repeated_spans(docs: DataFrame, least: int = MIN_BYTES, gram: int = GRAM) -> DataFrame:
    """(owner, spans): per document the maximal runs of bytes to remove, as ordered (from, to) pairs.

    `docs` has an `owner` (string) that is different for different texts, and `text`. Rows with one
    owner are copies, and count as such. Documents without such bytes are left out. Starts of repeated strings cover the `least` bytes that follow.
    """
    runs = _repeated(_cells(docs, least, gram), least)
    lists = runs.groupBy("owner").agg(F.collect_list(F.struct("low", (F.col("high") + (least - 1)).alias("high"))).alias("runs"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = []
            for own in batch.column("runs").to_pylist():
                low, high = np.array(sorted((r["low"], r["high"]) for r in own)).T
                reach = np.maximum.accumulate(high)
                new = np.append(True, low[1:] > reach[:-1])
                merged.append([{"from": a, "to": b} for a, b in zip(low[new].tolist(), reach[np.append(new[1:], True)].tolist())])
            kind = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("owner"), pa.array(merged, kind)], ["owner", "spans"])

    return lists.mapInArrow(merge, "owner string, spans array<struct<from: bigint, to: bigint>>")


def remove_repeats(docs: DataFrame, least: int = MIN_BYTES) -> DataFrame:
    """Per document doc_id, n_bytes, n_removed, n_spans and `kept`, the bytes that are left.

    Every byte in a string of `least` bytes that also starts elsewhere goes, the first occurrence
    too; strings are judged on the input and may overlap. A null text counts as empty and comes back
    so. What is left can cut a character in two, so `kept` is binary. Rows with the same doc_id are
    told apart by their text; rows equal in both count as one document that occurs several times,
    and each comes back. Other columns are ignored.
    """
    raw = F.coalesce(F.encode(F.col("text"), "UTF-8"), F.lit(b""))
    texts = docs.select("doc_id", raw.alias("text"))
    # A null doc_id adds nothing to the hash, not even the space.
    rows = texts.withColumn("owner", F.concat_ws(" ", F.md5("text"), F.col("doc_id").cast("string")))
    spans = repeated_spans(rows.select("owner", "text"), least)
    joined = rows.join(spans, "owner", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            kept, removed = [], []
            for text, own in zip(part.column("text").to_pylist(), part.column("spans").to_pylist()):
                edges = [0, *(x for s in own or [] for x in (s["from"], s["to"])), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append((len(text), len(text) - len(kept[-1]), len(own or [])))
            numbers = np.array(removed, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *map(pa.array, numbers), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.select("doc_id", "text", "spans").mapInArrow(
        cut, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )
