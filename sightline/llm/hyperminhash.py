"""Groups of near-duplicate texts by HyperMinHash sketches, with every link confirmed on whole sets.

A text's word shingles are dealt over registers. Each register keeps the smallest hash that falls
into it, as a count of leading zeros and a few bits of mantissa, in 16 bits. Two sets agree in a
register about as often as they share a shingle of their union. Registers are hashed in bands; sets
that agree in a whole band are candidates. The share of equal registers, less what is expected by
chance, rules out most of them, and the rest are compared shingle by shingle.

At the similarity asked for, a pair misses all bands about once in four million times. Sets too small
to fill the registers enter them several times under different hashes, which leaves similarity as it
is. Sets of up to five shingles can only link with equal ones.

Buckets of near copies may hold a large part of the corpus. Their members are first compared with the
member that shares most buckets with others; what is linked by that needs no further comparison, and
only pairs that are still apart are looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.batches import flat, mixed, slices
from sightline.llm.jaccard import shingle_sets
from sightline.llm.tables import stored
from sightline.plans.components import connected_components

SHARE = 85  # per cent of the union that the intersection must reach
BANDS = 32
BAND_ROWS = 6
REGISTERS = BANDS * BAND_ROWS
MANTISSA_BITS = 10
LOAD = 4  # hashes for each register, at least
ALWAYS_ALONE = SHARE // (100 - SHARE)  # sets of up to this size link only with equal sets
DEVIATIONS = 5  # standard deviations by which an estimate may fall short of the threshold
EMPTY = np.uint16(63 << MANTISSA_BITS)
PARITY_BITS = 10  # a set keeps 2 to this power parity bits

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _salt(n: int) -> np.uint64:
    return np.uint64(n * int(_ODD) % 2**64)


def multiplicity(size: np.ndarray) -> np.ndarray:
    """How many times sets of these sizes enter the registers: the least power of two that fills them."""
    return 1 << np.ceil(np.log2(np.maximum(1, LOAD * REGISTERS / np.maximum(size, 1)))).astype(np.int64)


def registers(sets: list[np.ndarray], copies: np.ndarray) -> np.ndarray:
    """One row of 16-bit registers per set of 64-bit hashes, each hash entered `copies` times.

    The smallest hash of a register is kept as a floating-point number: its exponent counts leading
    zeros, and the first bits of its fraction follow.
    """
    least = np.full(len(sets) * REGISTERS, ~np.uint64(0))
    for n in np.unique(copies):
        own = np.flatnonzero(copies == n)
        values = np.concatenate([sets[i] for i in own])
        row = np.repeat(own * REGISTERS, [len(sets[i]) for i in own])
        for entry in range(int(n)):
            h = mixed(values + _salt(entry))
            place = ((h >> np.uint64(32)) * np.uint64(REGISTERS) >> np.uint64(32)).astype(np.int64)
            np.minimum.at(least, row + place, mixed(h ^ _ODD))
    bits = least.astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)
    return bits.astype(np.uint16).reshape(len(sets), REGISTERS)


def _parity(values: np.ndarray) -> np.ndarray:
    """One bit per hash bucket: whether the set has an odd number of hashes in it.

    Two sets differ in at least as many hashes as in bits.
    """
    counts = np.bincount((values >> np.uint64(64 - PARITY_BITS)).astype(np.int64), minlength=1 << PARITY_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def similarity(x: np.ndarray, y: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of sets of sizes a and b from their registers, one pair a row.

    Different hashes agree in a register when leading zeros and mantissa happen to be equal; the
    expected share of these agreements is taken off.
    """
    used = np.maximum(1, ((x != EMPTY) | (y != EMPTY)).sum(axis=1))
    equal = ((x == y) & (x != EMPTY)).sum(axis=1) / used
    chance = 0.72 * a * b / (a + b).astype(float) ** 2 / (1 << MANTISSA_BITS)
    return (equal - chance) / (1 - chance)


def _sketches(docs: DataFrame) -> DataFrame:
    """Set size, set digest, registers and band keys of each document; `main` marks one row for each.

    A set whose smaller partners enter the registers more often than itself has a second row, so that
    any two similar sets have rows of equal multiplicity.
    """
    columns = ["doc_id", "size", "high", "low", "main", "copies", "parity", "registers", "bands"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = shingle_sets(part.column("text"))
            size = np.array([len(x) for x in sets], np.int64)
            ends = np.cumsum(size)
            together = np.concatenate(sets) if len(sets) else np.zeros(0, np.uint64)
            digests = []
            for salt in (1, 2):
                sums = np.append(np.uint64(0), np.cumsum(mixed(together + _salt(salt)), dtype=np.uint64))
                digests.append((sums[ends] - sums[ends - size]).view(np.int64))
            own, smaller = multiplicity(size), multiplicity(-(-SHARE * size // 100))
            sketched = size > ALWAYS_ALONE
            second = np.flatnonzero(sketched & (smaller != own))
            row = np.concatenate([np.arange(len(sets)), second])
            copies = np.concatenate([own, smaller[second]])
            main = np.arange(len(row)) < len(sets)
            table = registers([sets[i] if sketched[i] else sets[i][:0] for i in row], np.where(sketched[row], copies, 1))
            keys = np.full((len(row), BANDS), np.uint64(0)) + np.arange(BANDS, dtype=np.uint64) * np.uint64(1 << 20) + copies[:, None].astype(np.uint64)
            for i in range(BAND_ROWS):
                keys = mixed(keys * _ODD + table[:, i::BAND_ROWS])
            known = sketched[row]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").take(pa.array(row)).cast(pa.int64()),
                    pa.array(size[row]),
                    *(pa.array(d[row]) for d in digests),
                    pa.array(main),
                    pa.array(copies.astype(np.int32)),
                    pa.array([_parity(sets[i]) if k else None for i, k in zip(row, known)], pa.list_(pa.int64())),
                    pa.array([r.tobytes() if k else None for r, k in zip(table, known)], pa.binary()),
                    pa.array([r if k else None for r, k in zip(keys.view(np.int64), known)], pa.list_(pa.int64())),
                ],
                columns,
            )

    schema = "doc_id bigint, size bigint, high bigint, low bigint, main boolean, copies int, parity array<bigint>, registers binary, bands array<bigint>"
    return stored(docs.select("doc_id", "text").mapInArrow(run, schema), "sketches")


def _likely(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (copies, a, b) whose registers don't rule the similarity out, as distinct (a, b)."""
    known = lambda name, own: sketches.filter("registers IS NOT NULL").select(
        "copies", F.col("doc_id").alias(name), F.struct("size", "registers").alias(own)
    )
    both = pairs.distinct().join(known("a", "x"), ["copies", "a"]).join(known("b", "y"), ["copies", "b"])
    spread = DEVIATIONS * (SHARE / 100 * (1 - SHARE / 100) / REGISTERS) ** 0.5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (flat(batch.column(c))[0].view(np.uint16).reshape(-1, REGISTERS) for c in ("x_registers", "y_registers"))
            a, b = (batch.column(c).to_numpy() for c in ("x_size", "y_size"))
            yield batch.select(["a", "b"]).filter(pa.array(similarity(x, y, a, b) >= SHARE / 100 - spread))

    wide = both.select("a", "b", *(F.col(f"{s}.{c}").alias(f"{s}_{c}") for s in "xy" for c in ("size", "registers")))
    return stored(wide.mapInArrow(run, "a bigint, b bigint").distinct(), "likely")


def _linked(pairs: DataFrame, sketches: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (copies, a, b) of documents whose whole shingle sets are similar enough, as (a, b)."""
    likely = _likely(pairs, sketches)
    wanted = likely.select(F.col("a").alias("id")).union(likely.select("b")).distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = [x.view(np.int64) for x in shingle_sets(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "values"])

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(wanted, "id", "left_semi")
    sets = stored(texts.mapInArrow(run, "id bigint, values array<bigint>"), "sets")
    both = likely.join(sets.select(F.col("id").alias("a"), F.col("values").alias("x")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("values").alias("y")), "b"
    )
    shared = F.size(F.array_intersect("x", "y"))
    return stored(both.filter(shared * (100 + SHARE) >= SHARE * (F.size("x") + F.size("y"))).select("a", "b").distinct(), "links")


def _members(sketches: DataFrame, firsts: DataFrame) -> DataFrame:
    """Who is in each band bucket of two sets or more, and how many others each one meets in all its buckets."""
    listed = sketches.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").select(
        F.explode("bands").alias("bucket"), "copies", "doc_id", "size"
    )
    shared = listed.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    members = stored(listed.join(shared, "bucket"), "buckets")
    met = members.groupBy("doc_id").agg(F.sum("n").alias("met"))
    return stored(members.drop("n").join(met, "doc_id"), "members")


def _fitting(pairs: DataFrame) -> DataFrame:
    """Pairs whose sizes allow the similarity, in a fixed direction."""
    fits = F.least("size", "other_size") * 100 >= F.greatest("size", "other_size") * SHARE
    return pairs.filter(fits).select("copies", F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b"))


def _with_heads(members: DataFrame) -> DataFrame:
    """Each bucket's members paired with its head, who meets most others."""
    head = F.max(F.struct("met", F.col("doc_id").alias("other"), F.col("size").alias("other_size")))
    heads = members.groupBy("bucket").agg(head.alias("head")).select("bucket", "head.other", "head.other_size")
    return _fitting(members.join(heads, "bucket").filter("doc_id <> other"))


def _across(members: DataFrame, main: DataFrame) -> DataFrame:
    """All pairs that share a bucket, have different labels and don't differ in too many parity bits."""
    known = members.join(main.select("doc_id", "parity"), "doc_id")
    renamed = {"doc_id": "other", "size": "other_size", "parity": "other_parity", "label": "other_label"}
    other = known.select("bucket", *(F.col(c).alias(name) for c, name in renamed.items()))
    pairs = known.join(other, "bucket").filter("label < other_label")
    differ = sum(F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("other_parity")[i])) for i in range((1 << PARITY_BITS) // 64))
    return _fitting(pairs.filter(differ * (100 + SHARE) <= (F.col("size") + F.col("other_size")) * (100 - SHARE)))


def _still_apart(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members of buckets that aren't known to be linked throughout.

    Each document is labelled with the one that has most links among itself and its neighbours, so
    documents with one label are connected.
    """
    ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    degrees = ends.groupBy("a").agg(F.count("*").alias("links"))
    known = ends.unionByName(degrees.select("a", F.col("a").alias("b"))).join(degrees.select(F.col("a").alias("b"), "links"), "b")
    labels = known.groupBy("a").agg(F.max(F.struct("links", "b")).alias("best")).select(F.col("a").alias("doc_id"), "best.b")
    placed = stored(members.join(labels, "doc_id", "left").withColumn("label", F.coalesce("b", "doc_id")).drop("b"), "placed")
    mixed_buckets = placed.groupBy("bucket").agg(F.min("label").alias("least"), F.max("label").alias("most")).filter("least < most")
    return placed.join(mixed_buckets.select("bucket"), "bucket")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    Texts are lower-cased (A to Z) and split at ASCII white space; a shingle is five words in a row,
    and a text of fewer words is one shingle as a whole. Documents link when their sets' intersection
    has at least 85 % of the union. Null texts and texts without words have no shingles and link with
    nothing, nor do rows without a doc_id. Ids are whole numbers. Rows that repeat a doc_id are all
    returned, with one component; other columns are ignored.
    """
    sketches = _sketches(docs)
    main = sketches.filter("main")
    own_set = ["size", "high", "low"]
    firsts = stored(main.filter("size > 0").groupBy(*own_set).agg(F.min("doc_id").alias("first")), "first-of-set")
    links = main.join(firsts, own_set).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))

    members = _members(sketches, firsts)
    near = _linked(_with_heads(members), sketches, docs)
    rest = _linked(_across(_still_apart(members, near), main), sketches, docs)

    final = connected_components(links.unionByName(near).unionByName(rest))
    return main.join(final, main["doc_id"] == final["node"], "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )
