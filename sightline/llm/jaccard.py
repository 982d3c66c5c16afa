"""Groups of near-duplicate texts: a size-aware join on the Jaccard similarity of word shingles.

Two sets of sizes a and b are similar enough only if they share c(a, b) shingles. Small sets list
all their subsets of that fixed size, and equal subsets are links. Large sets scan inverted lists
instead: with the shingles of every set in one common order, similar sets share one of their first
ones. A cost estimate from the corpus places the boundary between small and large.

Very frequent shingles come last in the order, so lists stay short except for sets made of such
shingles, the copies of one text. There each list names one of its members as its head. Each text is
compared with the head that it shares most lists with. Pairs within a component need no further look:
a first pass over the others takes a few partners in each long list, which joins most of what is left
of large groups, and a second pass compares every pair that is still apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.llm.batches import SPACE, flat, mixed, runs, slices, span_hashes
from sightline.llm.tables import stored
from sightline.plans.components import connected_components

WORDS = 5
SHARE = 75  # per cent of the union that the intersection must reach
FREQUENT = 1e-3  # of all texts; there are at most 1000 times the mean set size of such shingles
LARGEST_SMALL = 24
SALTS = 64
PARTNERS = 8  # about so many partners of each list serve in the first pass across components
BROADCAST_ROWS = 2_000_000
BUCKETS = 1024
COUNTED_FROM = 600  # shingles; the parity bits of larger sets say little

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes."""
    data, borders = flat(texts)
    starts, ends = runs(~SPACE[data], borders)
    word = span_hashes(_LOWER[data], starts, ends)
    at = np.searchsorted(starts, borders)
    n_words = np.diff(at)

    def joined(first: np.ndarray, length: int) -> np.ndarray:
        h = np.full(len(first), length, np.uint64)
        for i in range(length):
            h = h * np.uint64(0x9E3779B97F4A7C15) + word[first + i]
        return mixed(h)

    whole = joined(np.arange(max(0, len(word) - WORDS + 1)), WORDS)
    sets = [np.unique(whole[a : a + n - WORDS + 1]) if n >= WORDS else whole[:0] for a, n in zip(at.tolist(), n_words.tolist())]
    for length in range(1, WORDS):
        short = np.flatnonzero(n_words == length)
        for i, h in zip(short.tolist(), joined(at[short], length)):
            sets[i] = np.array([h], np.uint64)
    return sets


def _overlap(a, b):
    """The least number of shingles that sets of these sizes share if they are similar enough."""
    return -(-SHARE * (a + b) // (100 + SHARE))


def _partners(size: int) -> range:
    """Sizes that a set similar to one of this size can have."""
    return range(-(-SHARE * size // 100), 100 * size // SHARE + 1)


def _prefix(size: int) -> int:
    return size - -(-SHARE * size // 100) + 1


def corpus_profile(docs: DataFrame) -> tuple[np.ndarray, int]:
    """The very frequent shingles, sorted, and the greatest size of a small set.

    Every text is counted. Each stretch of some thousand texts reports the shingles that repeat in
    it, so what is shuffled is small; a frequent shingle repeats in most stretches. The boundary is
    the size at which listing subsets and scanning lists together cost least. Results do not depend
    on either figure.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts = [], 0

        def report() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            sizes = np.bincount([min(len(x), LARGEST_SMALL + 1) for x in held])
            often = counts >= max(3, FREQUENT * texts / 2)
            totals = [texts, len(values), int((counts.astype(float) ** 2).sum()), int(counts.sum())]
            keys = [values[often].view(np.int64), np.arange(len(sizes)), np.arange(len(totals))]
            return pa.RecordBatch.from_pydict(
                {
                    "kind": np.repeat([0, 1, 2], [len(k) for k in keys]).astype(np.int32),
                    "key": np.concatenate(keys).astype(np.int64),
                    "n": np.concatenate([counts[often], sizes, totals]).astype(np.int64),
                }
            )

        size = 0
        for part in slices(batches):
            held += shingle_sets(part.column("text"))
            texts, size = len(held), size + sum(map(len, held[texts:]))
            if size > 1 << 21:
                yield report()
                held, texts, size = [], 0, 0
        if held:
            yield report()

    counts = stored(
        docs.select("text").mapInArrow(run, "kind int, key bigint, n bigint").groupBy("kind", "key").agg(F.sum("n").alias("n")),
        "shingle-counts",
    )
    sizes = {(r["kind"], r["key"]): r["n"] for r in counts.filter("kind > 0").toLocalIterator()}
    texts = sizes.get((2, 0), 0)
    often = counts.filter((F.col("kind") == 0) & (F.col("n") >= FREQUENT * texts)).select("key").toArrow()["key"].to_numpy()
    length = sizes.get((2, 2), 0) / max(1, sizes.get((2, 3), 0))

    def cost(boundary: int) -> float:
        subsets = lambda n: sum(comb(n, min(n, _overlap(n, m))) for m in _partners(n) if 0 < m <= boundary)
        return sum(sizes.get((1, n), 0) * (subsets(n) if n <= boundary else _prefix(n) * length) for n in range(1, LARGEST_SMALL + 1))

    return np.sort(often.view(np.uint64)), min(range(LARGEST_SMALL + 1), key=cost)


def _signatures(values: np.ndarray, frequent: np.ndarray, boundary: int) -> tuple[np.ndarray, int]:
    """What a set is listed under, and how many of these are shingles that are not frequent."""
    size = len(values)
    place = np.minimum(np.searchsorted(frequent, values), max(0, len(frequent) - 1))
    late = frequent[place] == values if len(frequent) else np.zeros(size, bool)
    listed = np.concatenate([values[~late], values[late]])[: _prefix(size)] if size else values
    rare = min(len(listed), int((~late).sum()))
    if 0 < size <= boundary:
        subsets = []
        for other in _partners(size):
            if 0 < other <= boundary and _overlap(size, other) <= min(size, other):
                pair = np.uint64(min(size, other) * 1000 + max(size, other))
                chosen = np.array(list(combinations(values.tolist(), _overlap(size, other))), np.uint64)
                subsets.append(mixed(mixed(chosen).sum(axis=1, dtype=np.uint64) + pair))
        listed = np.concatenate([listed, *subsets])
    return listed, rare


def _bucket_digest(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each hash bucket holds an odd number of shingles, as bits, and for large sets the numbers.

    Two sets differ in at least as many shingles as their bits differ in places, and in at least as
    many as their numbers differ in all.
    """
    counts = np.bincount((values >> np.uint64(54)).astype(np.int64), minlength=BUCKETS)
    numbers = np.minimum(counts, 127).astype(np.int8) if len(values) > COUNTED_FROM else np.zeros(0, np.int8)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64), numbers


def _profiles(docs: DataFrame) -> DataFrame:
    """Per document its set size, a digest and bucket digests of the set, and the signatures it is listed under."""
    shipped = docs.sparkSession.sparkContext.broadcast(corpus_profile(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = shingle_sets(part.column("text"))
            signatures = [_signatures(x, *shipped.value) for x in sets]
            buckets = [_bucket_digest(x) for x in sets]
            digests = np.array([mixed(x + np.uint64(len(x))).sum(dtype=np.uint64) for x in sets], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").cast(pa.int64()),
                    pa.array([len(x) for x in sets], pa.int64()),
                    pa.array(digests.view(np.int64)),
                    pa.array([bits for bits, _ in buckets], pa.list_(pa.int64())),
                    pa.array([numbers for _, numbers in buckets], pa.list_(pa.int8())),
                    pa.array([rare for _, rare in signatures], pa.int32()),
                    pa.array([x.view(np.int64) for x, _ in signatures], pa.list_(pa.int64())),
                ],
                ["doc_id", "size", "digest", "parity", "numbers", "rare", "listed"],
            )

    schema = "doc_id bigint, size bigint, digest bigint, parity array<bigint>, numbers array<tinyint>, rare int, listed array<bigint>"
    return stored(docs.select("doc_id", "text").mapInArrow(run, schema), "shingles")


MEMBER = ["digest", "doc_id", "size", "at"]


def _first_of_each(lists: DataFrame, keep_single: Column) -> DataFrame:
    """Add to each member of a list the list's first member; equal sets count as one member.

    The first member is the one with the fewest shingles of its own, so it is the likeliest to be
    similar to the others. Lists are sorted within each partition and read once from front to back. Members that are alone in their list are dropped unless `keep_single` holds.
    """
    names = ["signature", "salt", *MEMBER, "rare"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, last = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([batch.column(c).to_numpy() for c in names])
            single = batch.column("single").to_numpy(zero_copy_only=False)
            rows_before = rows if last is None else np.concatenate([last[0], rows], axis=1)
            single = single if last is None else np.concatenate([last[1], single])
            new_list = np.ones(rows_before.shape[1], bool)
            new_list[1:] = (rows_before[:2, 1:] != rows_before[:2, :-1]).any(axis=0)
            if last is not None:
                new_list[0] = last[2]
            new_set = new_list.copy()
            new_set[1:] |= rows_before[2, 1:] != rows_before[2, :-1]
            if last is not None:
                new_set[0] = last[3]
            yield from emit(rows_before[:, :-1], single[:-1], new_list, new_set, first)
            heads = np.flatnonzero(new_list)
            if len(heads):
                first = rows_before[:, heads[-1]]
            last = (rows_before[:, -1:], single[-1:], new_list[-1], new_set[-1])
        if last is not None:
            yield from emit(last[0], last[1], np.array([last[2], True]), np.array([last[3], True]), first)

    def emit(rows, single, new_list, new_set, first) -> Iterator[pa.RecordBatch]:
        n = rows.shape[1]
        head = np.maximum.accumulate(np.where(new_list[:n], np.arange(n), -1))
        heads = rows[:, head]
        if (head < 0).any():
            heads[:, head < 0] = first[:, None]
        lone = new_list[:n] & new_list[1 : n + 1]
        keep = new_set[:n] & (~lone | single)
        columns = [*rows[:, keep], *heads[3:6, keep]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], returned)

    returned = [*names, *(f"first_{c}" for c in MEMBER[1:])]
    schema = ", ".join(f"{c} bigint" for c in returned)
    ordered = lists.withColumn("single", keep_single).repartition("signature", "salt").sortWithinPartitions(
        "signature", "salt", "rare", "digest", "doc_id"
    )
    return ordered.mapInArrow(run, schema)


def _can_link(a: str, b: str) -> Column:
    """Whether sets listed at these places may be similar, if this is the first shingle they share."""
    sizes = [F.col(f"{x}size") for x in (a, b)]
    left = [F.col(f"{x}size") - F.col(f"{x}at") for x in (a, b)]
    return F.least(*left) * (100 + SHARE) >= SHARE * (sizes[0] + sizes[1])


def _small(ids: DataFrame) -> DataFrame:
    """Mark a stored table for broadcast if it has few enough rows; otherwise its join shuffles."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def _links(pairs: DataFrame, profiles: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) of documents whose sets are similar enough, from their whole texts.

    Bucket digests first rule out pairs that differ in too many shingles.
    """
    bits = profiles.select(F.struct("size", "parity", "numbers").alias("own"), "doc_id")
    known = pairs.distinct().join(bits.select(F.col("doc_id").alias("a"), F.col("own").alias("x")), "a").join(
        bits.select(F.col("doc_id").alias("b"), F.col("own").alias("y")), "b"
    )
    added = lambda parts: F.aggregate(parts, F.lit(0), lambda total, n: total + F.coalesce(n, F.lit(0)))
    odd = added(F.zip_with("x.parity", "y.parity", lambda x, y: F.bit_count(x.bitwiseXOR(y))))
    apart = added(F.zip_with("x.numbers", "y.numbers", lambda x, y: F.abs(x.cast("int") - y)))
    possible = lambda differ: differ * (100 + SHARE) <= total * (100 - SHARE)
    total = F.col("x.size") + F.col("y.size")
    pairs = stored(known.filter(possible(odd)).filter(possible(apart)).select("a", "b").distinct(), "pairs")
    wanted = stored(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "wanted")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = [x.view(np.int64) for x in shingle_sets(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "values"])

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(_small(wanted), "id", "left_semi")
    sets = stored(texts.mapInArrow(run, "id bigint, values array<bigint>"), "sets")
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("values").alias("x")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("values").alias("y")), "b"
    )
    shared = F.size(F.array_intersect("x", "y"))
    return stored(both.filter(shared * (100 + SHARE) >= SHARE * (F.size("x") + F.size("y"))).select("a", "b").distinct(), "links")


def _across(members: DataFrame, components: DataFrame, probe: bool) -> DataFrame:
    """The pairs (a, b) that share a list, may be similar and are not in one component yet.

    A probe takes only long lists, and in each only a few members as partners of all others.
    """
    listed = ["signature", *MEMBER[1:]]
    placed = members.join(_small(components), members["doc_id"] == components["node"], "left").select(
        *listed, F.coalesce("component", "doc_id").alias("component")
    )
    extent = [F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("length")]
    mixed_lists = placed.groupBy("signature").agg(*extent).filter("low <> high").filter(F.col("length") > (PARTNERS if probe else 1))
    placed = stored(placed.join(mixed_lists.select("signature", "length"), "signature"), "across")
    chosen = F.pmod(F.xxhash64("doc_id"), F.floor(F.col("length") / PARTNERS)) == 0 if probe else F.lit(True)
    other = placed.filter(chosen).select("signature", *[F.col(c).alias(f"other_{c}") for c in [*MEMBER[1:], "component"]])
    apart = "component <> other_component" if probe else "component < other_component"
    pairs = placed.join(other, "signature").filter(apart).filter(_can_link("", "other_"))
    return pairs.select(F.least("doc_id", "other_doc_id").alias("a"), F.greatest("doc_id", "other_doc_id").alias("b"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    Texts are lower-cased (A to Z) and split at ASCII white space; a shingle is five words in a row,
    and a text of fewer words is one shingle as a whole. Documents link when their sets' intersection
    has at least 75 % of the union. Null texts and texts without words have no shingles and link with
    nothing. Rows that repeat a doc_id are all returned, with one component; other columns are ignored.
    """
    profiles = _profiles(docs)
    copies = profiles.filter("size > 0").groupBy("size", "digest").agg(F.min("doc_id").alias("first"))
    same = profiles.filter("size > 0").join(copies, ["size", "digest"]).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))

    place = F.col("place").cast("long")
    in_prefix = place < F.col("size") - F.ceil(F.col("size") * SHARE / 100) + 1
    frequent = in_prefix & (place >= F.col("rare"))
    lists = profiles.select("doc_id", "size", "digest", "rare", F.posexplode("listed").alias("place", "signature")).select(
        "signature",
        F.when(frequent, F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))).otherwise(-1).cast("long").alias("salt"),
        "digest", "doc_id", "size", F.when(in_prefix, place).otherwise(0).alias("at"),
        F.col("rare").cast("long").alias("rare"),
    )
    members = stored(_first_of_each(lists, F.col("salt") >= 0), "members")
    firsts = members.filter("salt >= 0 AND doc_id = first_doc_id").select("signature", F.lit(-1).cast("long").alias("salt"), *MEMBER, "rare")
    stars = members.unionByName(_first_of_each(firsts, F.lit(False))).filter("doc_id <> first_doc_id")
    pairs = stars.groupBy(F.col("doc_id").alias("a"), F.col("first_doc_id").alias("b")).agg(F.count("*").alias("shared"))
    links = _links(pairs.groupBy("a").agg(F.max_by("b", F.struct("shared", -F.col("b"))).alias("b")), profiles, docs)
    for probe in (True, False):
        links = links.unionByName(_links(_across(members, stored(connected_components(links), "components"), probe), profiles, docs))

    final = connected_components(links.unionByName(same))
    return profiles.join(final, profiles["doc_id"] == final["node"], "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents, all columns kept, less those near-duplicates whose group has a smaller doc_id."""
    gone = near_duplicates(docs).filter("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
