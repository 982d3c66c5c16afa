"""Collocations: phrases of two to five words that occur together more often than their parts suggest.

Each task counts phrases in a HAT-trie: hash containers below a shallow trie over word ids. A container
that grows too large bursts into one for each digit of the next word id, and when memory runs short,
whole subtrees leave the task as sorted runs. Runs are merged per prefix, the first two words.

A phrase is frequent only if all its parts are. So words are counted first, then pairs of frequent
words, by hash alone, then all phrases made of frequent pairs. A bitmap of bounded size tells tasks
what is frequent; where it errs, a phrase is counted that need not have been.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.batches import flat, mixed, runs, slices, span_hashes
from sightline.llm.tables import stored

LONGEST = 5  # words
LEAST = 100  # occurrences of a phrase
BEST = 2000  # phrases of each language

BURST = 1 << 16  # phrases in a container
HELD = 1 << 20  # phrases in a task
DIGIT = 4  # bits of a word id that one level of the trie branches on
BITMAP_BITS = 27  # at most, as a power of two

_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_ENDS_PIECE = np.isin(_BYTES, np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
_IN_WORD = ~_ENDS_PIECE & ~np.isin(_BYTES, np.frombuffer(b" \t", np.uint8))


class Words:
    """The words of a column of texts in a row: their ids, and where pieces of text end."""

    def __init__(self, texts: pa.Array, languages: pa.Array):
        data, borders = flat(texts)
        data = _LOWER[data]
        starts, ends = runs(_IN_WORD[data], borders)
        lengths = ends - starts
        self.ids = span_hashes(data, starts, ends)
        text = np.searchsorted(borders, starts, side="right") - 1
        self.piece = np.cumsum(_ENDS_PIECE[data])[starts] + text
        self.names = languages.fill_null("und").cast(pa.string()).dictionary_encode()
        self.language = self.names.indices.to_numpy()[text]
        name_bytes, name_borders = flat(self.names.dictionary)
        self.language_ids = span_hashes(name_bytes, name_borders[:-1], name_borders[1:])
        self.start = np.cumsum(lengths + 1) - lengths - 1
        self.end = self.start + lengths
        joined = np.full(int(lengths.sum()) + len(lengths), 32, np.uint8)
        joined[np.arange(lengths.sum()) + np.repeat(np.arange(len(lengths)), lengths)] = data[_IN_WORD[data]]
        self.joined = joined.tobytes()

    def within_pieces(self, length: int) -> np.ndarray:
        """For each word, whether a phrase of this length begins at it."""
        return self.piece[length - 1 :] == self.piece[: len(self.piece) - length + 1]

    def starts(self, length: int, known: Broadcast | None) -> np.ndarray:
        """The words at which phrases of this length begin whose parts are all in a bitmap."""
        starts = self.within_pieces(length)
        if known:
            part_length, bits = known.value
            place = self.codes(part_length) >> np.uint64(64 - len(bits).bit_length() - 5)
            frequent = (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
            for i in range(length - part_length + 1):
                starts = starts & frequent[i : len(starts) + i]
        return np.flatnonzero(starts)

    def codes(self, length: int) -> np.ndarray:
        """A hash of language and words of each phrase of this length."""
        n = max(0, len(self.ids) - length + 1)
        h = self.language_ids[self.language[:n]] + np.uint64(length)
        for i in range(length):
            h = h * np.uint64(0x9E3779B97F4A7C15) + self.ids[i : n + i]
        return mixed(h)

    def phrases(self, at: np.ndarray, length: int) -> list[bytes]:
        return [self.joined[a:b] for a, b in zip(self.start[at].tolist(), self.end[at + length - 1].tolist())]

    def paths(self, at: np.ndarray, length: int) -> np.ndarray:
        """Where phrases belong in a trie: half of the first word's id, then half of the second's."""
        half = np.uint64(32)
        second = self.ids[at + 1] >> half if length > 1 else np.uint64(0)
        return self.ids[at] >> half << half | second


class HatTrie:
    """Counts phrases. Containers lie in the order of their paths, and each one begins at a bound."""

    def __init__(self, burst: int = BURST):
        self.burst = burst
        self.bounds, self.depths, self.containers = [0], [0], [Counter()]

    def __len__(self) -> int:
        return sum(map(len, self.containers))

    def add(self, words: Words, at: np.ndarray, length: int) -> None:
        """Count the phrases of `length` words that begin at these words."""
        own = np.searchsorted(np.array(self.bounds, np.uint64), words.paths(at, length), side="right") - 1
        phrases = words.phrases(at[np.argsort(own, kind="stable")], length)
        done = 0
        for container, n in zip(self.containers, np.bincount(own, minlength=len(self.containers)).tolist()):
            container.update(phrases[done : done + n])
            done += n
        for i in reversed(range(len(self.containers))):
            if len(self.containers[i]) > self.burst and self.depths[i] < 64 // DIGIT:
                self._burst(i)

    def _burst(self, i: int) -> None:
        """Put a container's phrases into one container for each next digit of their paths."""
        phrases, counts = list(self.containers[i]), list(self.containers[i].values())
        words = Words(pa.array(phrases, pa.binary()), pa.nulls(len(phrases), pa.string()))
        first = np.flatnonzero(np.append(True, words.piece[1:] != words.piece[:-1]))
        longer = np.diff(np.append(first, len(words.ids))) > 1
        paths = np.where(longer, words.paths(np.minimum(first, max(0, len(words.ids) - 2)), 2 if len(words.ids) > 1 else 1), words.paths(first, 1))
        shift = 64 - DIGIT * (self.depths[i] + 1)
        parts = [Counter() for _ in range(1 << DIGIT)]
        for digit, phrase, n in zip((paths >> np.uint64(shift) & np.uint64((1 << DIGIT) - 1)).tolist(), phrases, counts):
            parts[digit][phrase] = n
        self.bounds[i : i + 1] = [self.bounds[i] + (digit << shift) for digit in range(1 << DIGIT)]
        self.depths[i : i + 1] = [self.depths[i] + 1] * (1 << DIGIT)
        self.containers[i : i + 1] = parts

    def take_largest(self) -> list[tuple[bytes, int]]:
        """Remove the largest subtree below the root and return its phrases in order, with their counts."""
        sizes = Counter()
        for bound, container in zip(self.bounds, self.containers):
            sizes[bound >> 64 - DIGIT] += len(container)
        largest = max(sizes, key=sizes.get)
        taken = [i for i, bound in enumerate(self.bounds) if bound >> 64 - DIGIT == largest]
        found = sorted(x for i in taken for x in self.containers[i].items())
        i, n = taken[0], len(taken)
        self.bounds[i : i + n], self.depths[i : i + n] = [self.bounds[i]], [min(1, self.depths[i])]
        self.containers[i : i + n] = [Counter()]
        return found


def _count(docs: DataFrame, lengths: range, known: Broadcast | None = None) -> DataFrame:
    """(language, phrase, words, n) of all phrases of these lengths whose shorter parts are in a bitmap.

    `known` holds the length of these parts, and bits addressed by the first digits of their codes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[tuple[str, int], HatTrie] = {}

        def sent(key: tuple[str, int]) -> pa.RecordBatch:
            found = tries[key].take_largest()
            columns = [
                pa.array([key[0]] * len(found), pa.string()),
                pa.array([p for p, _ in found], pa.binary()).cast(pa.string()),
                pa.array([key[1]] * len(found), pa.int32()),
                pa.array([n for _, n in found], pa.int64()),
            ]
            return pa.RecordBatch.from_arrays(columns, ["language", "phrase", "words", "n"])

        for part in slices(batches):
            words = Words(part.column("text"), part.column("lang"))
            for length in lengths:
                starts = words.starts(length, known)
                of = words.language[starts]
                for i, name in enumerate(words.names.dictionary.to_pylist()):
                    tries.setdefault((name, length), HatTrie(BURST)).add(words, starts[of == i], length)
            sizes = {key: len(trie) for key, trie in tries.items()}
            while sum(sizes.values()) > HELD:
                key = max(sizes, key=sizes.get)
                yield sent(key)
                sizes[key] = len(tries[key])
        for key, trie in tries.items():
            while len(trie):
                yield sent(key)

    sorted_runs = docs.select("text", F.col("lang").cast("string").alias("lang")).mapInArrow(
        run, "language string, phrase string, words int, n bigint"
    )
    prefix = F.substring_index("phrase", " ", 2)
    merged = sorted_runs.withColumn("prefix", prefix).repartition("language", "prefix").groupBy("language", "prefix", "phrase", "words")
    return merged.agg(F.sum("n").alias("n")).drop("prefix")


def _word_codes(words: DataFrame) -> DataFrame:
    """The codes of words given as phrases of one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = Words(batch.column("phrase"), batch.column("language")).codes(1)
            yield pa.RecordBatch.from_pydict({"code": codes.view(np.int64)})

    return words.select("phrase", "language").mapInArrow(run, "code bigint")


def _pair_codes(docs: DataFrame, known: Broadcast) -> DataFrame:
    """(code, n) of all pairs of known words. Two pairs rarely share a code; then both count as more frequent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def sent() -> pa.RecordBatch:
            codes, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_pydict({"code": codes.view(np.int64), "n": counts.astype(np.int64)})

        for part in slices(batches):
            words = Words(part.column("text"), part.column("lang"))
            held.append(words.codes(2)[words.starts(2, known)])
            size += len(held[-1])
            if size > 8 * HELD:
                yield sent()
                held, size = [], 0
        if size:
            yield sent()

    counts = docs.select("text", F.col("lang").cast("string").alias("lang")).mapInArrow(run, "code bigint, n bigint")
    return counts.repartition("code").groupBy("code").agg(F.sum("n").alias("n"))


def _bitmap(codes: DataFrame, length: int) -> Broadcast:
    """A bitmap of the codes of phrases that all have this length, sized by their number up to a bound."""
    bits = min(BITMAP_BITS, max(12, (16 * codes.count()).bit_length()))
    place = F.shiftrightunsigned("code", 64 - bits)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(code, {64 - bits}) & 63 AS int))")
    rows = codes.groupBy(F.shiftright(place, 6).alias("place")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(1 << bits - 6, np.int64)
    table[rows["place"].to_numpy()] = rows["bits"].to_numpy()
    return codes.sparkSession.sparkContext.broadcast((length, table.view(np.uint64)))


def collocations(docs: DataFrame, least: int = LEAST, best: int = BEST) -> DataFrame:
    """Each language's best phrases: lang, rank, phrase, a, l, r, n, score.

    Texts are lower-cased (A to Z), split at `.,;:!?` and line ends into pieces, and these at spaces
    and tabs into words. n counts a language's words and a a phrase's occurrences, at least `least`.
    Cutting a phrase in two gives parts that occur l and r times, and a score of 1000 * a * n / (l * r),
    rounded down; the cut with the lowest score counts, of equal ones the first. A phrase is left out
    if a longer one that holds it occurs as often. Ties in score go to the greater a, then to the
    phrase that sorts first. Null texts are empty, null languages count as `und`, and every row
    counts, repeated ones too. Only `text` and `lang` are read.
    """
    words = stored(_count(docs, range(1, 2)), "words")
    frequent = words.filter(F.col("n") >= least)
    pairs = _pair_codes(docs, _bitmap(_word_codes(frequent), 1)).filter(F.col("n") >= least)
    longer = _count(docs, range(2, LONGEST + 1), _bitmap(stored(pairs.select("code"), "word-pairs"), 2))
    known = stored(frequent.unionByName(longer.filter(F.col("n") >= least)), "phrases")
    phrases = known.filter("words > 1")

    without = lambda first, n: F.array_join(F.slice(F.split("phrase", " "), F.lit(first), n), " ")
    parts = phrases.filter("words > 2").select(
        "language", F.explode(F.array(*(without(i, F.col("words") - 1) for i in (1, 2)))).alias("phrase"), F.col("n").alias("a")
    )
    covered = parts.groupBy("language", "phrase").agg(F.max("a").alias("within"))
    kept = phrases.join(covered, ["language", "phrase"], "left").filter("within IS NULL OR within < n")

    cuts = kept.select("language", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.withColumn("first", without(1, F.col("cut"))).withColumn("rest", without(F.col("cut") + 1, F.lit(LONGEST)))
    part = lambda name, count: known.select("language", F.col("phrase").alias(name), F.col("n").alias(count))
    totals = words.groupBy("language").agg(F.sum("n").alias("n"))
    scored = cuts.join(part("first", "l"), ["language", "first"]).join(part("rest", "r"), ["language", "rest"]).join(totals, "language")
    product = lambda x, y: F.col(x).cast("decimal(19,0)") * F.col(y).cast("decimal(19,0)")
    whole = (F.lit(1000).cast("decimal(4,0)") * product("a", "n")).cast("decimal(38,0)")
    scored = scored.withColumn("top", whole).withColumn("below", product("l", "r")).withColumn("score", F.expr("top div below"))
    lowest = scored.groupBy("language", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.select(F.col("language").alias("lang"), "phrase", "a", "at.l", "at.r", "n", "at.score").withColumn(
        "rank", F.row_number().over(order)
    )
    return ranked.filter(F.col("rank") <= best).select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
