"""Language identification with unigram models over word pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary. A word's probability
is the sum over all ways to cut it into pieces, which a forward pass computes for many words and
all languages at once. Expectation maximisation fits the probabilities from a bounded sample.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.batches import flat, runs, slices, span_hashes

UNKNOWN = "und"
LONGEST_WORD = 32  # bytes, also of the longest piece
LONG_WORDS_AT_ONCE = 10_000
DOCS_PER_LANGUAGE = 400
SAMPLE_BUCKETS = 64
ITERATIONS = 4

# Bytes that can be part of a lower-cased word: a to z, and all bytes of other characters.
LETTERS = np.isin(np.arange(256), [*range(97, 123), *range(128, 256)])
# Symbols of a word: 0 is the gap before it, then its bytes.
SYMBOL = np.where(LETTERS, np.cumsum(LETTERS), 0).astype(np.int64)
N_SYMBOLS = int(LETTERS.sum()) + 1


def read_vocabulary(file: str) -> list[bytes]:
    """Pieces of a rank file (base64 piece and rank per line) that can occur in a lower-cased word."""
    pieces = [base64.b64decode(line.split()[0]) for line in Path(file).read_bytes().splitlines() if line.strip()]
    word = lambda piece: len(piece) > 0 and LETTERS[list(piece)].all()
    return [p for p in pieces if len(p) <= LONGEST_WORD and (p == b" " or word(p.removeprefix(b" ")))]


@dataclass
class Model:
    """A trie of the pieces and, per trie node and language, the probability of the piece ending there.

    Node 0 is a dead end and node 1 the root.
    """

    languages: list[str]
    steps: np.ndarray
    piece: np.ndarray

    def sums(self, words: np.ndarray, columns: slice = slice(None)) -> tuple[np.ndarray, list]:
        """Forward sums for words of one length, a row of symbols each, and the pieces met on the way."""
        n, length = words.shape
        piece = self.piece[:, columns]
        ahead = np.zeros((length + 1, n, piece.shape[1]))
        ahead[0] = 1
        met = []
        for start in range(length):
            node = np.ones(n, np.int64)
            for end in range(start, length):
                node = self.steps[node, words[:, end]]
                if not node.any():
                    break
                ahead[end + 1] += ahead[start] * piece[node]
                met.append((start, end + 1, node))
        return ahead, met

    def log_sums(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Logarithms of the forward sums over whole words of any length, a row per word.

        Words advance side by side. Only the sums of the next positions that a piece can reach are
        held, and they are rescaled on the way, so long words neither underflow nor need much memory.
        """
        order = np.argsort(starts - ends, kind="stable")  # longest first, so unfinished words stay in front
        starts, lengths = starts[order], (ends - starts)[order] + 1
        logs = np.zeros((len(order), self.piece.shape[1]))
        ring = np.zeros((LONGEST_WORD + 1, *logs.shape))
        ring[0] = 1
        longer_than = lambda at: int(np.searchsorted(-lengths, -at))
        left = len(order)
        for at in range(int(lengths.max(initial=0)) + 1):
            here = np.maximum(ring[at % len(ring), :left], 1e-300)
            done, left = slice(longer_than(at), left), longer_than(at)
            logs[done] += np.log(here[done.start :])
            here = here[:left].copy()
            ring[at % len(ring)] = 0
            if at % 8 == 0:
                ring[:, :left] /= here
                logs[:left] += np.log(here)
                here[:] = 1
            node, end = np.ones(left, np.int64), at
            while node.any():
                node = node[: longer_than(end)]
                node = self.steps[node, SYMBOL[data[starts[: len(node)] + end - 1]] if end else 0]
                end += 1
                ring[end % len(ring), : len(node)] += here[: len(node)] * self.piece[node]
        found = np.empty_like(logs)
        found[order] = logs
        return found


def _by_length(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Which words have a length, and their symbols after the gap symbol, for every length there is."""
    lengths = ends - starts
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        symbols = SYMBOL[data[starts[at][:, None] + np.arange(length)]]
        yield at, np.concatenate([np.zeros((len(at), 1), np.int64), symbols], axis=1)


def _parts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words, with longer ones cut between characters about every `LONGEST_WORD` bytes."""
    parts = -(-(ends - starts) // LONGEST_WORD)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    cuts = np.repeat(starts, parts) + nth * LONGEST_WORD
    for _ in range(3):  # back to the first byte of a character
        cuts = cuts - ((nth > 0) & (data[cuts] & 0xC0 == 0x80))
    last = np.append(nth[1:] == 0, True)[: len(nth)]
    return cuts, np.where(last, np.repeat(ends, parts), np.append(cuts[1:], 0)[: len(cuts)])


def _trie(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The steps of a trie of the pieces, and the node at which each piece ends."""
    steps, ends = [[0] * N_SYMBOLS, [0] * N_SYMBOLS], []
    for piece in pieces:
        node = 1
        for symbol in SYMBOL[list(piece)]:
            if not steps[node][symbol]:
                steps[node][symbol] = len(steps)
                steps.append([0] * N_SYMBOLS)
            node = steps[node][symbol]
        ends.append(node)
    return np.array(steps, np.int32), np.array(ends)


def train(counts: dict[str, dict[bytes, int]], vocabulary: list[bytes], iterations: int = ITERATIONS) -> Model:
    """Fit the piece probabilities of each language to its word counts.

    Single bytes keep a small probability, so that every word can be cut into pieces; other pieces
    that no language uses are left out of the final trie.
    """
    languages = sorted(counts)
    pieces = sorted({*vocabulary, b" ", *(bytes([b]) for b in np.flatnonzero(LETTERS))})
    single = np.array([len(p) == 1 for p in pieces])
    steps, ends = _trie(pieces)
    model = Model(languages, steps, np.zeros((len(steps), max(1, len(languages)))))
    model.piece[ends] = 1 / len(pieces)
    for k, language in enumerate(languages):
        words = list(counts[language])
        weights = np.array([counts[language][w] for w in words], float)
        sizes = np.array([len(w) for w in words], np.int64)
        data, stops = np.frombuffer(b"".join(words), np.uint8), np.cumsum(sizes)
        groups = list(_by_length(data, stops - sizes, stops))
        for _ in range(iterations):
            used = np.zeros(len(steps))
            for at, symbols in groups:
                ahead, met = model.sums(symbols, slice(k, k + 1))
                ahead, behind = ahead[:, :, 0], np.zeros(ahead.shape[:2])
                behind[-1] = weights[at] / ahead[-1]
                for start, end, node in reversed(met):
                    share = model.piece[node, k] * behind[end]
                    behind[start] += share
                    used += np.bincount(node, ahead[start] * share, len(steps))
            expected = used[ends] + 1e-2 * single
            model.piece[ends, k] = expected / expected.sum()
    fitted = model.piece[ends]
    live = (fitted > 1e-9).any(axis=1) | single
    steps, ends = _trie([p for p, x in zip(pieces, live) if x])
    table = np.zeros((len(steps), fitted.shape[1]))
    table[ends] = fitted[live]
    return Model(languages, steps, table)


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, word, n) over all texts of the documents; words too long for a piece count in parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, borders = flat(pc.utf8_lower(part.column("text")))
            starts, ends = _parts(data, *runs(LETTERS[data], borders))
            raw, of = data.tobytes(), np.searchsorted(borders, starts, side="right") - 1
            words = [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [part.column("lang").take(pa.array(of)), pa.array(words, pa.binary())], ["lang", "word"]
            )

    words = docs.select("lang", "text").mapInArrow(run, "lang string, word binary")
    return words.groupBy("lang", "word").agg(F.count("*").alias("n"))


def fit(docs: DataFrame, vocabulary_file: str, docs_per_language: int = DOCS_PER_LANGUAGE) -> Model:
    """Fit on at most `docs_per_language` documents of each language, chosen by a hash of their id.

    Documents without a language are not used. The sample's ids are found without reading texts
    and, being bounded, are broadcast to the scan that does.
    """
    chosen = docs.filter("lang IS NOT NULL").select("doc_id", "lang", F.xxhash64("doc_id").alias("draw"))
    # First within buckets, so that what one task sees of a language doesn't grow with the number of partitions.
    for groups in (["lang", F.col("draw") % SAMPLE_BUCKETS], ["lang"]):
        order = Window.partitionBy(*groups).orderBy("draw", "doc_id")
        chosen = chosen.withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= docs_per_language).drop("nth")
    chosen = chosen.select("doc_id").distinct()
    counts: dict[str, dict[bytes, int]] = {}
    sample = docs.filter("lang IS NOT NULL AND text IS NOT NULL").join(F.broadcast(chosen), "doc_id", "left_semi")
    for row in word_counts(sample).toLocalIterator():
        counts.setdefault(row["lang"], {})[bytes(row["word"])] = row["n"]
    return train(counts, read_vocabulary(vocabulary_file))


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Per document doc_id, lang_pred and score, the language's probability given the text.

    All languages are equally likely beforehand. `lang_pred` is `und`, with score 0, if the text is
    null, empty or without a letter, or if the model knows no language. Only the text is looked at;
    the letters of a script that the model has not seen still give its likeliest language.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shipped.value
        for part in slices(batches):
            data, borders = flat(pc.utf8_lower(part.column("text")))
            starts, ends = runs(LETTERS[data], borders)
            _, first, word = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
            likely = np.zeros((len(first), max(1, len(model.languages))))
            starts_of, ends_of = starts[first], ends[first]
            short = np.flatnonzero(ends_of - starts_of <= LONGEST_WORD)
            for at, symbols in _by_length(data, starts_of[short], ends_of[short]):
                likely[short[at]] = np.log(np.maximum(model.sums(symbols)[0][-1], 1e-300))
            long = np.flatnonzero(ends_of - starts_of > LONGEST_WORD)
            for at in np.split(long, range(LONG_WORDS_AT_ONCE, len(long), LONG_WORDS_AT_ONCE)):
                likely[at] = model.log_sums(data, starts_of[at], ends_of[at])
            sums = np.concatenate([np.zeros((1, likely.shape[1])), np.cumsum(likely[word], axis=0)])
            total = np.diff(sums[np.searchsorted(starts, borders)], axis=0)
            odds = np.exp(total - total.max(axis=1, keepdims=True))
            best = total.argmax(axis=1)
            plain = np.add.reduceat(np.append((data >= 97) & (data <= 122), False), np.minimum(borders[:-1], len(data)))
            languages, scores = [], []
            for i, (k, p) in enumerate(zip(best, 1 / odds.sum(axis=1))):
                known = bool(model.languages) and borders[i] < borders[i + 1]
                if known and not plain[i]:
                    known = any(map(str.isalpha, part.column("text")[i].as_py()))
                languages.append(model.languages[k] if known else UNKNOWN)
                scores.append(float(p) if known else 0.0)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
