"""Byte-pair encoding that encodes repeated stretches of text once.

A rolling hash cuts texts into chunks at places that depend on the nearby bytes alone, so passages
that documents share fall into equal chunks, and each chunk is encoded once per worker as long as
the bounded memory of chunks holds it. A cut can fall inside a word. The join of two chunks is
therefore encoded again, out to the nearest space on either side, and further over chunks without
a space. Encodings agree from a space on, whatever lies beyond, so the repaired sequence equals
that of the whole text. Within new chunks, each distinct word goes to the tokenizer once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from sightline.llm.batches import flat, slices, window_hashes

CHUNK_BYTES = 1024
WINDOW = 16
WORDS_KEPT = 600_000
CHUNKS_KEPT = 8_000


class Encoder:
    """A tokenizer with bounded memories of the chunks and words it has encoded.

    Texts may be cut at single spaces: the tokenizer must drop white space and never let a token
    span it.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words: dict[bytes, bytes] = {b"": b""}
        self.older: dict[bytes, bytes] = {}
        self.chunks: dict[bytes, bytes] = {}
        self.pieces = None
        if self.tokenizer.decoder is None:
            size = max(self.tokenizer.get_vocab(with_added_tokens=True).values(), default=-1) + 1
            self.pieces = [(self.tokenizer.id_to_token(i) or "").encode() for i in range(size)]

    def _learn(self, stretches: Iterable[bytes]) -> None:
        """Have every word of the stretches in `words`.

        When that grows too large it becomes `older`, whose words move back as they are met again.
        """
        if len(self.words) > WORDS_KEPT:
            self.older, self.words = self.words, {b"": b""}
        missing = {w for s in stretches for w in s.split(b" ")} - self.words.keys()
        self.words.update((w, self.older[w]) for w in missing & self.older.keys())
        new = list(missing - self.words.keys())
        for at in range(0, len(new), 5000):
            part = new[at : at + 5000]
            encoded = self.tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
            self.words.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(part, encoded))

    def _ids(self, stretch: bytes) -> bytes:
        return b"".join(map(self.words.__getitem__, stretch.split(b" ")))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of every text, as little-endian unsigned 32-bit integers; a null text has none."""
        data, starts = flat(texts)
        cuts = np.flatnonzero(window_hashes(data, WINDOW) % np.uint64(CHUNK_BYTES) == 0) + WINDOW // 2
        edges = np.union1d(cuts, starts)
        firsts = np.searchsorted(edges, starts)
        raw, edges = data.tobytes(), edges.tolist()
        plans, bodies, joins = [], set(), []
        for i in range(len(starts) - 1):
            plan, left = [], b""
            for at, to in zip(edges[firsts[i] : firsts[i + 1]], edges[firsts[i] + 1 : firsts[i + 1] + 1]):
                chunk = raw[at:to]
                head = chunk.find(b" ")
                if head < 0:
                    left += chunk
                    continue
                tail = chunk.rfind(b" ")
                join, body = left + chunk[:head], chunk[head:tail]
                plan += [(False, join), (True, body)]
                joins.append(join)
                bodies.add(body)
                left = chunk[tail:]
            plan.append((False, left))
            joins.append(left)
            plans.append(plan)
        if len(self.chunks) > CHUNKS_KEPT:
            self.chunks = {}
        new = bodies - self.chunks.keys()
        self._learn([*new, *joins])
        self.chunks.update((body, self._ids(body)) for body in new)
        return [b"".join(self.chunks[part] if whole else self._ids(part) for whole, part in plan) for plan in plans]

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """The UTF-8 text of every id sequence, special tokens included.

        A tokenizer without a decoder puts a space between tokens, which needs no call of it.
        """
        if self.pieces is not None:
            return [b" ".join(map(self.pieces.__getitem__, np.frombuffer(x, "<u4").tolist())) for x in ids]
        sequences = [np.frombuffer(x, "<u4").tolist() for x in ids]
        return [x.encode() for x in self.tokenizer.decode_batch(sequences, skip_special_tokens=False)]


def check_cuts(tokenizer_json: str) -> None:
    """Raise ValueError unless texts may be cut at spaces: no token holds white space or depends on it."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    spanning = any(any(map(str.isspace, token)) for token in tokenizer.get_vocab(with_added_tokens=True))
    if spanning or ids(" ") or ids(" a  b ") != ids("a") + ids("b"):
        raise ValueError("this tokenizer has tokens that span or mark white space, so texts can't be encoded in parts")


_ENCODERS: dict[str, Encoder] = {}


def _encoder(key: str, tokenizer_json: str) -> Encoder:
    """The worker's encoder; it outlives the task, and with it what it has learnt."""
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(tokenizer_json)
    return _ENCODERS[key]


def _shipped(docs: DataFrame, tokenizer_file: str):
    text = Path(tokenizer_file).read_text(encoding="utf-8")
    check_cuts(text)
    return hashlib.sha256(text.encode()).hexdigest(), docs.sparkSession.sparkContext.broadcast(text)


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """The documents with a new column `token_ids` (array of int), as the tokenizer encodes whole texts.

    The tokenizer file is read where the job is started and sent to the executors. No special
    tokens are added. A null or empty text has an empty array. A column that is already called
    `token_ids` is replaced. Rows keep their order within a partition; nothing is shuffled.
    """
    key, shipped = _shipped(docs, tokenizer_file)
    rest = docs.drop("token_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(key, shipped.value)
        for part in slices(batches):
            ids = encoder.encode(part.column("text"))
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype("i4")
            values = pa.array(np.frombuffer(b"".join(ids), "<u4").astype("i4"))
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.ListArray.from_arrays(pa.array(ends), values)], [*part.schema.names, "token_ids"]
            )

    return rest.mapInArrow(run, StructType([*rest.schema, StructField("token_ids", ArrayType(IntegerType()))]))


def encoding_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per document doc_id, n_tokens, ids_sha256 and decoded_sha256: encode, then decode again.

    `ids_sha256` is over the ids as little-endian unsigned 32-bit integers, `decoded_sha256` over
    the decoded text in UTF-8. Null texts count as empty; other columns are ignored.
    """
    key, shipped = _shipped(docs, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(key, shipped.value)
        for part in slices(batches):
            ids = encoder.encode(part.column("text"))
            digests = [[hashlib.sha256(x).hexdigest() for x in column] for column in (ids, encoder.decode(ids))]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), *map(pa.array, digests)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text")).mapInArrow(
        run, f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
