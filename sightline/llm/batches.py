"""Helpers for operators that work on whole texts inside Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows that hold about `size` bytes of text; a longer text stands alone.

    What an operator builds per byte of text is thereby bounded by the longest text.
    """
    for batch in batches:
        ends = np.cumsum(np.diff(flat(batch.column(column))[1]))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(at, to - at)
            at = to


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins; the last entry is the end."""
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or starts[-1] == starts[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


BASE = 0x9E3779B97F4A7C15
_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of `data[i : i + width]` for every i; `width` is a power of two.

    Windows of twice the width are made of two neighbouring ones, so it takes log2(width) steps.
    """
    if len(data) < width:
        return np.zeros(0, np.uint64)
    h, step, factor = _BYTES[data], 1, BASE
    while step < width:
        h = h[:-step] * np.uint64(factor) + h[step:]
        step, factor = 2 * step, factor * factor % 2**64
    return mixed(h)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of `data[start:end]` for every span, equal wherever the span lies.

    Running sums of bytes times powers of a base give the hash of any span as a difference, which a
    power of the base's inverse moves to the origin.
    """
    powers, inverses = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * powers[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts])


_POWERS: list[np.ndarray] = []


def _powers(size: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, kept for slices of the usual size."""
    if _POWERS and len(_POWERS[0]) >= size:
        return _POWERS
    tables = []
    for base in (BASE, pow(BASE, -1, 2**64)):
        table = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        tables.append(np.cumprod(table, dtype=np.uint64))
    if size <= 2 * SLICE_BYTES:
        _POWERS[:] = tables
    return tables


def runs(mask: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true entries; no run crosses one of the borders."""
    begins, stops = mask.copy(), mask.copy()
    begins[1:] &= ~mask[:-1]
    stops[:-1] &= ~mask[1:]
    inner = borders[(borders > 0) & (borders < len(mask))]
    begins[inner] = mask[inner]
    stops[inner - 1] = mask[inner - 1]
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


# ASCII white space: tab, line feed, vertical tab, form feed, carriage return and space.
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
