"""Vectorized text kernels over the UTF-8 bytes of Arrow string columns.

The corpus operators look at every byte of every document. Instead of
building a Python object per word or n-gram, they run numpy over the bytes
of a slice of documents at once. Slices are cut at document boundaries and
hold about ``SLICE_BYTES`` bytes (one document, if it alone is longer), so a
task's memory does not depend on how many documents it reads.

Hashes are 64-bit, equal on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER_VALUES = _BYTE_VALUES[_LOWER]

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base, or of its inverse."""
    if len(_powers[kind]) < n:
        step = np.full(max(n, SLICE_BYTES + 1), _BASE if kind == "up" else _BASE_INVERSE)
        step[0] = 1
        _powers[kind] = np.cumprod(step, dtype=np.uint64)
    return _powers[kind][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


class TextSlice:
    """Consecutive documents of one Arrow batch.

    ``data`` holds their bytes end to end; document ``i`` (row ``first + i``
    of the batch) is ``data[offsets[i]:offsets[i + 1]]``. Null texts are empty.
    """

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray):
        self.first, self.data, self.offsets = first, data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def prefix_hash(self, lower: bool = False) -> np.ndarray:
        """Cumulative polynomial hash of the bytes, for ``span_hash``."""
        return prefix_hash((_LOWER_VALUES if lower else _BYTE_VALUES)[self.data])


def prefix_hash(values: np.ndarray) -> np.ndarray:
    """Cumulative polynomial hash of a series of 64-bit values, for ``span_hash``."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power("up", len(values)), out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each span ``[start, end)``; equal contents give equal hashes."""
    return mix((prefix[end] - prefix[start]) * _power("down", len(prefix))[start] + (end - start).astype(np.uint64))


def rolling_hash(prefix: np.ndarray, width: int) -> np.ndarray:
    """``span_hash`` of every ``width`` consecutive bytes, by their start."""
    count = max(0, len(prefix) - width)
    return mix((prefix[width:] - prefix[:count]) * _power("down", len(prefix))[:count] + np.uint64(width))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of about ``limit`` bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(column))
        yield TextSlice(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def byte_class(excluded: list[tuple[int, int]]) -> np.ndarray:
    """Table of the bytes that belong to words: all but the inclusive ranges."""
    table = np.ones(256, bool)
    for low, high in excluded:
        table[low : high + 1] = False
    return table


class Words:
    """The words of a slice: maximal runs of word bytes within a document.

    ``hashes`` are those of the words, by default with A-Z lower-cased; words
    of document ``i`` have the indexes ``first[i]`` to ``first[i + 1] - 1``.
    """

    def __init__(self, texts: TextSlice, word_bytes: np.ndarray, lower: bool = True):
        inside = np.zeros(len(texts.data) + 2, bool)
        inside[1:-1] = word_bytes[texts.data]
        cut = np.zeros(len(texts.data) + 1, bool)
        cut[texts.offsets] = True
        self.start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        self.end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        self.hashes = span_hash(texts.prefix_hash(lower), self.start, self.end)
        self.first = np.searchsorted(self.start, texts.offsets)


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive values, by its start."""
    out = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for k in range(n):
        out *= _BASE
        out += hashes[k : k + len(out)]
    return mix(out)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[: len(out) - step], out[step:])
        have += step
    return out
