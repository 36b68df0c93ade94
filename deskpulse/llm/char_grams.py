"""Hashed character n-grams of many documents at once."""

from __future__ import annotations

import numpy as np

from deskpulse.llm.byte_text import TextSlice, span_hash


class CharGrams:
    """Character n-grams (code points, A-Z lower-cased) of a slice of documents.

    ``chars`` are the byte positions where characters start, and characters of
    document ``i`` have the indexes ``first[i]`` to ``first[i + 1] - 1``.
    """

    def __init__(self, texts: TextSlice):
        starts = np.flatnonzero((texts.data & 0xC0) != 0x80)
        self.first = np.searchsorted(starts, texts.offsets)
        self._edges = np.append(starts, len(texts.data))
        self._prefix = texts.prefix_hash(lower=True)

    def buckets(self, n: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash bucket of the n-gram at each character, and whether it lies
        within one document."""
        count = max(0, len(self._edges) - n)
        hashes = span_hash(self._prefix, self._edges[:count], self._edges[n : n + count])
        whole = np.ones(count, bool)
        for back in range(1, n):
            cut = self.first[1:] - back
            whole[cut[(cut >= 0) & (cut < count)]] = False
        return (hashes >> np.uint64(64 - bits)).astype(np.int64), whole
