"""Find benchmark passages in training texts by winnowed word fingerprints.

A passage counts when ``window`` consecutive words of a benchmark item occur
in a document; an item with fewer words counts as one window. Of the word
``gram``-grams in every such window the one with the smallest hash is kept as
a fingerprint, on both sides. Equal windows therefore share a fingerprint, so
joining the fingerprints and extending each hit to the windows around it finds
every shared window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.llm.byte_text import TextSlice, Words, byte_class, distinct, gram_hashes, slices, sliding_minimum

# Words are runs of ASCII letters, digits and all non-ASCII characters.
WORD_BYTES = byte_class([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])
WORD_BYTES[0x41:0x5B] = True  # A-Z, which are lower-cased

_FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()), T.StructField("hit_words", T.BinaryType()), T.StructField("items", T.ArrayType(T.StringType()))])


def _fingerprints(hashes: np.ndarray, first: np.ndarray, gram: int, window: int) -> np.ndarray:
    """Positions of the fingerprints of texts whose words start at ``first``."""
    grams = gram_hashes(hashes, gram)
    width = window - gram + 1
    start = _inside(first, len(hashes), window)
    if not len(start):
        return start
    least = sliding_minimum(grams, width)[start]
    chosen = np.full(len(start), -1)
    for step in range(width):
        chosen = np.where((chosen < 0) & (grams[start + step] == least), start + step, chosen)
    return np.unique(chosen)


def _inside(first: np.ndarray, words: int, length: int) -> np.ndarray:
    """Starts of all series of ``length`` words that lie within one text."""
    start = np.arange(max(0, words - length + 1))
    return start[start + length <= first[np.searchsorted(first, start, "right")]] if len(start) else start


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are among the sorted ``keys``, and where there."""
    at = np.minimum(np.searchsorted(keys, wanted), max(0, len(keys) - 1))
    found = np.flatnonzero(keys[at] == wanted) if len(keys) else np.zeros(0, int)
    return found, at[found]


class BenchmarkIndex:
    """Fingerprints and distinct windows of a block of benchmark items.

    ``windows`` has the hashes of the windows for each length, sorted, and the
    items with window ``i`` are ``items[until[i] : until[i + 1]]``. Windows of
    fewer words than ``window`` are whole items.
    """

    def __init__(self, ids: list[str | None], texts: list[str], window: int, gram: int):
        self.ids, self.window, self.gram = np.array(ids, object), window, gram
        parts = [Words(s, WORD_BYTES) for s in slices(pa.array(texts, pa.large_string()), limit=1 << 62)]
        hashes, first = (parts[0].hashes, parts[0].first) if parts else (np.zeros(0, np.uint64), np.zeros(1, int))
        at = _fingerprints(hashes, first, gram, window)
        self.keys = distinct(gram_hashes(hashes, gram)[at]) if len(at) else np.zeros(0, np.uint64)
        self.windows = {}
        length = np.diff(first)
        for n in {window, *length[(length > 0) & (length < window)].tolist()}:
            start = _inside(first, len(hashes), n) if n == window else first[:-1][length == n]
            key, item = gram_hashes(hashes, n)[start], np.searchsorted(first, start, "right") - 1
            order = np.lexsort((item, key))
            key, item = key[order], item[order]
            fresh = np.append(True, (key[1:] != key[:-1]) | (item[1:] != item[:-1]))[: len(key)]
            key, item = key[fresh], item[fresh]
            begin = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
            self.windows[n] = key[begin], np.append(begin, len(key)), item

    def matches(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each word lies in a shared window; the documents and items
        that share one, each pair once for every window that they share."""
        size = len(words.hashes)
        change, documents, items = np.zeros(size + 1, int), [np.zeros(0, int)], [np.zeros(0, int)]
        for n, (keys, until, item) in self.windows.items():
            start = _inside(words.first, size, n)
            if n == self.window:
                # A fingerprint hit is extended to the windows around it; all others can't match.
                at = _fingerprints(words.hashes, words.first, self.gram, n)
                hit = at[_find(self.keys, gram_hashes(words.hashes, self.gram)[at])[0]] if len(at) else at
                near = np.zeros(size + 1, int)
                np.add.at(near, np.maximum(hit + self.gram - n, 0), 1), np.add.at(near, hit + 1, -1)
                start = start[np.cumsum(near)[start] > 0]
            found, which = _find(keys, gram_hashes(words.hashes, n)[start])
            start = start[found]
            np.add.at(change, start, 1), np.add.at(change, start + n, -1)
            pairs = distinct((np.searchsorted(words.first, start, "right") - 1) * (len(keys) + 1) + which)
            document, which = pairs // (len(keys) + 1), pairs % (len(keys) + 1)
            count = until[which + 1] - until[which] if len(which) else which
            documents.append(np.repeat(document, count))
            items.append(item[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(until[which], count)])
        return np.cumsum(change)[:-1] > 0, np.concatenate(documents), np.concatenate(items)


def _mark(texts: TextSlice, index: BenchmarkIndex, earlier: list[dict | None]) -> Iterator[dict]:
    words = Words(texts, WORD_BYTES)
    hit, document, item = index.matches(words)
    order = np.argsort(document, kind="stable")
    until = np.searchsorted(document[order], np.arange(len(texts) + 1))
    for i, before in enumerate(earlier):
        marks = hit[words.first[i] : words.first[i + 1]]
        items = {x for x in index.ids[distinct(item[order[until[i] : until[i + 1]]])] if x is not None}
        if before is not None:
            marks = marks | np.unpackbits(np.frombuffer(before["hit_words"], np.uint8), count=len(marks)).astype(bool)
            items |= set(before["items"])
        yield {"n_words": len(marks), "n_hit": int(marks.sum()), "hit_words": np.packbits(marks).tobytes(), "items": sorted(items)}


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    keep: tuple[str, ...] = ("doc_id",),
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 13,
    gram: int = 8,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_words`` and ``items`` to the columns ``keep``.

    ``n_hit`` counts the words that lie in a shared window, ``hit_words`` has a
    bit for each word (first word: highest bit of the first byte) and ``items``
    lists the ids of the benchmark items found, as text, sorted and distinct.
    Null texts have no words, and neither match anything nor are matched. An
    item without an id still marks words, but isn't listed.

    The benchmark is read in blocks of about ``block_bytes``, each broadcast
    and matched with all documents in turn; documents are never shuffled.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    out = documents.select(F.col(text).alias("_text"), F.lit(None).cast(_FOUND).alias("_found"), *keep)
    schema = out.schema
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        shared = documents.sparkSession.sparkContext.broadcast(BenchmarkIndex([r["id"] for r in rows], [r["text"] for r in rows], window, gram))

        def match(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                earlier = batch.column(1).to_pylist()
                found = [x for texts in slices(batch.column(0)) for x in _mark(texts, shared.value, earlier[texts.first : texts.first + len(texts)])]
                kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("hit_words", pa.binary()), ("items", pa.list_(pa.string()))])
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind), *batch.columns[2:]], names=batch.schema.names)

        out = out.mapInArrow(match, schema)
    return out.select(*keep, "_found.*")
