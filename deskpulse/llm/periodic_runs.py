"""Find stretches of a text in which the same words repeat over and over.

A run is a longest stretch of words that equal those ``period`` words earlier,
with its smallest period. Runs are found by seeds on diagonals: a diagonal is
the set of word pairs that lie ``lag`` words apart, and a run with that period
is an unbroken series of equal pairs on it. Its length has a guaranteed
minimum, so word n-grams of just that length are indexed, and two occurrences
``lag`` words apart are a seed. Seeds that the match before them on their
diagonal already covers only extend it.

Lags are handled in classes from ``m`` to ``2m - 1``. The class's n-grams are
at least as long as its lags, so that within a run the next occurrence of an
n-gram is exactly one period away. Each n-gram therefore meets its next
occurrence only, and the number of seeds is never above the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.llm.byte_text import TextSlice, Words, byte_class, mix, prefix_hash, slices, span_hash

# Words are separated by white space.
WORD_BYTES = byte_class([(0x20, 0x20), (0x09, 0x0D)])

_RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
_FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(_RUN)), T.StructField("collapsed", T.StringType())])
_RUN_ARROW = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])


def _repeats(keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose key occurs again further on, and where it does so next.
    ``at`` ascends."""
    order = np.argsort(keys, kind="stable")
    again = keys[order][1:] == keys[order][:-1]
    return at[order[:-1][again]], at[order[1:][again]]


def find_runs(hashes: np.ndarray, first: np.ndarray, min_length: int = 6, min_repeats: int = 4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs in documents whose words start at
    ``first``, by start, then period."""
    if min_repeats < 3:
        raise ValueError("runs need three repeats at least")
    document = np.repeat(np.arange(len(first) - 1), np.diff(first))
    left = first[1:][document] - np.arange(len(hashes))  # words from here to the document's end
    prefix, own = prefix_hash(hashes), mix(document.astype(np.uint64))

    def repeats(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        at = at[left[at] >= size]
        return _repeats(span_hash(prefix, at, at + size) ^ own[at], at)

    # A run shares this many words at least with itself, moved by its period.
    overlap = max(min_repeats - 1, -(-min_length * (min_repeats - 1) // min_repeats))
    here, there = repeats(np.arange(len(hashes)), overlap)
    repeated = np.zeros(len(hashes), bool)
    repeated[here] = repeated[there] = True
    candidates = np.flatnonzero(repeated)
    start, length, period = [], [], []
    low, longest = 1, int(np.diff(first).max(initial=0))
    while low * min_repeats <= longest and len(candidates):
        size = max((min_repeats - 1) * low, overlap)
        here, there = repeats(candidates, size)
        lag = there - here
        seed = (lag >= low) & (lag < 2 * low)
        here, lag = here[seed], lag[seed]
        order = np.lexsort((here, lag))
        here, lag = here[order], lag[order]
        # On each diagonal, the match before covers every seed up to its end.
        fresh = np.ones(len(here), bool)
        fresh[1:] = (lag[1:] != lag[:-1]) | (document[here[1:]] != document[here[:-1]]) | (here[1:] > here[:-1] + size)
        head = np.flatnonzero(fresh)
        tail = np.append(head[1:], len(here))[: len(head)] - 1
        words = here[tail] + size + lag[head] - here[head]
        run = words >= np.maximum(min_length, min_repeats * lag[head])
        start.append(here[head][run]), length.append(words[run]), period.append(lag[head][run])
        low *= 2
    start, length, period = (np.concatenate(x) if x else np.zeros(0, int) for x in (start, length, period))
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _collapse(texts: TextSlice, words: Words, dropped: np.ndarray) -> pa.Array:
    """The texts without the dropped words, joined by single spaces."""
    kept = np.flatnonzero(~dropped)
    until = np.searchsorted(kept, words.first)  # kept words before each document
    data = np.append(texts.data, np.uint8(0x20))
    space = np.ones(len(kept), int)
    space[until[1:][np.diff(until) > 0] - 1] = 0  # none after a document's last word
    data[words.end[kept[space == 1]]] = 0x20
    change = np.zeros(len(data) + 1, np.int8)
    change[words.start[kept]] += 1
    change[words.end[kept] + space] -= 1
    out = data[np.cumsum(change[:-1], dtype=np.int8) > 0]
    size = np.append(0, np.cumsum(words.end[kept] - words.start[kept] + space))
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(size[until].astype(np.int64)), pa.py_buffer(out))


def _scan(texts: TextSlice, min_length: int, min_repeats: int) -> pa.StructArray:
    words = Words(texts, WORD_BYTES, lower=False)
    start, length, period = find_runs(words.hashes, words.first, min_length, min_repeats)
    change = np.zeros(len(words.hashes) + 1, int)
    np.add.at(change, start + period, 1), np.add.at(change, start + length, -1)
    until = np.searchsorted(start, words.first)
    own = words.first[np.searchsorted(words.first, start, "right") - 1]
    runs = pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in (start - own, length, period)], fields=list(_RUN_ARROW))
    return pa.StructArray.from_arrays(
        [
            pa.array(np.diff(words.first).astype(np.int64)),
            pa.ListArray.from_arrays(pa.array(until.astype(np.int32)), runs),
            _collapse(texts, words, np.cumsum(change)[:-1] > 0).cast(pa.string()),
        ],
        names=["n_words", "runs", "collapsed"],
    )


def find_periodic_runs(documents: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), min_length: int = 6, min_repeats: int = 4) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` to the columns ``keep``.

    ``runs`` lists all stretches of ``min_length`` words or more that repeat
    their first ``period`` words and hold them ``min_repeats`` times or more (three at
    least), as ``start`` (word number from 0), ``length`` and ``period`` in
    words, by start, then period. ``collapsed`` is the text with only the first
    period of each run, its words joined by single spaces. Words are compared
    exactly, case included. Null and blank texts have no words and no runs, and
    repeated rows are treated alike. Documents are never shuffled, and a task
    holds about two megabytes of text at a time, or one document if longer.
    """
    rows = documents.select(F.col(text).alias("_text"), F.struct(*keep).alias("_row"))
    schema = T.StructType([rows.schema["_row"], T.StructField("_found", _FOUND)])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(0)):
                found = _scan(texts, min_length, min_repeats)
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(texts.first, len(texts)), found], names=["_row", "_found"])

    return rows.mapInArrow(scan, schema).select("_row.*", "_found.*")
