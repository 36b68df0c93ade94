"""Remove passages that repeat across documents.

A byte goes if it lies in a string of ``min_bytes`` bytes that also starts
earlier. To find all such strings without sorting every suffix of the corpus,
each string is filed under its anchor: the short byte sequence in it with the
smallest hash. Equal strings have equal anchors, and neighbouring strings
mostly share one, so a document falls into segments of strings with a common
anchor. Anchors and segments seen once are settled by that. Where different
segments meet under one anchor, a suffix array over their text tells which of
their strings are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.llm.byte_text import TextSlice, mix, rolling_hash, slices, sliding_minimum, span_hash
from deskpulse.llm.shared import has_own_keys, stored, with_row_numbers

ANCHOR_BYTES = 32
_SUFFIX_BATCH = 1 << 20
_WIDE_ANCHOR = 4096
_INDEX_BITS = np.uint64(24)


def _anchor_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Leftmost position of the smallest value among each ``width`` values.

    Values are compared by their upper 40 bits; the lower ones hold the position.
    """
    mask = (np.uint64(1) << _INDEX_BITS) - np.uint64(1)
    place = np.arange(len(hashes), dtype=np.uint64)
    top = hashes & ~mask

    def chosen(start: int, end: int, shift: int) -> np.ndarray:
        moved = (place[start : end + width - 1] + np.uint64(shift)) & mask
        least = sliding_minimum(top[start : end + width - 1] | moved, width) & mask
        first = np.arange(start, end)
        return first + ((least.astype(np.int64) - shift - first) & int(mask))

    count = max(0, len(hashes) - width + 1)
    out = chosen(0, count, 0) if count else np.zeros(0, int)
    for turn in range(int(mask) + 1, len(hashes), int(mask) + 1):  # where the stored position starts anew
        start, end = max(0, turn - width + 1), min(count, turn)
        if start < end:
            out[start:end] = chosen(start, end, 1 << 23)
    return out


def segments(texts: TextSlice, min_bytes: int) -> tuple[np.ndarray, ...]:
    """Document, start, number of strings, anchor and content hash of each segment."""
    starts = len(texts.data) - min_bytes + 1
    if starts <= 0:
        return tuple(np.zeros(0, t) for t in (int, int, int, np.uint64, np.uint64))
    prefix = texts.prefix_hash()
    hashes = rolling_hash(prefix, ANCHOR_BYTES)
    anchor = _anchor_positions(hashes, min_bytes - ANCHOR_BYTES + 1)
    inside = np.zeros(starts + 1, int)
    length = np.diff(texts.offsets)
    long = length >= min_bytes
    np.add.at(inside, texts.offsets[:-1][long], 1)
    np.add.at(inside, (texts.offsets[1:] - min_bytes + 1)[long], -1)
    whole = np.flatnonzero(np.cumsum(inside)[:-1])
    new = np.ones(len(whole), bool)
    new[1:] = (anchor[whole[1:]] != anchor[whole[:-1]]) | (np.diff(whole) != 1)
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(whole)))
    start = whole[first]
    document = np.searchsorted(texts.offsets, start, "right") - 1
    return document, start - texts.offsets[document], count, hashes[anchor[start]], span_hash(prefix, start, start + count + min_bytes - 1)


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    new = np.ones(len(keys), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.cumsum(new)
    return order, rank


def common_prefix_groups(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array of ``text`` and the borders between suffixes that share
    less than ``length`` symbols with the one before.

    Suffixes are sorted to a depth of ``length`` or more by prefix doubling. The
    common prefixes then come from the Burrows-Wheeler transform, breadth first:
    where suffixes part after ``k`` symbols, putting the same symbol in front of
    both sides gives suffixes that part after ``k + 1``. The expansion ends at
    ``length``; all borders not reached by then are longer common prefixes.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k : k + n]
    order, rank = _ranks(key)
    depth = 8
    while depth < length + 1:
        later = np.zeros(n, np.int64)
        later[: n - depth] = rank[depth:]
        order, rank = _ranks(rank * (n + 1) + later)
        depth *= 2
    front = text[order - 1]  # the transform: the symbol before each suffix
    counts = np.bincount(front, minlength=256)
    block = np.concatenate([[0], np.cumsum(counts)])
    by_symbol = np.argsort(front, kind="stable")  # row of each suffix without its first symbol
    border = np.zeros(n, bool)
    border[block[:-1][counts > 0]] = True
    place = np.empty(n, np.int64)
    place[by_symbol] = np.arange(n)  # row of each suffix with the symbol before it put in front
    fresh = np.flatnonzero(border)
    for _ in range(1, length):
        if not len(fresh):
            break
        # Suffixes part anew where one comes from behind a fresh border and the
        # one before it, with the same first symbol, from the other side.
        borders = np.append(np.flatnonzero(border), n)
        size = borders[np.searchsorted(borders, fresh, "right")] - fresh
        behind = np.repeat(fresh, size)
        rows = place[behind + np.arange(len(behind)) - np.repeat(np.cumsum(size) - size, size)]
        fresh = np.sort(rows[~border[rows] & (by_symbol[rows - 1] < behind)])
        border[fresh] = True
    return order, border


def _repeats_within(ids: np.ndarray, starts: np.ndarray, counts: np.ndarray, texts: list[bytes], min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings (segment, first string, number) that also start earlier
    in one of the given segments."""
    lengths = np.array([len(t) + 1 for t in texts])
    text = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8) + np.uint8(1)  # UTF-8 never has the byte FF; it becomes the smallest symbol
    order, border = common_prefix_groups(text, min_bytes)
    offset = np.cumsum(lengths) - lengths
    segment = np.repeat(np.arange(len(texts)), lengths)
    within = np.arange(len(text)) - offset[segment]
    valid = within < counts[segment]
    group = np.cumsum(border)[valid[order]]
    place = order[valid[order]]
    by_age = np.lexsort((starts[segment[place]] + within[place], ids[segment[place]], group))
    first = np.ones(len(place), bool)
    first[1:] = group[by_age][1:] != group[by_age][:-1]
    repeated = np.zeros(len(text) + 1, bool)
    repeated[place[by_age[~first]]] = True
    edge = np.diff(np.concatenate([[0], repeated.astype(np.int8)]))
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    return segment[start], within[start], end - start


def _find_repeats(rows: DataFrame, min_bytes: int) -> DataFrame:
    """Runs of repeated strings: ``id, start, strings``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for texts in slices(batch.column(1)):
                document, start, count, anchor, content = segments(texts, min_bytes)
                own = ids[texts.first + document]
                order = np.lexsort((start, own, content))
                known = np.zeros(len(own), bool)
                known[order[1:]] = content[order[1:]] == content[order[:-1]]
                # Later copies in the same slice are settled. They need no company, so they are spread evenly.
                anchor = np.where(known, mix(own.astype(np.uint64) * np.uint64(1 << 20) + start.astype(np.uint64)), anchor)
                columns = [anchor.view(np.int64), content.view(np.int64), own, start.astype(np.int64) << 32 | count, known]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "content", "id", "span", "known"])

    cuts = rows.mapInArrow(cut, "anchor long, content long, id long, span long, known boolean")
    by_anchor = Window.partitionBy("anchor")
    copy = F.col("known") | F.coalesce(F.lag("content").over(by_anchor.orderBy("content", "id", "span")) == F.col("content"), F.lit(False))
    cuts = cuts.withColumn("copy", copy)
    different = F.sum(F.when(F.col("copy"), 0).otherwise(1)).over(by_anchor)
    cuts = cuts.withColumn("different", different).where("copy or different > 1")
    cuts = stored(cuts.select("anchor", "id", F.shiftright("span", 32).alias("start"), F.col("span").bitwiseAND(0xFFFFFFFF).alias("strings"), "copy", F.col("different").cast("int").alias("different")), "segments")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [[], [], [], [], []]
            for key, text, parts in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                whole = memoryview(text.as_buffer())
                for part in parts:
                    for column, value in zip(out, (part["anchor"], key, part["start"], part["strings"], bytes(whole[part["start"] : part["start"] + part["strings"] + min_bytes - 1]))):
                        column.append(value)
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out, kinds)], names=["anchor", "id", "start", "strings", "content"])

    wanted = cuts.where("not copy").groupBy("id").agg(F.collect_list(F.struct(F.when(F.col("different") > _WIDE_ANCHOR, None).otherwise(F.col("anchor")).alias("anchor"), "start", "strings")).alias("parts"))
    found = stored(rows.join(wanted, "id").select("id", "text", "parts").mapInArrow(extract, "anchor long, id long, start long, strings long, content binary"), "content")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def settle(table: pa.Table) -> pa.RecordBatch:
            ids, starts, counts = (table[c].to_numpy() for c in ("id", "start", "strings"))
            segment, first, number = _repeats_within(ids, starts, counts, table["content"].to_pylist(), min_bytes)
            return pa.RecordBatch.from_arrays([pa.array(ids[segment]), pa.array(starts[segment] + first), pa.array(number)], names=["id", "start", "strings"])

        for batch in batches:
            held.append(batch)
            size += batch.column(4).nbytes
            if size > _SUFFIX_BATCH:
                table = pa.Table.from_batches(held)
                anchor = table["anchor"].to_numpy()
                length = np.cumsum([len(x.as_buffer()) for x in table["content"]])
                ends = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
                start = 0
                while len(ends) and length[-1] - (length[start - 1] if start else 0) > _SUFFIX_BATCH:
                    full = ends[ends > start]
                    if not len(full):
                        break
                    reach = (length[start - 1] if start else 0) + _SUFFIX_BATCH
                    end = max(full[0], full[np.searchsorted(length[full - 1], reach, "right") - 1])
                    yield settle(table.slice(start, end - start))
                    start = int(end)
                held = table.slice(start).to_batches()
                size = sum(b.column(4).nbytes for b in held)
        if held and sum(map(len, held)):
            yield settle(pa.Table.from_batches(held))

    narrow = found.where("anchor is not null").repartition("anchor").sortWithinPartitions("anchor")
    repeats = cuts.where("copy").select("id", "start", "strings").unionByName(narrow.mapInArrow(compare, "id long, start long, strings long"))
    # Anchors with very many different segments, such as those in a common
    # phrase, are split by string, and each string finds its first place alone.
    strings = found.where("anchor is null").select("id", "start", "content", F.explode(F.sequence(F.lit(0), F.col("strings").cast("int") - 1)).alias("k"))
    strings = strings.select("id", (F.col("start") + F.col("k")).alias("start"), F.sha2(F.substring("content", F.col("k") + 1, F.lit(min_bytes)), 256).alias("string"))
    earliest = strings.groupBy("string").agg(F.min(F.struct("id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
    return repeats.unionByName(strings.join(earliest, "string").where(F.struct("id", "start") > F.col("first")).select("id", "start", F.lit(1).cast("long").alias("strings")))


def remove_repeated_passages(documents: DataFrame, text: str = "text", key: str = "doc_id", min_bytes: int = 100, whole_characters: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Remove every byte covered by a string of ``min_bytes`` bytes that also
    starts earlier: in a document with a smaller id, or earlier in the same one.

    Returns the columns ``keep`` and ``doc_id, n_bytes, n_removed, n_spans,
    kept`` for every row;
    ``kept`` has the remaining bytes, end to end, and ``n_spans`` counts the
    maximal removed runs. Strings never cross documents and are judged on the
    input, so copies of a removed passage go as well. With
    ``whole_characters`` a character stays unless all of its bytes go, and
    ``kept`` is valid UTF-8. Null texts are empty.
    Rows with a null id are kept whole and remove nothing. Rows with equal ids
    are documents of their own, in the order of a hash of their text; of equal
    rows the first keeps its text. Other columns are ignored.
    """
    if min_bytes <= ANCHOR_BYTES:
        raise ValueError(f"min_bytes must be over {ANCHOR_BYTES}")
    others = F.struct(F.col(key).cast("long").alias("_id"), F.struct(F.lit(0).alias("_"), *keep).alias("kept")).alias("others")
    keyed = documents.select(F.col(key).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"), others)
    keyed = keyed.withColumn("id", F.col("doc_id")) if has_own_keys(keyed, "doc_id") else with_row_numbers(keyed, "doc_id", "text", "id")
    repeats = _find_repeats(keyed.where("doc_id is not null").select("id", "text"), min_bytes)
    spans = repeats.groupBy("id").agg(F.collect_list(F.struct("start", "strings")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                data = np.frombuffer(text.as_buffer(), np.uint8) if len(text.as_buffer()) else np.zeros(0, np.uint8)
                if not spans.is_valid:
                    rows.append((len(data), 0, 0, data.tobytes()))
                    continue
                found = spans.values
                start, strings = (found.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, np.minimum(start, len(data)), 1)
                np.add.at(change, np.minimum(start + strings + min_bytes - 1, len(data)), -1)
                gone = np.cumsum(change)[:-1] > 0
                if whole_characters and len(data):
                    first = np.flatnonzero((data & 0xC0) != 0x80)
                    gone = np.repeat(np.logical_and.reduceat(gone, first), np.diff(np.append(first, len(data))))
                rows.append((len(data), int(gone.sum()), int((np.diff(np.append(0, gone.astype(np.int8))) == 1).sum()), data[~gone].tobytes()))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(3), *(pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 4, kinds))], names=["id", "others", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = keyed.join(spans, "id", "left").select("id", "text", "spans", "others")
    result = T.StructType([T.StructField("id", T.LongType()), joined.schema["others"], *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")), T.StructField("kept", T.BinaryType())])
    return joined.mapInArrow(remove, result).select(F.col("others._id").alias("doc_id"), *[F.col(f"others.kept.`{c}`") for c in keep], "n_bytes", "n_removed", "n_spans", "kept")
