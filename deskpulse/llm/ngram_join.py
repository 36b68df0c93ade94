"""Similarity join of documents on the Jaccard similarity of their word
n-gram sets.

Each set is put in one global order, rare n-grams first. Two sets that are
similar enough share an n-gram in their prefixes, the first few n-grams in
that order, so only documents that meet there are compared. Length, positional
and suffix filters drop most of those pairs, and the rest are verified on the
full sets.

Single words recur in most texts, so sets of them meet in covering keys instead
of prefixes.

Groups of near copies would meet in all their pairs. To find which documents
belong together it is enough to compare each with the most central document it
meets, and then to compare only documents that are still apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.byte_text import Words, byte_class, gram_hashes, mix, slices
from deskpulse.llm.components import connected_components
from deskpulse.llm.covering_keys import covering_keys
from deskpulse.llm.shared import has_own_keys, stored, with_row_numbers
from deskpulse.llm.vectors import VECTOR_SCHEMA, sum_vectors, vector_batches

# Words are what white space (space, tab to carriage return) separates.
WORD_BYTES = byte_class([(0x20, 0x20), (0x09, 0x0D)])
_BITS = 22
_RANGES = 256
_WORD_RANGES = 64
_CELL_ROWS = 4096
_PAIRS = 500_000
_PROFILE = "id long, n_shingles long, set_a long, set_b long, prefix array<long>, ranges binary"


def _shingle_sets(texts, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each document; a document of fewer than
    ``n`` words has one, its whole word sequence."""
    words = Words(texts, WORD_BYTES)
    grams = gram_hashes(words.hashes, n)
    for start, end in zip(words.first, words.first[1:]):
        if end - start >= n:
            found = np.sort(grams[start : end - n + 1])
            yield found[np.append(True, found[1:] != found[:-1])]
        elif end > start:
            yield mix(gram_hashes(words.hashes[start:end], int(end - start)) + np.uint64(end - start))
        else:
            yield np.zeros(0, np.uint64)


def _needed(size: Column | np.ndarray, other: Column | np.ndarray, percent: int):
    """Least number of common shingles, times ``100 + percent``."""
    return (size + other) * percent


def _frequencies(documents: DataFrame, n: int) -> np.ndarray:
    """How often the shingles of each of ``2 ** _BITS`` hash buckets occur."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held = np.zeros(1 << _BITS, np.int64), []
        for batch in batches:
            for texts in slices(batch.column(0)):
                held.append((gram_hashes(Words(texts, WORD_BYTES).hashes, n) >> np.uint64(64 - _BITS)).astype(np.int32))
                if sum(map(len, held)) > 1 << _BITS:
                    total += np.bincount(np.concatenate(held), minlength=1 << _BITS)
                    held = []
        if held:
            total += np.bincount(np.concatenate(held), minlength=1 << _BITS)
        yield from vector_batches({"all": total})

    found = sum_vectors(documents.select("text").mapInArrow(count, VECTOR_SCHEMA))
    return np.minimum(found.get("all", np.zeros(1 << _BITS, np.int64)), 2**31 - 1).astype(np.int32)


def _in_covering_keys(n: int, percent: int) -> bool:
    """Whether documents meet in covering keys. At low similarities these let
    sets with few common words meet too, and prefixes are better."""
    return n == 1 and percent >= 60


def _word_profiles(documents: DataFrame, percent: int) -> DataFrame:
    """Like ``_profiles`` for sets of words, with covering keys as the prefix."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in slices(batch.column(1)):
                sets = list(_shingle_sets(texts, 1))
                ids, start = batch.column(0).slice(start, len(sets)), start + len(sets)
                sizes = np.array([len(found) for found in sets])
                words = np.concatenate(sets)
                owner = np.repeat(np.arange(len(sets)), sizes)
                place = owner * _WORD_RANGES + (mix(words) >> np.uint64(58)).astype(np.int64)
                ranges = np.minimum(np.bincount(place, minlength=len(sets) * _WORD_RANGES), 255).astype(np.uint8)
                identity = np.zeros((2, len(sets)), np.uint64)
                np.add.at(identity[0], owner, words)
                np.add.at(identity[1], owner, mix(words ^ np.uint64(1)))
                columns = [ids, pa.array(sizes), *map(pa.array, identity.view(np.int64)), covering_keys(sets, percent), pa.array([r.tobytes() for r in ranges.reshape(-1, _WORD_RANGES)], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=[f.split(" ")[0] for f in _PROFILE.split(", ")])

    return documents.select("id", "text").mapInArrow(profile, _PROFILE)


def _profiles(documents: DataFrame, n: int, percent: int) -> DataFrame:
    """Set size, identity, prefix and range counts of each document."""
    shared = documents.sparkSession.sparkContext.broadcast(_frequencies(documents, n))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = shared.value
        for batch in batches:
            rows = []
            for texts in slices(batch.column(1)):
                for found in _shingle_sets(texts, n):
                    size = len(found)
                    keep = size - (size * percent + 99) // 100 + 1 if size else 0
                    rarity = frequency[(found >> np.uint64(64 - _BITS)).astype(np.int64)]
                    if 4 * keep < size:
                        near = np.flatnonzero(rarity <= np.partition(rarity, keep - 1)[keep - 1])
                        prefix = found[near[np.argsort(rarity[near], kind="stable")[:keep]]]
                    else:
                        prefix = found[np.argsort(rarity, kind="stable")[:keep]]
                    ranges = np.minimum(np.bincount((mix(found) >> np.uint64(56)).astype(np.int64), minlength=_RANGES), 255).astype(np.uint8)
                    identity = [int(x) for x in np.array([found.sum(dtype=np.uint64), mix(found ^ np.uint64(n)).sum(dtype=np.uint64)]).view(np.int64)]
                    rows.append((size, *identity, prefix.view(np.int64), ranges.tobytes()))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))], names=[f.split(" ")[0] for f in _PROFILE.split(", ")])

    return documents.select("id", "text").mapInArrow(profile, _PROFILE)


def _verified(pairs: DataFrame, documents: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.tobytes() for texts in slices(batch.column(1)) for s in _shingle_sets(texts, n)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary()), *batch.columns[2:]], names=["id", "shingles", "is_a", "is_b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, two in zip(batch.column(2), batch.column(3)):
                one, two = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(two.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([one, two]))
                common = int((both[1:] == both[:-1]).sum())
                linked.append(100 * common >= percent * (len(both) - common))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    # Many documents are compared with few central ones, so the sets of each
    # side are kept apart: a set is only shuffled for the side it stands on.
    sides = pairs.select(F.col("a").alias("id"), F.lit(True).alias("is_a"), F.lit(False).alias("is_b"))
    sides = sides.union(pairs.select("b", F.lit(False), F.lit(True))).groupBy("id").agg(F.max("is_a").alias("is_a"), F.max("is_b").alias("is_b"))
    texts = documents.join(sides, "id").select("id", "text", "is_a", "is_b")
    full = stored(texts.mapInArrow(sets, "id long, shingles binary, is_a boolean, is_b boolean"), "shingles")
    one, two = (full.where(side).select("id", "shingles") for side in ("is_a", "is_b"))
    sided = pairs.join(one.toDF("a", "one"), "a").join(two.toDF("b", "two"), "b").select("a", "b", "one", "two")
    return sided.mapInArrow(compare, "a long, b long")


def _range_counts(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row of range counts per document."""
    counts = np.frombuffer(b"".join(column.to_pylist()), np.uint8)
    return counts.reshape(len(column), len(counts) // max(1, len(column))).astype(np.int16)


def _alike(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose range counts allow enough common shingles."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (_range_counts(batch.column(i)) for i in (3, 5))
            sizes = batch.column(2).to_numpy() + batch.column(4).to_numpy()
            fits = (100 + percent) * (sizes - np.abs(one - two).sum(axis=1)) >= 2 * percent * sizes
            yield batch.select([0, 1]).filter(pa.array(fits))

    known = profiles.select("id", "n_shingles", "ranges").dropDuplicates(["id"])
    sided = pairs.join(known.toDF("a", "size_a", "ranges_a"), "a").join(known.toDF("b", "size_b", "ranges_b"), "b")
    return sided.select("a", "b", "size_a", "ranges_a", "size_b", "ranges_b").mapInArrow(compare, "a long, b long")


def _apart(cells: DataFrame, percent: int) -> DataFrame:
    """Pairs of still separate documents that pass all filters, from rows
    sorted by cell."""

    def compare(rows: pa.Table) -> pa.RecordBatch:
        """Compare what the rows of whole cells ask with what the others tell."""
        column = {c: rows[c].to_numpy() for c in ("gram", "row", "column", "id", "size", "position", "component", "asks")}
        ranges = _range_counts(rows["ranges"])
        keys = np.stack([column[c] for c in ("gram", "row", "column")])
        cell = np.cumsum(np.append(False, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
        asks, tells = np.flatnonzero(column["asks"]), np.flatnonzero(~column["asks"])
        first, last = np.searchsorted(cell[tells], cell[asks], "left"), np.searchsorted(cell[tells], cell[asks], "right")
        until = np.cumsum(last - first)
        found, start = [np.zeros((0, 2), np.int64)], 0
        while start < len(asks):
            end = max(start + 1, int(np.searchsorted(until, (until[start - 1] if start else 0) + _PAIRS, "right")))
            count = (last - first)[start:end]
            one = np.repeat(asks[start:end], count)
            two = tells[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first[start:end], count)]
            start = end
            sizes, places = column["size"], column["position"]
            fits = (column["component"][one] != column["component"][two]) & (100 * np.minimum(sizes[one], sizes[two]) >= percent * np.maximum(sizes[one], sizes[two]))
            one, two = one[fits], two[fits]
            reach = np.minimum(places[one], places[two]) + np.minimum(sizes[one] - places[one], sizes[two] - places[two])
            fits = (100 + percent) * reach >= _needed(sizes[one], sizes[two], percent)
            one, two = one[fits], two[fits]
            ids = np.stack([np.minimum(column["id"][one], column["id"][two]), np.maximum(column["id"][one], column["id"][two])])
            order = np.lexsort(ids)
            order = order[np.append(True, (np.diff(ids[:, order], axis=1) != 0).any(axis=0))[: len(order)]]
            for part in np.array_split(order, len(order) // 50_000 + 1):
                i, j = one[part], two[part]
                distance = np.abs(ranges[i] - ranges[j]).sum(axis=1)
                fits = (100 + percent) * (sizes[i] + sizes[j] - distance) >= 2 * _needed(sizes[i], sizes[j], percent)
                found.append(ids[:, part[fits]].T)
        both = np.concatenate(found)
        return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            keys = np.stack([held[c].to_numpy() for c in ("gram", "row", "column")])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            if len(cuts):  # the last cell may go on in the next batch
                yield compare(held.slice(0, cuts[-1]))
                held = held.slice(cuts[-1])
        if held is not None and len(held):
            yield compare(held)

    return cells.mapInArrow(run, "a long, b long").distinct()


def near_duplicate_components(documents: DataFrame, text: str = "text", key: str = "doc_id", n: int = 3, percent: int = 90) -> DataFrame:
    """Group documents whose sets of word ``n``-grams have a Jaccard similarity
    of ``percent`` or more, directly or through others.

    Returns ``doc_id, n_shingles, component_id`` for every row; a component's
    id is its smallest document id. A document of fewer than ``n`` words has
    one shingle, its word sequence. Null texts and texts without words have
    none and stay alone, and so do rows with a null id (their component is
    null). Rows that share an id are documents of their own, so one id can occur
    in several components. A-Z are lower-cased. Other columns are ignored.
    """
    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    if has_own_keys(rows, "id"):
        return _components(rows, n, percent)
    rows = with_row_numbers(rows, "id", "text", "number")
    found = _components(rows.select(F.when(F.col("id").isNotNull(), F.col("number")).alias("id"), "text"), n, percent)
    names = rows.where("id is not null").select("number", "id")
    found = found.join(names.toDF("doc_id", "own"), "doc_id", "left").join(names.toDF("component_id", "first"), "component_id", "left")
    return found.select(F.col("own").alias("doc_id"), "n_shingles", F.col("first").alias("component_id"))


def _components(rows: DataFrame, n: int, percent: int) -> DataFrame:
    """Components of documents ``id, text`` with ids of their own or null."""
    covering = _in_covering_keys(n, percent)
    profiles = stored(_word_profiles(rows, percent) if covering else _profiles(rows, n, percent), "profiles")
    usable = profiles.where("n_shingles > 0 and id is not null")
    # Documents with the same set are linked; the first stands for them all.
    classes = usable.groupBy("n_shingles", "set_a", "set_b").agg(F.min("id").alias("class_id"))
    members = stored(usable.select("id", "n_shingles", "set_a", "set_b").join(classes, ["n_shingles", "set_a", "set_b"]).select("id", "class_id").distinct(), "classes")
    firsts = members.where("id = class_id").select("id")
    met = usable.join(firsts, "id", "left_semi").select("id", F.col("n_shingles").alias("size"), F.posexplode("prefix").alias("position", "gram"))
    if covering:  # these keys have no order
        met = met.withColumn("position", F.lit(0))
    shared = met.groupBy("gram").agg(F.count("*").alias("n"), F.min(F.struct("position", "id", "size")).alias("centre")).where("n > 1")
    met = stored(met.join(shared, "gram"), "postings")
    # First every document is compared with the most central one it meets:
    # the one with the fewest n-grams that are rarer than the shared one, in
    # most of the postings.
    low, high = F.least("size", "centre.size"), F.greatest("size", "centre.size")
    reach = F.least("position", "centre.position") + F.least(F.col("size") - F.col("position"), F.col("centre.size") - F.col("centre.position"))
    near = met.where(F.col("id") != F.col("centre.id")).where(100 * low >= percent * high).where((100 + percent) * reach >= _needed(F.col("size"), F.col("centre.size"), percent))
    often = near.groupBy("id", F.col("centre.id").alias("centre_id")).agg(F.count("*").alias("often"))
    best = often.groupBy("id").agg(F.max(F.struct("often", "centre_id")).alias("best")).select(F.col("id").alias("a"), F.col("best.centre_id").alias("b"))
    stars = stored(_verified(stored(_alike(best, usable, percent), "pairs"), rows, n, percent), "stars")
    groups = stored(connected_components(stars), "groups")
    # Then, where documents of several groups meet, all that are not in the
    # largest group there are compared with all others.
    label = F.coalesce("component", "id").alias("component")
    placed = met.join(groups, "id", "left").select("gram", "id", "size", "position", "n", label)
    sizes = placed.groupBy("gram", "component").agg(F.count("*").alias("own"))
    largest = sizes.groupBy("gram").agg(F.max(F.struct("own", "component")).alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    blocks = F.ceil(F.col("n") / _CELL_ROWS).cast("int")
    placed = placed.join(largest.select("gram", F.col("largest.component").alias("main")), "gram").withColumn("blocks", blocks)
    placed = placed.join(usable.select("id", "ranges").dropDuplicates(["id"]), "id").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    columns = ["gram", "id", "size", "position", "component", "ranges"]
    told = placed.select(*columns, F.lit(False).alias("asks"), F.col("block").alias("row"), every.alias("column"))
    asks = placed.where("component <> main").select(*columns, F.lit(True).alias("asks"), every.alias("row"), F.col("block").alias("column"))
    cells = told.unionByName(asks).repartition("gram", "row", "column").sortWithinPartitions("gram", "row", "column")
    more = _verified(stored(_apart(cells, percent), "pairs"), rows, n, percent)
    components = connected_components(stars.union(more))
    placed = members.join(components, F.col("class_id") == components["id"], "left").select(members["id"], F.coalesce("component", "class_id").alias("component_id"))
    return profiles.join(placed, "id", "left").select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
