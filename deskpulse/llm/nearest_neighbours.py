"""Nearest neighbours by Euclidean distance, as a join of vector blocks.

Queries and candidates are dealt into blocks, and every pair of blocks is a
tile. Within a tile each vector is rounded to signed bytes times a scale of its
own. Products of the byte matrices give the distances of the rounded vectors,
and the lengths of what rounding took away bound how far these are from the
true ones. Only pairs whose lower bound can still reach the query's best
candidates are computed again from the original components, and a heap for each
query keeps the nearest of them.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RESULT = "query_id long, vec_id long, score double"
_EXACT_WIDTH = 1024  # so many products of signed bytes add up exactly in single precision
_QUERY_STRIP, _STRIP = 256, 2048  # queries and candidates compared at once
_PAIRS = 1 << 16  # surviving pairs computed at once
_BLOCK_BYTES = 128 << 20  # of a block's components, in double precision


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    """Vectors of a table in double precision, padded with zeros to ``width``."""
    column = table["vector"].combine_chunks()
    out = np.zeros((len(column), width))
    out[np.arange(width) < np.diff(column.offsets.to_numpy())[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


class _Rounded:
    """Vectors rounded to signed bytes: ``scale * codes`` plus a rest whose
    length is ``rest``."""

    def __init__(self, vectors: np.ndarray):
        self.scale = np.abs(vectors).max(axis=1, initial=0) / 127
        codes = np.rint(vectors / np.where(self.scale > 0, self.scale, 1)[:, None])
        self.codes = codes.astype(np.int8)
        codes *= self.scale[:, None]
        self.square = (codes**2).sum(axis=1)
        self.rest = np.sqrt(((vectors - codes) ** 2).sum(axis=1))

    def distances(self, rows: slice, other: _Rounded, columns: slice) -> tuple[np.ndarray, np.ndarray]:
        """Distances of the rounded vectors, and how far the true ones may be from them."""
        products = np.zeros((len(self.scale[rows]), len(other.scale[columns])))
        for at in range(0, self.codes.shape[1], _EXACT_WIDTH):
            one, two = (x[:, at : at + _EXACT_WIDTH].astype(np.float32) for x in (self.codes[rows], other.codes[columns]))
            products += one @ two.T
        products *= self.scale[rows, None] * other.scale[columns]
        squares = self.square[rows, None] + other.square[columns]
        # The last term covers what double precision loses when near squares are subtracted.
        slack = self.rest[rows, None] + other.rest[columns] + 1e-7 * np.sqrt(squares)
        return np.sqrt(np.maximum(squares - 2 * products, 0)), slack


def _search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[list[tuple[float, int]]]:
    """For each query a heap of ``(-distance, -id)`` of its ``k`` nearest vectors."""
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    worst = np.full(len(query_ids), np.inf)
    rounded, candidates = _Rounded(queries), _Rounded(vectors)
    for first in range(0, len(query_ids), _QUERY_STRIP):
        rows = slice(first, first + _QUERY_STRIP)
        for start in range(0, len(ids), _STRIP):
            columns = slice(start, start + _STRIP)
            near, slack = rounded.distances(rows, candidates, columns)
            other = ids[columns] != query_ids[rows, None]
            reach = worst[rows]
            if near.shape[1] >= k:
                reach = np.minimum(reach, np.partition(np.where(other, near + slack, np.inf), k - 1, axis=1)[:, k - 1])
            row, column = np.nonzero((near - slack <= reach[:, None]) & other)
            row, column = row + first, column + start
            distance = np.zeros(len(row))
            for at in range(0, len(row), _PAIRS):
                pairs = slice(at, at + _PAIRS)
                distance[pairs] = np.sqrt(((queries[row[pairs]] - vectors[column[pairs]]) ** 2).sum(axis=1))
            order = np.lexsort((ids[column], distance, row))
            row, distance, found = row[order], distance[order], ids[column[order]]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            best = (place < k) & (distance <= worst[row])
            for i, entry in zip(row[best].tolist(), zip((-distance[best]).tolist(), (-found[best]).tolist())):
                if len(heaps[i]) < k:
                    heapq.heappush(heaps[i], entry)
                else:
                    heapq.heappushpop(heaps[i], entry)
                if len(heaps[i]) == k:
                    worst[i] = -heaps[i][0][0]
    return heaps


def _parts(vectors: DataFrame, usual: int) -> int:
    """Number of blocks: of ``usual`` rows each until there are 512, and of up
    to ``_BLOCK_BYTES`` from then on, so that fewer tiles give results."""
    rows, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    most = max(1, _BLOCK_BYTES // (8 * (width or 1)))
    return max(1, math.ceil(rows / most), min(512, math.ceil(rows / usual)))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding", block_rows: int = 8192) -> DataFrame:
    """Each query's ``k`` nearest vectors, as ``query_id, rank, vec_id, score``.

    ``score`` is the Euclidean distance in double precision. No pair is left out
    but for its bounds, so the result is exact. A query never finds its own id,
    ties go to the smaller id, and a query with fewer than ``k`` candidates
    returns them all. Shorter vectors are padded with zeros. Rows without an id
    and vectors that are null or zero or hold a null or non-finite component
    take no part. Of vectors that share an id each counts; queries that share one
    share their ranks.

    Each tile returns ``k`` rows for a query at most, however many vectors are
    alike. The original components travel with the vectors: fetching them for
    surviving pairs only would send a row for every pair within a group of near
    copies.
    """

    def usable(df: DataFrame) -> DataFrame:
        df = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        return df.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))

    def deal(df: DataFrame) -> tuple[int, DataFrame]:
        parts = _parts(df, block_rows)
        # An integer like the numbers exploded below: equal keys of two types would go to different tasks.
        return parts, df.withColumn("part", F.pmod(F.xxhash64("id", "vector"), F.lit(parts)).cast("int"))

    blocks, candidates = deal(usable(vectors))
    strips, asked = deal(usable(queries))
    candidates = candidates.select("id", "vector", F.col("part").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(strips - 1))).alias("strip"))
    asked = asked.select("id", "vector", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.col("part").alias("strip"))

    def search(found: pa.Table, wanted: pa.Table) -> pa.Table:
        rows = []
        if len(found) and len(wanted):
            width = max(int(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max()) for t in (found, wanted))
            query_ids = wanted["id"].to_numpy()
            heaps = _search(query_ids, _matrix(wanted, width), found["id"].to_numpy(), _matrix(found, width), k)
            rows = [(query, -i, -distance) for query, heap in zip(query_ids.tolist(), heaps) for distance, i in heap]
        columns = zip(*rows) if rows else ([], [], [])
        return pa.table([pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "vec_id", "score"])

    nearest = candidates.groupBy("block", "strip").cogroup(asked.groupBy("block", "strip")).applyInArrow(search, _RESULT)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return nearest.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
