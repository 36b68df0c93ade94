"""Exact top-k inner-product search with block-at-a-time pruning."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 64
_EXACT = float(1 << 53)  # integers up to here are exact in floating point
_RESULT = "query_id long, vec_id long, score long"


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and integer vectors of a table; short vectors are padded with zeros."""
    column = table["vector"].combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), lengths.max(initial=1)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return table["id"].to_numpy(), out


def _search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of each query's ``k`` best candidates (id -1: none).

    Candidates with the same leading component lie next to each other, so that
    a block's term maxima are tight. Each query visits the blocks by falling
    bound and stops at the first one below its k-th score.
    """
    width = max(queries.shape[1], vectors.shape[1])
    queries, vectors = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (queries, vectors))
    if float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * width < _EXACT:
        queries, vectors = queries.astype(float), vectors.astype(float)
    lead = np.abs(vectors).argmax(axis=1)
    order = np.lexsort((ids, vectors[np.arange(len(ids)), lead], lead))
    ids, vectors = ids[order], vectors[order]
    edges = np.arange(0, len(ids), BLOCK_ROWS)
    highest, lowest = np.maximum.reduceat(vectors, edges), np.minimum.reduceat(vectors, edges)
    bound = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
    visit = np.argsort(-bound, axis=1, kind="stable")
    none = np.iinfo(np.int64).min
    best_ids, best = np.full((len(queries), k), -1), np.full((len(queries), k), none)
    for turn in range(len(edges)):
        block = visit[:, turn]
        active = np.flatnonzero(bound[np.arange(len(queries)), block] >= best[:, -1])
        if not len(active):
            break
        active = active[np.argsort(block[active], kind="stable")]
        cuts = np.flatnonzero(np.diff(block[active])) + 1
        for rows in np.split(active, cuts):
            start = edges[block[rows[0]]]
            own = ids[start : start + BLOCK_ROWS]
            scores = (queries[rows] @ vectors[start : start + BLOCK_ROWS].T).astype(np.int64)
            other = own != query_ids[rows][:, None]
            better = ((scores >= best[rows, -1:]) & other).any(axis=1)
            rows, scores, other = rows[better], scores[better], other[better]
            all_scores = np.concatenate([best[rows], np.where(other, scores, none)], axis=1)
            all_ids = np.concatenate([best_ids[rows], np.where(other, own, -1)], axis=1)
            by = np.lexsort((all_ids, ~all_scores), axis=1)[:, :k]
            best[rows], best_ids[rows] = np.take_along_axis(all_scores, by, 1), np.take_along_axis(all_ids, by, 1)
    return best_ids, best


def top_k_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector", shard_rows: int = 8192, group_rows: int = 4096
) -> DataFrame:
    """Each query's ``k`` vectors with the highest inner products, as
    ``query_id, rank, vec_id, score``.

    Vectors are arrays of integers; a missing component counts as zero. A query
    never finds its own id, ties go to the smaller id, and a query with fewer
    than ``k`` candidates returns them all. Rows with a null id or vector or
    with a null component take no part. Repeated ids count once for each row.

    The vectors are dealt into shards and the queries into groups of bounded
    size. Every pair of shard and group is searched by one task, and the
    winners of all shards are ranked once more. Shard and group numbers have one
    type on both sides: equal numbers of two types would go to different tasks.
    """

    def usable(df: DataFrame) -> DataFrame:
        df = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"))
        return df.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))

    def deal(df: DataFrame, size: int) -> tuple[int, DataFrame]:
        parts = max(1, math.ceil(df.count() / size))
        return parts, df.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))

    shards, all_vectors = deal(usable(vectors), shard_rows)
    groups, all_queries = deal(usable(queries), group_rows)
    cells = all_vectors.select("id", "vector", F.col("part").alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("query_group"))
    asked = all_queries.select("id", "vector", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.col("part").alias("query_group"))

    def search(candidates: pa.Table, wanted: pa.Table) -> pa.Table:
        found = np.zeros((0, 3), np.int64)
        if len(candidates) and len(wanted):
            query_ids, query_vectors = _matrix(wanted)
            ids, scores = _search(query_ids, query_vectors, *_matrix(candidates), k)
            found = np.stack([np.repeat(query_ids, k), ids.ravel(), scores.ravel()], axis=1)[scores.ravel() > np.iinfo(np.int64).min]
        return pa.table({"query_id": found[:, 0], "vec_id": found[:, 1], "score": found[:, 2]})

    best = cells.groupBy("shard", "query_group").cogroup(asked.groupBy("shard", "query_group")).applyInArrow(search, _RESULT)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantize(vector: str, scale: int = 256):
    """The integer vector ``floor(scale * x)``; null if a component is null or not finite."""
    whole = F.col(vector).cast("array<double>")
    usable = ~F.exists(whole, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(usable, F.transform(whole, lambda x: F.floor(x * scale).cast("long")))
