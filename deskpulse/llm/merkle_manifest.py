"""Merkle manifest of a dataset: digests that prove which rows it holds.

Every row is a leaf. The leaves of a group form a tree in which each node is
the digest of up to three nodes below it, and the groups' roots form one more
tree of the same kind, whose root stands for the whole dataset.

A tree is stored as a log of its nodes in the order in which they are
completed when leaf after leaf is appended (postorder). As every subtree but
those at the right edge is full, a node's place in the log follows from the
number of leaves alone. Builders therefore write aligned blocks of a tree side
by side, and a proof finds the neighbours it needs by computing their places.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.llm.shared import stored

ARITY = 3
LEVELS = 6  # levels that one builder adds; a block has ARITY ** LEVELS nodes at most

_LOG = "tree string, total long, level int, index long, place long, digest string"
_STEP = "struct<before: string, after: string>"
_STEP_ARROW = pa.struct([("before", pa.string()), ("after", pa.string())])


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 (lowercase hex) of a row. Each value enters as its length in
    UTF-8 bytes, a colon and the value as text; nulls enter as ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]), 256)


def tree_height(total: int) -> int:
    """Levels above the leaves of a tree with ``total`` leaves."""
    height = 0
    while ARITY**height < total:
        height += 1
    return height


def log_place(level: int, index: np.ndarray, total: int) -> np.ndarray:
    """Places in the log, from 0, of the nodes ``index`` of a level: as many
    nodes are complete before the node's first leaf arrives, and then its own
    subtree is written, the node itself last."""
    first = index * ARITY**level
    leaves = np.minimum(ARITY**level, total - first)
    before = sum(first // ARITY**m for m in range(tree_height(total) + 1))
    return before + sum(-(-leaves // ARITY**m) for m in range(level + 1)) - 1


def _number(rows: DataFrame) -> DataFrame:
    """Add ``index``, each row's place in its ``tree`` from 0 by ``key``, and
    ``total``, the tree's number of rows.

    The rows are sorted into ranges, which cut large trees; the sizes of the
    ranges before give each range its first index.
    """
    ranges = stored(rows.repartitionByRange("tree", "key").withColumn("range", F.spark_partition_id()), "ranges")
    whole = Window.partitionBy("tree")
    sizes = ranges.groupBy("tree", "range").agg(F.count("*").alias("size"))
    sizes = sizes.select("tree", "range", F.sum("size").over(whole).alias("total"), (F.sum("size").over(whole.orderBy("range")) - F.col("size")).alias("first"))
    own = F.row_number().over(Window.partitionBy("tree", "range").orderBy("key")).cast("long") - 1
    numbered = ranges.withColumn("own", own).join(sizes, ["tree", "range"])
    return numbered.withColumn("index", F.col("first") + F.col("own")).drop("key", "range", "first", "own")


def _in_blocks(nodes: DataFrame, levels: int | Column = LEVELS) -> DataFrame:
    """Add the number of the aligned block that holds each node."""
    return nodes.withColumn("block", F.floor(F.col("index") / F.pow(F.lit(ARITY), levels)))


def _builder(low: int):
    """Write the nodes above level ``low`` of an aligned block, as they are completed."""

    def build(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("index")
        tree, total, first = (nodes[name][0].as_py() for name in ("tree", "total", "index"))
        digests, parts = nodes["digest"].to_pylist(), []
        for level in range(low, min(low + LEVELS, tree_height(total)) + 1):
            if level > low:
                first //= ARITY
                digests = [hashlib.sha256("".join(digests[i : i + ARITY]).encode()).hexdigest() for i in range(0, len(digests), ARITY)]
            if level > low or low == 0:
                index = first + np.arange(len(digests))
                parts.append({"level": np.full(len(index), level, np.int32), "index": index, "place": log_place(level, index, total), "digest": np.array(digests, object)})
        columns = {name: np.concatenate([p[name] for p in parts]) for name in parts[0]}
        size = len(columns["place"])
        return pa.table({"tree": pa.array([tree] * size, pa.string()), "total": np.full(size, total)} | columns).sort_by("place")

    return build


def write_log(leaves: DataFrame) -> DataFrame:
    """The logs of all trees over ``leaves`` (``tree, total, index, digest``)."""
    nodes, low, log = leaves, 0, []
    while True:
        blocks = _in_blocks(nodes.select("tree", "total", "index", "digest")).groupBy("tree", "block")
        log.append(stored(blocks.applyInArrow(_builder(low), _LOG), "merkle-log"))
        low += LEVELS
        nodes = log[-1].where((F.col("level") == low) & (F.col("total") > ARITY**low))
        if nodes.isEmpty():
            return reduce(DataFrame.union, log)


def _roots(log: DataFrame) -> DataFrame:
    """The last node of each tree's log."""
    level, total = F.col("level"), F.col("total")
    return log.where((F.pow(F.lit(ARITY), level) >= total) & ((level == 0) | (F.pow(F.lit(ARITY), level - 1) < total)))


def _prover(low: int):
    """Find each node's neighbours up to the top of its block in the log."""

    def prove(nodes: pa.Table, log: pa.Table) -> pa.Table:
        steps = pa.array([], _STEP_ARROW)
        own, depth = nodes["index"].to_numpy(), 0
        taken = np.zeros((len(nodes), 0), int)
        if len(nodes):
            total = nodes["total"][0].as_py()
            log = log.sort_by("place")
            places, digests = log["place"].to_numpy(), log["digest"].to_pylist()
            depth = min(LEVELS, tree_height(total) - low)
            taken = np.zeros((len(nodes), depth), int)
            parts, before = [], 0
            for up in range(depth):
                index = own // ARITY**up
                first = int(index.min()) // ARITY * ARITY
                last = min(int(index.max()) // ARITY * ARITY + ARITY, -(-total // ARITY ** (low + up)))
                found = np.searchsorted(places, log_place(low + up, np.arange(first, last), total))
                found = [digests[i] for i in found]
                runs = [found[i : i + ARITY] for i in range(0, len(found), ARITY)]
                parts += [("".join(run[:i]), "".join(run[i + 1 :])) for run in runs for i in range(len(run))]
                taken[:, up] = before + index - first
                before = len(parts)
            steps = pa.StructArray.from_arrays([pa.array([p[i] for p in parts], pa.string()) for i in (0, 1)], fields=list(_STEP_ARROW))
        path = pa.ListArray.from_arrays(pa.array(np.arange(len(nodes) + 1) * depth, pa.int32()), steps.take(pa.array(taken.ravel())))
        return nodes.append_column("path", path)

    return prove


def _prove(leaves: DataFrame, log: DataFrame, tops: DataFrame) -> DataFrame:
    """Add ``path`` and the columns of ``tops`` to ``leaves``.

    ``tops`` has a row for each tree: ``tree``, the ``path`` above its root, and
    other columns. Blocks are visited from the top of the trees downwards, and
    each takes over the path above it.
    """
    others = [c for c in tops.columns if c not in ("tree", "path")]
    totals = log.where((F.col("level") == 0) & (F.col("index") == 0)).select("tree", "total")
    tops = stored(tops.join(totals, "tree"), "merkle-tops")
    low = tree_height(tops.agg(F.max("total")).first()[0] or 1)
    low = max(0, low - 1) // LEVELS * LEVELS
    reached = None
    while True:
        ending = tops.where(F.col("total") <= ARITY ** (low + LEVELS)).where(F.lit(low == 0) | (F.col("total") > ARITY**low))
        above = ending.select("tree", F.lit(0).cast("long").alias("block"), F.col("path").alias("above"), *others)
        if reached is not None:
            above = above.union(reached.select("tree", F.col("index").alias("block"), "path", *others))
        nodes = _in_blocks(log.where((F.col("level") == low) & (F.col("total") > ARITY**low)).select("tree", "total", "index") if low else leaves)
        segment = log.where((F.col("level") >= low) & (F.col("level") < low + LEVELS))
        segment = _in_blocks(segment, low + LEVELS - F.col("level")).select("tree", "block", "place", "digest")
        schema = nodes.withColumn("path", F.lit(None).cast(f"array<{_STEP}>")).schema
        found = nodes.groupBy("tree", "block").cogroup(segment.groupBy("tree", "block")).applyInArrow(_prover(low), schema)
        found = found.join(above, ["tree", "block"]).withColumn("path", F.concat("path", "above")).drop("above", "block")
        if low == 0:
            return found
        reached, low = found, low - LEVELS


def membership_proofs(rows: DataFrame, group: str, order: str, digest: str, keep: tuple[str, ...]) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to the columns ``keep``.

    ``digest`` names the column with each row's own digest. The rows of a
    ``group`` (nulls form one too) are the leaves of a tree, by ascending
    ``order``, nulls first, then by digest; ``subroot`` is its root. The groups'
    roots, by group name, are the leaves of the tree of ``root``. ``proof`` has
    the neighbours on each level from the leaf upwards: ``before`` and
    ``after`` hold the digests to the left and right, end to end.
    ``folded_root`` applies a proof. An empty table has no proofs; repeated rows
    are leaves of their own.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.struct(order, digest).alias("key"), F.col(digest).alias("digest"), F.struct(*keep).alias("row"))
    # Finding the ranges and sorting into them reads the leaves twice, so their digests are stored before.
    leaves = _number(stored(leaves, "leaves"))
    log = write_log(leaves)
    subroots = _roots(log).select("tree", "digest")
    groups = _number(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.struct(F.col("tree").alias("name"), F.col("digest").alias("subroot")).alias("row")))
    upper = write_log(groups)
    root = _roots(upper).select("tree", F.array().cast(f"array<{_STEP}>").alias("path"), F.col("digest").alias("root"))
    tops = _prove(groups, upper, root).select(F.col("row.name").alias("tree"), "path", "row.subroot", "root")
    return _prove(leaves, log, tops).select("row.*", "subroot", "root", F.col("path").alias("proof"))


def folded_root(digest: str | Column, proof: str | Column) -> Column:
    """The root that follows from a row's digest and its proof. It equals the
    manifest's root if the row is unchanged."""
    return F.aggregate(proof, F.col(digest) if isinstance(digest, str) else digest, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))
