"""Mix sources to target weights.

Weights run down a tree of columns, such as domain, language and source. A
node that holds fewer tokens than its share gives the rest to its siblings, by
weight; only what all of them together lack goes to the siblings of their
parent. Each leaf then repeats its documents in whole epochs and takes the
prefix of one more, in an order drawn from a seed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SLICES = 1024


def _share_out(nodes: DataFrame, parent: list[str], budget: str) -> DataFrame:
    """Give each node ``min(room, level * weight)``, with the level at which
    siblings use up their parent's budget or all their room."""
    order = Window.partitionBy(*parent).orderBy("fill", *[c for c in nodes.columns if c.startswith("level_") and c not in parent])
    nodes = nodes.withColumn("fill", F.when(F.col("weight") > 0, F.col("room") / F.col("weight")).otherwise(float("inf")))
    nodes = nodes.withColumn("filled", F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    nodes = nodes.withColumn("open", F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    # A node stays full as long as the siblings before it leave enough for its fill level.
    level = F.when(F.col("open") > 0, F.greatest(F.lit(0.0), F.col(budget) - F.col("filled")) / F.col("open")).otherwise(0.0)
    nodes = nodes.withColumn("level", level).withColumn("short", F.col("fill") > F.col("level"))
    # The first node that isn't full has the highest level of those.
    final = F.max(F.when(F.col("short"), F.col("level"))).over(Window.partitionBy(*parent))
    share = F.when(F.col("short"), final * F.col("weight")).otherwise(F.col("room"))
    return nodes.withColumn("share", F.coalesce(share, F.lit(0.0))).drop("fill", "filled", "open", "level", "short")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: DataFrame | None, total_tokens: float, max_epochs: float) -> DataFrame:
    """Token budget of each leaf of the tree ``levels``.

    ``leaves`` has the level columns and ``tokens``. ``weights`` has ``depth``
    (1: the first level), ``name`` and ``weight``; names without a weight count
    1, and a weight of 0 or less leaves a node out. A leaf can give
    ``max_epochs`` times its tokens. Null names are nodes of their own.
    """
    names = [f"level_{i}" for i in range(1, len(levels) + 1)]
    tree = leaves.select(*[F.col(c).cast("string").alias(n) for c, n in zip(levels, names)], (F.col("tokens") * max_epochs).alias("room"))
    for depth, name in enumerate(names, 1):
        tree = tree.withColumn(f"w{depth}", F.lit(1.0))
        if weights is not None:
            own = weights.where(F.col("depth") == depth).groupBy(F.col("name").alias("known")).agg(F.max("weight").cast("double").alias("own"))
            tree = tree.join(own, F.col(name).eqNullSafe(F.col("known")), "left").withColumn(f"w{depth}", F.greatest(F.lit(0.0), F.coalesce("own", "w%d" % depth))).drop("own", "known")
    usable = F.lit(True)
    for depth in range(1, len(names) + 1):
        usable = usable & (F.col(f"w{depth}") > 0)
    tree = tree.withColumn("room", F.when(usable, F.col("room")).otherwise(0.0))
    budgets = None
    for depth, name in enumerate(names, 1):
        keys, parent = names[:depth], names[: depth - 1]
        nodes = tree.groupBy(*keys).agg(F.sum("room").alias("room"), F.max(f"w{depth}").alias("weight"))
        if budgets is None:
            nodes = nodes.withColumn("budget", F.lit(float(total_tokens)))
        else:
            above = budgets.select(*[F.col(c).alias(f"of_{c}") for c in parent], F.col("share").alias("budget"))
            same = F.lit(True)
            for c in parent:
                same = same & F.col(c).eqNullSafe(F.col(f"of_{c}"))
            nodes = nodes.join(above, same).drop(*[f"of_{c}" for c in parent])
        budgets = _share_out(nodes, parent, "budget")
    return budgets.select(*names, F.col("share").alias("budget"))


def mix_sources(
    documents: DataFrame,
    levels: dict[str, Column],
    weights: DataFrame | None = None,
    total_tokens: float | None = None,
    max_epochs: float = 4.0,
    seed: int = 0,
    key: str = "doc_id",
    tokens: Column | None = None,
) -> DataFrame:
    """Add ``n_tokens`` and ``epochs`` to the documents that the mixture uses.

    ``levels`` names the tree's columns from the root down. ``tokens`` counts a
    document's tokens (default: a quarter of the bytes of ``text``, rounded up;
    null texts have none). ``total_tokens`` defaults to the tokens of the input.
    ``epochs`` says how often a document is used: as often as its leaf is
    repeated in full, and once more if it lies in the leaf's last prefix, which
    ends where the tokens come closest to the budget. Rows with equal keys
    keep one order by a hash of all columns. Nulls in level columns are names
    of their own. Columns of the input that are named like the two added ones
    are replaced.
    """
    count = F.ceil(F.octet_length("text") / 4) if tokens is None else tokens
    names = [f"level_{i}" for i in range(1, len(levels) + 1)]
    draw = F.xxhash64(F.lit(seed), F.col(key))
    rows = documents.select(F.struct("*").alias("row"), *[c.cast("string").alias(n) for n, c in zip(names, levels.values())], F.coalesce(count, F.lit(0)).cast("long").alias("n_tokens"), draw.alias("draw"), F.xxhash64(*documents.columns).alias("tie"))
    rows = rows.withColumn("slice", F.pmod(F.shiftright("draw", 20), F.lit(_SLICES)))
    slices = rows.groupBy(*names, "slice").agg(F.sum("n_tokens").alias("tokens"))
    leaves = slices.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    if total_tokens is None:
        total_tokens = float(leaves.agg(F.sum("tokens")).first()[0] or 0)
    budgets = leaf_budgets(leaves, names, weights, total_tokens, max_epochs)
    before = F.sum("tokens").over(Window.partitionBy(*names).orderBy("slice")) - F.col("tokens")
    plan = slices.withColumn("before", before).withColumn("leaf_tokens", F.sum("tokens").over(Window.partitionBy(*names)))
    plan = _null_safe_join(plan, budgets, names)
    full = F.when(F.col("leaf_tokens") > 0, F.floor(F.col("budget") / F.col("leaf_tokens") + 1e-9)).otherwise(0)
    plan = plan.withColumn("full", full).withColumn("rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("full") * F.col("leaf_tokens")))
    plan = plan.select(*names, "slice", "before", "tokens", "full", "rest")
    rows = _null_safe_join(rows, plan, [*names, "slice"])
    # Only the slice where a leaf's prefix ends has to be put in order.
    whole = F.col("before") + F.col("tokens") <= F.col("rest")
    cut = ~whole & (F.col("before") < F.col("rest"))
    settled = rows.where(~cut).withColumn("more", (whole & (F.col("rest") > 0)).cast("int"))
    so_far = F.sum("n_tokens").over(Window.partitionBy(*names, "slice").orderBy("draw", "tie").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n_tokens")
    ending = rows.where(cut).withColumn("more", (F.col("before") + so_far + F.col("n_tokens") / 2 <= F.col("rest")).cast("int"))
    used = settled.unionByName(ending).withColumn("epochs", (F.col("full") + F.col("more")).cast("int")).where("epochs > 0")
    own = [F.col(f"row.`{c}`") for c in documents.columns if c not in ("n_tokens", "epochs")]
    return used.select(*own, *[F.col(n).alias(c) for n, c in zip(names, levels) if c not in documents.columns], "n_tokens", "epochs")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on keys where null equals null; the keys stay once."""
    right = right.withColumnsRenamed({k: f"right_{k}" for k in keys})
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"right_{k}"))
    return left.join(right, same).drop(*[f"right_{k}" for k in keys])
