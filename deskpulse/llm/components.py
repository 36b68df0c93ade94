"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.shared import stored


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of all linked ids.

    ``links`` has the columns ``a`` and ``b``. Each round first links every
    larger neighbour of an id to the smallest id around it, then every smaller
    one, until only stars are left. The number of rounds grows with the
    logarithm of the graph's size, and no id's neighbours are ever gathered:
    both steps are a minimum and a join. Rounds are stored in the shared folder.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    for _ in range(max_rounds):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        small = small.select("b", "least").where("b <> least").union(small.select("a", "least")).toDF("a", "b").distinct()
        edges = stored(small, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
