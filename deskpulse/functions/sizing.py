"""Broadcasting only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a lookup may have and still be broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_bounded(df: DataFrame, row_bound: int, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when ``row_bound`` (a proven upper bound on the rows
    of ``df``) is within ``max_rows``; otherwise leave the join to a shuffle,
    where adaptive execution may still pick a broadcast from runtime sizes."""
    return F.broadcast(df) if row_bound <= max_rows else df
