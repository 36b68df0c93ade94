"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def surrogate_key(*cols: str | Column) -> Column:
    """MD5 of the ``-``-joined text of ``cols``.

    Timestamps enter as epoch microseconds and nulls as the empty string, so
    the key does not depend on the session's formatting settings.
    """
    parts = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        parts.append(F.coalesce(col.cast(T.StringType()), F.lit("")))
    return F.md5(F.concat_ws("-", *parts))


def surrogate_key_ts(*cols: tuple[str, str]) -> Column:
    """Like :func:`surrogate_key`, for ``(name, kind)`` pairs where kind is
    ``"ts"`` for timestamp columns and anything else for plain columns."""
    parts = []
    for name, kind in cols:
        col = F.unix_micros(F.col(name)) if kind == "ts" else F.col(name)
        parts.append(F.coalesce(col.cast(T.StringType()), F.lit("")))
    return F.md5(F.concat_ws("-", *parts))


def with_lookup(df: DataFrame, table: DataFrame, id_column: str, own_id: str = "ticket_id") -> DataFrame:
    """Add the columns of ``table``, which has one row per
    ``source_relation`` and ``id_column``; null where the id is null or
    unknown. Rows without an id are spread over all tasks of the join by
    ``own_id``."""
    added = [c for c in table.columns if c not in ("source_relation", id_column)]
    no_id = F.lit(-1) - F.pmod(F.xxhash64("source_relation", own_id), F.lit(4096))
    found = df.withColumn("_lookup", F.coalesce(F.col(id_column), no_id)).join(
        table.withColumnRenamed(id_column, "_lookup"), ["source_relation", "_lookup"], "left"
    )
    return found.select(*df.columns, *[F.when(F.col(id_column).isNotNull(), F.col(c)).alias(c) for c in added])
