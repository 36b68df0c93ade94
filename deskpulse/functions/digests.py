"""Finding the parts of a table that differ between two builds, without
comparing their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _digests(rows: DataFrame, part: str, side: str) -> DataFrame:
    # Hashing skips nulls: it also gets where they are, and nested values as text.
    nested = (T.ArrayType, T.StructType)
    cells = [F.to_json(F.struct(f.name)) if isinstance(f.dataType, nested) else F.col(f.name) for f in rows.schema.fields]
    cells += [F.isnull(c) for c in rows.columns]
    total = [F.sum(F.xxhash64(*cells, F.lit(seed)).cast("decimal(38,0)")) for seed in (0, 1)]
    return rows.groupBy(part).agg(F.struct(F.count(F.lit(1)), *total).alias(side))


def differing_parts(old: DataFrame, new: DataFrame, part: str) -> list:
    """The values of the column ``part`` whose rows are not the same in both
    builds, by a digest per value that doesn't depend on the order of rows.
    Both have the same columns. ``part`` is one that tables are partitioned by,
    such as a day, so its values are few."""
    both = _digests(old, part, "_old").withColumnRenamed(part, "_part").join(
        _digests(new, part, "_new"), F.col("_part").eqNullSafe(F.col(part)), "full_outer"
    )
    differing = both.filter(~F.col("_old").eqNullSafe(F.col("_new")))
    return [r["part"] for r in differing.select(F.coalesce("_part", part).alias("part")).collect()]


def in_parts(rows: DataFrame, part: str, values: list) -> DataFrame:
    """The rows whose ``part`` is among ``values``, which may hold a null."""
    found = F.col(part).isin([v for v in values if v is not None])
    return rows.filter(found | F.col(part).isNull() if None in values else found)
