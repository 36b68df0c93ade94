"""Totals over a key's rows, computed in buckets.

A window over all rows of a key sends them to one task. These helpers compute
within each (key, bucket) and add what the other buckets hold from one summary
row per bucket. Buckets must not decrease in the sort order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_nb_bucket"


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    value: Column,
    name: str,
    bucket: Column,
    include_current: bool = True,
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``keys``
    up to this row in ``order`` (``include_current=False``: strictly before
    it); 0 when there are none.

    A running sum inside each (key, bucket), plus the total of all earlier
    buckets of the key.
    """
    d = df.withColumn(_BUCKET, bucket).withColumn("_rs_value", value)
    end = Window.currentRow if include_current else -1
    w = Window.partitionBy(*keys, _BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    d = d.withColumn("_rs_inside", F.sum("_rs_value").over(w))
    totals = d.groupBy(*keys, _BUCKET).agg(F.sum("_rs_value").alias("_rs_total"))
    wb = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*keys, _BUCKET, F.sum("_rs_total").over(wb).alias("_rs_before"))
    zero = F.lit(0).cast(d.schema["_rs_value"].dataType)
    return (
        d.join(totals, [*keys, _BUCKET], "left")
        .withColumn(name, F.coalesce(F.col("_rs_inside"), zero) + F.coalesce(F.col("_rs_before"), zero))
        .drop(_BUCKET, "_rs_value", "_rs_inside", "_rs_before")
    )


def with_key_max(df: DataFrame, keys: Sequence[str], value: Column, name: str, bucket: Column) -> DataFrame:
    """Add ``name``: the maximum of ``value`` over all rows of the same
    ``keys``. Each (key, bucket) is reduced with map-side combine first and
    the rows are joined back on (key, bucket), so a hot key never meets a
    single task."""
    d = df.withColumn(_BUCKET, bucket).withColumn("_km_value", value)
    per_bucket = d.groupBy(*keys, _BUCKET).agg(F.max("_km_value").alias("_km_bucket"))
    per_bucket = per_bucket.select(
        *keys, _BUCKET, F.max("_km_bucket").over(Window.partitionBy(*keys)).alias(name)
    )
    return d.join(per_bucket, [*keys, _BUCKET], "left").drop(_BUCKET, "_km_value")
