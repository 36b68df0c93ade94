"""Data validation as jobs that return the offending rows.

Freshness and null-key checks run on the landed sources; reconciliations
compare outputs with their inputs or with each other; snapshot diffs and
metric drift compare two builds of one output.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.digests import differing_parts, in_parts
from deskpulse.functions.ordering import TICKET_KEY
from deskpulse.functions.time import ts

K = list(TICKET_KEY)

# Required key columns of the landed sources.
REQUIRED_KEYS: dict[str, tuple[str, ...]] = {
    "ticket": ("id", "created_at"),
    "ticket_comment": ("id", "ticket_id"),
    "ticket_field_history": ("ticket_id", "field_name", "updated"),
    "users": ("id",),
    "schedule": ("id",),
}

# Sources whose sync age is checked.
FRESHNESS_TABLES = ("ticket", "ticket_comment", "schedule")


def source_freshness(
    tables: Mapping[str, DataFrame], as_of: dt.datetime, warn_hours: float = 72.0, error_hours: float = 168.0
) -> DataFrame:
    """Per checked table: the latest sync, its age in hours at ``as_of`` and
    a pass / warn / error status."""
    frames = [
        df.agg(F.max("synced_at").alias("latest_synced_at")).select(F.lit(name).alias("table_name"), "latest_synced_at")
        for name, df in tables.items()
    ]
    d = frames[0]
    for f in frames[1:]:
        d = d.unionByName(f)
    age = (F.unix_micros(ts(as_of)) - F.unix_micros("latest_synced_at")) / F.lit(3_600_000_000.0)
    d = d.withColumn("age_hours", age)
    status = (
        F.when(F.col("age_hours") > error_hours, F.lit("error"))
        .when(F.col("age_hours") > warn_hours, F.lit("warn"))
        .otherwise(F.lit("pass"))
    )
    return d.withColumn("status", status)


def null_key_audit(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]] = REQUIRED_KEYS) -> DataFrame:
    """Null counts of required key columns, one row per column that has
    any. Each table is scanned once, reading only its key columns."""
    frames = []
    for name, cols in keys.items():
        if name not in tables:
            continue
        counts = tables[name].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stack = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in cols])
        ).alias("_c")
        frames.append(counts.select(F.lit(name).alias("table_name"), stack).select("table_name", "_c.*"))
    d = frames[0]
    for f in frames[1:]:
        d = d.unionByName(f)
    return d.filter(F.col("null_count") > 0)


def reconcile_ticket_counts(staged: DataFrame, metrics: DataFrame) -> DataFrame:
    """Accounts whose staged ticket count differs from the metrics table's,
    or that exist on one side only."""
    a = staged.groupBy("source_relation").agg(F.count(F.lit(1)).alias("staged_ticket_count"))
    b = metrics.groupBy("source_relation").agg(F.count(F.lit(1)).alias("metrics_ticket_count"))
    d = a.join(b, "source_relation", "full_outer")
    return d.filter(~F.col("staged_ticket_count").eqNullSafe(F.col("metrics_ticket_count")))


def reconcile_sla_counts(expected_events: DataFrame, results: DataFrame) -> DataFrame:
    """Tickets whose number of SLA result rows differs from the number of
    distinct SLA events (metric, applied time) in the change log."""
    a = expected_events.select(*K, "metric", "sla_applied_at").distinct().groupBy(*K).agg(
        F.count(F.lit(1)).alias("expected_sla_count")
    )
    b = results.groupBy(*K).agg(F.count(F.lit(1)).alias("sla_result_count"))
    d = a.join(b, K, "full_outer")
    return d.filter(~F.col("expected_sla_count").eqNullSafe(F.col("sla_result_count")))


# Business SLA metric -> ticket metric it should agree with.
SLA_METRIC_COLUMNS = {
    "first_reply_time": "first_reply_time_business_minutes",
    "agent_work_time": "agent_work_time_in_business_minutes",
    "requester_wait_time": "requester_wait_time_in_business_minutes",
}


def reconcile_sla_minutes(
    results: DataFrame,
    metrics: DataFrame,
    tolerance_minutes: float = 5.0,
    first_reply_tolerance: float = 2.0,
    excluded_ticket_ids: Sequence[int] = (),
) -> DataFrame:
    """Business-hours SLA events whose elapsed time disagrees with the
    matching ticket metric: by ``tolerance_minutes`` or more, or for first
    reply by ``first_reply_tolerance`` rounded minutes or more. A ticket
    metric covers the whole ticket, so an SLA applied anew later can differ
    for that reason; ``event_count`` tells such tickets apart."""
    r = results.filter((F.col("in_business_hours") == F.lit(True)) & F.col("metric").isin(*SLA_METRIC_COLUMNS))
    r = r.join(r.groupBy(*K, "metric").agg(F.count(F.lit(1)).alias("event_count")), [*K, "metric"])
    cols = [F.struct(F.lit(m).alias("metric"), F.col(c).cast("double").alias("ticket_metric_minutes")) for m, c in SLA_METRIC_COLUMNS.items()]
    m = metrics.select(*K, F.explode(F.array(*cols)).alias("_m")).select(*K, "_m.*")
    d = r.join(m, [*K, "metric"], "inner")
    if excluded_ticket_ids:
        d = d.filter(~F.col("ticket_id").isin(*excluded_ticket_ids))
    gap = F.abs(F.col("sla_elapsed_time") - F.col("ticket_metric_minutes"))
    rounded_gap = F.abs(F.round("sla_elapsed_time") - F.round("ticket_metric_minutes"))
    bad = F.when(F.col("metric") == "first_reply_time", rounded_gap >= first_reply_tolerance).otherwise(gap >= tolerance_minutes)
    return d.filter(F.coalesce(bad, F.lit(False))).withColumn("difference_minutes", gap)


def snapshot_diff(
    old: DataFrame,
    new: DataFrame,
    ignored_columns: Sequence[str] = (),
    cutoff_column: str | None = None,
    cutoff: dt.datetime | dt.date | None = None,
    partition_column: str | None = None,
) -> DataFrame:
    """Rows in one build but not the other (distinct, both ways), ignoring
    ``ignored_columns`` and rows whose ``cutoff_column`` is after ``cutoff``. Rows without
    a date there are compared.
    ``side`` says which build holds the row. If both builds are stored by
    ``partition_column``, partitions whose digests agree are read only for
    these, and rows are compared in the others."""

    def prep(df: DataFrame) -> DataFrame:
        if cutoff_column is not None and cutoff is not None:
            lit: Column = ts(cutoff) if isinstance(cutoff, dt.datetime) else F.lit(cutoff)
            df = df.filter(F.col(cutoff_column).isNull() | (F.col(cutoff_column) <= lit))
        return df.drop(*[c for c in ignored_columns if c != partition_column])

    a, b = prep(old), prep(new)
    b = b.select(*a.columns)
    if partition_column is not None:
        parts = differing_parts(a, b, partition_column)
        a, b = (in_parts(df, partition_column, parts) for df in (a, b))
        if partition_column in ignored_columns:
            a, b = a.drop(partition_column), b.drop(partition_column)
    return a.subtract(b).withColumn("side", F.lit("old")).unionByName(b.subtract(a).withColumn("side", F.lit("new")))


def metric_drift(
    old: DataFrame, new: DataFrame, keys: Sequence[str], tolerances: Mapping[str, float]
) -> DataFrame:
    """Keyed comparison of two builds: one row per key and metric whose
    values differ by more than the metric's tolerance, or exist in one build
    only."""
    keys = list(keys)
    a = old.select(*keys, *[F.col(m).cast("double").alias(f"_old_{m}") for m in tolerances], F.lit(True).alias("_in_old"))
    b = new.select(*keys, *[F.col(m).cast("double").alias(f"_new_{m}") for m in tolerances], F.lit(True).alias("_in_new"))
    d = a.join(b, keys, "full_outer")
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(m).alias("metric"),
            F.col(f"_old_{m}").alias("old_value"),
            F.col(f"_new_{m}").alias("new_value"),
            F.lit(float(t)).alias("tolerance"),
        )
        for m, t in tolerances.items()
    ])).alias("_r")
    d = d.select(*keys, "_in_old", "_in_new", rows).select(*keys, "_in_old", "_in_new", "_r.*")
    one_sided = F.col("_in_old").isNull() | F.col("_in_new").isNull()
    differs = F.abs(F.col("old_value") - F.col("new_value")) > F.col("tolerance")
    null_mismatch = F.col("old_value").isNull() != F.col("new_value").isNull()
    return d.filter(one_sided | F.coalesce(differs, F.lit(False)) | null_mismatch).drop("_in_old", "_in_new")
