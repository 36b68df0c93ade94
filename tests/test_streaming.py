"""The streaming refresh of the daily history: consuming the whole change
log in one batch gives the full build, several batches give what as many
refreshes do, and a restart after the last batch changes nothing."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from deskpulse.operators import history
from deskpulse.plans.model import HelpdeskModel
from deskpulse.plans.refresh import refresh_daily_field_history, start_daily_field_history
from deskpulse.streaming.field_history_stream import run_field_history_stream


def _rows(df):
    return sorted(tuple(r) for r in df.select(*history.HISTORY_COLUMNS).collect())


def test_one_batch_equals_full_build_and_restart_is_idempotent(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.001")
    root = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    spark.read.parquet(os.path.join(source, "ticket_field_history.parquet")).coalesce(1).write.parquet(
        os.path.join(root, "in", "batch_000")
    )
    args = (spark, os.path.join(root, "in", "batch_*"), source, os.path.join(root, "table"), os.path.join(root, "checkpoint"))
    streamed = _rows(run_field_history_stream(*args))
    assert streamed == _rows(HelpdeskModel(spark, source).daily_field_history)
    assert _rows(run_field_history_stream(*args)) == streamed


def test_batches_equal_refreshes_one_after_the_other(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.001")
    root = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    changes = spark.read.parquet(os.path.join(source, "ticket_field_history.parquet"))
    cuts = changes.agg(F.percentile_approx(F.unix_micros("synced_at"), [0.3, 0.7])).collect()[0][0]
    synced, parts = F.unix_micros("synced_at"), []
    for i, rows in enumerate((synced <= cuts[0], (synced > cuts[0]) & (synced <= cuts[1]), synced > cuts[1])):
        parts.append(os.path.join(root, "in", f"batch_{i:03d}"))
        changes.filter(rows).coalesce(1).write.parquet(parts[-1])
    streamed = _rows(run_field_history_stream(
        spark, os.path.join(root, "in", "batch_*"), source, os.path.join(root, "table"), os.path.join(root, "checkpoint")
    ))
    model = HelpdeskModel(spark, source)
    first, full = HelpdeskModel(spark, source), _rows(model.daily_field_history)
    first.src.override("ticket_field_history", spark.read.parquet(parts[0]))
    early = _rows(first.daily_field_history)
    latest = max(r[2] for r in early)
    # Open tickets have rows up to the present from the first batch on. Later batches correct the latest day only.
    assert streamed == sorted([r for r in early if r[2] < latest] + [r for r in full if r[2] >= latest])
    refreshed = os.path.join(root, "refreshed")
    for n in range(1, 4):
        seen = spark.read.parquet(*parts[:n])
        job = start_daily_field_history if n == 1 else refresh_daily_field_history
        table = job(spark, refreshed, seen, model.src.tickets, model.settings)
    assert _rows(table) == streamed
