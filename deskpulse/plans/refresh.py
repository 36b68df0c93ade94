"""Incremental maintenance of the stored daily history.

Beside the table, each build and refresh leaves the few change rows that later
days depend on: every ticket's last change of each field and any change after
``as_of``. The next refresh starts from them. It reads only the part of the
change log that landed since, recomputes every day from the latest stored day
``L`` on, and replaces those date partitions. A change that landed late takes
its place among the carried ones by its own time. Days before ``L`` keep their
stored values. A caller that knows of changes to earlier days can have the
refresh start there; it then reads the whole log.

A progress log next to the table names the start day before anything is
written and the carried rows once all is. A refresh that was stopped midway
repeats the same days from the same rows, and a first build that was stopped
is made anew. Running a refresh again after it finished changes nothing.

:func:`repair_daily_field_history` corrects the earlier days, which miss what
landed after they were built.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.digests import differing_parts
from deskpulse.functions.time import ts
from deskpulse.operators import history
from deskpulse.plans.publish import append_progress, empty_days, empty_these_days, read_progress, write_partitioned_by_day
from deskpulse.session import delete_path
from deskpulse.settings import Settings, as_utc


def progress_path(table_path: str) -> str:
    return table_path.rstrip("/") + "__refresh_log"


def latest_stored_day(spark: SparkSession, table_path: str) -> dt.date | None:
    row = spark.read.parquet(table_path).agg(F.max("date_day").alias("d")).collect()[0]
    return row["d"]


def finished_refresh(records: list[dict], before_batch: int | None = None) -> dict | None:
    """The newest finished build or refresh in a progress log; with
    ``before_batch``, the newest one of an earlier batch."""
    done = [r for r in records if r["state"] == "done" and (before_batch is None or r.get("batch", before_batch) < before_batch)]
    return done[-1] if done else None


def _spans(tickets: DataFrame, settings: Settings) -> DataFrame:
    return history.ticket_spans(tickets, settings.as_of, None, settings.extension_months)


def _rows(changes: DataFrame, spans: DataFrame, settings: Settings) -> DataFrame:
    fields = settings.tracked_fields
    rows = history.daily_field_history(spans, history.daily_change_pivot(changes, fields, settings.as_of), fields)
    return rows.select(*history.history_columns(fields))


def _replace_days(
    spark: SparkSession, table_path: str, changes: DataFrame, tickets: DataFrame, settings: Settings,
    start: dt.date | None, entry: dict, landed: dt.datetime | None,
) -> DataFrame:
    """Compute the days from ``start`` on (all days if None), replace them in
    the table, and store what the next refresh needs."""
    fields, log = settings.tracked_fields, progress_path(table_path)
    note = {**entry, "from_day": start.isoformat() if start else None}
    append_progress(spark, log, {**note, "state": "started", "at": _now()})
    spans = _spans(tickets, settings)
    if start is not None:
        spans = spans.withColumn("start_day", F.greatest("start_day", F.lit(start))).filter("start_day <= end_day")
    write_partitioned_by_day(_rows(changes, spans, settings), table_path, settings.history_rows_per_file, mode="overwrite")
    empty_days(spark, table_path, history.ticket_days(spans), start)
    carried = f"{table_path.rstrip('/')}__carried/{uuid.uuid4().hex}"
    history.changes_to_carry(changes, fields, settings.as_of).write.parquet(carried)
    done = {"carried": carried, "as_of": as_utc(settings.as_of).isoformat(), "fields": list(fields), "landed": landed and landed.isoformat()}
    append_progress(spark, log, {**note, **done, "state": "done", "at": _now()})
    return spark.read.parquet(table_path).select(*history.history_columns(fields))


def _now() -> str:
    return dt.datetime.now(dt.timezone.utc).isoformat()


def _last_landing(changes: DataFrame) -> dt.datetime | None:
    micros = changes.agg(F.max(F.unix_micros("synced_at")).alias("us")).collect()[0]["us"]
    return None if micros is None else dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def _carried(spark: SparkSession, last: dict | None, settings: Settings) -> DataFrame | None:
    """The change rows that the last refresh left, if they serve this one: it
    must track the same fields and not look further back."""
    if last is None or last.get("fields") != list(settings.tracked_fields):
        return None
    if dt.datetime.fromisoformat(last["as_of"]) > as_utc(settings.as_of):
        return None
    return spark.read.parquet(last["carried"])


def start_daily_field_history(spark: SparkSession, table_path: str, changes: DataFrame, tickets: DataFrame, settings: Settings, batch: int | None = None) -> DataFrame:
    """Build the whole table at ``table_path``, ready to be refreshed."""
    return _replace_days(spark, table_path, changes, tickets, settings, None, {"batch": batch} if batch is not None else {}, _last_landing(changes))


def refresh_daily_field_history(
    spark: SparkSession,
    table_path: str,
    changes: DataFrame,
    tickets: DataFrame,
    settings: Settings,
    first_changed_day: dt.date | None = None,
) -> DataFrame:
    """Refresh the stored table at ``table_path`` in place and return it.

    ``changes`` is the whole change log; only rows landed since the last
    refresh are read from it. A table that was not built by
    :func:`start_daily_field_history` has no carried rows yet, so its first
    refresh reads the whole log. It starts at the latest stored day, or at
    ``first_changed_day`` if that is earlier.
    """
    records = read_progress(spark, progress_path(table_path))
    last = finished_refresh(records)
    stopped = [r for r in records if r["state"] == "started" and (last is None or r["at"] > last["at"])]
    if stopped and stopped[-1]["from_day"] is None:
        return start_daily_field_history(spark, table_path, changes, tickets, settings)
    start = dt.date.fromisoformat(stopped[0]["from_day"]) if stopped else latest_stored_day(spark, table_path)
    if start is None:
        return start_daily_field_history(spark, table_path, changes, tickets, settings)
    landed = _last_landing(changes)
    known = _carried(spark, last, settings) if first_changed_day is None or first_changed_day >= start else None
    if known is not None:
        # Rows of the last landing are read again, as more may have come with it. Repeats change nothing.
        new = changes if last["landed"] is None else changes.filter(F.col("synced_at") >= ts(dt.datetime.fromisoformat(last["landed"])))
        changes = known.unionByName(new.select(*known.columns))
    return _replace_days(spark, table_path, changes, tickets, settings, min(start, first_changed_day or start), {}, landed)


def refresh_with_batch(spark: SparkSession, table_path: str, batch: DataFrame, batch_id: int, tickets: DataFrame, settings: Settings) -> DataFrame:
    """Bring the table up to date with one numbered batch of new changes.

    Only the batch and the rows carried from the batch before are read. A
    batch that is processed again starts from the same day and the same rows.
    """
    records = read_progress(spark, progress_path(table_path))
    last = finished_refresh(records, batch_id)
    known = _carried(spark, last, settings)
    if last is None:
        return start_daily_field_history(spark, table_path, batch, tickets, settings, batch_id)
    if known is None:
        raise ValueError("a stream can't change its fields or go back in time; start a new table")
    begun = [r["from_day"] for r in records if r.get("batch") == batch_id and r["from_day"]]
    start = dt.date.fromisoformat(begun[0]) if begun else latest_stored_day(spark, table_path)
    changes = known.unionByName(batch.select(*known.columns))
    return _replace_days(spark, table_path, changes, tickets, settings, start, {"batch": batch_id}, None)


def repair_daily_field_history(spark: SparkSession, table_path: str, changes: DataFrame, tickets: DataFrame, settings: Settings) -> DataFrame:
    """Correct the stored table at ``table_path`` so that it equals a full build,
    and return how many ticket days were added, removed and changed on each
    ``date_day`` that was wrong.

    Days are compared by digests first. Only those that differ are compared row
    by row and rewritten. A repair that was stopped midway leaves days that
    still differ, or none, so running it again finishes the work.
    """
    fields = settings.tracked_fields
    stored = spark.read.parquet(table_path).select(*history.history_columns(fields))
    right = _rows(changes, _spans(tickets, settings), settings)
    days = differing_parts(stored, right, "date_day")
    folder = f"{table_path.rstrip('/')}__repairs/{uuid.uuid4().hex}"
    right.filter(F.col("date_day").isin(days)).write.parquet(f"{folder}/rows")
    right = spark.read.schema(right.schema).parquet(f"{folder}/rows")

    key = [*history.K, "date_day"]
    old, new = (df.select(*key, F.struct(*fields).alias(side)) for df, side in ((stored.filter(F.col("date_day").isin(days)), "old"), (right, "new")))
    report = old.join(new, key, "full_outer").groupBy("date_day").agg(
        F.count_if(F.col("old").isNull()).alias("added_rows"),
        F.count_if(F.col("new").isNull()).alias("removed_rows"),
        F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull() & (F.col("old") != F.col("new"))).alias("changed_rows"),
    )
    report.write.parquet(f"{folder}/report")
    if days:
        write_partitioned_by_day(right, table_path, settings.history_rows_per_file, mode="overwrite")
        kept = {r["date_day"] for r in right.select("date_day").distinct().collect()}
        empty_these_days(spark, table_path, sorted(set(days) - kept))
    delete_path(spark, f"{folder}/rows")
    return spark.read.schema(report.schema).parquet(f"{folder}/report")
