"""Writing outputs.

Published tables go under an output folder. A full build writes each table
into a new run folder (``<output>/<table>/run_id=<id>``), so a build never
deletes anything and readers take the newest complete run. The daily history
is a single date-partitioned table that incremental refreshes upsert by
rewriting only the date partitions they recompute.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.session import path_exists, warehouse_dir
from deskpulse.settings import Settings


def output_root(spark: SparkSession, settings: Settings) -> str:
    return settings.output_dir or f"{warehouse_dir(spark).rstrip('/')}/deskpulse"


def new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def publish_table(df: DataFrame, root: str, name: str, run_id: str, partition_by: str | None = None) -> str:
    """Write ``df`` as a new run of table ``name``; returns the run's path.
    The write fails rather than replace an existing run."""
    path = f"{root.rstrip('/')}/{name}/run_id={run_id}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return path


def write_partitioned_by_day(
    df: DataFrame, path: str, rows_per_file: int = 2_000_000, mode: str = "errorifexists"
) -> None:
    """Write a table partitioned by ``date_day``.

    A rebalance on the day lets adaptive execution split a busy day over
    several tasks and merge quiet days, and no file holds more than
    ``rows_per_file`` rows. Overwrites replace only the days present in
    ``df``.
    """
    (
        df.hint("rebalance", "date_day")
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max(int(rows_per_file), 1))
        .partitionBy("date_day")
        .parquet(path)
    )


def empty_days(spark: SparkSession, path: str, produced: DataFrame, start: dt.date | None) -> None:
    """Empty the stored days from ``start`` on that are not among the days of
    ``produced``: overwriting leaves days without new rows as they were."""
    stored = spark.read.parquet(path)
    days = stored.select("date_day").distinct() if start is None else stored.filter(F.col("date_day") >= F.lit(start)).select("date_day").distinct()
    stale = days.join(produced.select("date_day").distinct(), "date_day", "left_anti").collect()  # one row per day
    empty_these_days(spark, path, [row["date_day"] for row in stale])


def empty_these_days(spark: SparkSession, path: str, days: Iterable[dt.date]) -> None:
    """Remove the rows of ``days`` from a table partitioned by ``date_day``."""
    for day in days:
        nothing = spark.createDataFrame([], spark.read.parquet(path).drop("date_day").schema)
        nothing.write.mode("overwrite").parquet(f"{path.rstrip('/')}/date_day={day.isoformat()}")


def append_progress(spark: SparkSession, log_path: str, record: dict) -> None:
    """Append one record to a progress log (a folder of JSON files); never
    rewrites earlier records."""
    payload = json.dumps(record, sort_keys=True, default=str)
    spark.createDataFrame([(payload,)], "record string").coalesce(1).write.mode("append").text(log_path)


def read_progress(spark: SparkSession, log_path: str) -> list[dict]:
    """All records of a progress log, oldest first (the log is tiny: one
    record per refresh attempt)."""
    if not path_exists(spark, log_path):
        return []
    rows = spark.read.text(log_path).collect()
    records = [json.loads(r["value"]) for r in rows]
    return sorted(records, key=lambda r: (r.get("at", ""), r.get("state", "")))
