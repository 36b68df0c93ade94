"""Small landed tables built by tests, written as Parquet with the declared
source schemas."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import SparkSession

from deskpulse.sources.schemas import SOURCE_SCHEMAS

UTC = dt.timezone.utc
SYNCED = dt.datetime(2024, 4, 1, tzinfo=UTC)


def t(text: str) -> dt.datetime:
    """A UTC instant from ``YYYY-MM-DD HH:MM[:SS]`` text."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_tables(spark: SparkSession, scratch: str, tables: dict[str, list[dict]]) -> str:
    """Write each table's rows (dicts; absent columns are null, synced_at
    defaults to a fixed instant) to a new folder and return the folder."""
    folder = tempfile.mkdtemp(prefix="tables-", dir=scratch)
    for name, rows in tables.items():
        schema = SOURCE_SCHEMAS[name]
        filled = []
        for row in rows:
            values = {"synced_at": SYNCED, **row}
            filled.append(tuple(values.get(f.name) for f in schema.fields))
        spark.createDataFrame(filled, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


UTC_ZONE = [{"time_zone": "UTC", "standard_offset": "+00:00"}]


def weekday_shifts(schedule_id: int, start_minute: int, end_minute: int, days=range(1, 6), name="office", zone="UTC",
                   created="2020-01-01 00:00", account="acme") -> list[dict]:
    """Shifts [start, end) minutes of the day on the given weekdays (0 = Sunday)."""
    return [
        {
            "id": schedule_id, "source_relation": account, "name": name, "time_zone": zone,
            "start_time": 1440 * d + start_minute, "end_time": 1440 * d + end_minute, "created_at": t(created),
        }
        for d in days
    ]
