"""Compare a Spark job's output with reference SQL run by DuckDB over the
same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "deskpulse" / "operators"

TABLES = (
    "ticket", "ticket_field_history", "ticket_comment", "ticket_tag", "ticket_schedule", "users",
    "organization", "agent_group", "schedule", "schedule_holiday", "time_zone", "daylight_time",
    "ticket_chat_event", "audit_log", "record_label",
)


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def run_duckdb(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 4) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_cols, spark_rows, sql_cols, sql_rows, limit: int = 5) -> str | None:
    """None when both sides hold the same rows (as multisets, floats to four
    places); otherwise a short description of the difference."""
    if list(spark_cols) != list(sql_cols):
        return f"columns differ: {spark_cols} vs {sql_cols}"
    a, b = normalized(spark_rows), normalized(sql_rows)
    if a == b:
        return None
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (
        f"rows differ: spark {sum(a.values())}, sql {sum(b.values())}; "
        f"{sum((a - b).values())} only in spark, e.g. {only_a}; {sum((b - a).values())} only in sql, e.g. {only_b}"
    )
