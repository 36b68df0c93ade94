"""Time arithmetic as Spark column expressions.

Every function returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskpulse.settings import as_utc, ts_literal

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
MICROS_PER_WEEK = 7 * MICROS_PER_DAY
MINUTES_PER_WEEK = 10080
# 1970-01-04 was the first Sunday of the Unix epoch.
FIRST_SUNDAY_MICROS = 3 * MICROS_PER_DAY


def ts(value: dt.datetime | str) -> Column:
    """A UTC timestamp literal."""
    return F.to_timestamp(F.lit(ts_literal(value)))


def micros(col: Column | str) -> Column:
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def from_micros(col: Column) -> Column:
    return F.timestamp_micros(col)


def whole_minutes(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``:
    floor(epoch seconds of end / 60) - floor(epoch seconds of start / 60).
    Additive over adjacent intervals, null if either end is null."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.floor(F.unix_seconds(e) / 60) - F.floor(F.unix_seconds(s) / 60)


def fractional_minutes(start: Column | str, end: Column | str) -> Column:
    """(end - start) in seconds / 60, as a double."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (micros(e) - micros(s)) / F.lit(float(MICROS_PER_MINUTE))


def week_start_micros(t_micros: Column) -> Column:
    """Epoch microseconds of the Sunday 00:00 UTC that starts the week of ``t``."""
    return (
        F.floor((t_micros - F.lit(FIRST_SUNDAY_MICROS)) / F.lit(MICROS_PER_WEEK)) * F.lit(MICROS_PER_WEEK)
        + F.lit(FIRST_SUNDAY_MICROS)
    ).cast("bigint")


def week_start_date(d: Column) -> Column:
    """The Sunday on or before date ``d``."""
    return F.date_sub(d, F.dayofweek(d) - 1)


def as_of_micros(as_of: dt.datetime) -> int:
    value = as_utc(as_of)
    return int((value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))


def micros_of(value: dt.datetime) -> int:
    return as_of_micros(value)
