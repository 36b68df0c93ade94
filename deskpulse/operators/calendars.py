"""Business calendars.

A schedule is a set of weekly shifts, in minutes after Sunday 00:00 local
time (0 to 10080). To count working time in UTC, each schedule is expanded
into one row per UTC week (Sunday 00:00 UTC to the next Sunday):

* the local shifts of that week, minus any shift that overlaps a live
  holiday day of the schedule in that week;
* moved to UTC with the zone offset in force at the end of the week
  (standard offset plus daylight hours), wrapping parts that leave the week
  around to its other end;
* merged into sorted, disjoint parts, with each part's working time before
  it in the week, the week's total, and the schedule's total before the week.

That week table is the *cumulative business clock*: a schedule's working
time up to an instant ``t`` is its total before ``t``'s week plus the parts
of that week before ``t``. Working time in ``[a, b)`` is ``C(b) - C(a)``
however long the interval, and the instant a budget runs out is found by
inverting ``C``. The table has (schedules x weeks) rows, independent of the
number of tickets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.ordering import TICKET_KEY, is_not_true
from deskpulse.functions.time import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    MICROS_PER_WEEK,
    MINUTES_PER_WEEK,
    micros_of,
    ts,
    week_start_date,
)

K = list(TICKET_KEY)
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _offset_minutes(text: Column) -> Column:
    """'±HH:MM' as signed minutes."""
    sign = F.when(F.substring(text, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hh = F.regexp_extract(text, r"^[+-]?(\d+):(\d+)$", 1).cast("int")
    mm = F.regexp_extract(text, r"^[+-]?(\d+):(\d+)$", 2).cast("int")
    return (sign * (hh * 60 + mm)).cast("int")


def zone_standard_offsets(time_zones: DataFrame) -> DataFrame:
    """Standard offset in minutes per lower-cased zone name."""
    return time_zones.select(
        F.lower("time_zone").alias("time_zone"), _offset_minutes(F.col("standard_offset")).alias("standard_offset_minutes")
    ).dropDuplicates(["time_zone"])


def zone_daylight_periods(daylight: DataFrame) -> DataFrame:
    """Daylight periods per lower-cased zone, one per zone and year."""
    return daylight.select(
        F.lower("time_zone").alias("time_zone"),
        "year",
        "daylight_start_utc",
        "daylight_end_utc",
        F.col("daylight_offset").cast("int").alias("daylight_offset"),
    ).dropDuplicates(["time_zone", "year"])


def zone_offset_periods(time_zones: DataFrame, daylight: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Consecutive periods of constant UTC offset per zone, alternating
    standard and daylight time, from 1970-01-01 to ``as_of`` + 1 year."""
    horizon = ts(as_of) + F.expr("interval 1 year")
    start = ts(EPOCH)
    std = zone_standard_offsets(time_zones)
    dl = zone_daylight_periods(daylight).join(std, "time_zone", "inner")
    daylight_rows = dl.select(
        "time_zone",
        F.col("daylight_start_utc").alias("valid_from"),
        F.col("daylight_end_utc").alias("valid_until"),
        (F.col("standard_offset_minutes") + 60 * F.col("daylight_offset")).cast("int").alias("offset_minutes"),
        F.lit(True).alias("is_daylight"),
    )
    w = Window.partitionBy("time_zone").orderBy("daylight_start_utc")
    gaps = dl.select(
        "time_zone",
        F.coalesce(F.lag("daylight_end_utc").over(w), start).alias("valid_from"),
        F.col("daylight_start_utc").alias("valid_until"),
        "standard_offset_minutes",
    )
    tails = dl.groupBy("time_zone", "standard_offset_minutes").agg(F.max("daylight_end_utc").alias("valid_from")).select(
        "time_zone", "valid_from", horizon.alias("valid_until"), "standard_offset_minutes"
    )
    plain = std.join(dl.select("time_zone").distinct(), "time_zone", "left_anti").select(
        "time_zone", start.alias("valid_from"), horizon.alias("valid_until"), "standard_offset_minutes"
    )
    standard_rows = (
        gaps.unionByName(tails)
        .unionByName(plain)
        .filter(F.col("valid_until") > F.col("valid_from"))
        .select(
            "time_zone",
            "valid_from",
            "valid_until",
            F.col("standard_offset_minutes").alias("offset_minutes"),
            F.lit(False).alias("is_daylight"),
        )
    )
    return daylight_rows.unionByName(standard_rows)


def live_schedules(schedules: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Current weekly shifts of live schedules, valid from 1970 to
    ``as_of`` + 7 days."""
    return schedules.filter(is_not_true("is_deleted")).select(
        "source_relation",
        F.col("id").cast("string").alias("schedule_id"),
        F.col("name").alias("schedule_name"),
        "time_zone",
        "start_time",
        "end_time",
        ts(EPOCH).alias("valid_from"),
        ts(as_of + dt.timedelta(days=7)).alias("valid_until"),
    )


def holiday_weeks(holidays: DataFrame) -> DataFrame:
    """Live holidays split into parts that each fall within one
    Sunday-to-Saturday week. End dates are inclusive; a holiday that ends
    before it starts yields nothing."""
    live = holidays.filter(is_not_true("is_deleted") & (F.col("end_date") >= F.col("start_date")))
    d = live.select(
        "source_relation",
        F.col("id").alias("holiday_id"),
        "schedule_id",
        F.col("name").alias("holiday_name"),
        "start_date",
        "end_date",
        F.explode(
            F.sequence(week_start_date(F.col("start_date")), week_start_date(F.col("end_date")), F.expr("interval 7 days"))
        ).alias("holiday_week_start"),
    )
    return d.select(
        "source_relation",
        "holiday_id",
        "schedule_id",
        "holiday_name",
        "holiday_week_start",
        F.greatest("start_date", "holiday_week_start").alias("holiday_valid_from"),
        F.least("end_date", F.date_add("holiday_week_start", 6)).alias("holiday_valid_until"),
    )


_PART = "struct<s:bigint,e:bigint>"

# Sort parts, then merge overlapping or touching ones.
_MERGE_PARTS = f"""
aggregate(
  array_sort(_parts),
  cast(array() as array<{_PART}>),
  (acc, p) -> case
    when size(acc) = 0 or element_at(acc, -1).e < p.s then concat(acc, array(p))
    else concat(
      slice(acc, 1, size(acc) - 1),
      array(named_struct('s', element_at(acc, -1).s, 'e', greatest(element_at(acc, -1).e, p.e))))
  end)
"""

# Working micros of each part before it within the week.
_WITH_CUMULATIVE = """
transform(_merged, (p, i) -> named_struct(
  's', p.s, 'e', p.e,
  'c', aggregate(slice(_merged, 1, i), 0L, (a, q) -> a + (q.e - q.s))))
"""

# The shifts of the version in force on the week's Saturday. The earliest
# version has no start; the live shifts follow the last one.
_SHIFTS_IN_FORCE = f"""
coalesce(
  get(filter(
    _past,
    v -> (v.from_us IS NULL OR v.from_us <= week_start_us + 6 * {MICROS_PER_DAY}L)
      AND v.until_us > week_start_us + 6 * {MICROS_PER_DAY}L), 0).shifts,
  local_shifts)
"""


def calendar_weeks(
    schedules: DataFrame,
    holidays: DataFrame,
    time_zones: DataFrame,
    daylight: DataFrame,
    first_week_micros: int,
    last_week_micros: int,
    past_workweeks: DataFrame | None = None,
) -> DataFrame:
    """One row per live schedule and UTC week.

    Columns: source_relation, schedule_id (bigint), week_start_us (epoch
    microseconds of the week's Sunday 00:00 UTC), local_shifts (minutes from
    Sunday in local time), offset_minutes, holiday_days (0 = Sunday; null
    without any) and parts: the working time, as sorted disjoint ``{s, e, c}``
    structs in microseconds from the week start, ``c`` = working time before
    the part.

    Deleted schedules and schedules whose zone is unknown have no rows, so
    they give no working time. Zone names match case-insensitively.
    With ``past_workweeks``, each week uses the shifts that were in force on its
    Saturday instead of today's.
    """
    shifts = (
        schedules.filter(is_not_true("is_deleted"))
        .select(
            "source_relation",
            F.col("id").alias("schedule_id"),
            F.lower("time_zone").alias("time_zone"),
            F.struct(F.col("start_time").cast("bigint").alias("s"), F.col("end_time").cast("bigint").alias("e")).alias(
                "shift"
            ),
        )
        .filter(F.col("shift.e") > F.col("shift.s"))
    )
    per_schedule = shifts.groupBy("source_relation", "schedule_id").agg(
        F.min("time_zone").alias("time_zone"), F.array_sort(F.collect_set("shift")).alias("local_shifts")
    )
    # Broadcast sizes here are bounded by reference dimensions that do not
    # grow with ticket volume: one row per time zone, one per zone and year
    # of daylight time, and one per holiday week of a schedule.
    std = zone_standard_offsets(time_zones)
    weeks = per_schedule.join(F.broadcast(std), "time_zone", "inner").withColumn(
        "week_start_us",
        F.explode(F.sequence(F.lit(first_week_micros), F.lit(last_week_micros), F.lit(MICROS_PER_WEEK))),
    )
    if past_workweeks is not None:
        keys = ["source_relation", "schedule_id"]
        from_us, until_us = (F.unix_date(c).cast("bigint") * MICROS_PER_DAY for c in ("valid_from", "valid_until"))
        past = past_workweeks.groupBy(*keys).agg(
            F.collect_list(F.struct(from_us.alias("from_us"), until_us.alias("until_us"), F.col("past_shifts").alias("shifts"))).alias("_past"),
        )
        weeks = weeks.join(past, keys, "left").withColumn("local_shifts", F.expr(_SHIFTS_IN_FORCE)).drop("_past")
    # Offset in force at the end of the week: the daylight period, if any,
    # that holds the week's last instant.
    dl = zone_daylight_periods(daylight).select(
        F.col("time_zone").alias("_tz"),
        F.unix_micros("daylight_start_utc").alias("_dl_from"),
        F.unix_micros("daylight_end_utc").alias("_dl_until"),
        "daylight_offset",
    )
    week_end = F.col("week_start_us") + F.lit(MICROS_PER_WEEK)
    weeks = weeks.join(
        F.broadcast(dl),
        (weeks["time_zone"] == dl["_tz"]) & (dl["_dl_from"] < week_end) & (dl["_dl_until"] >= week_end),
        "left",
    ).withColumn(
        "offset_minutes",
        (F.col("standard_offset_minutes") + 60 * F.coalesce(F.col("daylight_offset"), F.lit(0))).cast("bigint"),
    )

    # Holiday days of each schedule, as day indexes (0 = Sunday) per week.
    hol = holiday_weeks(holidays).select(
        "source_relation",
        "schedule_id",
        (F.unix_seconds(F.to_timestamp("holiday_week_start")).cast("bigint") * 1_000_000).alias("week_start_us"),
        F.sequence(
            F.datediff("holiday_valid_from", "holiday_week_start"),
            F.datediff("holiday_valid_until", "holiday_week_start"),
        ).alias("_days"),
    )
    hol = hol.groupBy("source_relation", "schedule_id", "week_start_us").agg(
        F.array_distinct(F.flatten(F.collect_list("_days"))).alias("holiday_days")
    )
    weeks = weeks.join(hol, ["source_relation", "schedule_id", "week_start_us"], "left")

    kept = F.expr(
        "filter(local_shifts, x -> NOT exists(coalesce(holiday_days, array()), "
        "k -> x.s < (k + 1) * 1440 AND x.e > k * 1440))"
    )
    w = MINUTES_PER_WEEK
    utc_parts = F.expr(
        f"""
        filter(flatten(transform(_kept, x -> array(
            named_struct('s', greatest(x.s - offset_minutes, 0L), 'e', least(x.e - offset_minutes, {w}L)),
            named_struct('s', x.s - offset_minutes + {w}L, 'e', least(x.e - offset_minutes, 0L) + {w}L),
            named_struct('s', greatest(x.s - offset_minutes, {w}L) - {w}L, 'e', x.e - offset_minutes - {w}L)
        ))), p -> p.e > p.s)
        """
    )
    to_micros = F.expr(f"transform(_utc, p -> named_struct('s', p.s * {MICROS_PER_MINUTE}L, 'e', p.e * {MICROS_PER_MINUTE}L))")
    weeks = (
        weeks.withColumn("_kept", kept)
        .withColumn("_utc", utc_parts)
        .withColumn("_parts", to_micros)
        .withColumn("_merged", F.expr(_MERGE_PARTS))
        .withColumn("parts", F.expr(_WITH_CUMULATIVE))
    )
    return weeks.select("source_relation", "schedule_id", "week_start_us", "local_shifts", "offset_minutes", "holiday_days", "parts")


def business_calendar(weeks: DataFrame) -> DataFrame:
    """The cumulative clock: :func:`calendar_weeks` with week_us (the week's
    working time) and before_us (the schedule's working time in all earlier
    weeks of the table)."""
    running = Window.partitionBy("source_relation", "schedule_id").orderBy("week_start_us").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return weeks.withColumn("week_us", F.expr("aggregate(parts, 0L, (a, p) -> a + (p.e - p.s))")).select(
        "source_relation",
        "schedule_id",
        "week_start_us",
        "offset_minutes",
        "parts",
        "week_us",
        F.coalesce(F.sum("week_us").over(running), F.lit(0)).cast("bigint").alias("before_us"),
    )


def working_hours_history(weeks: DataFrame) -> DataFrame:
    """Periods in which a schedule's working time stayed the same, and why each
    began: an edit of the shifts (``schedule``), a new UTC offset or the
    schedule's first week (``timezone``), or a ``holiday``, whose week is a
    period of its own. One row per period and stretch of working time, in UTC
    minutes from Sunday; both are null in a period without any."""
    schedule = ["source_relation", "schedule_id"]
    order = Window.partitionBy(*schedule).orderBy("week_start_us")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.lag(F.struct("local_shifts", "offset_minutes", F.col("holiday_days").isNotNull().alias("holiday"))).over(order)
    d = weeks.withColumn("_last", last)
    new_zone = F.col("_last").isNull() | (F.col("_last.offset_minutes") != F.col("offset_minutes"))
    new_shifts = F.col("_last.local_shifts") != F.col("local_shifts")
    holiday = F.col("holiday_days").isNotNull()
    d = d.withColumns({
        "_cause": F.when(new_zone, F.lit("timezone")).when(new_shifts, F.lit("schedule")),
        "_begins": (new_zone | new_shifts | holiday | F.col("_last.holiday")).cast("int"),
    })
    d = d.withColumns({
        "_period": F.sum("_begins").over(so_far),
        "change_type": F.when(holiday, F.lit("holiday")).otherwise(F.last("_cause", ignorenulls=True).over(so_far)),
    })
    periods = d.groupBy(*schedule, "_period", "change_type").agg(
        F.min("week_start_us").alias("_from"), F.max("week_start_us").alias("_to"), F.min_by("parts", "week_start_us").alias("parts")
    )

    def minutes(part: str) -> Column:
        return (F.col(f"_part.{part}") / MICROS_PER_MINUTE).cast("int")

    return periods.withColumn("_part", F.explode_outer("parts")).select(
        *schedule,
        F.to_date(F.timestamp_micros("_from")).alias("valid_from"),
        F.date_add(F.to_date(F.timestamp_micros("_to")), 7).alias("valid_until"),
        "change_type",
        minutes("s").alias("start_time_utc"),
        minutes("e").alias("end_time_utc"),
    )


def calendar_shifts(calendar: DataFrame) -> DataFrame:
    """The clock table as one row per schedule, week and UTC working part:
    minutes from Sunday 00:00 UTC of that week."""
    d = calendar.select(
        "source_relation", "schedule_id", "week_start_us", "offset_minutes", F.explode("parts").alias("p")
    )
    return d.select(
        "source_relation",
        "schedule_id",
        F.timestamp_micros("week_start_us").alias("valid_from"),
        F.timestamp_micros(F.col("week_start_us") + F.lit(MICROS_PER_WEEK)).alias("valid_until"),
        "offset_minutes",
        (F.col("p.s") / MICROS_PER_MINUTE).cast("bigint").alias("start_time_utc"),
        (F.col("p.e") / MICROS_PER_MINUTE).cast("bigint").alias("end_time_utc"),
    )


def ticket_schedule_intervals(
    tickets: DataFrame,
    assignments: DataFrame,
    schedules: DataFrame,
    as_of: dt.datetime,
    grace_seconds: int = 5,
    horizon_hours: int = 1000,
) -> DataFrame:
    """Which schedule governs each ticket over which interval.

    A ticket starts on its account's oldest schedule (earliest created,
    then smallest id; deleted schedules count) unless an explicit assignment
    falls within ``grace_seconds`` after creation. Each spell lasts until the
    next one starts; the last one until ``as_of`` + ``horizon_hours``.
    Assignments at the same instant keep the last by schedule id.
    """
    t = tickets.select(*K, "created_at")
    a = assignments.select(*K, "schedule_id", F.col("created_at").alias("start")).distinct()
    a = a.groupBy(*K, "start").agg(F.max("schedule_id").alias("schedule_id"))
    oldest = schedules.groupBy("source_relation").agg(
        F.min_by("id", F.struct("created_at", "id")).alias("default_schedule_id")
    )
    early = (
        a.join(t, K, "inner")
        .filter(
            (F.col("start") >= F.col("created_at"))
            & (F.col("start") <= F.col("created_at") + F.expr(f"interval {int(grace_seconds)} seconds"))
        )
        .select(*K)
        .distinct()
    )
    defaults = (
        t.join(early, K, "left_anti")
        # One row per account.
        .join(F.broadcast(oldest), "source_relation", "inner")
        .select(*K, F.col("default_schedule_id").alias("schedule_id"), F.col("created_at").alias("start"))
    )
    spells = a.select(*K, "schedule_id", "start").unionByName(defaults)
    w = Window.partitionBy(*K).orderBy("start")
    horizon = ts(as_of + dt.timedelta(hours=horizon_hours))
    return spells.select(
        *K,
        "schedule_id",
        F.col("start").alias("schedule_created_at"),
        F.coalesce(F.lead("start").over(w), horizon).alias("schedule_invalidated_at"),
    )


def week_of(value: dt.datetime) -> int:
    """The start (epoch micros) of the Sunday-start week that holds ``value``."""
    first_sunday = micros_of(dt.datetime(1970, 1, 4, tzinfo=dt.timezone.utc))
    return (micros_of(value) - first_sunday) // MICROS_PER_WEEK * MICROS_PER_WEEK + first_sunday


def week_range_micros(earliest: dt.datetime, latest: dt.datetime) -> tuple[int, int]:
    """Sunday-start week bounds (epoch micros) covering both instants, with
    one spare week on each side."""
    return week_of(earliest) - MICROS_PER_WEEK, week_of(latest) + MICROS_PER_WEEK


__all__ = [
    "zone_offset_periods",
    "live_schedules",
    "holiday_weeks",
    "calendar_weeks",
    "business_calendar",
    "working_hours_history",
    "calendar_shifts",
    "ticket_schedule_intervals",
    "week_range_micros",
    "MICROS_PER_DAY",
]
