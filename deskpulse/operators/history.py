"""Daily ticket history and backlog.

The dense history holds one row per ticket per day it is open, with the
end-of-day value of each tracked field. It is built from three small steps:
the day's last change of each field (a grouped pivot), the full state on
each change day (a forward fill), and the repetition of each state for the
days it lasted. Windows run per ticket over its change days, at most one row
per day, so their size does not depend on how busy a ticket is.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.keys import surrogate_key, with_lookup
from deskpulse.functions.ordering import TICKET_KEY, change_order_struct
from deskpulse.functions.time import ts
from deskpulse.settings import as_utc

K = list(TICKET_KEY)


def date_spine(tickets: DataFrame, as_of: dt.datetime, lookback_years: int = 50) -> DataFrame:
    """Days covered by daily history: from the earliest ticket creation on or
    after ``as_of`` - ``lookback_years`` (one month before ``as_of`` if
    none) to ``as_of`` + 7 days, shared by all accounts."""
    as_of = as_utc(as_of)
    floor = ts(as_of.replace(year=as_of.year - lookback_years) if not (as_of.month == 2 and as_of.day == 29)
               else as_of.replace(year=as_of.year - lookback_years, day=28))
    last_day = F.date_add(F.to_date(ts(as_of)), 7)
    first = tickets.filter(F.col("created_at") >= floor).agg(F.min("created_at").alias("_first"))
    first_day = F.coalesce(F.to_date("_first"), F.add_months(F.to_date(ts(as_of)), -1))
    return first.select(F.explode(F.sequence(first_day, last_day)).alias("date_day"))


def spine_first_day(tickets: DataFrame, as_of: dt.datetime, lookback_years: int = 50) -> dt.date:
    """The spine's first day, computed once (a single scalar returns to the
    driver) so that per-ticket day ranges can be clipped with literals."""
    row = date_spine(tickets, as_of, lookback_years).agg(F.min("date_day").alias("d")).collect()[0]
    return row["d"]


def ticket_spans(
    tickets: DataFrame,
    as_of: dt.datetime,
    first_day: dt.date | None,
    extension_months: int = 0,
) -> DataFrame:
    """First and last day of each ticket in daily history, as ``start_day`` and
    ``end_day``: from its creation date through its end day (the last update
    for closed tickets or a null status, ``as_of`` otherwise, plus the
    extension), clipped to the spine, or not clipped if ``first_day`` is None.
    Tickets without any day are left out."""
    as_of = as_utc(as_of)
    last_day = F.date_add(F.to_date(ts(as_of)), 7)
    end = F.when(
        F.col("status").isNull() | (F.col("status") == "closed"), F.to_date("updated_at")
    ).otherwise(F.to_date(ts(as_of)))
    end = F.add_months(end, extension_months) if extension_months else end
    created = F.to_date("created_at")
    start = created if first_day is None else F.greatest(created, F.lit(first_day))
    # A closed ticket without an update time has no end day, hence no days
    # (``least`` alone would skip the null and run to the spine's end).
    stop = end if first_day is None else F.when(end.isNotNull(), F.least(end, last_day))
    return tickets.select(*K, start.alias("start_day"), stop.alias("end_day")).filter(F.col("end_day") >= F.col("start_day"))


def ticket_days(spans: DataFrame) -> DataFrame:
    """One row per ticket and day of its span, both ends included."""
    return spans.select(*K, F.explode(F.sequence("start_day", "end_day")).alias("date_day"))


def updater_attributes(changes: DataFrame, profiles: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Attributes of the user who made each change, from
    ``people.updater_profiles``. Changes by automation or by unknown users get
    labels ending in the attribute's name, id and organization -1, active true
    and a last login at ``as_of``."""
    profiles = profiles.withColumns({"user_id": F.col("updater_user_id"), "_found": F.lit(True)})
    d = with_lookup(changes, profiles, "user_id")
    columns = []
    for name, kind in profiles.drop("source_relation", "user_id", "_found").dtypes:
        value = F.col(name)
        if kind == "bigint":
            value = F.coalesce(value, F.lit(-1).cast("bigint"))
        elif kind == "boolean":
            value = F.coalesce(value, F.lit(True))
        else:
            unknown = ts(as_of) if kind == "timestamp" else F.lit(name.replace("updater", "automation", 1))
            value = F.when(F.col("_found"), value).otherwise(unknown)
        columns.append(value.alias(name))
    return d.select(*changes.columns, *columns)


def daily_change_pivot(changes: DataFrame, fields: Sequence[str], as_of: dt.datetime | None = None) -> DataFrame:
    """Per ticket and change day, the day's last value of each tracked
    field, and whether the field changed that day (so "set to null" differs
    from "unchanged"). Changes at or after ``as_of`` are left out when it is
    given."""
    rows = changes.filter(F.col("field_name").isin(*fields))
    if as_of is not None:
        rows = rows.filter(F.col("updated") < ts(as_of))
    rows = rows.withColumn("date_day", F.to_date("updated"))
    order = change_order_struct()
    aggs = []
    for f in fields:
        hit = F.col("field_name") == f
        aggs.append(F.max_by(F.when(hit, F.struct(F.col("value").alias("v"))), F.when(hit, order)).alias(f"_{f}"))
    d = rows.groupBy(*K, "date_day").agg(*aggs)
    out = [*K, "date_day"]
    for f in fields:
        out += [F.col(f"_{f}.v").alias(f), F.col(f"_{f}").isNotNull().alias(f"{f}_changed")]
    return d.select(*out)


def change_snapshots(pivot: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Full tracked state of each ticket on each change day: each field's
    value from its latest change on or before that day (null if that change
    cleared it or it never changed)."""
    w = Window.partitionBy(*K).orderBy("date_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = [*K, F.col("date_day").alias("valid_from")]
    for f in fields:
        cell = F.when(F.col(f"{f}_changed"), F.struct(F.col(f).alias("v")))
        out.append(F.last(cell, ignorenulls=True).over(w)["v"].alias(f))
    return pivot.select(*out)


def history_columns(fields: Sequence[str]) -> list[str]:
    """The columns of the daily history of ``fields``."""
    return [*K, "date_day", *fields, "ticket_day_id"]


HISTORY_COLUMNS = history_columns(("status", "assignee_id", "priority"))


def _states_by_day(spans: DataFrame, changed: DataFrame, cells: Sequence[str]) -> DataFrame:
    """Each ticket's state on every day of its span.

    ``changed`` has a row per ticket and change day with a struct in each of
    ``cells`` that changed on it. The state is carried forward over the change
    days only, and each state is then repeated for the days that it lasted.
    """
    # A ticket's span comes first and brings the empty state it starts with.
    both = spans.withColumn("date_day", F.lit(None).cast("date")).unionByName(changed, allowMissingColumns=True)
    ordered = Window.partitionBy(*K).orderBy(F.col("date_day").asc_nulls_first())
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = both.select(
        *K,
        F.greatest(F.first("start_day", ignorenulls=True).over(so_far), "date_day").alias("_from"),
        F.least(F.first("end_day", ignorenulls=True).over(so_far), F.date_sub(F.lead("date_day").over(ordered), 1)).alias("_to"),
        F.first("start_day", ignorenulls=True).over(so_far).isNotNull().alias("_known"),
        *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in cells],
    )
    lasting = states.filter(F.col("_known") & (F.col("_from") <= F.col("_to")))
    return lasting.select(*K, F.explode(F.sequence("_from", "_to")).alias("date_day"), *cells)


def daily_field_history(spans: DataFrame, pivot: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Dense end-of-day state of each ticket day.

    ``spans`` is :func:`ticket_spans` and ``pivot`` :func:`daily_change_pivot`
    output. Each day takes, per field, the day's own last change or else the
    latest earlier one, so state set before the first day carries in.
    """
    changed = pivot.select(*K, "date_day", *[F.when(F.col(f"{f}_changed"), F.struct(F.col(f).alias("v"))).alias(f"_{f}") for f in fields])
    d = _states_by_day(spans, changed, [f"_{f}" for f in fields])
    d = d.select(*K, "date_day", *[F.col(f"_{f}.v").alias(f) for f in fields])
    return d.withColumn("ticket_day_id", surrogate_key("source_relation", "ticket_id", "date_day"))


def tracked_field_history(
    spans: DataFrame,
    changes: DataFrame,
    profiles: DataFrame,
    fields: Sequence[str],
    attributes: Sequence[str],
    as_of: dt.datetime,
) -> DataFrame:
    """End-of-day value of any ``fields`` on each ticket day, with who made
    the change in force.

    Field names match in any case; a field that was never logged is null
    throughout. Each field is followed by one column per attribute of
    :func:`updater_attributes`, named ``<field>_<attribute>``. They describe
    the user of the same change, also when it cleared the field, and are null
    before the field's first change.
    """
    name = F.lower("field_name")
    rows = changes.filter(name.isin(*[f.lower() for f in fields]) & (F.col("updated") < ts(as_of)))
    # One row per ticket, field and day before the users are looked up.
    last = rows.groupBy(*K, name.alias("field_name"), F.to_date("updated").alias("date_day")).agg(
        F.max_by(F.struct("value", "user_id"), change_order_struct()).alias("_c")
    ).select(*K, "field_name", "date_day", "_c.*")
    cell = F.struct("value", *attributes)
    made = updater_attributes(last, profiles, as_of).groupBy(*K, "date_day").agg(
        *[F.max(F.when(F.col("field_name") == f.lower(), cell)).alias(f"_{f}") for f in fields]
    )
    filled = _states_by_day(spans, made, [f"_{f}" for f in fields])
    columns = []
    for f in fields:
        columns += [F.col(f"_{f}.value").alias(f), *[F.col(f"_{f}.{a}").alias(f"{f}_{a}") for a in attributes]]
    return filled.select(*K, "date_day", *columns)


def changes_to_carry(changes: DataFrame, fields: Sequence[str], as_of: dt.datetime) -> DataFrame:
    """The change rows that days from ``as_of`` on can still depend on: each
    ticket's last change of every field before ``as_of``, and all later ones."""
    rows = changes.filter(F.col("field_name").isin(*fields)).select(*K, "field_name", "value", "user_id", "updated")
    later = F.when(F.col("updated") >= ts(as_of), F.struct("updated", "value", "user_id"))
    last = F.max_by(F.struct("value", "user_id", "updated"), change_order_struct())
    return rows.groupBy(*K, "field_name", later.alias("_later")).agg(last.alias("_c")).select(*K, "field_name", "_c.*")


def ticket_backlog(history: DataFrame, tickets: DataFrame, users: DataFrame) -> DataFrame:
    """Days on which a ticket's end-of-day status is still unsolved, with
    its channel and the current name of that day's assignee."""
    d = history.filter(
        F.col("status").isNotNull() & ~F.col("status").isin("closed", "solved", "deleted")
    )
    t = tickets.select(*K, "created_channel")
    names = users.select(
        "source_relation", F.col("user_id").alias("_assignee"), F.col("name").alias("assignee_name")
    )
    d = d.withColumn("_assignee", F.expr("try_cast(assignee_id as bigint)"))
    d = d.join(t, K, "left").join(names, ["source_relation", "_assignee"], "left")
    return d.select(*K, "date_day", "status", "created_channel", "assignee_name", "priority")


def named_backlog(
    backlog: DataFrame, days: DataFrame, tickets: DataFrame, names: dict[str, DataFrame]
) -> DataFrame:
    """The backlog with the names to filter it by.

    ``days`` holds each day's ``group_id`` as text. ``names`` maps an id
    column (``group_id`` or a column of ``tickets``) to a table of that id and
    one name. Ids that are null or unknown give null names.
    """
    current = tickets.select(*K, *[c for c in names if c != "group_id"])
    for column, table in names.items():
        if column != "group_id":
            current = with_lookup(current, table, column)
    groups = days.select(*K, "date_day", F.expr("try_cast(group_id as bigint)").alias("group_id"))
    d = with_lookup(backlog.join(groups, [*K, "date_day"], "left"), names["group_id"], "group_id")
    return d.join(current, K, "left").drop(*names)
