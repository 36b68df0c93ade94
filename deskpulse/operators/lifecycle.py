"""Ticket lifecycle: change-log intervals and the per-ticket facts drawn
from them (status time, assignments, groups, satisfaction, resolutions).

Keys: ``K`` = (source_relation, ticket_id). Every group, join and window
includes ``source_relation`` because ids repeat across accounts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse import settings as S
from deskpulse.functions.ordering import CHANGE_ORDER, TICKET_KEY, change_order_struct
from deskpulse.functions.sequences import LastSet, minute_of, with_looks
from deskpulse.functions.time import fractional_minutes, ts, whole_minutes

K = list(TICKET_KEY)


def _with_neighbour(rows: DataFrame, found: str, busy: DataFrame | None, keys: list[str] = K, reverse: bool = False) -> DataFrame:
    """Add the change before each change row of ``keys`` (after it with
    ``reverse``) as the struct ``found``."""
    look = LastSet(F.struct("updated", "value"), reverse=reverse)
    return with_looks(rows, keys, CHANGE_ORDER, {found: look}, busy, minute_of("updated"))


def field_intervals(changes: DataFrame, busy: DataFrame | None = None) -> DataFrame:
    """Each change-log value holds from its change until the next change of
    the same field of the same ticket; the last one has a null end.

    One row per change row, repeats included (an exact repeat yields a
    zero-length interval). Tickets absent from the ticket table stay. ``busy``
    names tickets with very many changes, here and below.
    """
    rows = changes.select(*K, "field_name", "value", "user_id", "updated")
    d = with_looks(rows, [*K, "field_name"], CHANGE_ORDER, {"_next": LastSet(F.col("updated"), reverse=True)}, busy, minute_of("updated"))
    return d.select(
        *K,
        "field_name",
        "value",
        "user_id",
        F.col("updated").alias("valid_starting_at"),
        F.col("_next").alias("valid_ending_at"),
    )


def status_intervals(intervals: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Status spells with whole-minute durations; the current spell (null
    end) is measured up to ``as_of`` and keeps its null end."""
    return intervals.filter(F.col("field_name") == "status").select(
        *K,
        F.col("value").alias("status"),
        "valid_starting_at",
        "valid_ending_at",
        whole_minutes(F.col("valid_starting_at"), F.coalesce(F.col("valid_ending_at"), ts(as_of)))
        .cast("bigint")
        .alias("status_duration_calendar_minutes"),
    )


STATUS_TIME_GROUPS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("agent_wait_time", S.AGENT_WAIT_STATUSES),
    ("requester_wait_time", S.REQUESTER_WAIT_STATUSES),
    ("solve_time", S.SOLVE_STATUSES),
    ("agent_work_time", S.AGENT_WORK_STATUSES),
    ("on_hold_time", S.ON_HOLD_STATUSES),
    ("new_status_duration", S.NEW_STATUSES),
    ("open_status_duration", S.OPEN_STATUSES),
)


def status_time_calendar(spells: DataFrame) -> DataFrame:
    """Calendar minutes per status group, one row per ticket with a status
    change. Statuses outside every group (solved, closed, deleted, ...) count
    in none."""
    aggs = [
        F.coalesce(
            F.sum(F.when(F.col("status").isin(*statuses), F.col("status_duration_calendar_minutes"))),
            F.lit(0),
        ).cast("bigint").alias(f"{name}_in_minutes")
        for name, statuses in STATUS_TIME_GROUPS
    ]
    return spells.groupBy(*K).agg(*aggs)


def deletion_recovery(changes: DataFrame, busy: DataFrame | None = None) -> DataFrame:
    """How often each ticket was deleted and came back, and when its status
    last changed."""
    status_rows = changes.filter(F.col("field_name") == "status").select(*K, "value", "user_id", "updated")
    d = _with_neighbour(status_rows, "_prev", busy)
    deleted = F.col("value") == "deleted"
    return d.groupBy(*K).agg(
        F.count_if(F.coalesce(deleted, F.lit(False))).alias("total_deleted_count"),
        F.count_if(F.coalesce(~deleted & (F.col("_prev.value") == "deleted"), F.lit(False))).alias(
            "total_recovered_count"
        ),
        F.max("updated").alias("last_status_assignment_date"),
    )


def assignment_stats(changes: DataFrame) -> DataFrame:
    """First and last assignee with their times, non-null assignments
    (repeats included) and distinct assignees, per ticket."""
    rows = changes.filter(F.col("field_name") == "assignee_id")
    order = change_order_struct()
    first = F.min_by(F.struct("updated", "value"), order)
    last = F.max_by(F.struct("updated", "value"), order)
    return rows.groupBy(*K).agg(
        first.alias("_first"),
        last.alias("_last"),
        F.count("value").alias("assignee_stations_count"),
        F.countDistinct("value").alias("unique_assignee_count"),
    ).select(
        *K,
        F.col("_first.value").alias("first_assignee_id"),
        F.col("_first.updated").alias("first_agent_assignment_date"),
        F.col("_last.value").alias("last_assignee_id"),
        F.col("_last.updated").alias("last_agent_assignment_date"),
        "assignee_stations_count",
        "unique_assignee_count",
    )


def unassigned_time(changes: DataFrame, tickets: DataFrame, busy: DataFrame | None = None) -> DataFrame:
    """Fractional minutes each ticket spent unassigned before each
    assignment, summed. Time after a final clearing does not count."""
    rows = changes.filter(F.col("field_name") == "assignee_id").select(*K, "value", "user_id", "updated")
    d = _with_neighbour(rows, "_prev", busy)
    d = d.join(tickets.select(*K, "created_at"), K, "left")
    since = F.when(F.col("_prev").isNull(), F.col("created_at")).when(
        F.col("_prev.value").isNull(), F.col("_prev.updated")
    )
    return d.groupBy(*K).agg(
        F.sum(fractional_minutes(since, F.col("updated"))).alias("ticket_unassigned_duration_calendar_minutes")
    )


def group_stations(changes: DataFrame) -> DataFrame:
    """Number of non-null group assignments per ticket, repeats included."""
    return (
        changes.filter(F.col("field_name") == "group_id")
        .groupBy(*K)
        .agg(F.count("value").alias("group_stations_count"))
    )


SATISFACTION_FIELDS = ("satisfaction_score", "satisfaction_comment", "satisfaction_reason_code")


def satisfaction_history(changes: DataFrame, busy: DataFrame | None = None) -> DataFrame:
    """Latest satisfaction reason and comment, first and latest rating other
    than 'offered', the number of rating changes, and whether a 'bad' rating
    directly followed a 'good' one (or the reverse), in time order."""
    rows = changes.filter(F.col("field_name").isin(*SATISFACTION_FIELDS)).select(
        *K, "field_name", "value", "user_id", "updated"
    )
    scores = rows.filter((F.col("field_name") == "satisfaction_score") & F.col("value").isNotNull())
    scores = _with_neighbour(scores, "_prev", busy).select(*rows.columns, F.col("_prev.value").alias("prev_score"))
    rest = rows.filter(~((F.col("field_name") == "satisfaction_score") & F.col("value").isNotNull())).withColumn(
        "prev_score", F.lit(None).cast("string")
    )
    d = scores.unionByName(rest)

    order = change_order_struct()
    is_score = (F.col("field_name") == "satisfaction_score") & F.col("value").isNotNull()
    rated = is_score & (F.col("value") != "offered")

    def last_of(field: str) -> Column:
        return F.max_by(F.when(F.col("field_name") == field, F.struct("value")), F.when(F.col("field_name") == field, order))

    agg = d.groupBy(*K).agg(
        last_of("satisfaction_reason_code").alias("_reason"),
        last_of("satisfaction_comment").alias("_comment"),
        F.min_by(F.when(rated, F.col("value")), F.when(rated, order)).alias("first_satisfaction_score"),
        F.max_by(F.when(rated, F.col("value")), F.when(rated, order)).alias("latest_satisfaction_score"),
        F.count_if(is_score).alias("_n_scores"),
        F.coalesce(F.bool_or(is_score & (F.col("value") == "bad") & (F.col("prev_score") == "good")), F.lit(False)).alias(
            "is_good_to_bad_satisfaction_score"
        ),
        F.coalesce(F.bool_or(is_score & (F.col("value") == "good") & (F.col("prev_score") == "bad")), F.lit(False)).alias(
            "is_bad_to_good_satisfaction_score"
        ),
    )
    return agg.select(
        *K,
        F.col("_reason.value").alias("latest_satisfaction_reason"),
        F.col("_comment.value").alias("latest_satisfaction_comment"),
        "first_satisfaction_score",
        "latest_satisfaction_score",
        F.greatest(F.col("_n_scores") - 1, F.lit(0)).cast("bigint").alias("count_satisfaction_scores"),
        "is_good_to_bad_satisfaction_score",
        "is_bad_to_good_satisfaction_score",
    )


def comment_intervals(comments: DataFrame, busy: DataFrame | None = None) -> DataFrame:
    """Comments as timeline items: each ends at the ticket's next comment by
    time, then comment id."""
    rows = comments.select(*K, "comment_id", "user_id", "created_at", "body", "is_public")
    following = LastSet(F.col("created_at"), reverse=True)
    d = with_looks(rows, K, ["created_at", "comment_id"], {"_next": following}, busy, minute_of("created_at"))
    return d.select(
        *K,
        F.lit("comment").alias("field_name"),
        F.col("body").alias("value"),
        "user_id",
        "is_public",
        F.col("created_at").alias("valid_starting_at"),
        F.col("_next").alias("valid_ending_at"),
    )


def activity_timeline(
    intervals: DataFrame, comments: DataFrame, tickets: DataFrame, busy_comments: DataFrame | None = None
) -> DataFrame:
    """Field changes and comments in one timeline per ticket, with the date
    the ticket was created (null when the ticket is unknown)."""
    changes = intervals.select(
        *K, "field_name", "value", "user_id", F.lit(None).cast("boolean").alias("is_public"),
        "valid_starting_at", "valid_ending_at",
    )
    feed = changes.unionByName(comment_intervals(comments, busy_comments))
    created = tickets.select(*K, F.to_date("created_at").alias("ticket_created_date"))
    return feed.join(created, K, "left")


def participant_activity(changes: DataFrame, comments: DataFrame, tickets: DataFrame) -> DataFrame:
    """How many field changes and comments the current requester and assignee
    made, and when each last did. One row per ticket."""
    made = changes.select(*K, "user_id", F.col("updated").alias("at")).unionByName(comments.select(*K, "user_id", F.col("created_at").alias("at")))
    per_user = made.filter(F.col("user_id").isNotNull()).groupBy(*K, "user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.max("at").alias("_last")
    )
    t = tickets.select(*K, "requester_id", "assignee_id")
    d = t.join(per_user, K, "left")
    is_req = F.col("user_id") == F.col("requester_id")
    is_asg = F.col("user_id") == F.col("assignee_id")
    return d.groupBy(*K, "requester_id", "assignee_id").agg(
        F.coalesce(F.sum(F.when(is_req, F.col("_n"))), F.lit(0)).cast("bigint").alias("requester_ticket_update_count"),
        F.max(F.when(is_req, F.col("_last"))).alias("requester_ticket_last_update_at"),
        F.coalesce(F.sum(F.when(is_asg, F.col("_n"))), F.lit(0)).cast("bigint").alias("assignee_ticket_update_count"),
        F.max(F.when(is_asg, F.col("_last"))).alias("assignee_ticket_last_update_at"),
    ).drop("requester_id", "assignee_id")


def resolution_events(spells: DataFrame) -> DataFrame:
    """First and last solve (falling back to close when never solved),
    number of resolutions and reopens. All null if never solved or closed."""
    solved = F.col("status") == "solved"
    closed = F.col("status") == "closed"
    agg = spells.groupBy(*K).agg(
        F.min(F.when(solved, F.col("valid_starting_at"))).alias("_fs"),
        F.max(F.when(solved, F.col("valid_starting_at"))).alias("_ls"),
        F.min(F.when(closed, F.col("valid_starting_at"))).alias("_fc"),
        F.max(F.when(closed, F.col("valid_starting_at"))).alias("_lc"),
        F.count_if(F.coalesce(solved, F.lit(False))).alias("_n"),
    )
    ever = F.col("_fs").isNotNull() | F.col("_fc").isNotNull()
    return agg.select(
        *K,
        F.coalesce("_fs", "_fc").alias("first_solved_at"),
        F.coalesce("_ls", "_lc").alias("last_solved_at"),
        F.when(ever, F.col("_n")).cast("bigint").alias("count_resolutions"),
        F.when(ever, F.greatest(F.col("_n") - 1, F.lit(0))).cast("bigint").alias("count_reopens"),
    )


def resolution_time_calendar(tickets: DataFrame, assignments: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Whole calendar minutes from creation and from first and last
    assignment to the first and last solve. Negative values are kept."""
    d = (
        tickets.select(*K, "created_at")
        .join(resolutions.select(*K, "first_solved_at", "last_solved_at"), K, "left")
        .join(assignments.select(*K, "first_agent_assignment_date", "last_agent_assignment_date"), K, "left")
    )
    return d.select(
        *K,
        whole_minutes("created_at", "first_solved_at").cast("bigint").alias("first_resolution_calendar_minutes"),
        whole_minutes("created_at", "last_solved_at").cast("bigint").alias("final_resolution_calendar_minutes"),
        whole_minutes("first_agent_assignment_date", "last_solved_at").cast("bigint").alias(
            "first_assignment_to_resolution_calendar_minutes"
        ),
        whole_minutes("last_agent_assignment_date", "last_solved_at").cast("bigint").alias(
            "last_assignment_to_resolution_calendar_minutes"
        ),
    )
