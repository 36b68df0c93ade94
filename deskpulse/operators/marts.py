"""Ticket marts: the enriched ticket table, the wide metrics table and the
per-account summary."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.keys import with_lookup
from deskpulse.functions.ordering import TICKET_KEY, is_true
from deskpulse.functions.time import ts, whole_minutes
from deskpulse.functions.windows import with_running_sum

K = list(TICKET_KEY)
SOLVED = ("solved", "closed")


def _prefixed(users: DataFrame, prefix: str, key: str) -> DataFrame:
    cols = {
        "user_id": key,
        "role": f"{prefix}_role",
        "email": f"{prefix}_email",
        "name": f"{prefix}_name",
        "external_id": f"{prefix}_external_id",
        "created_at": f"{prefix}_created_at",
        "updated_at": f"{prefix}_updated_at",
        "is_active": f"is_{prefix}_active",
        "locale": f"{prefix}_locale",
        "time_zone": f"{prefix}_time_zone",
        "last_login_at": f"{prefix}_last_login_at",
        "organization_id": f"{prefix}_organization_id",
        "user_tags": f"{prefix}_tag",
        "is_internal_role": f"_{prefix}_internal",
    }
    return users.select("source_relation", *[F.col(c).alias(a) for c, a in cols.items() if c in users.columns])


def ticket_enriched(
    tickets: DataFrame,
    attributes: DataFrame,
    users: DataFrame,
    organizations: DataFrame,
    groups: DataFrame,
    satisfaction: DataFrame,
    activity: DataFrame,
    forms: DataFrame | None = None,
) -> DataFrame:
    """Tickets with requester, submitter, assignee, organizations, group,
    form, tags, satisfaction and activity.

    ``users`` are user profiles and ``organizations`` organization profiles.
    Requester and submitter are inner joins: tickets whose requester or
    submitter is unknown drop out, as in the source model.
    """
    req = _prefixed(users, "requester", "requester_id")
    sub = _prefixed(users, "submitter", "submitter_id")
    asg = _prefixed(users, "assignee", "assignee_id")
    orgs = organizations.select(
        "source_relation",
        "organization_id",
        "organization_name",
        "external_id",
        "created_at",
        "updated_at",
        "organization_tags",
        "domain_names",
    )
    ticket_org = orgs.select(
        "source_relation", "organization_id", "organization_name",
        F.col("domain_names").alias("ticket_organization_domain_names"),
    )
    req_org = orgs.select(
        "source_relation",
        F.col("organization_id").alias("requester_organization_id"),
        F.col("organization_name").alias("requester_organization_name"),
        F.col("organization_tags").alias("requester_organization_tags"),
        F.col("external_id").alias("requester_organization_external_id"),
        F.col("created_at").alias("requester_organization_created_at"),
        F.col("updated_at").alias("requester_organization_updated_at"),
        F.col("domain_names").alias("requester_organization_domain_names"),
    )
    d = (
        tickets.join(attributes, K, "left")
        .join(req, ["source_relation", "requester_id"], "inner")
        .join(sub, ["source_relation", "submitter_id"], "inner")
        .join(asg, ["source_relation", "assignee_id"], "left")
        .join(ticket_org, ["source_relation", "organization_id"], "left")
        .join(req_org, ["source_relation", "requester_organization_id"], "left")
        .join(groups.select("source_relation", "group_id", "group_name"), ["source_relation", "group_id"], "left")
        .join(satisfaction, K, "left")
        .join(activity, K, "left")
    )
    if forms is not None:
        d = d.join(forms.select("source_relation", "ticket_form_id", "ticket_form_name"), ["source_relation", "ticket_form_id"], "left")
    else:
        d = d.withColumn("ticket_form_name", F.lit(None).cast("string"))
    return d.select(
        *K,
        "url", "assignee_id", "assignee_role", "assignee_email", "assignee_name", "brand_id", "created_at", "type",
        "subject", "description", "priority", "status", "recipient", "requester_id", "requester_role",
        "requester_email", "requester_name", "submitter_id", "submitter_role", "submitter_email", "submitter_name",
        "organization_id", "organization_name", "external_id", "group_id", "group_name", "due_at", "ticket_form_id",
        "is_public", "updated_at", "created_channel", "ticket_tags", "problem_id", "is_incident", "ticket_brand_name",
        "ticket_form_name",
        F.col("latest_satisfaction_comment").alias("ticket_satisfaction_comment"),
        F.col("latest_satisfaction_reason").alias("ticket_satisfaction_reason"),
        "ticket_organization_domain_names", "requester_organization_domain_names", "requester_external_id",
        "requester_created_at", "requester_updated_at", "is_requester_active", "requester_locale",
        "requester_time_zone",
        F.coalesce("requester_ticket_update_count", F.lit(0)).cast("bigint").alias("requester_ticket_update_count"),
        "requester_ticket_last_update_at", "requester_last_login_at", "requester_organization_id",
        "requester_organization_name", "requester_organization_tags", "requester_organization_external_id",
        "requester_organization_created_at", "requester_organization_updated_at", "submitter_external_id",
        F.coalesce(F.col("_submitter_internal"), F.lit(False)).alias("is_agent_submitted"),
        "is_submitter_active", "submitter_locale", "submitter_time_zone", "assignee_external_id",
        "is_assignee_active", "assignee_locale", "assignee_time_zone",
        F.coalesce("assignee_ticket_update_count", F.lit(0)).cast("bigint").alias("assignee_ticket_update_count"),
        "assignee_ticket_last_update_at", "assignee_last_login_at", "requester_tag", "submitter_tag", "assignee_tag",
        F.col("count_satisfaction_scores").alias("ticket_total_satisfaction_scores"),
        F.col("first_satisfaction_score").alias("ticket_first_satisfaction_score"),
        F.col("latest_satisfaction_score").alias("ticket_satisfaction_score"),
        "is_good_to_bad_satisfaction_score", "is_bad_to_good_satisfaction_score", "is_deleted",
    )


def with_past_roles(enriched: DataFrame, roles: DataFrame) -> DataFrame:
    """Enriched tickets with the roles that requester, submitter and assignee
    had when the ticket was created (``people.roles_at_creation``)."""
    past = [c for c in roles.columns if c not in K]
    internal = F.coalesce(~F.col("submitter_role").isin("end-user", "not set"), F.lit(False))
    d = enriched.drop(*past).join(roles, K, "left").withColumn("is_agent_submitted", internal)
    return d.select(*enriched.columns)


def ticket_aging(tickets: DataFrame, users: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Minutes since creation and last update of unsolved tickets, and since
    the last login of active requesters and assignees."""
    now = ts(as_of)
    logins = users.select("source_relation", F.col("user_id").alias("_uid"), "is_active", "last_login_at")
    req = logins.select("source_relation", F.col("_uid").alias("requester_id"),
                        F.when(is_true("is_active"), whole_minutes("last_login_at", now)).alias("requester_minutes_since_last_login"))
    asg = logins.select("source_relation", F.col("_uid").alias("assignee_id"),
                        F.when(is_true("is_active"), whole_minutes("last_login_at", now)).alias("assignee_minutes_since_last_login"))
    unsolved = ~F.coalesce(F.col("status").isin(*SOLVED), F.lit(False))
    d = tickets.select(*K, "created_at", "updated_at", "status", "requester_id", "assignee_id")
    d = d.join(req, ["source_relation", "requester_id"], "left").join(asg, ["source_relation", "assignee_id"], "left")
    return d.select(
        *K,
        F.when(unsolved, whole_minutes("created_at", now)).cast("bigint").alias("open_ticket_age_minutes"),
        F.when(unsolved, whole_minutes("updated_at", now)).cast("bigint").alias("minutes_since_last_update"),
        F.col("requester_minutes_since_last_login").cast("bigint"),
        F.col("assignee_minutes_since_last_login").cast("bigint"),
    )


def touch_resolution(tickets: DataFrame, conversation: DataFrame) -> DataFrame:
    """One-, two- and multi-touch flags for solved or closed tickets with
    comments; all false otherwise."""
    c = conversation.select(*K, "is_one_touch_resolution", "is_two_touch_resolution", F.lit(True).alias("_has"))
    d = tickets.select(*K, "status").join(c, K, "left")
    ok = F.coalesce(F.col("status").isin(*SOLVED), F.lit(False)) & F.coalesce(F.col("_has"), F.lit(False))
    one = ok & F.col("is_one_touch_resolution")
    two = ok & F.col("is_two_touch_resolution")
    return d.select(
        *K,
        F.coalesce(one, F.lit(False)).alias("is_one_touch_resolution"),
        F.coalesce(two, F.lit(False)).alias("is_two_touch_resolution"),
        F.coalesce(ok & ~F.col("is_one_touch_resolution") & ~F.col("is_two_touch_resolution"), F.lit(False)).alias(
            "is_multi_touch_resolution"
        ),
    )


def _r4(c: Column | str) -> Column:
    return F.round(F.col(c) if isinstance(c, str) else c, 4)


# Names that set the flags of solved tickets apart from those of all conversations.
TOUCH_FLAGS = {"is_one_touch_resolution": "_one", "is_two_touch_resolution": "_two", "is_multi_touch_resolution": "_multi"}


def ticket_metrics(enriched: DataFrame, parts: Sequence[DataFrame]) -> DataFrame:
    """The wide per-ticket metrics table, one row per enriched ticket.

    ``parts`` hold reply, resolution and status times, counts and flags, at most
    one row per ticket each, with the touch flags as in ``TOUCH_FLAGS``. Reply
    times are null without a public agent comment. Assignment-to-resolution and business resolution times are null
    unless the ticket is solved or closed now; calendar resolution times are not
    masked. Missing business times and comment counts become 0. Minutes round to
    4 places.
    """
    d = enriched
    for part in parts:
        d = d.join(part, K, "left")
    replied = F.coalesce(F.col("count_public_agent_comments"), F.lit(0)) > 0
    solved_now = F.coalesce(F.col("status").isin(*SOLVED), F.lit(False))

    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0))

    business_times = [
        "agent_wait_time", "requester_wait_time", "solve_time", "agent_work_time", "on_hold_time",
        "new_status_duration", "open_status_duration",
    ]
    counts = [
        "count_agent_comments", "count_public_agent_comments", "count_end_user_comments", "count_internal_comments",
        "count_public_comments", "total_comments", "count_ticket_handoffs",
    ]
    out = [F.col(c) for c in enriched.columns]
    out += [
        _r4(F.when(replied, F.col("first_reply_time_calendar_minutes"))).alias("first_reply_time_calendar_minutes"),
        _r4(F.when(replied, zero("first_reply_time_business_minutes"))).alias("first_reply_time_business_minutes"),
        _r4(F.when(replied, F.col("total_reply_time_calendar_minutes"))).alias("total_reply_time_calendar_minutes"),
        "first_solved_at",
        "last_solved_at",
        "first_resolution_calendar_minutes",
        "final_resolution_calendar_minutes",
        _r4(F.when(solved_now, zero("first_resolution_business_minutes"))).alias("first_resolution_business_minutes"),
        _r4(F.when(solved_now, zero("full_resolution_business_minutes"))).alias("full_resolution_business_minutes"),
    ]
    out += [_r4(zero(f"{b}_in_business_minutes")).alias(f"{b}_in_business_minutes") for b in business_times]
    out += [
        zero(f"{b}_in_minutes").cast("bigint").alias(
            f"{b}_in_calendar_minutes" if not b.endswith("duration") else f"{b}_in_calendar_minutes"
        )
        for b in business_times
    ]
    out += [zero(c).cast("bigint").alias(c) for c in counts]
    out += [
        F.coalesce("unique_assignee_count", F.lit(0)).cast("bigint").alias("unique_assignee_count"),
        F.coalesce("assignee_stations_count", F.lit(0)).cast("bigint").alias("assignee_stations_count"),
        F.coalesce("group_stations_count", F.lit(0)).cast("bigint").alias("group_stations_count"),
        "first_assignee_id",
        "last_assignee_id",
        "first_agent_assignment_date",
        "last_agent_assignment_date",
        F.when(solved_now, F.col("first_assignment_to_resolution_calendar_minutes")).alias(
            "first_assignment_to_resolution_calendar_minutes"
        ),
        F.when(solved_now, F.col("last_assignment_to_resolution_calendar_minutes")).alias(
            "last_assignment_to_resolution_calendar_minutes"
        ),
        "count_resolutions",
        "count_reopens",
        zero("count_agent_replies").cast("bigint").alias("total_agent_replies"),
        F.col("requester_minutes_since_last_login").alias("requester_last_login_age_minutes"),
        F.col("assignee_minutes_since_last_login").alias("assignee_last_login_age_minutes"),
        F.col("open_ticket_age_minutes").alias("unsolved_ticket_age_minutes"),
        F.col("minutes_since_last_update").alias("unsolved_ticket_age_since_update_minutes"),
        F.coalesce("_one", F.lit(False)).alias("is_one_touch_resolution"),
        F.coalesce("_two", F.lit(False)).alias("is_two_touch_resolution"),
        F.coalesce("_multi", F.lit(False)).alias("is_multi_touch_resolution"),
        F.col("last_comment_at").alias("ticket_last_comment_date"),
        _r4("ticket_unassigned_duration_calendar_minutes").alias("ticket_unassigned_duration_calendar_minutes"),
        "last_status_assignment_date",
        zero("total_deleted_count").cast("bigint").alias("ticket_deleted_count"),
        zero("total_recovered_count").cast("bigint").alias("total_ticket_recoveries"),
    ]
    return d.select(*out)


def user_status_counts(users: DataFrame) -> DataFrame:
    """Per account: active, active non-end-user, inactive, active end-user
    and suspended users. Soft-deleted users count; null flags count in none."""
    active = F.col("is_active") == F.lit(True)

    def n(cond: Column) -> Column:
        return F.count_if(F.coalesce(cond, F.lit(False)))

    return users.groupBy("source_relation").agg(
        n(active).alias("user_count"),
        n(active & F.coalesce(F.col("role") != "end-user", F.lit(True))).alias("active_agent_count"),
        n(F.col("is_active") == F.lit(False)).alias("deleted_user_count"),
        n(active & (F.col("role") == "end-user")).alias("end_user_count"),
        n(F.col("is_suspended") == F.lit(True)).alias("suspended_user_count"),
    )


def ticket_status_counts(tickets: DataFrame) -> DataFrame:
    """Per account: tickets by current status, problem type and deletion."""

    def n(cond: Column) -> Column:
        return F.count_if(F.coalesce(cond, F.lit(False)))

    st = F.col("status")
    return tickets.groupBy("source_relation").agg(
        n(st == "new").alias("new_ticket_count"),
        n(st == "hold").alias("hold_ticket_count"),
        n(st == "open").alias("open_ticket_count"),
        n(st == "pending").alias("pending_ticket_count"),
        n(st.isin(*SOLVED)).alias("solved_ticket_count"),
        n(F.col("type") == "problem").alias("problem_ticket_count"),
        n(~F.coalesce(st.isin(*SOLVED), F.lit(False))).alias("unsolved_ticket_count"),
        n(F.col("is_deleted") == F.lit(True)).alias("deleted_ticket_count"),
    )


def summary_columns(
    tickets: DataFrame,
    users: DataFrame,
    satisfaction: DataFrame,
    assignments: DataFrame,
    resolutions: DataFrame,
    comments: DataFrame,
    deletions: DataFrame,
) -> DataFrame:
    """The rows of the metrics table with only what :func:`ticket_summary` counts."""
    d = tickets.select(*K, "status", "type", "assignee_id", "requester_id", "submitter_id")
    for person in ("requester_id", "submitter_id"):
        d = d.join(users.select("source_relation", F.col("user_id").alias(person)), ["source_relation", person], "left_semi")
    for part, columns in (
        (satisfaction, {"latest_satisfaction_score": "ticket_satisfaction_score"}),
        (assignments, {"first_assignee_id": "first_assignee_id", "last_assignee_id": "last_assignee_id"}),
        (resolutions, {"count_reopens": "count_reopens"}),
        (comments, {"count_agent_replies": "total_agent_replies"}),
        (deletions, {"total_recovered_count": "total_ticket_recoveries"}),
    ):
        d = d.join(part.select(*K, *[F.col(c).alias(name) for c, name in columns.items()]), K, "left")
    return d.fillna(0, ["total_agent_replies", "total_ticket_recoveries"])


def ticket_summary(metrics: DataFrame, users: DataFrame) -> DataFrame:
    """Per account: five user counts and sixteen ticket counts."""

    def n(cond: Column) -> Column:
        return F.count_if(F.coalesce(cond, F.lit(False)))

    st = F.col("status")
    unsolved = ~F.coalesce(st.isin(*SOLVED), F.lit(False))
    unreplied = F.col("total_agent_replies") == 0
    tickets = metrics.groupBy("source_relation").agg(
        n(st == "new").alias("new_ticket_count"),
        n(st == "hold").alias("on_hold_ticket_count"),
        n(st == "open").alias("open_ticket_count"),
        n(st == "pending").alias("pending_ticket_count"),
        n(st.isin(*SOLVED)).alias("solved_ticket_count"),
        n(F.col("type") == "problem").alias("problem_ticket_count"),
        n(F.col("first_assignee_id") != F.col("last_assignee_id")).alias("reassigned_ticket_count"),
        n(F.col("count_reopens") > 0).alias("reopened_ticket_count"),
        n(F.col("ticket_satisfaction_score").isin("offered", "good", "bad")).alias("surveyed_satisfaction_ticket_count"),
        n(F.col("assignee_id").isNull() & unsolved).alias("unassigned_unsolved_ticket_count"),
        n(unreplied).alias("unreplied_ticket_count"),
        n(unreplied & unsolved).alias("unreplied_unsolved_ticket_count"),
        n(unsolved).alias("unsolved_ticket_count"),
        n(F.col("assignee_id").isNotNull()).alias("assigned_ticket_count"),
        n(st == "deleted").alias("deleted_ticket_count"),
        n(F.col("total_ticket_recoveries") > 0).alias("recovered_ticket_count"),
    )
    return user_status_counts(users).join(tickets, "source_relation", "full_outer").na.fill(0)


CONTEXT_IDS = ("requester_id", "organization_id", "brand_id", "ticket_form_id")


def ticket_context(tickets: DataFrame, *lookups: DataFrame) -> DataFrame:
    """Tickets (their key, the ids of ``CONTEXT_IDS`` and any extra columns)
    with the columns of each look-up table, which holds one of those ids. Ids
    that are null or unknown give nulls."""
    d = tickets
    for table in lookups:
        d = with_lookup(d, table, next(c for c in CONTEXT_IDS if c in table.columns))
    return d.drop(*CONTEXT_IDS)


def exact_median(df: DataFrame, keys: list[str], column: str, name: str) -> DataFrame:
    """The exact median of ``column`` (minutes) per ``keys``, which hold no
    nulls. Values are counted first and the counts summed up in buckets of a
    day, so that no task holds a whole group."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(*keys, F.col(column).cast("double").alias("_v")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    totals = counts.groupBy(*keys).agg(F.sum("_n").alias("_total"))
    ranked = with_running_sum(counts, keys, [F.col("_v")], F.col("_n"), "_upto", bucket=F.floor(F.col("_v") / 1440)).join(totals, keys)
    lower = F.min(F.when(2 * F.col("_upto") >= F.col("_total"), F.col("_v")))
    upper = F.min(F.when(2 * F.col("_upto") > F.col("_total"), F.col("_v")))
    return ranked.groupBy(*keys).agg(((lower + upper) / 2).alias(name))


def team_scorecard(
    tickets: DataFrame,
    groups: DataFrame,
    resolutions: DataFrame,
    reply_times: DataFrame,
    resolution_times: DataFrame,
    status_times: DataFrame,
    satisfaction: DataFrame,
) -> DataFrame:
    """Volume, speed, work, reopens and satisfaction per support group and
    month of creation. Tickets without a group form a team of their own;
    deleted groups keep their name."""
    d = tickets.select(*K, "group_id", "status", F.to_date(F.date_trunc("month", "created_at")).alias("created_month"))
    for part, column in (
        (resolutions, "count_reopens"), (reply_times, "first_reply_time_calendar_minutes"),
        (resolution_times, "final_resolution_calendar_minutes"), (status_times, "agent_work_time_in_minutes"),
        (satisfaction, "latest_satisfaction_score"),
    ):
        d = d.join(part.select(*K, column), K, "left")
    # A text key, as joins on a null group would lose it.
    d = d.withColumn("_team", F.coalesce(F.col("group_id").cast("string"), F.lit("")))
    team = ["source_relation", "_team", "created_month"]
    sums = d.groupBy(*team).agg(
        F.max("group_id").alias("group_id"),
        F.count(F.lit(1)).alias("ticket_count"),
        F.count_if(F.col("status").isin("solved", "closed")).alias("solved_count"),
        F.count_if(F.col("count_reopens") > 0).alias("reopened_count"),
        F.sum("agent_work_time_in_minutes").cast("double").alias("_work"),
        F.count_if(F.col("latest_satisfaction_score") == "good").alias("good_count"),
        F.count_if(F.col("latest_satisfaction_score") == "bad").alias("bad_count"),
    )
    replies = exact_median(d, team, "first_reply_time_calendar_minutes", "median_first_reply_minutes")
    solves = exact_median(d, team, "final_resolution_calendar_minutes", "median_resolution_minutes")
    names = groups.select("source_relation", F.col("id").alias("group_id"), F.col("name").alias("group_name"))
    good, bad = F.col("good_count").cast("double"), F.col("bad_count").cast("double")
    return sums.join(replies, team, "left").join(solves, team, "left").join(names, ["source_relation", "group_id"], "left").select(
        "source_relation", "group_id", "created_month", "group_name", "ticket_count", "solved_count", "reopened_count",
        "median_first_reply_minutes", "median_resolution_minutes",
        (F.coalesce("_work", F.lit(0.0)) / F.col("ticket_count")).alias("agent_work_minutes_per_ticket"),
        "good_count", "bad_count", F.try_divide(good, good + bad).alias("satisfaction_rate"),
    )
