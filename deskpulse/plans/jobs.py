"""Jobs: one function per output, ``(spark, source, settings) -> DataFrame``.

``source`` is a folder of landed tables (or a mapping of account name to
folder). Each job builds a :class:`HelpdeskModel`, asks it for one frame and
returns the columns that output promises. Jobs that publish tables write
them under ``settings.output_dir`` (default: the session's warehouse folder)
and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import datetime as dt

from deskpulse.functions.time import MICROS_PER_MINUTE, micros_of
from deskpulse.operators import conversations, history, reports, sla, staging, validation
from deskpulse.operators import business_time
from deskpulse.plans.model import HelpdeskModel
from deskpulse.plans.publish import new_run_id, output_root, publish_table, write_partitioned_by_day
from deskpulse.settings import PassthroughColumn, Settings, as_utc
from deskpulse.sources.readers import union_sources as _union_sources

K = ["source_relation", "ticket_id"]


def _model(spark: SparkSession, source, settings: Settings | None) -> HelpdeskModel:
    return HelpdeskModel(spark, source, settings)


# Staging -----------------------------------------------------------------

def stage_tickets(spark: SparkSession, source, settings: Settings | None = None) -> DataFrame:
    """Stage raw tickets and write the staged ticket table."""
    m = _model(spark, source, settings)
    staged = staging.stage_tickets(m.src.raw("ticket"), m.settings.ticket_passthrough)
    path = publish_table(staged, output_root(spark, m.settings), "stg_ticket", new_run_id())
    return spark.read.parquet(path)


def stage_users(spark: SparkSession, source, settings: Settings | None = None) -> DataFrame:
    """Stage raw users (with the optional internal-user rule) and write the staged user table."""
    m = _model(spark, source, settings)
    staged = staging.stage_users(m.src.raw("users"), m.settings.internal_user_criteria, m.settings.user_passthrough)
    path = publish_table(staged, output_root(spark, m.settings), "stg_user", new_run_id())
    return spark.read.parquet(path)


def stage_comments(spark: SparkSession, source, settings: Settings | None = None) -> DataFrame:
    """Stage raw comments and write the staged comment table."""
    m = _model(spark, source, settings)
    staged = staging.stage_comments(m.src.raw("ticket_comment"))
    path = publish_table(staged, output_root(spark, m.settings), "stg_ticket_comment", new_run_id())
    return spark.read.parquet(path)


def union_sources(spark: SparkSession, source, settings: Settings | None = None) -> DataFrame:
    """Tickets read from every account connection, tagged with their account."""
    connections = source if isinstance(source, dict) else {"default": source}
    return _union_sources(spark, connections, "ticket")


RECIPIENT_PASSTHROUGH = (
    PassthroughColumn("external_id"),
    PassthroughColumn("recipient", alias="recipient_address", transform_sql="lower(recipient_address)"),
)


def passthrough_columns(spark: SparkSession, source, settings: Settings | None = None) -> DataFrame:
    """Staged tickets carrying configured extra columns (by default the
    external id, and the recipient renamed and lower-cased)."""
    settings = settings or Settings(ticket_passthrough=RECIPIENT_PASSTHROUGH)
    specs = settings.ticket_passthrough or RECIPIENT_PASSTHROUGH
    m = _model(spark, source, settings)
    staged = staging.stage_tickets(m.src.raw("ticket"), specs)
    return staged.select(*K, *[s.alias or s.name for s in specs])


def live_groups(spark: SparkSession, source, settings: Settings | None = None) -> DataFrame:
    return _model(spark, source, settings).live_groups


# Lifecycle ---------------------------------------------------------------

def field_intervals(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).field_intervals


def activity_timeline(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).activity_timeline


def status_intervals(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).status_intervals


def status_time_calendar(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).status_time_calendar


def deletion_recovery(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).deletion_recovery


def assignment_stats(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).assignment_stats


def unassigned_time(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).unassigned_time


def group_stations(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).group_stations


def satisfaction_history(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).satisfaction_history


def participant_activity(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).participant_activity


def resolution_events(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).resolution_events


def resolution_time_calendar(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).resolution_time_calendar


# Conversations -------------------------------------------------------------

def classify_comments(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).classified_comments.select(*conversations.CLASSIFY_COLUMNS)


def reply_pairs(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).reply_pairs


def reply_time_calendar(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).reply_time_calendar


def comment_counts(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).comment_counts


def conversation_metrics(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).conversation_metrics


def agent_replies(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).agent_replies


def chat_comments(spark, source, settings=None) -> DataFrame:
    """Chat messages attached to tickets as public comments, with the number
    of chats per ticket."""
    return _model(spark, source, settings).chat_comments


# Dimensions ----------------------------------------------------------------

def ticket_attributes(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).ticket_attributes.select(*K, "ticket_tags", "is_incident")


def user_profiles(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).user_profiles.select(
        "source_relation", "user_id", "role", "is_internal_role", "user_tags"
    )


def updater_profiles(spark, source, settings=None) -> DataFrame:
    """Thirteen attributes of each user for the history of who changed what."""
    return _model(spark, source, settings).updater_profiles


def organization_profiles(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).organization_profiles.select(
        "source_relation", "organization_id", "organization_name", "organization_tags", "domain_names"
    )


def latest_forms(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).latest_forms


def role_history(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).role_history


def schedule_history(spark, source, settings=None) -> DataFrame:
    """Every version of each live schedule's weekly shifts with its validity:
    past versions rebuilt from audit-log workweek edits (one per day, valid
    until the next edit) followed by the live shifts. Without an audit log
    each schedule has its live shifts only."""
    return _model(spark, source, settings).schedule_history


# Calendars and business time --------------------------------------------------

def zone_offset_periods(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).zone_offset_periods


def live_schedules(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).live_schedules


def holiday_weeks(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).holiday_weeks


def business_calendar(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).business_calendar


def ticket_schedule_intervals(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).ticket_schedule_intervals


def business_minutes(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).business_minutes


def status_time_business(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).status_time_business


def first_reply_business(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).first_reply_business


def resolution_time_business(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).resolution_time_business


def business_deadline(spark, source, requests: DataFrame, mode: str, settings=None) -> DataFrame:
    """Deadlines for ``requests`` (source_relation, ticket_id, start,
    budget_minutes; one row per ticket) under each ticket's schedules."""
    m = _model(spark, source, settings)
    d = m.business_deadline(requests, mode)
    return d.select(*K, F.col("budget_minutes").cast("bigint").alias("budget_minutes"), "deadline")


# SLAs ----------------------------------------------------------------------

def sla_events(spark, source, settings=None) -> DataFrame:
    from deskpulse.operators.sla import SLA_EVENT_COLUMNS

    return _model(spark, source, settings).sla_events.select(*SLA_EVENT_COLUMNS)


def sla_target_versions(spark, source, settings=None) -> DataFrame:
    """Targets of the SLA policies per metric and priority, each with the time it was valid."""
    return sla.sla_target_versions(_model(spark, source, settings).src.raw("sla_policy_metric_history"))


def sla_effective_targets(spark, source, settings=None) -> DataFrame:
    """SLA events with the target their policy had when it was applied; the
    logged target stays where the policy has none."""
    return _model(spark, source, (settings or Settings()).with_(policy_targets=True)).sla_event_rows


DEADLINE_COLUMNS = [*K, "metric", "sla_applied_at", "target", "sla_breach_at"]


def reply_deadline_calendar(spark, source, settings=None) -> DataFrame:
    """Deadline of every calendar-hours reply SLA event, one row per event
    row of the change log (exact repeats included)."""
    m = _model(spark, source, settings)
    return sla.reply_deadline_calendar(m.sla_events).select(*DEADLINE_COLUMNS)


def reply_deadline_business(spark, source, settings=None) -> DataFrame:
    """Deadline of every business-hours reply SLA event, one row per event
    row of the change log. Each distinct (event, target) is solved once on
    the business clock and joined back to its rows."""
    m = _model(spark, source, settings)
    events = m.sla_events.filter(
        F.col("metric").isin("first_reply_time", "next_reply_time")
        & (F.col("in_business_hours") == F.lit(True))
        & F.col("target").isNotNull()
    ).select(*K, "metric", "sla_applied_at", "target")
    distinct = events.distinct()
    horizon = micros_of(as_utc(m.settings.as_of) + dt.timedelta(weeks=m.settings.max_ticket_length_weeks))
    solved = business_time.business_deadline(
        distinct, [*sla.EVENT_KEY, "target"], "sla_applied_at", F.col("target") * F.lit(MICROS_PER_MINUTE),
        m.ticket_schedule_intervals, m.clock, "reply", horizon, out="sla_breach_at",
    )
    return events.join(solved, [*sla.EVENT_KEY, "target"], "left").select(*DEADLINE_COLUMNS)


def reply_sla_outcomes(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).reply_sla_outcomes


def sla_running_intervals(spark, source, settings=None) -> DataFrame:
    """Running spells of every agent-work and requester-wait SLA event row
    (exact repeats included)."""
    m = _model(spark, source, settings)
    running = sla.sla_running_intervals(m.sla_events, m.status_intervals, m.settings.as_of)
    return running.select(*sla.RUNNING_COLUMNS)


def pausable_sla_calendar(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).pausable_sla_calendar


def pausable_sla_business(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).pausable_sla_business


SLA_RESULT_COLUMNS = [
    "sla_event_id", "source_relation", "ticket_id", "sla_policy_name", "metric", "sla_applied_at", "target",
    "in_business_hours", "sla_breach_at", "sla_elapsed_time", "is_active_sla", "is_sla_breach", "priority_applied",
]


def build_sla_results(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).sla_results.select(*SLA_RESULT_COLUMNS)


def build_sla_compliance(spark, source, settings=None) -> DataFrame:
    """SLA compliance per account, month, policy and metric, judged by the
    targets the policies had when they were applied."""
    settings = (settings or Settings()).with_(policy_targets=True)
    return sla.sla_compliance(_model(spark, source, settings).sla_results)


# History -------------------------------------------------------------------

def date_spine(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).date_spine


def ticket_days(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).ticket_days


def updater_attributes(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).updater_attributes.select(
        *K, "field_name", "updated", "user_id", "updater_name", "updater_role", "updater_email", "updater_time_zone",
        "updater_organization_id", "updater_is_active",
    )


def daily_change_pivot(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).daily_change_pivot


def change_snapshots(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).change_snapshots


def build_daily_field_history(spark, source, settings=None, path: str | None = None) -> DataFrame:
    """Build the dense daily history and write it partitioned by date_day."""
    m = _model(spark, source, settings)
    path = path or f"{output_root(spark, m.settings)}/daily_field_history/run_id={new_run_id()}"
    columns = history.history_columns(m.settings.tracked_fields)
    write_partitioned_by_day(m.daily_field_history.select(*columns), path, m.settings.history_rows_per_file)
    return spark.read.parquet(path).select(*columns)


def build_tracked_field_history(
    spark, source, settings=None,
    fields: tuple[str, ...] = ("status", "group_id", "custom_linked_reports"),
    attributes: tuple[str, ...] = ("updater_user_id", "updater_is_active"),
) -> DataFrame:
    """Build the daily history of chosen fields, with attributes of who made
    the change in force, and write it partitioned by date_day."""
    m = _model(spark, source, settings)
    rows = m.tracked_field_history(fields, attributes)
    path = f"{output_root(spark, m.settings)}/tracked_field_history/run_id={new_run_id()}"
    write_partitioned_by_day(rows, path, m.settings.history_rows_per_file)
    return spark.read.parquet(path).select(*rows.columns)


def build_ticket_backlog(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).ticket_backlog


def build_named_backlog(spark, source, settings=None) -> DataFrame:
    """The daily backlog with the names a support lead filters by."""
    return _model(spark, source, settings).named_backlog.select(
        *K, "date_day", "status", "priority", "created_channel", "assignee_name", "requester_name", "group_name",
        "organization_name", "brand_name", "ticket_form_name",
    )


# Marts ---------------------------------------------------------------------

CONTEXT_COLUMNS = {
    "ticket_passthrough": RECIPIENT_PASSTHROUGH[1:],
    "user_passthrough": (PassthroughColumn("phone", alias="requester_phone"),),
    "organization_passthrough": (PassthroughColumn("details", alias="organization_details"),),
}


def build_ticket_context(spark, source, settings=None) -> DataFrame:
    """Tickets with the configured extra columns of ticket, requester and
    organization (by default the recipient, phone and details), tags, mail
    domains, brand and form names."""
    settings = settings or Settings(**CONTEXT_COLUMNS)
    return _model(spark, source, settings).ticket_context


def build_team_scorecard(spark, source, settings=None) -> DataFrame:
    """Monthly scorecard per support group."""
    return _model(spark, source, settings).team_scorecard


def build_agent_activity(spark, source, settings=None) -> DataFrame:
    """Daily activity of each agent over field changes, comments and chats."""
    return _model(spark, source, settings).agent_activity


def build_transfer_flows(spark, source, settings=None) -> DataFrame:
    """Monthly flow of tickets between support groups."""
    return _model(spark, source, settings).transfer_flows


def build_lifecycle_paths(spark, source, settings=None) -> DataFrame:
    """Routes of finished tickets through the statuses."""
    return _model(spark, source, settings).lifecycle_paths


def build_tag_trends(
    spark, source, settings=None, window_days: int = 28, factor: float = 3.0, min_tickets: int = 5
) -> DataFrame:
    """Daily new tickets per tag against what is usual, with spikes flagged."""
    m = _model(spark, source, settings)
    return reports.tag_trends(m.src.tickets, m.src.raw("ticket_tag"), window_days, factor, min_tickets)


def build_chat_comment_metrics(spark, source, settings=None) -> DataFrame:
    """Comment metrics over comments and live chats together."""
    return _model(spark, source, settings).chat_comment_metrics


def build_past_role_metrics(spark, source, settings=None) -> DataFrame:
    """Reply metrics and roles as they were at the time."""
    return _model(spark, source, settings).past_role_metrics


def build_past_schedule_times(spark, source, settings=None) -> DataFrame:
    """Business minutes per status group under the working hours of the time."""
    return _model(spark, source, settings).past_schedule_times


def build_working_hours_history(spark, source, settings=None) -> DataFrame:
    """Which working hours each schedule had in which weeks, and what changed them."""
    return _model(spark, source, settings).working_hours_history


def build_ticket_enriched(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).ticket_enriched


def build_ticket_metrics(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).ticket_metrics


def build_ticket_summary(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).ticket_summary


def ticket_aging(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).ticket_aging


def touch_resolution(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).touch_resolution


def user_status_counts(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).user_status_counts


def ticket_status_counts(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).ticket_status_counts


# Documents -----------------------------------------------------------------

def ticket_headers(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).ticket_headers


def comment_passages(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).comment_passages.drop("pieces")


def document_chunks(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).document_chunks


def build_ticket_documents(spark, source, settings=None) -> DataFrame:
    return _model(spark, source, settings).ticket_documents


# Validation ----------------------------------------------------------------

def source_freshness(spark, source, settings=None) -> DataFrame:
    m = _model(spark, source, settings)
    tables = {name: m.src.raw(name) for name in validation.FRESHNESS_TABLES}
    return validation.source_freshness(tables, m.settings.as_of, m.settings.freshness_warn_hours, m.settings.freshness_error_hours)


def null_key_audit(spark, source, settings=None) -> DataFrame:
    m = _model(spark, source, settings)
    tables = {name: m.src.raw(name) for name in validation.REQUIRED_KEYS}
    return validation.null_key_audit(tables)


def reconcile_ticket_counts(spark, source, settings=None) -> DataFrame:
    m = _model(spark, source, settings)
    return validation.reconcile_ticket_counts(staging.stage_tickets(m.src.raw("ticket")), m.ticket_metrics)


def reconcile_sla_counts(spark, source, settings=None) -> DataFrame:
    m = _model(spark, source, settings)
    return validation.reconcile_sla_counts(m.sla_events, m.sla_results)


def reconcile_sla_minutes(spark, source, settings=None) -> DataFrame:
    m = _model(spark, source, settings)
    return validation.reconcile_sla_minutes(m.sla_results, m.ticket_metrics)


# Whole build ---------------------------------------------------------------

OUTPUTS = (
    "ticket_enriched", "ticket_metrics", "ticket_summary", "sla_results", "daily_field_history",
    "ticket_backlog", "ticket_documents",
)


def run_all_outputs(spark, source, settings=None, outputs: tuple[str, ...] = OUTPUTS) -> DataFrame:
    """Build and write every enabled output for one ``as_of`` in one run,
    sharing intermediates; returns one row per table written (name, path,
    rows)."""
    m = _model(spark, source, settings)
    root = output_root(spark, m.settings)
    run_id = new_run_id()
    written = []
    try:
        for name in outputs:
            df = getattr(m, name)
            if name == "daily_field_history":
                path = f"{root}/{name}/run_id={run_id}"
                write_partitioned_by_day(df.select(*history.history_columns(m.settings.tracked_fields)), path, m.settings.history_rows_per_file)
            else:
                path = publish_table(df, root, name, run_id)
            table = spark.read.parquet(path)
            m.use(name, table)
            written.append((name, path, table.count()))
    finally:
        m.release()
    return spark.createDataFrame(written, "table_name string, path string, row_count bigint")

