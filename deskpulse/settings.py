"""Run settings shared by every job.

All jobs are pure functions of their input tables and one frozen ``Settings``
value. Nothing reads the wall clock: ``as_of`` stands in for "now" so that a
rerun with the same inputs gives the same tables.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections.abc import Sequence

UTC = dt.timezone.utc

# Status groups used by the calendar and business-hours status clocks.
AGENT_WAIT_STATUSES = ("pending",)
REQUESTER_WAIT_STATUSES = ("new", "open", "hold")
SOLVE_STATUSES = ("new", "open", "hold", "pending")
AGENT_WORK_STATUSES = ("new", "open")
ON_HOLD_STATUSES = ("hold",)
NEW_STATUSES = ("new",)
OPEN_STATUSES = ("open",)

# Statuses during which the pausable SLA clocks run.
AGENT_WORK_SLA_STATUSES = ("new", "open")
REQUESTER_WAIT_SLA_STATUSES = ("new", "open", "hold", "on-hold")

# Change-log fields that carry SLA targets, as JSON text.
SLA_METRICS = ("first_reply_time", "next_reply_time", "agent_work_time", "requester_wait_time")
REPLY_METRICS = ("first_reply_time", "next_reply_time")


@dataclasses.dataclass(frozen=True)
class PassthroughColumn:
    """An extra source column carried into a staged table.

    ``transform_sql`` is a Spark SQL expression that refers to the column by
    its alias, for example ``lower(recipient_address)``.
    """

    name: str
    alias: str | None = None
    transform_sql: str | None = None


@dataclasses.dataclass(frozen=True)
class Settings:
    as_of: dt.datetime = dt.datetime(2024, 4, 1, tzinfo=UTC)
    lookback_years: int = 50
    extension_months: int = 0
    max_tokens: int = 5000
    # Optional Spark SQL predicate over user columns; matching non-admin,
    # non-agent users are treated as agents.
    internal_user_criteria: str | None = None
    tracked_fields: tuple[str, ...] = ("status", "assignee_id", "priority")
    ticket_passthrough: tuple[PassthroughColumn, ...] = ()
    user_passthrough: tuple[PassthroughColumn, ...] = ()
    organization_passthrough: tuple[PassthroughColumn, ...] = ()
    # How far business-hours deadlines may lie beyond as_of.
    max_ticket_length_weeks: int = 52
    # Default schedule assignment: an explicit one within this many seconds
    # of ticket creation replaces the account's default schedule.
    schedule_grace_seconds: int = 5
    # How long the last schedule spell of a ticket lasts beyond as_of.
    schedule_horizon_hours: int = 1000
    # Count chat messages as public comments, a chat once in each count.
    with_chats: bool = False
    # Take people's roles from the audit log, as they were when they wrote a
    # comment or when the ticket was created.
    past_roles: bool = False
    # Measure business time under the working hours in force at the time,
    # from the audit log.
    past_schedules: bool = False
    # Judge SLAs by the targets of the policy history instead of the logged ones.
    policy_targets: bool = False
    # Where published tables go; None means "<spark.sql.warehouse.dir>/deskpulse".
    output_dir: str | None = None
    # Store intermediates shared by several outputs (change-log intervals,
    # status spells, comment roles, SLA events, schedule spells, calendar) as
    # Parquet tables in the run's stage folder and read them back. Each is
    # computed once, later plans start from a scan instead of the whole
    # lineage, and a lost executor's work is recomputed from the table.
    stage_intermediates: bool = True
    # Most changes or comments of one ticket that one task handles; the rows of
    # busier tickets are spread over several.
    busy_ticket_rows: int = 500_000
    # Most rows per file of the daily history.
    history_rows_per_file: int = 2_000_000
    # Freshness thresholds, in hours.
    freshness_warn_hours: float = 72.0
    freshness_error_hours: float = 168.0

    def with_(self, **changes) -> "Settings":
        return dataclasses.replace(self, **changes)


def as_utc(ts: dt.datetime | str) -> dt.datetime:
    """Parse ``ts`` (a datetime or ISO text) as a timezone-aware UTC datetime."""
    if isinstance(ts, str):
        ts = dt.datetime.fromisoformat(ts)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=UTC)
    return ts.astimezone(UTC)


def ts_literal(ts: dt.datetime | str) -> str:
    """``ts`` as ``yyyy-MM-dd HH:mm:ss[.ffffff]`` text, in UTC."""
    value = as_utc(ts)
    text = value.strftime("%Y-%m-%d %H:%M:%S")
    if value.microsecond:
        text += f".{value.microsecond:06d}"
    return text


def names(values: Sequence[str]) -> list[str]:
    return list(values)
