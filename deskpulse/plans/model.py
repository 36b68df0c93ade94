"""The helpdesk model: every intermediate and output frame of one run.

``HelpdeskModel`` wires the operators together. Each attribute is built on
first use and memoized, so a run that asks for several outputs builds each
shared intermediate (change-log intervals, the business calendar, comment
roles, ...) once, and Spark reuses the scans and exchanges underneath.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.ordering import TICKET_KEY as K
from deskpulse.functions.sequences import busy_keys
from deskpulse.functions.time import MICROS_PER_MINUTE, MICROS_PER_WEEK, micros_of
from deskpulse.operators import business_time as business
from deskpulse.operators import (
    calendars, conversations, documents, history, lifecycle, marts, people, reports, sla, staging,
)
from deskpulse.operators.business_time import Clock
from deskpulse.plans.publish import new_run_id
from deskpulse.plans.tables import SourceTables
from deskpulse.session import delete_path, stage_root
from deskpulse.settings import Settings, as_utc
from deskpulse.sources.readers import apply_passthrough


class HelpdeskModel:
    def __init__(self, spark: SparkSession, source: str | dict, settings: Settings | None = None):
        self.settings = settings or Settings()
        self.src = SourceTables(spark, source, self.settings)
        self.spark = self.src.spark
        self._stage: str | None = None
        self._sources_staged = False

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        """Store an intermediate that several outputs share as a table in
        this run's stage folder and continue from a scan of it."""
        if not self.settings.stage_intermediates:
            return df
        if self._stage is None:
            self._stage = f"{stage_root(self.spark, self.settings.output_dir)}/{new_run_id()}"
        path = f"{self._stage}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def stage_sources(self) -> None:
        """Store the de-duplicated ticket and user contexts once, so the many
        jobs that join them read a stored table instead of repeating the
        de-duplication. Call it before building outputs."""
        if not self.settings.stage_intermediates or self._sources_staged:
            return
        self._sources_staged = True
        if self._stage is None:
            self._stage = f"{stage_root(self.spark, self.settings.output_dir)}/{new_run_id()}"
        with ThreadPoolExecutor(max_workers=2) as pool:
            tickets = pool.submit(self._keep, self.src.tickets, "tickets")
            users = pool.submit(self._keep, self.src.users, "users")
            self.src.use("tickets", tickets.result())
            self.src.use("users", users.result())

    def prepare(self, *chains: tuple[str, ...]) -> None:
        """Materialize independent stage tables at the same time.

        Each chain is a sequence of attribute names built in order in one
        thread; chains run concurrently, so the cluster works on several
        stage tables at once instead of one after another. Chains must not
        share attributes. Without stage tables this does nothing, since
        nothing would be computed ahead.
        """
        if not self.settings.stage_intermediates or not chains:
            return
        self.stage_sources()
        _ = (self.busy_in_changes, self.busy_in_feed)

        def build(chain: tuple[str, ...]) -> None:
            for name in chain:
                getattr(self, name)

        with ThreadPoolExecutor(max_workers=len(chains)) as pool:
            for future in [pool.submit(build, chain) for chain in chains]:
                future.result()

    def _share(self, *names: str) -> None:
        """Store parts that several others are built from, so that each is
        computed once and the plans built on it start from a scan."""
        frames = [getattr(self, name) for name in names]
        with ThreadPoolExecutor(max_workers=len(names)) as pool:
            for name, table in zip(names, pool.map(self._keep, frames, names)):
                self.use(name, table)

    def _keep_joined(self, groups: dict[str, tuple[DataFrame, ...]]) -> list[DataFrame]:
        """Join the frames of each group to the tickets and store each group as
        a stage table. A task holds the sorts of all joins of its stage in memory
        at once, so a single join of very many frames would not fit."""
        tickets = self.src.tickets.select(*K)
        joined = [reduce(lambda d, part: d.join(part, [*K], "left"), parts, tickets) for parts in groups.values()]
        with ThreadPoolExecutor(max_workers=len(groups)) as pool:
            return list(pool.map(self._keep, joined, groups))

    # Stage tables most outputs need: change-log intervals and status spells,
    # comment roles, the business calendar and the schedule spells.
    CORE_STAGES = (
        ("field_intervals",),
        ("status_intervals",),
        ("classified_comments",),
        ("clock",),
        ("ticket_schedule_intervals",),
    )

    def use(self, name: str, table: DataFrame) -> None:
        """Continue from ``table``, a written copy of the output ``name``."""
        self.__dict__[name] = table

    def release(self) -> None:
        """Delete the stage folder this model wrote; frames read from it must
        not be used afterwards."""
        if self._stage is not None:
            delete_path(self.spark, self._stage)
            self._stage = None

    def _busy(self, rows: DataFrame, name: str) -> DataFrame | None:
        busy = self._keep(busy_keys(rows, K, self.settings.busy_ticket_rows), name)
        return None if busy.isEmpty() else busy

    @cached_property
    def busy_in_changes(self) -> DataFrame | None:
        """Tickets with so many changes that their rows need several tasks; None if there are none."""
        return self._busy(self.src.changes, "busy_in_changes")

    @cached_property
    def busy_in_comments(self) -> DataFrame | None:
        return self._busy(self.src.comments, "busy_in_comments")

    # Comments and roles as the settings want them ------------------------
    @cached_property
    def comment_feed(self) -> DataFrame:
        """Comments, and with ``Settings.with_chats`` also the messages of chats."""
        if not self.settings.with_chats:
            return self.src.comments
        return conversations.with_chat_messages(self.src.comments, self.src.raw("ticket_chat_event"))

    @cached_property
    def busy_in_feed(self) -> DataFrame | None:
        return self._busy(self.comment_feed, "busy_in_feed") if self.settings.with_chats else self.busy_in_comments

    @cached_property
    def role_logs(self) -> DataFrame:
        return self._keep(people.role_logs(self.src.users, self.src.raw("audit_log")), "role_logs")

    # Lifecycle ---------------------------------------------------------
    @cached_property
    def field_intervals(self) -> DataFrame:
        return self._keep(lifecycle.field_intervals(self.src.changes, self.busy_in_changes), "field_intervals")

    @cached_property
    def status_intervals(self) -> DataFrame:
        # Status spells need only the status rows of the change log; the
        # filter reaches the scan, so the other fields are never sorted.
        status_changes = self.src.changes.filter(F.col("field_name") == "status")
        spells = lifecycle.status_intervals(lifecycle.field_intervals(status_changes, self.busy_in_changes), self.settings.as_of)
        return self._keep(spells, "status_intervals")

    @cached_property
    def status_time_calendar(self) -> DataFrame:
        return lifecycle.status_time_calendar(self.status_intervals)

    @cached_property
    def deletion_recovery(self) -> DataFrame:
        return lifecycle.deletion_recovery(self.src.changes, self.busy_in_changes)

    @cached_property
    def assignment_stats(self) -> DataFrame:
        return lifecycle.assignment_stats(self.src.changes)

    @cached_property
    def unassigned_time(self) -> DataFrame:
        return lifecycle.unassigned_time(self.src.changes, self.src.tickets, self.busy_in_changes)

    @cached_property
    def group_stations(self) -> DataFrame:
        return lifecycle.group_stations(self.src.changes)

    @cached_property
    def satisfaction_history(self) -> DataFrame:
        return lifecycle.satisfaction_history(self.src.changes, self.busy_in_changes)

    @cached_property
    def activity_timeline(self) -> DataFrame:
        return lifecycle.activity_timeline(self.field_intervals, self.comment_feed, self.src.tickets, self.busy_in_feed)

    @cached_property
    def participant_activity(self) -> DataFrame:
        return lifecycle.participant_activity(self.src.changes, self.comment_feed, self.src.tickets)

    @cached_property
    def resolution_events(self) -> DataFrame:
        return lifecycle.resolution_events(self.status_intervals)

    @cached_property
    def resolution_time_calendar(self) -> DataFrame:
        return lifecycle.resolution_time_calendar(self.src.tickets, self.assignment_stats, self.resolution_events)

    # Conversations -----------------------------------------------------
    @cached_property
    def classified_comments(self) -> DataFrame:
        if self.settings.past_roles:
            labelled = conversations.label_by_past_role(self.comment_feed, self.role_logs, self.busy_in_feed)
        else:
            labelled = conversations.classify_comments(self.comment_feed, self.src.users, self.busy_in_feed)
        return self._keep(labelled, "classified_comments")

    @cached_property
    def reply_pairs(self) -> DataFrame:
        return conversations.reply_pairs(self.classified_comments, self.src.tickets, self.busy_in_feed)

    @cached_property
    def reply_time_calendar(self) -> DataFrame:
        return conversations.reply_time_calendar(self.reply_pairs)

    @cached_property
    def comment_counts(self) -> DataFrame:
        if self.settings.with_chats:
            return self.conversation_metrics
        return conversations.comment_counts(self.classified_comments)

    @cached_property
    def conversation_metrics(self) -> DataFrame:
        if self.settings.with_chats:
            return conversations.chat_comment_metrics(self.classified_comments).drop("last_comment_at")
        return conversations.conversation_metrics(self.classified_comments)

    @cached_property
    def chat_comment_metrics(self) -> DataFrame:
        feed = conversations.with_chat_messages(self.src.comments, self.src.raw("ticket_chat_event"))
        return conversations.chat_comment_metrics(
            self._keep(conversations.classify_comments(feed, self.src.users, self._busy(feed, "busy_in_chats")), "classified_chats")
        )

    @cached_property
    def past_role_metrics(self) -> DataFrame:
        """Reply metrics and roles per ticket, by the roles people had at the time."""
        logs = self.role_logs
        comments = self._keep(conversations.label_by_past_role(self.src.comments, logs, self.busy_in_comments), "comments_by_past_role")
        counts = conversations.comment_counts(comments)
        times = conversations.reply_time_calendar(conversations.reply_pairs(comments, self.src.tickets, self.busy_in_comments))
        d = people.roles_at_creation(self.src.tickets, logs).join(counts, [*K], "left").join(times, [*K], "left")
        return d.fillna(0, [c for c in counts.columns if c not in K])

    @cached_property
    def agent_replies(self) -> DataFrame:
        if self.settings.past_roles:
            return conversations.past_agent_replies(self.comment_feed, self.role_logs)
        return conversations.agent_replies(self.comment_feed, self.src.users)

    @cached_property
    def chat_messages(self) -> DataFrame:
        return conversations.chat_messages(staging.stage_chat_events(self.src.raw("ticket_chat_event")))

    @cached_property
    def chat_session_counts(self) -> DataFrame:
        return conversations.chat_session_counts(self.chat_messages, self.src.users)

    @cached_property
    def chat_comments(self) -> DataFrame:
        """Chat messages with how many chats of their ticket there were, and
        in how many of them agents and end-users wrote."""
        counts = self.chat_session_counts.select(
            *K, F.col("count_public_comments").alias("chat_session_count"),
            F.col("count_agent_comments").alias("agent_chat_session_count"),
            F.col("count_end_user_comments").alias("end_user_chat_session_count"),
        )
        return self.chat_messages.join(counts, [*K], "left")

    # Dimensions --------------------------------------------------------
    def _labels(self, kind: str, id_column: str, name: str) -> DataFrame:
        """Tags or mail domains of one kind, whether they landed in a table
        of their own or among the labels."""
        labels = people.live_labels(self.src.raw("record_label"), kind)
        own = self.src.raw(kind).select("source_relation", id_column, name)
        return own.unionByName(labels.select("source_relation", id_column, F.col("label").alias(name)))

    @cached_property
    def ticket_attributes(self) -> DataFrame:
        brands = staging.live_brands(self.src.raw("brand")).select("source_relation", "brand_id", "brand_name")
        brands = brands.unionByName(people.newest_labels(self.src.raw("record_label"), "brand", "brand_name"))
        return people.ticket_attributes(self.src.tickets, self.src.raw("ticket_tag"), brands)

    @cached_property
    def user_profiles(self) -> DataFrame:
        return people.user_profiles(self.src.users, self.src.raw("user_tag"))

    @cached_property
    def organization_profiles(self) -> DataFrame:
        return people.organization_profiles(
            self.src.organizations,
            self._labels("organization_tag", "organization_id", "tag"),
            self._labels("domain_name", "organization_id", "domain_name"),
        )

    @cached_property
    def updater_profiles(self) -> DataFrame:
        return people.updater_profiles(self.src.users, self.src.organizations, self.src.raw("record_label"))

    @cached_property
    def latest_forms(self) -> DataFrame:
        columns = ["source_relation", "ticket_form_id", "name", "updated_at", "is_deleted"]
        own = self.src.raw("ticket_form_history").withColumnRenamed("id", "ticket_form_id").select(*columns)
        labels = self.src.raw("record_label").filter(F.col("kind") == "ticket_form").withColumnRenamed("label", "name")
        return people.latest_forms(own.unionByName(labels.select(*columns)))

    @cached_property
    def role_history(self) -> DataFrame:
        changes = people.role_change_events(self.src.raw("audit_log"))
        rule = self.settings.internal_user_criteria
        named = self.src.raw("users").filter(F.expr(rule)).withColumnRenamed("id", "user_id") if rule else None
        return people.role_history(self.src.users, changes, self.settings.as_of, named)

    @cached_property
    def live_groups(self) -> DataFrame:
        return staging.live_groups(self.src.raw("agent_group"))

    # Business calendar -------------------------------------------------
    @cached_property
    def _bounds(self) -> dict:
        """Time range the clock must cover and the size of the schedule
        table, from one small aggregate job (a handful of scalars)."""
        def span(df: DataFrame, col: str) -> DataFrame:
            us = F.unix_micros(F.col(col))
            return df.agg(F.min(us).alias("lo"), F.max(us).alias("hi"))

        t = span(self.src.raw("ticket"), "created_at")
        c = span(self.src.changes, "updated")
        a = span(self.src.raw("ticket_schedule"), "created_at")
        s = self.src.raw("schedule").agg(F.countDistinct("source_relation", "id").alias("n"))
        row = (
            t.unionByName(c).unionByName(a).unionByName(s, allowMissingColumns=True)
            .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.max("n").alias("n"))
            .collect()[0]
        )
        return {"lo": row["lo"], "hi": row["hi"], "schedules": int(row["n"] or 0)}

    @cached_property
    def clock(self) -> Clock:
        return self.past_clock if self.settings.past_schedules else self._clock("business_calendar")

    @cached_property
    def past_clock(self) -> Clock:
        """The clock under the working hours in force at the time."""
        return self._clock("past_business_calendar", schedule_history.past_workweeks(self.src.raw("audit_log")))

    def _clock(self, name: str, past_workweeks: DataFrame | None = None) -> Clock:
        as_of = as_utc(self.settings.as_of)
        epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

        def instant(us: int | None) -> dt.datetime:
            return as_of if us is None else epoch + dt.timedelta(microseconds=us)

        lo = min(instant(self._bounds["lo"]), as_of)
        hi = max(instant(self._bounds["hi"]), as_of)
        hi = hi + dt.timedelta(weeks=self.settings.max_ticket_length_weeks + 1, hours=self.settings.schedule_horizon_hours)
        first, last = calendars.week_range_micros(lo, hi)
        weeks = (last - first) // MICROS_PER_WEEK + 1
        cal = calendars.business_calendar(self._calendar_weeks(first, last, past_workweeks))
        return Clock(self._keep(cal, name), self._bounds["schedules"] * weeks)

    def _calendar_weeks(self, first: int, last: int, past_workweeks: DataFrame | None = None) -> DataFrame:
        tables = (self.src.raw(name) for name in ("schedule", "schedule_holiday", "time_zone", "daylight_time"))
        return calendars.calendar_weeks(*tables, first, last, past_workweeks)

    @cached_property
    def working_hours_history(self) -> DataFrame:
        first, last = (calendars.week_of(t) for t in (dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc), as_utc(self.settings.as_of)))
        past = schedule_history.past_workweeks(self.src.raw("audit_log"))
        return calendars.working_hours_history(self._calendar_weeks(first, last, past))

    @cached_property
    def zone_offset_periods(self) -> DataFrame:
        return calendars.zone_offset_periods(self.src.raw("time_zone"), self.src.raw("daylight_time"), self.settings.as_of)

    @cached_property
    def live_schedules(self) -> DataFrame:
        return calendars.live_schedules(self.src.raw("schedule"), self.settings.as_of)

    @cached_property
    def schedule_history(self) -> DataFrame:
        shifts = schedule_history.schedule_change_shifts(self.src.raw("audit_log"))
        versions = schedule_history.schedule_versions(shifts)
        return schedule_history.consolidate_schedules(versions, self.src.raw("schedule"), self.settings.as_of)

    @cached_property
    def holiday_weeks(self) -> DataFrame:
        return calendars.holiday_weeks(self.src.raw("schedule_holiday"))

    @cached_property
    def business_calendar(self) -> DataFrame:
        return calendars.calendar_shifts(self.clock.calendar)

    @cached_property
    def ticket_schedule_intervals(self) -> DataFrame:
        return self._keep(self._ticket_schedule_intervals, "ticket_schedule_intervals")

    @property
    def _ticket_schedule_intervals(self) -> DataFrame:
        return calendars.ticket_schedule_intervals(
            self.src.tickets,
            self.src.raw("ticket_schedule"),
            self.src.raw("schedule"),
            self.settings.as_of,
            self.settings.schedule_grace_seconds,
            self.settings.schedule_horizon_hours,
        )

    # Business time -----------------------------------------------------
    @cached_property
    def business_minutes(self) -> DataFrame:
        return business.status_business_minutes(
            self.status_intervals, self.ticket_schedule_intervals, self.clock, self.settings.as_of
        )

    @cached_property
    def status_time_business(self) -> DataFrame:
        return business.status_time_business(self.business_minutes)

    @cached_property
    def past_schedule_times(self) -> DataFrame:
        minutes = business.status_business_minutes(
            self.status_intervals, self.ticket_schedule_intervals, self.past_clock, self.settings.as_of
        )
        return business.status_time_business(minutes)

    @cached_property
    def first_reply_business(self) -> DataFrame:
        return business.first_reply_business(self.reply_pairs, self.ticket_schedule_intervals, self.clock)

    @cached_property
    def resolution_time_business(self) -> DataFrame:
        return business.resolution_time_business(self.resolution_events, self.ticket_schedule_intervals, self.clock)

    def business_deadline(self, requests: DataFrame, mode: str) -> DataFrame:
        """Deadlines for ``requests`` (K, start, budget_minutes), one per ticket."""
        horizon = micros_of(as_utc(self.settings.as_of) + dt.timedelta(weeks=self.settings.max_ticket_length_weeks))
        return business.business_deadline(
            requests, list(K), "start", F.col("budget_minutes") * F.lit(MICROS_PER_MINUTE),
            self.ticket_schedule_intervals, self.clock, mode, horizon,
        )

    # SLAs ----------------------------------------------------------------
    @cached_property
    def sla_events(self) -> DataFrame:
        return sla.sla_events(self.src.changes, self.src.tickets, self.busy_in_changes)

    @cached_property
    def sla_event_rows(self) -> DataFrame:
        events = sla.distinct_events(self.sla_events)
        if self.settings.policy_targets:
            events = sla.with_policy_targets(events, self.src.raw("sla_policy_metric_history"))
        return self._keep(events, "sla_events")

    @cached_property
    def reply_deadline_calendar(self) -> DataFrame:
        return sla.reply_deadline_calendar(self.sla_event_rows)

    @cached_property
    def reply_deadline_business(self) -> DataFrame:
        return sla.reply_deadline_business(
            self.sla_event_rows, self.ticket_schedule_intervals, self.clock, self.settings.as_of,
            self.settings.max_ticket_length_weeks,
        )

    @cached_property
    def reply_sla_outcomes(self) -> DataFrame:
        cols = [*sla.SLA_EVENT_COLUMNS, "sla_breach_at"]
        deadlines = self.reply_deadline_calendar.select(*cols).unionByName(self.reply_deadline_business.select(*cols))
        return sla.reply_sla_outcomes(
            deadlines, self.agent_replies, self.status_intervals, self.ticket_schedule_intervals, self.clock,
            self.settings.as_of, self.busy_in_changes,
        )

    @cached_property
    def sla_running_intervals(self) -> DataFrame:
        return sla.sla_running_intervals(self.sla_event_rows, self.status_intervals, self.settings.as_of)

    @cached_property
    def pausable_sla_calendar(self) -> DataFrame:
        return sla.pausable_sla_calendar(self.sla_running_intervals)

    @cached_property
    def pausable_sla_business(self) -> DataFrame:
        return sla.pausable_sla_business(
            self.sla_running_intervals, self.ticket_schedule_intervals, self.clock, self.settings.as_of,
            self.settings.max_ticket_length_weeks,
        )

    @cached_property
    def pausable_outcomes(self) -> DataFrame:
        spells, as_of = self.ticket_schedule_intervals, self.settings.as_of
        running = self._keep(sla.running_clock(self.status_intervals, spells, self.clock, as_of, self.busy_in_changes), "running_clock")
        positions = sla.pausable_positions(self.sla_event_rows, running, spells, self.clock, self.busy_in_changes)
        return sla.pausable_outcomes(self._keep(positions, "sla_positions"), spells, self.clock, as_of, self.settings.max_ticket_length_weeks)

    @cached_property
    def sla_results(self) -> DataFrame:
        self.prepare(("status_intervals",), ("sla_event_rows",), ("clock",), ("ticket_schedule_intervals",))
        return sla.sla_results(self.sla_event_rows, self.reply_sla_outcomes, self.pausable_outcomes, self.settings.as_of)

    # Daily history -------------------------------------------------------
    @cached_property
    def spine_first_day(self) -> dt.date:
        return history.spine_first_day(self.src.tickets, self.settings.as_of, self.settings.lookback_years)

    @cached_property
    def date_spine(self) -> DataFrame:
        return history.date_spine(self.src.tickets, self.settings.as_of, self.settings.lookback_years)

    @cached_property
    def ticket_days(self) -> DataFrame:
        return history.ticket_days(
            history.ticket_spans(self.src.tickets, self.settings.as_of, self.spine_first_day, self.settings.extension_months)
        )

    @cached_property
    def updater_attributes(self) -> DataFrame:
        return history.updater_attributes(self.src.changes, self.updater_profiles, self.settings.as_of)

    @cached_property
    def daily_change_pivot(self) -> DataFrame:
        return history.daily_change_pivot(self.src.changes, self.settings.tracked_fields)

    @cached_property
    def change_snapshots(self) -> DataFrame:
        return history.change_snapshots(self.daily_change_pivot, self.settings.tracked_fields)

    @property
    def _history_spans(self) -> DataFrame:
        return history.ticket_spans(self.src.tickets, self.settings.as_of, None, self.settings.extension_months)

    def _history_of(self, fields: tuple[str, ...]) -> DataFrame:
        pivot = history.daily_change_pivot(self.src.changes, fields, self.settings.as_of)
        return history.daily_field_history(self._history_spans, pivot, fields)

    @cached_property
    def daily_field_history(self) -> DataFrame:
        return self._history_of(self.settings.tracked_fields)

    @cached_property
    def ticket_backlog(self) -> DataFrame:
        fields = ("status", "assignee_id", "priority")
        days = self.daily_field_history if set(fields) <= set(self.settings.tracked_fields) else self._history_of(fields)
        return history.ticket_backlog(days, self.src.tickets, self.src.users)

    @cached_property
    def named_backlog(self) -> DataFrame:
        def named(table: DataFrame, id_column: str, column: str, name: str) -> DataFrame:
            return table.select("source_relation", F.col(id_column).alias(column), F.col(name).alias(column.replace("_id", "_name")))

        labels = self.src.raw("record_label")
        names = {
            "requester_id": named(self.src.users, "user_id", "requester_id", "name"),
            "group_id": self.live_groups,
            "organization_id": named(self.src.organizations, "organization_id", "organization_id", "organization_name"),
            "brand_id": people.newest_labels(labels, "brand", "brand_name"),
            "ticket_form_id": people.newest_labels(labels, "ticket_form", "ticket_form_name"),
        }
        days = self._history_of(("status", "assignee_id", "priority", "group_id"))
        backlog = history.ticket_backlog(days, self.src.tickets, self.src.users)
        return history.named_backlog(backlog, days, self.src.tickets, names)

    def tracked_field_history(self, fields: tuple[str, ...], attributes: tuple[str, ...]) -> DataFrame:
        return history.tracked_field_history(
            self._history_spans, self.src.changes, self.updater_profiles, fields, attributes, self.settings.as_of
        )

    # Marts ---------------------------------------------------------------
    @cached_property
    def ticket_enriched(self) -> DataFrame:
        self.stage_sources()
        enriched = marts.ticket_enriched(
            self.src.tickets,
            self.ticket_attributes,
            people.user_profiles(self.src.users, self._labels("user_tag", "user_id", "tag")),
            self.organization_profiles,
            self.live_groups,
            self.satisfaction_history,
            self.participant_activity,
            self.latest_forms,
        )
        if not self.settings.past_roles:
            return enriched
        return marts.with_past_roles(enriched, people.roles_at_creation(self.src.tickets, self.role_logs))

    @cached_property
    def ticket_context(self) -> DataFrame:
        s = self.settings
        labels = self.src.raw("record_label")
        return marts.ticket_context(
            apply_passthrough(
                self.src.raw("ticket"), ["source_relation", F.col("id").alias("ticket_id"), *marts.CONTEXT_IDS], s.ticket_passthrough
            ),
            apply_passthrough(self.src.raw("users"), ["source_relation", F.col("id").alias("requester_id")], s.user_passthrough),
            apply_passthrough(
                self.src.raw("organization"), ["source_relation", F.col("id").alias("organization_id")], s.organization_passthrough
            ),
            people.joined_labels(labels, "user_tag", "user_id", "requester_tags").withColumnRenamed("user_id", "requester_id"),
            people.joined_labels(labels, "organization_tag", "organization_id", "organization_tags"),
            people.joined_labels(labels, "domain_name", "organization_id", "organization_domain_names"),
            people.newest_labels(labels, "brand", "brand_name"),
            people.newest_labels(labels, "ticket_form", "ticket_form_name"),
        )

    @cached_property
    def team_scorecard(self) -> DataFrame:
        return marts.team_scorecard(
            self.src.tickets, self.src.raw("agent_group"), self.resolution_events, self.reply_time_calendar,
            self.resolution_time_calendar, self.status_time_calendar, self.satisfaction_history,
        )

    @cached_property
    def agent_activity(self) -> DataFrame:
        feed = conversations.with_chat_messages(self.src.comments, self.src.raw("ticket_chat_event"))
        return reports.agent_activity(self.src.changes, feed, self.src.users)

    @cached_property
    def transfer_flows(self) -> DataFrame:
        return reports.transfer_flows(self.src.changes, self.src.raw("agent_group"), self.busy_in_changes)

    @cached_property
    def lifecycle_paths(self) -> DataFrame:
        return reports.lifecycle_paths(self.src.tickets, self.src.changes, self.busy_in_changes)

    @cached_property
    def ticket_aging(self) -> DataFrame:
        return marts.ticket_aging(self.src.tickets, self.src.users, self.settings.as_of)

    @cached_property
    def touch_resolution(self) -> DataFrame:
        return marts.touch_resolution(self.src.tickets, self.conversation_metrics)

    @cached_property
    def ticket_metrics(self) -> DataFrame:
        self.prepare(*self.CORE_STAGES)
        self._share("reply_pairs", "conversation_metrics", "assignment_stats", "resolution_events")
        last_comment = self.classified_comments.groupBy(*K).agg(F.max("last_comment_at").alias("last_comment_at"))
        parts = self._keep_joined({
            "reply_metrics": (self.reply_time_calendar, self.first_reply_business, last_comment),
            "comment_metrics": (self.conversation_metrics, self.touch_resolution.withColumnsRenamed(marts.TOUCH_FLAGS)),
            "assignment_metrics": (self.assignment_stats, self.unassigned_time, self.group_stations, self.deletion_recovery),
            "resolution_metrics": (self.resolution_events, self.resolution_time_calendar, self.resolution_time_business),
            "status_metrics": (self.status_time_calendar, self.status_time_business, self.ticket_aging),
        })
        return marts.ticket_metrics(self.ticket_enriched, parts)

    @cached_property
    def user_status_counts(self) -> DataFrame:
        return marts.user_status_counts(self.src.users)

    @cached_property
    def ticket_status_counts(self) -> DataFrame:
        return marts.ticket_status_counts(self.src.tickets)

    @cached_property
    def ticket_summary(self) -> DataFrame:
        """Counts over the metrics table if this run has built it, or else over
        the few parts of it that are counted."""
        if "ticket_metrics" in self.__dict__:
            return marts.ticket_summary(self.ticket_metrics, self.src.users)
        self.stage_sources()
        return marts.ticket_summary(
            marts.summary_columns(
                self.src.tickets, self.src.users, self.satisfaction_history, self.assignment_stats, self.resolution_events,
                self.comment_counts, self.deletion_recovery,
            ),
            self.src.users,
        )

    # Documents -----------------------------------------------------------
    @cached_property
    def ticket_headers(self) -> DataFrame:
        return documents.ticket_headers(self.src.tickets, self.src.users)

    @cached_property
    def comment_passages(self) -> DataFrame:
        return documents.comment_passages(self.src.comments, self.src.users, self.settings.max_tokens)

    @cached_property
    def chunked_passages(self) -> DataFrame:
        return documents.assign_chunks(self.comment_passages, self.src.tickets, self.settings.max_tokens, self.busy_in_comments)

    @cached_property
    def document_chunks(self) -> DataFrame:
        return documents.document_chunks(self.chunked_passages)

    @cached_property
    def ticket_documents(self) -> DataFrame:
        self.stage_sources()
        pieces = documents.split_passages(self.comment_passages)
        chunked = documents.assign_chunks(pieces, self.src.tickets, self.settings.max_tokens, self.busy_in_comments)
        return documents.ticket_documents(self.ticket_headers, chunked)
