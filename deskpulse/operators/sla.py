"""Service-level agreements.

SLA targets arrive in the change log as JSON values of four fields
(first_reply_time, next_reply_time, agent_work_time, requester_wait_time).
Reply SLAs end at the first agent reply (or solve); pausable SLAs
(agent work, requester wait) accumulate time only while the ticket sits in
certain statuses. Each metric is evaluated in calendar or business minutes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse import settings as S
from deskpulse.functions.keys import surrogate_key_ts
from deskpulse.functions.ordering import CHANGE_ORDER, TICKET_KEY, change_order_struct
from deskpulse.functions.sequences import HighestOfAll, LastSet, TotalBefore, minute_of, with_looks
from deskpulse.functions.time import MICROS_PER_MINUTE, fractional_minutes, micros_of, ts, whole_minutes
from deskpulse.functions.windows import with_key_max, with_running_sum
from deskpulse.operators.business_time import Clock, business_deadline, interval_business_minutes

K = list(TICKET_KEY)
EVENT_KEY = [*K, "metric", "sla_applied_at"]


def _json_text(value: Column, member: str) -> Column:
    """A member of a JSON object as text, whether the JSON quotes it or not."""
    return F.trim(F.get_json_object(value, f"$.{member}"))


def sla_events(changes: DataFrame, tickets: DataFrame, busy: DataFrame | None = None) -> DataFrame:
    """SLA events: metric, applied time, target, hours mode, and the policy
    and priority in force.

    For first reply only the latest change counts, and its clock starts at
    ticket creation; other clocks start at the change. Events of unknown
    tickets are dropped. The policy is the last sla_policy change at or
    before the change (to the second); the priority is the last priority
    change at or before the applied time (to the second), else the ticket's.
    ``busy`` names tickets with very many changes.
    """
    field, value = F.col("field_name"), F.col("value")
    is_event = field.isin(*S.SLA_METRICS) & value.isNotNull()
    first_reply = field == "first_reply_time"
    t = tickets.select(*K, F.col("created_at").alias("_created_at"), F.col("priority").alias("_ticket_priority"))
    rows = changes.filter(is_event | field.isin("sla_policy", "priority")).select(*K, "field_name", *CHANGE_ORDER).join(t, K)
    # Within a second, events sort behind the changes that they see.
    rows = rows.withColumns({"_second": F.date_trunc("second", "updated"), "_event": is_event})
    by_creation = (field == "priority") & (F.col("_second") <= F.date_trunc("second", "_created_at"))
    looks = {
        "_policy": LastSet(F.when(field == "sla_policy", F.struct("value"))),
        "_priority": LastSet(F.when(field == "priority", F.struct("value"))),
        "_first_priority": HighestOfAll(F.when(by_creation, F.struct(*CHANGE_ORDER))),
        "_later_first_reply": LastSet(F.when(is_event & first_reply, F.lit(True)), reverse=True),
    }
    d = with_looks(rows, K, ["_second", "_event", *CHANGE_ORDER], looks, busy, minute_of("updated"))
    d = d.filter(F.col("_event") & ~(first_reply & F.col("_later_first_reply").isNotNull()))
    hours = F.lower(_json_text(value, "in_business_hours"))

    # A clearing of the priority counts as a change: only a ticket with no
    # priority change by then falls back to its current priority.
    def priority(change: str) -> Column:
        return F.when(F.col(change).isNotNull(), F.col(f"{change}.value")).otherwise(F.col("_ticket_priority"))

    return d.select(
        *K,
        field.alias("metric"),
        F.when(first_reply, F.col("_created_at")).otherwise(F.col("updated")).alias("sla_applied_at"),
        F.expr("try_cast(try_cast(get_json_object(value, '$.minutes') as double) as bigint)").alias("target"),
        F.when(hours == "true", F.lit(True)).when(hours == "false", F.lit(False)).alias("in_business_hours"),
        F.col("_policy.value").alias("sla_policy_name"),
        F.when(first_reply, priority("_first_priority")).otherwise(priority("_priority")).alias("ticket_current_priority"),
        F.col("updated").alias("_changed_at"),
        value.alias("_value"),
        F.col("user_id").alias("_user_id"),
    )


SLA_EVENT_COLUMNS = [
    "source_relation", "ticket_id", "metric", "sla_applied_at", "target", "in_business_hours",
    "sla_policy_name", "ticket_current_priority",
]


def distinct_events(events: DataFrame) -> DataFrame:
    """One event per (ticket, metric, applied time): the last change wins."""
    order = change_order_struct("_changed_at", "_value", "_user_id")
    return (
        events.groupBy(*EVENT_KEY)
        .agg(F.max_by(F.struct(*[c for c in SLA_EVENT_COLUMNS if c not in EVENT_KEY]), order).alias("_e"))
        .select(*EVENT_KEY, "_e.*")
    )


def sla_target_versions(policy_history: DataFrame) -> DataFrame:
    """Versioned policy targets: metric and priority lower-cased, each
    target valid until the next update of the same policy, metric and
    priority; the newest is flagged. Copies of a version count once."""
    key = ["source_relation", "sla_policy_id", "metric", "priority"]
    d = policy_history.groupBy(
        "source_relation", "sla_policy_id", F.lower("metric").alias("metric"), F.lower("priority").alias("priority"),
        F.col("sla_policy_updated_at").alias("valid_starting_at"),
    ).agg(F.max(F.struct("target", F.col("business_hours").alias("in_business_hours"), "sla_policy_name")).alias("_v"))
    until = F.lead("valid_starting_at").over(Window.partitionBy(*key).orderBy("valid_starting_at"))
    return d.select(*key, "_v.*", "valid_starting_at", until.alias("valid_ending_at")).withColumn(
        "is_most_recent_record", F.col("valid_ending_at").isNull()
    )


def with_policy_targets(events: DataFrame, policy_history: DataFrame) -> DataFrame:
    """Give each event the target that its policy had for its metric and
    priority when it was applied; without one the logged target stays. Names
    match in any case. ``logged_target`` keeps what the change log says."""
    def plain(column: str) -> Column:
        return F.lower(F.trim(F.col(column)))

    key = ["source_relation", "_policy", "_metric", "_priority"]
    versions = policy_history.groupBy(
        "source_relation", plain("sla_policy_name").alias("_policy"), F.lower("metric").alias("_metric"),
        F.lower("priority").alias("_priority"), F.col("sla_policy_updated_at").alias("_from"),
    ).agg(F.max("target").alias("_target"))
    versions = versions.withColumn("_until", F.lead("_from").over(Window.partitionBy(*key).orderBy("_from")))
    e = events.withColumns({
        "_policy": plain("sla_policy_name"), "_metric": F.lower("metric"), "_priority": F.lower("ticket_current_priority"),
    }).alias("e")
    v = versions.alias("v")
    in_force = (F.col("v._from") <= F.col("e.sla_applied_at")) & (
        F.col("v._until").isNull() | (F.col("v._until") > F.col("e.sla_applied_at"))
    )
    for c in key:
        in_force = in_force & (F.col(f"e.{c}") == F.col(f"v.{c}"))
    return e.join(v, in_force, "left").select(
        *[F.coalesce("v._target", "e.target").alias(c) if c == "target" else F.col(f"e.{c}") for c in events.columns],
        F.col("e.target").alias("logged_target"),
    )


def reply_deadline_calendar(events: DataFrame) -> DataFrame:
    """Calendar-hours reply SLAs: deadline = applied time + target."""
    d = events.filter(
        F.col("metric").isin(*S.REPLY_METRICS) & (F.col("in_business_hours") == F.lit(False)) & F.col("target").isNotNull()
    )
    return d.select(
        *K, "metric", "sla_applied_at", "target",
        F.timestamp_micros(F.unix_micros("sla_applied_at") + F.col("target") * F.lit(MICROS_PER_MINUTE)).alias("sla_breach_at"),
        *[c for c in d.columns if c.startswith("_") or c in ("in_business_hours", "sla_policy_name", "ticket_current_priority")],
    )


def reply_deadline_business(
    events: DataFrame, spells: DataFrame, clock: Clock, as_of: dt.datetime, horizon_weeks: int
) -> DataFrame:
    """Business-hours reply SLAs: the instant the target's working minutes
    run out after the applied time (a budget ending at closing time moves to
    the next opening). Null if working time runs out first, within
    ``as_of`` + ``horizon_weeks``. ``events`` must be unique per event key."""
    d = events.filter(
        F.col("metric").isin(*S.REPLY_METRICS) & (F.col("in_business_hours") == F.lit(True)) & F.col("target").isNotNull()
    )
    horizon_us = micros_of(as_of + dt.timedelta(weeks=horizon_weeks))
    return business_deadline(
        d, EVENT_KEY, "sla_applied_at", F.col("target") * F.lit(MICROS_PER_MINUTE), spells, clock, "reply", horizon_us,
        out="sla_breach_at",
    )


def reply_sla_outcomes(
    deadlines: DataFrame,
    replies: DataFrame,
    status_spells: DataFrame,
    spells: DataFrame,
    clock: Clock,
    as_of: dt.datetime,
    busy: DataFrame | None = None,
) -> DataFrame:
    """Outcome of each reply SLA: the first agent reply and first solve or
    close strictly after it applies; breached if the deadline comes before
    the earlier of the two, or neither exists. Elapsed time runs to the
    reply, else the solve, else ``as_of``, in the SLA's hours mode."""
    solves = status_spells.filter(F.col("status").isin("solved", "closed"))
    # At equal times replies and solves sort before the SLA, which finds only later ones.
    feed = deadlines.withColumns({"_t": F.col("sla_applied_at"), "_sla": F.lit(True)})
    for rows, at, kind in ((replies, "reply_at", "_reply"), (solves, "valid_starting_at", "_solve")):
        feed = feed.unionByName(rows.select(*K, F.col(at).alias("_t"), F.col(at).alias(kind), F.lit(False).alias("_sla")), allowMissingColumns=True)
    looks = {"agent_reply_at": LastSet(F.col("_reply"), reverse=True), "ticket_solved_at": LastSet(F.col("_solve"), reverse=True)}
    d = with_looks(feed, K, ["_t", "_sla"], looks, busy, minute_of("_t")).filter("_sla").drop("_t", "_sla", "_reply", "_solve")
    end = F.least("agent_reply_at", "ticket_solved_at")
    breached = F.when(F.col("sla_breach_at").isNull(), F.lit(False)).otherwise(
        F.coalesce(F.col("sla_breach_at") < end, F.lit(True))
    )
    d = d.withColumn("is_breached", breached).withColumn(
        "sla_event_at",
        F.when(F.col("is_breached"), F.col("sla_breach_at")).otherwise(F.coalesce("agent_reply_at", "ticket_solved_at")),
    )
    d = d.withColumn("_stop", F.coalesce(F.col("agent_reply_at"), F.col("ticket_solved_at"), ts(as_of)))
    business = interval_business_minutes(
        d.filter(F.col("in_business_hours") == F.lit(True)), EVENT_KEY, "sla_applied_at", "_stop", spells, clock,
        out="sla_elapsed_time",
    )
    calendar = d.filter(~(F.col("in_business_hours") == F.lit(True))).withColumn(
        "sla_elapsed_time", fractional_minutes("sla_applied_at", "_stop")
    )
    return business.unionByName(calendar).drop("_stop")


def sla_running_intervals(events: DataFrame, status_spells: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Status spells during which a pausable SLA clock runs, clipped to the
    applied time. A current spell (null end) runs to ``as_of``."""
    d = events.filter(F.col("metric").isin("agent_work_time", "requester_wait_time"))
    sp = status_spells.select(*K, "status", "valid_starting_at", "valid_ending_at")
    running = (
        ((F.col("metric") == "agent_work_time") & F.col("status").isin(*S.AGENT_WORK_SLA_STATUSES))
        | ((F.col("metric") == "requester_wait_time") & F.col("status").isin(*S.REQUESTER_WAIT_SLA_STATUSES))
    )
    j = d.join(sp, K, "inner").filter(
        running & (F.col("valid_ending_at").isNull() | (F.col("valid_ending_at") > F.col("sla_applied_at")))
    )
    return j.select(
        *K,
        "metric",
        "sla_applied_at",
        "target",
        "in_business_hours",
        F.greatest("valid_starting_at", "sla_applied_at").alias("start_time"),
        F.coalesce(F.col("valid_ending_at"), ts(as_of)).alias("end_time"),
        F.col("valid_ending_at").isNull().alias("is_current_spell"),
        *[c for c in d.columns if c in ("sla_policy_name", "ticket_current_priority")],
    )


RUNNING_COLUMNS = [
    "source_relation", "ticket_id", "metric", "sla_applied_at", "target", "in_business_hours", "start_time", "end_time",
]


def _running(d: DataFrame, amount: str, out: str = "running_total_minutes") -> DataFrame:
    """Add the running total of ``amount`` over an SLA event's spells in
    time order (``out``) and the spell's position (``_spell_number``), in
    day buckets so that one event with very many spells is spread over many
    tasks. Spells of one event do not overlap, so the previous spell's
    total is this total minus this spell."""
    order = [F.col("start_time")]
    day = F.to_date("start_time")
    d = with_running_sum(d, EVENT_KEY, order, F.col(amount), out, bucket=day)
    return with_running_sum(d, EVENT_KEY, order, F.lit(1).cast("bigint"), "_spell_number", bucket=day)


def pausable_sla_calendar(running: DataFrame) -> DataFrame:
    """Calendar-hours pausable SLAs, per spell: running whole minutes, the
    budget left at the spell's start, whether the total first strictly
    exceeds the target in this spell, and the projected breach instant
    (spell start + budget left)."""
    d = running.filter(~(F.col("in_business_hours") == F.lit(True)) & (F.col("end_time") > F.col("start_time")))
    d = d.withColumn("spell_minutes", whole_minutes("start_time", "end_time"))
    d = _running(d, "spell_minutes")
    d = d.withColumn("remaining_target_minutes", F.col("target") - (F.col("running_total_minutes") - F.col("spell_minutes")))
    exceeded = F.col("running_total_minutes") > F.col("target")
    before = F.col("running_total_minutes") - F.col("spell_minutes")
    prev_exceeded = (F.col("_spell_number") > 1) & F.coalesce(before > F.col("target"), F.lit(False))
    d = d.withColumn("is_breached_during_schedule", exceeded & ~prev_exceeded).drop("_spell_number")
    d = d.withColumn(
        "sla_breach_at",
        F.timestamp_micros(F.unix_micros("start_time") + F.col("remaining_target_minutes") * F.lit(MICROS_PER_MINUTE)),
    )
    return d


def pausable_sla_business(running: DataFrame, spells: DataFrame, clock: Clock, as_of: dt.datetime, horizon_weeks: int) -> DataFrame:
    """Business-hours pausable SLAs, per spell: business minutes, their
    running total, and the breach instant in the spell where the total
    reaches the target (reaching it exactly is a breach). While the budget
    is not used up, the current spell gets the projected breach instant.
    Spells wholly outside working hours stay, with 0 minutes; zero-length
    spells add nothing and are left out."""
    spell_key = [*EVENT_KEY, "start_time"]
    d = running.filter((F.col("in_business_hours") == F.lit(True)) & (F.col("end_time") > F.col("start_time")))
    d = interval_business_minutes(d, spell_key, "start_time", "end_time", spells, clock, out="spell_business_minutes")
    # Running totals in whole microseconds, so that reaching the target
    # exactly is decided without rounding error.
    per_minute = F.lit(MICROS_PER_MINUTE)
    d = d.withColumn("_spell_us", F.round(F.col("spell_business_minutes") * per_minute).cast("bigint"))
    d = _running(d, "_spell_us", "_running_us")
    target_us = F.col("target") * per_minute
    before_us = F.col("_running_us") - F.col("_spell_us")
    d = d.withColumn("running_total_minutes", F.col("_running_us") / per_minute.cast("double"))
    d = d.withColumn("remaining_target_minutes", (target_us - before_us) / per_minute.cast("double"))
    reached = F.col("_running_us") >= target_us
    prev_reached = (F.col("_spell_number") > 1) & F.coalesce(before_us >= target_us, F.lit(False))
    d = d.withColumn("is_breached_during_schedule", reached & ~prev_reached).drop("_spell_number", "_spell_us", "_running_us")
    d = with_key_max(
        d, EVENT_KEY, F.col("is_breached_during_schedule").cast("int"), "_ever", bucket=F.to_date("start_time")
    )
    needs_deadline = F.col("is_breached_during_schedule") | ((F.col("_ever") == 0) & F.col("is_current_spell"))
    horizon_us = micros_of(as_of + dt.timedelta(weeks=horizon_weeks))
    found = business_deadline(
        d.filter(needs_deadline).select(*spell_key, "remaining_target_minutes"),
        spell_key,
        "start_time",
        F.round(F.col("remaining_target_minutes") * F.lit(float(MICROS_PER_MINUTE))),
        spells,
        clock,
        "pausable",
        horizon_us,
        out="sla_breach_at",
    )
    return d.join(found.select(*spell_key, "sla_breach_at"), spell_key, "left").drop("_ever")


PAUSABLE_KEY = [*K, "metric", "in_business_hours"]


def running_clock(status_spells: DataFrame, spells: DataFrame, clock: Clock, as_of: dt.datetime, busy: DataFrame | None = None) -> DataFrame:
    """The clock that the pausable SLAs of a ticket share: per metric and hours
    mode, each status spell in which it runs (``from_time`` to ``to_time``), the
    ``amount`` that it adds and the total up to its end (``upto``). Calendar
    clocks count whole minutes, business clocks working microseconds."""
    d = status_spells.filter(F.col("status").isin(*S.REQUESTER_WAIT_SLA_STATUSES)).select(
        *K, "status", F.col("valid_starting_at").alias("from_time"), F.coalesce("valid_ending_at", ts(as_of)).alias("to_time"),
        F.col("valid_ending_at").isNull().alias("is_current_spell"),
    ).filter(F.col("to_time") > F.col("from_time"))
    d = interval_business_minutes(d, [*K, "from_time"], "from_time", "to_time", spells, clock, out="_business")
    amounts = ((False, whole_minutes("from_time", "to_time")), (True, F.round(F.col("_business") * MICROS_PER_MINUTE)))
    kinds = [
        F.when(F.col("status").isin(*statuses), F.struct(F.lit(metric).alias("metric"), F.lit(business).alias("in_business_hours"), amount.cast("bigint").alias("amount")))
        for metric, statuses in (("agent_work_time", S.AGENT_WORK_SLA_STATUSES), ("requester_wait_time", S.REQUESTER_WAIT_SLA_STATUSES))
        for business, amount in amounts
    ]
    d = d.withColumn("_kind", F.explode(F.array_compact(F.array(*kinds)))).select("*", "_kind.*").drop("status", "_business", "_kind")
    return with_looks(d, PAUSABLE_KEY, ["from_time"], {"upto": TotalBefore(F.col("amount"), include=True)}, busy, minute_of("from_time"))


def pausable_positions(
    events: DataFrame, running: DataFrame, spells: DataFrame, clock: Clock, busy: DataFrame | None = None
) -> DataFrame:
    """Where each pausable SLA stands on its ticket's :func:`running_clock`.

    ``elapsed`` is what the clock counted since the SLA applied. The target runs
    out ``remaining`` after ``counted_from``: in the spell in which the clock
    passed it (``is_breached``), or else in the current spell, if the clock still
    runs. Calendar SLAs are breached once the target is exceeded, business SLAs
    once it is reached. SLAs whose clock never ran are left out. The cost is two
    look-ups per SLA, however many spells the ticket has.
    """
    business = F.col("in_business_hours")
    d = events.filter(F.col("metric").isin("agent_work_time", "requester_wait_time") & business.isNotNull())
    d = d.select(*EVENT_KEY, "in_business_hours", "target", F.col("sla_applied_at").alias("_t"), F.lit(True).alias("_sla"))
    # Spells that end when the SLA applies sort before it, so it finds the first one that ends later.
    spell = F.struct("from_time", "to_time", "amount", "upto")
    looks = {
        "_first": LastSet(F.when(~F.col("_sla"), spell), reverse=True),
        "_total": HighestOfAll(F.col("upto")),
        "_current": HighestOfAll(F.when(F.col("is_current_spell"), spell)),
    }
    spells_by_end = running.withColumns({"_t": F.col("to_time"), "_sla": F.lit(False)})
    d = with_looks(d.unionByName(spells_by_end, allowMissingColumns=True), PAUSABLE_KEY, ["_t", "_sla"], looks, busy, minute_of("_t"))
    d = d.filter(F.col("_sla") & F.col("_first").isNotNull()).select(*EVENT_KEY, "in_business_hours", "target", *looks)

    # The first spell counts from the time the SLA applied.
    d = d.withColumns({"_start": F.greatest("_first.from_time", "sla_applied_at"), "_stop": F.when(business, F.col("_first.to_time"))})
    d = interval_business_minutes(d, EVENT_KEY, "_start", "_stop", spells, clock, out="_minutes")
    unit = F.when(business, F.lit(MICROS_PER_MINUTE)).otherwise(F.lit(1))
    first = F.when(business, F.round(F.col("_minutes") * MICROS_PER_MINUTE)).otherwise(whole_minutes("_start", "_first.to_time"))
    d = d.withColumn("_in_first", first.cast("bigint")).withColumns({
        "elapsed": F.col("_in_first") + F.col("_total") - F.col("_first.upto"),
        "_budget": F.col("target") * unit,
    })
    needed = F.col("_budget") + F.when(business, F.lit(0)).otherwise(F.lit(1))
    d = d.withColumns({
        "_x": needed - F.col("_in_first") + F.col("_first.upto"),
        "is_breached": F.coalesce(F.col("elapsed") >= needed, F.lit(False)),
        "_at_once": F.col("_in_first") >= needed,
        "_spell": F.lit(False),
    })
    # The first spell whose total reaches the needed one.
    by_total = running.select(*PAUSABLE_KEY, "from_time", "amount", "upto", F.col("upto").alias("_x"), F.lit(True).alias("_spell"))
    passing = {"_passing": LastSet(F.when(F.col("_spell"), F.struct("from_time", "amount", "upto")), reverse=True)}
    hour = F.floor(F.col("_x") / unit / 60)
    d = with_looks(d.unionByName(by_total, allowMissingColumns=True), PAUSABLE_KEY, ["_x", "_spell", "from_time"], passing, busy, hour).filter(~F.col("_spell"))

    def within(found: str) -> Column:
        used = F.col("_in_first") + F.col(f"{found}.upto") - F.col(f"{found}.amount") - F.col("_first.upto")
        return F.struct(F.col(f"{found}.from_time").alias("counted_from"), (F.col("_budget") - used).alias("remaining"))

    from_start = F.struct(F.col("_start").alias("counted_from"), F.col("_budget").alias("remaining"))
    still_first = F.col("_current.from_time") == F.col("_first.from_time")
    place = F.when(F.col("is_breached"), F.when(F.col("_at_once"), from_start).otherwise(within("_passing"))).when(
        F.col("_current").isNotNull(), F.when(still_first, from_start).otherwise(within("_current"))
    )
    return d.select(*EVENT_KEY, "in_business_hours", "elapsed", "is_breached", place.alias("_place")).select(
        *EVENT_KEY, "in_business_hours", "elapsed", "is_breached", "_place.*"
    )


def pausable_outcomes(positions: DataFrame, spells: DataFrame, clock: Clock, as_of: dt.datetime, horizon_weeks: int) -> DataFrame:
    """Elapsed minutes of each pausable SLA and the instant its target ran out
    or, while the clock runs, will run out."""
    calendar = positions.filter(~F.col("in_business_hours")).select(
        *EVENT_KEY, "is_breached", F.col("elapsed").cast("double").alias("sla_elapsed_time"),
        F.timestamp_micros(F.unix_micros("counted_from") + F.col("remaining") * MICROS_PER_MINUTE).alias("sla_breach_at"),
    )
    horizon_us = micros_of(as_of + dt.timedelta(weeks=horizon_weeks))
    business = business_deadline(
        positions.filter("in_business_hours"), EVENT_KEY, "counted_from", F.col("remaining"), spells, clock, "pausable", horizon_us, out="sla_breach_at"
    )
    return calendar.unionByName(business.select(
        *EVENT_KEY, "is_breached", (F.col("elapsed") / float(MICROS_PER_MINUTE)).alias("sla_elapsed_time"), "sla_breach_at"
    ))


def sla_compliance(results: DataFrame) -> DataFrame:
    """SLAs, active and breached ones per account, month applied, policy,
    metric and hours mode. The breach rate leaves active SLAs out; it is null
    if all are active."""
    groups = results.groupBy(
        "source_relation", F.to_date(F.date_trunc("month", "sla_applied_at")).alias("applied_month"),
        F.lower(F.trim("sla_policy_name")).alias("sla_policy_name"), "metric", "in_business_hours",
    ).agg(
        F.count(F.lit(1)).alias("sla_count"),
        F.count_if("is_active_sla").alias("active_count"),
        F.count_if(F.coalesce("is_sla_breach", F.lit(False))).alias("breached_count"),
        F.count_if(~F.col("target").eqNullSafe(F.col("logged_target"))).alias("changed_target_count"),
    )
    judged = F.col("sla_count") - F.col("active_count")
    return groups.withColumn("breach_rate", F.try_divide(F.col("breached_count").cast("double"), judged.cast("double")))


def sla_results(
    events: DataFrame,
    reply_outcomes: DataFrame,
    pausable: DataFrame,
    as_of: dt.datetime,
) -> DataFrame:
    """One row per event (ticket, metric and applied time), with the policy
    and the priority in force. An event without a target or hours mode is
    neither active nor breached, as is a pausable SLA whose clock never ran.

    ``pausable`` is :func:`pausable_outcomes`. ``is_active_sla`` = breach instant
    after ``as_of``, and for a reply SLA neither a reply nor a solve yet;
    ``is_sla_breach`` is null while active.
    """
    now = ts(as_of)
    replies = reply_outcomes.select(
        *EVENT_KEY, "sla_breach_at",
        F.col("sla_elapsed_time").cast("double").alias("sla_elapsed_time"),
        F.col("is_breached").alias("_breached"),
        (F.col("agent_reply_at").isNotNull() | F.col("ticket_solved_at").isNotNull()).alias("_ended"),
    )
    found = replies.unionByName(pausable.withColumnRenamed("is_breached", "_breached").withColumn("_ended", F.lit(False)))
    d = events.join(found, EVENT_KEY, "left")
    never_ran = F.when(~F.col("metric").isin(*S.REPLY_METRICS), F.lit(0.0))
    d = d.withColumn("sla_elapsed_time", F.coalesce("sla_elapsed_time", never_ran)).withColumn(
        "_ended", F.coalesce("_ended", F.lit(False))
    )
    active = F.coalesce(F.col("sla_breach_at") > now, F.lit(False)) & ~F.col("_ended")
    return d.select(
        surrogate_key_ts(("source_relation", "s"), ("ticket_id", "s"), ("metric", "s"), ("sla_applied_at", "ts")).alias(
            "sla_event_id"
        ),
        *EVENT_KEY,
        "target",
        "in_business_hours",
        "sla_breach_at",
        F.round("sla_elapsed_time", 4).alias("sla_elapsed_time"),
        active.alias("is_active_sla"),
        F.when(active, F.lit(None).cast("boolean")).otherwise(F.coalesce(F.col("_breached"), F.lit(False))).alias(
            "is_sla_breach"
        ),
        "sla_policy_name",
        F.col("ticket_current_priority").alias("priority_applied"),
        *[c for c in events.columns if c == "logged_target"],
    )
