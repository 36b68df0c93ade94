"""Business-hours durations and deadlines on the cumulative clock.

``C_s(t)`` is schedule ``s``'s working time up to ``t`` (see
``calendars.business_calendar``). Working time of an interval under a
ticket's schedule spells is the sum, over spells overlapping it, of
``C(min(b, spell end)) - C(max(a, spell start))``: two equi-join look-ups per
(interval, spell) pair, whatever the interval's length. Deadlines invert the
clock with one more equi-join on a bucket of the cumulative axis.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.ordering import TICKET_KEY
from deskpulse.functions.sizing import broadcast_if_bounded
from deskpulse.functions.time import MICROS_PER_MINUTE, MICROS_PER_WEEK, week_start_micros

K = list(TICKET_KEY)

# Width of a bucket of the cumulative axis. A week holds at most one week of
# working time, so each week's range touches at most two buckets.
CUMULATIVE_BUCKET_US = MICROS_PER_WEEK


class Clock:
    """A business calendar prepared for look-ups.

    ``calendar`` is the output of ``business_calendar``; ``row_bound`` is a
    proven upper bound on its rows (schedules x weeks), used to decide
    whether it may be broadcast.
    """

    def __init__(self, calendar: DataFrame, row_bound: int):
        self.calendar = calendar
        self.row_bound = row_bound

    def _table(self) -> DataFrame:
        return broadcast_if_bounded(self.calendar, self.row_bound)

    def add_clock(self, df: DataFrame, t_us: str, out: str, schedule_col: str = "schedule_id") -> DataFrame:
        """Add ``out`` = C(t) in microseconds for the schedule in
        ``schedule_col`` at the instant ``t_us`` (epoch micros). Schedules
        with no calendar rows give 0."""
        cal = self._table().select(
            F.col("source_relation").alias("_c_src"),
            F.col("schedule_id").alias("_c_sid"),
            F.col("week_start_us").alias("_c_week"),
            F.col("parts").alias("_c_parts"),
            F.col("before_us").alias("_c_before"),
        )
        week = week_start_micros(F.col(t_us))
        d = df.withColumn("_c_tweek", week)
        d = d.join(
            cal,
            (d["source_relation"] == cal["_c_src"]) & (d[schedule_col] == cal["_c_sid"]) & (d["_c_tweek"] == cal["_c_week"]),
            "left",
        )
        offset = F.col(t_us) - F.col("_c_tweek")
        partial = F.aggregate(
            F.coalesce(F.col("_c_parts"), F.array().cast("array<struct<s:bigint,e:bigint,c:bigint>>")),
            F.lit(0).cast("bigint"),
            lambda acc, p: acc + F.greatest(F.lit(0).cast("bigint"), F.least(p["e"], offset) - p["s"]),
        )
        return d.withColumn(out, F.coalesce(F.col("_c_before"), F.lit(0).cast("bigint")) + partial).drop(
            "_c_src", "_c_sid", "_c_week", "_c_parts", "_c_before", "_c_tweek"
        )

    def inverse(self, df: DataFrame, x_us: str, out: str, mode: str, schedule_col: str = "schedule_id") -> DataFrame:
        """Add ``out`` = the instant where the schedule's clock reaches
        ``x_us`` working microseconds.

        mode 'pausable': the earliest t with C(t) = x (a budget that ends at
        closing time expires then). mode 'reply': the earliest t with
        C(t') > x for all t' > t (such a budget moves to the next opening).
        Null when the calendar holds no such instant.
        """
        if mode not in ("reply", "pausable"):
            raise ValueError(f"mode must be 'reply' or 'pausable', not {mode!r}")
        lo = F.floor(F.col("before_us") / F.lit(CUMULATIVE_BUCKET_US)).cast("bigint")
        hi = F.floor((F.col("before_us") + F.col("week_us")) / F.lit(CUMULATIVE_BUCKET_US)).cast("bigint")
        buckets = (
            self.calendar.filter(F.col("week_us") > 0)
            .select(
                F.col("source_relation").alias("_i_src"),
                F.col("schedule_id").alias("_i_sid"),
                F.col("week_start_us").alias("_i_week"),
                F.col("parts").alias("_i_parts"),
                F.col("before_us").alias("_i_before"),
                F.col("week_us").alias("_i_total"),
                F.explode(F.sequence(lo, hi)).alias("_i_bucket"),
            )
        )
        buckets = broadcast_if_bounded(buckets, 2 * self.row_bound)
        d = df.withColumn("_i_xb", F.floor(F.col(x_us) / F.lit(CUMULATIVE_BUCKET_US)).cast("bigint"))
        r = F.col(x_us) - F.col("_i_before")
        if mode == "reply":
            in_week = (F.col("_i_before") <= F.col(x_us)) & (F.col(x_us) < F.col("_i_before") + F.col("_i_total"))
        else:
            in_week = (F.col("_i_before") < F.col(x_us)) & (F.col(x_us) <= F.col("_i_before") + F.col("_i_total"))
        cond = (
            (d["source_relation"] == buckets["_i_src"])
            & (d[schedule_col] == buckets["_i_sid"])
            & (d["_i_xb"] == buckets["_i_bucket"])
            & in_week
        )
        d = d.join(buckets, cond, "left")
        if mode == "reply":
            part = F.filter("_i_parts", lambda p: (p["c"] <= r) & (r < p["c"] + p["e"] - p["s"]))
        else:
            part = F.filter("_i_parts", lambda p: (p["c"] < r) & (r <= p["c"] + p["e"] - p["s"]))
        hit = F.element_at(part, 1)
        instant = F.col("_i_week") + hit["s"] + (r - hit["c"])
        return d.withColumn(out, instant).drop(
            "_i_src", "_i_sid", "_i_week", "_i_parts", "_i_before", "_i_total", "_i_bucket", "_i_xb"
        )


def _micros(col: str | Column) -> Column:
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def interval_business_minutes(
    intervals: DataFrame,
    key_cols: Sequence[str],
    start_col: str,
    end_col: str,
    spells: DataFrame,
    clock: Clock,
    out: str = "business_minutes",
) -> DataFrame:
    """Working minutes of ``[start_col, end_col)`` under the ticket's
    schedule spells, summed over spells.

    ``key_cols`` must identify rows of ``intervals`` and include the ticket
    key. Rows without overlapping spells get 0; a null or inverted interval
    gets 0.
    """
    keys = list(key_cols)
    base = intervals.select(*keys, F.col(start_col).alias("_a"), F.col(end_col).alias("_b"))
    sp = spells.select(
        *K,
        "schedule_id",
        F.col("schedule_created_at").alias("_s0"),
        F.col("schedule_invalidated_at").alias("_s1"),
    )
    pairs = base.join(sp, K, "inner").filter((F.col("_a") < F.col("_s1")) & (F.col("_b") > F.col("_s0")))
    pairs = pairs.select(
        *keys,
        "schedule_id",
        _micros(F.greatest("_a", "_s0")).alias("_lo"),
        _micros(F.least("_b", "_s1")).alias("_hi"),
    ).filter(F.col("_hi") > F.col("_lo"))
    pairs = clock.add_clock(pairs, "_lo", "_c_lo")
    pairs = clock.add_clock(pairs, "_hi", "_c_hi")
    sums = pairs.groupBy(*keys).agg(F.sum(F.col("_c_hi") - F.col("_c_lo")).alias("_us"))
    return intervals.join(sums, keys, "left").withColumn(
        out, F.coalesce(F.col("_us"), F.lit(0)) / F.lit(float(MICROS_PER_MINUTE))
    ).drop("_us")


def business_deadline(
    requests: DataFrame,
    key_cols: Sequence[str],
    start_col: str,
    budget_us: Column,
    spells: DataFrame,
    clock: Clock,
    mode: str,
    horizon_us: int,
    out: str = "deadline",
) -> DataFrame:
    """The instant a budget of working time (``budget_us``, microseconds),
    counted from ``start_col`` under the ticket's schedule spells, runs out.
    ``key_cols`` must identify rows of ``requests``.

    The last spell is stretched to ``horizon_us``; a budget not used up by
    then has a null deadline. ``mode`` is 'reply' (a budget ending at closing
    time moves to the next opening) or 'pausable' (it expires at closing).
    """
    keys = list(key_cols)
    base = requests.select(
        *keys,
        _micros(start_col).alias("_start"),
        budget_us.cast("bigint").alias("_budget"),
    ).filter(F.col("_budget").isNotNull() & F.col("_start").isNotNull())
    w_last = Window.partitionBy(*K).orderBy(F.col("schedule_created_at").desc())
    sp = spells.select(
        *K,
        "schedule_id",
        _micros("schedule_created_at").alias("_s0"),
        F.when(F.row_number().over(w_last) == 1, F.greatest(_micros("schedule_invalidated_at"), F.lit(horizon_us)))
        .otherwise(_micros("schedule_invalidated_at"))
        .alias("_s1"),
    )
    pairs = base.join(sp, K, "inner").filter(F.col("_s1") > F.col("_start"))
    pairs = pairs.withColumn("_lo", F.greatest("_start", "_s0")).withColumn("_hi", F.least("_s1", F.lit(horizon_us)))
    pairs = pairs.filter(F.col("_hi") > F.col("_lo"))
    pairs = clock.add_clock(pairs, "_lo", "_c_lo")
    pairs = clock.add_clock(pairs, "_hi", "_c_hi")
    pairs = pairs.withColumn("_work", F.col("_c_hi") - F.col("_c_lo"))
    w = Window.partitionBy(*keys).orderBy("_lo").rowsBetween(Window.unboundedPreceding, -1)
    pairs = pairs.withColumn("_before", F.coalesce(F.sum("_work").over(w), F.lit(0)))
    crossing = F.col("_before") + F.col("_work")
    if mode == "reply":
        reached = crossing > F.col("_budget")
    else:
        reached = crossing >= F.col("_budget")
    first = Window.partitionBy(*keys).orderBy("_lo")
    chosen = pairs.filter(reached).withColumn("_rn", F.row_number().over(first)).filter(F.col("_rn") == 1)
    chosen = chosen.withColumn("_x", F.col("_c_lo") + F.col("_budget") - F.col("_before"))
    chosen = clock.inverse(chosen, "_x", "_t", mode)
    if mode == "pausable":
        # A zero budget runs out at once.
        chosen = chosen.withColumn("_t", F.when(F.col("_budget") == F.col("_before"), F.col("_lo")).otherwise(F.col("_t")))
    chosen = chosen.withColumn("_t", F.greatest(F.col("_t"), F.col("_lo")))
    found = chosen.select(*keys, F.timestamp_micros("_t").alias(out))
    return requests.join(found, keys, "left")


STATUS_BUSINESS_GROUPS = (
    ("agent_wait_time", ("pending",)),
    ("requester_wait_time", ("new", "open", "hold")),
    ("solve_time", ("new", "open", "hold", "pending")),
    ("agent_work_time", ("new", "open")),
    ("on_hold_time", ("hold",)),
    ("new_status_duration", ("new",)),
    ("open_status_duration", ("open",)),
)


def status_business_minutes(status_spells: DataFrame, spells: DataFrame, clock: Clock, as_of) -> DataFrame:
    """Working minutes inside each status spell (the current one ends at
    ``as_of``), summed over every schedule the ticket had during it.

    One row per status spell. Identical spells (exact repeats of a change)
    are evaluated once and then restored with their multiplicity, so the
    spell needs no synthetic row id.
    """
    from deskpulse.functions.time import ts

    # A cleared status is null, which would match nothing in a join: a text that
    # no status has, as they get a sign in front, stands for it until its minutes are back.
    status_spells = status_spells.withColumn("status", F.coalesce(F.concat(F.lit("="), "status"), F.lit("")))
    spell_key = [*K, "status", "valid_starting_at", "valid_ending_at"]
    counted = status_spells.groupBy(*spell_key).agg(F.count(F.lit(1)).alias("_n"))
    counted = counted.withColumn("_end", F.coalesce(F.col("valid_ending_at"), ts(as_of)))
    # valid_ending_at may be null; key on the filled end instead, which is
    # unique together with the start for a ticket's spells of one status.
    timed = interval_business_minutes(
        counted, [*K, "status", "valid_starting_at", "_end", "_n"], "valid_starting_at", "_end", spells, clock
    )
    return timed.select(
        *K, F.when(F.col("status") != "", F.substring("status", 2, 2**31 - 1)).alias("status"), "valid_starting_at", "business_minutes", F.explode(F.array_repeat(F.lit(1), F.col("_n").cast("int"))).alias("_one")
    ).drop("_one")


def status_time_business(minutes: DataFrame) -> DataFrame:
    """Business minutes per status group, one row per ticket with a status
    spell."""
    aggs = [
        F.coalesce(F.sum(F.when(F.col("status").isin(*statuses), F.col("business_minutes"))), F.lit(0.0)).alias(
            f"{name}_in_business_minutes"
        )
        for name, statuses in STATUS_BUSINESS_GROUPS
    ]
    return minutes.groupBy(*K).agg(*aggs)


def _first_spell_start(spells: DataFrame) -> DataFrame:
    return spells.groupBy(*K).agg(F.min("schedule_created_at").alias("_spell_start"))


def first_reply_business(pairs: DataFrame, spells: DataFrame, clock: Clock) -> DataFrame:
    """Business minutes from the start of the ticket's first schedule spell
    to the first reply, for tickets whose first wait was answered."""
    first = pairs.filter(F.col("is_first_comment") & F.col("agent_responded_at").isNotNull()).groupBy(*K).agg(
        F.min("agent_responded_at").alias("_reply")
    )
    d = first.join(_first_spell_start(spells), K, "left")
    d = interval_business_minutes(d, K, "_spell_start", "_reply", spells, clock, out="first_reply_time_business_minutes")
    return d.select(*K, "first_reply_time_business_minutes")


def resolution_time_business(resolutions: DataFrame, spells: DataFrame, clock: Clock) -> DataFrame:
    """Business minutes from the start of the first schedule spell to the
    first and to the last solve; 0 when the end precedes the start."""
    d = resolutions.filter(F.col("first_solved_at").isNotNull()).join(_first_spell_start(spells), K, "left")
    ends = d.select(*K, "_spell_start", F.explode(F.array_distinct(F.array("first_solved_at", "last_solved_at"))).alias("_solved_at"))
    ends = interval_business_minutes(ends, [*K, "_solved_at"], "_spell_start", "_solved_at", spells, clock, out="_minutes")
    # The later solve never has fewer minutes.
    return ends.groupBy(*K).agg(
        F.min("_minutes").alias("first_resolution_business_minutes"), F.max("_minutes").alias("full_resolution_business_minutes")
    )
