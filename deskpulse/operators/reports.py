"""Reports on how the desk works: agents' days, transfers between groups,
routes through the statuses, and tags that spike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.ordering import CHANGE_ORDER, TICKET_KEY
from deskpulse.functions.sequences import LastSet, minute_of, with_looks
from deskpulse.functions.time import fractional_minutes
from deskpulse.operators.marts import SOLVED, exact_median

K = list(TICKET_KEY)


def agent_activity(changes: DataFrame, feed: DataFrame, users: DataFrame) -> DataFrame:
    """What each agent did per UTC day, over field changes, comments and live
    chats. ``feed`` holds comments and chat messages as
    ``conversations.with_chat_messages`` gives them; repeated rows count each
    time. Agents are users who are agent or admin now."""
    is_chat = F.col("comment_id.chat_id").isNotNull()

    def n(cond: Column) -> Column:
        return F.coalesce(cond, F.lit(False)).cast("bigint")

    zero = F.lit(0).cast("bigint")
    solved = (F.col("field_name") == "status") & (F.col("value") == "solved")
    done = changes.select(
        *K, "user_id", F.col("updated").alias("_at"), F.lit(None).cast("bigint").alias("_chat"),
        F.lit(1).cast("bigint").alias("field_change_count"), n(solved).alias("solved_count"),
        zero.alias("public_comment_count"), zero.alias("private_comment_count"), zero.alias("chat_message_count"),
    ).unionByName(feed.select(
        *K, "user_id", F.col("created_at").alias("_at"), F.col("comment_id.chat_id").alias("_chat"),
        zero.alias("field_change_count"), zero.alias("solved_count"),
        n(~is_chat & F.col("is_public")).alias("public_comment_count"),
        n(~is_chat & ~F.col("is_public")).alias("private_comment_count"), n(is_chat).alias("chat_message_count"),
    ))
    sums = ["field_change_count", "solved_count", "public_comment_count", "private_comment_count", "chat_message_count"]
    day = ["source_relation", "user_id", "activity_date"]
    # Per ticket and chat first, so that the distinct counts see few rows; users
    # are joined last, when each of their days is one row.
    parts = done.filter(F.col("user_id").isNotNull()).groupBy(*day[:2], F.to_date("_at").alias("activity_date"), "ticket_id", "_chat").agg(
        *[F.sum(c).alias(c) for c in sums], F.min("_at").alias("first_activity_at"), F.max("_at").alias("last_activity_at"),
    )
    days = parts.groupBy(*day).agg(
        *[F.sum(c).alias(c) for c in sums],
        F.countDistinct("_chat").alias("chat_count"), F.countDistinct("ticket_id").alias("ticket_count"),
        F.min("first_activity_at").alias("first_activity_at"), F.max("last_activity_at").alias("last_activity_at"),
    )
    agents = users.filter(F.col("role").isin("agent", "admin")).select("source_relation", "user_id", F.col("name").alias("agent_name"))
    return days.join(agents, ["source_relation", "user_id"]).select(
        *day, "agent_name", *sums, "chat_count", "ticket_count", "first_activity_at", "last_activity_at"
    )


def _moves(changes: DataFrame, value: str, busy: DataFrame | None) -> DataFrame:
    """The changes whose ``value``, never null here, differs from the one
    before, with that row's value in ``_from``."""
    d = with_looks(changes, K, CHANGE_ORDER, {"_from": LastSet(F.col(value))}, busy, minute_of("updated"))
    return d.filter(~F.col("_from").eqNullSafe(F.col(value)))


def transfer_flows(changes: DataFrame, groups: DataFrame, busy: DataFrame | None = None) -> DataFrame:
    """Transfers between support groups per month: how many, of how many
    tickets, how many of them back to an earlier group, and how long tickets
    had stayed. Assignments that are empty or no number are skipped. ``busy``
    names tickets with very many changes, here and below."""
    to = F.expr("try_cast(value as bigint)")
    assigned = changes.filter(F.col("field_name") == "group_id").select(*K, *CHANGE_ORDER, to.alias("to_group_id"))
    stays = _moves(assigned.filter(F.col("to_group_id").isNotNull()), "to_group_id", busy)
    minute = minute_of("updated")
    stays = with_looks(stays, K, CHANGE_ORDER, {"_since": LastSet(F.col("updated"))}, busy, minute)
    stays = with_looks(stays, [*K, "to_group_id"], CHANGE_ORDER, {"_earlier": LastSet(F.col("updated"))}, busy, minute)
    transfers = stays.filter(F.col("_from").isNotNull()).select(
        *K, F.to_date(F.date_trunc("month", "updated")).alias("transfer_month"), F.col("_from").alias("from_group_id"), "to_group_id",
        F.col("_earlier").isNotNull().alias("_returns"), fractional_minutes("_since", "updated").alias("_stay"),
    )
    flow = ["source_relation", "transfer_month", "from_group_id", "to_group_id"]
    counts = transfers.groupBy(*flow).agg(
        F.count(F.lit(1)).alias("transfer_count"), F.countDistinct("ticket_id").alias("ticket_count"),
        F.count_if("_returns").alias("return_count"),
    )
    d = counts.join(exact_median(transfers, flow, "_stay", "median_stay_minutes"), flow)
    names = groups.groupBy("source_relation", "id").agg(F.max_by("name", F.struct("synced_at", "name")).alias("name"))
    for side in ("from", "to"):
        named = names.select("source_relation", F.col("id").alias(f"{side}_group_id"), F.col("name").alias(f"{side}_group_name"))
        d = d.join(named, ["source_relation", f"{side}_group_id"], "left")
    return d.select(*flow, "from_group_name", "to_group_name", "transfer_count", "ticket_count", "return_count", "median_stay_minutes")


def lifecycle_paths(tickets: DataFrame, changes: DataFrame, busy: DataFrame | None = None) -> DataFrame:
    """The routes that solved and closed tickets took through the statuses,
    per type and priority: how many took each, their share, and the median time
    from the first status to the last. Equal neighbours count as one status.
    A ticket's path is one text, however long."""
    statuses = changes.filter((F.col("field_name") == "status") & F.col("value").isNotNull()).select(*K, *CHANGE_ORDER)
    finished = tickets.filter(F.col("status").isin(*SOLVED)).select(
        *K, F.struct(F.lower(F.trim("type")).alias("ticket_type"), "priority").alias("_kind")
    )
    steps = _moves(statuses, "value", busy).groupBy(*K).agg(
        F.array_sort(F.collect_list(F.struct("updated", "value"))).alias("_steps"),
        F.min("updated").alias("_first"), F.max("updated").alias("_last"),
    )
    walked = steps.join(finished, K).select(
        "source_relation", "_kind", F.array_join("_steps.value", " > ").alias("path"), fractional_minutes("_first", "_last").alias("_minutes")
    )
    route = ["source_relation", "_kind", "path"]
    counts = walked.groupBy(*route).agg(F.count(F.lit(1)).alias("ticket_count"))
    totals = counts.groupBy("source_relation", "_kind").agg(F.sum("ticket_count").alias("_all"))
    medians = exact_median(walked, route, "_minutes", "median_minutes")
    return counts.join(totals, ["source_relation", "_kind"]).join(medians, route).select(
        "source_relation", "_kind.ticket_type", "_kind.priority", "path", "ticket_count",
        (F.col("ticket_count") / F.col("_all")).alias("path_share"), "median_minutes",
    )


def tag_trends(tickets: DataFrame, tags: DataFrame, window_days: int = 28, factor: float = 3.0, min_tickets: int = 5) -> DataFrame:
    """New tickets per tag and UTC day against the ``window_days`` days before.

    A day is a spike if it has at least ``min_tickets`` tickets and more than
    the mean of those days plus ``factor`` standard deviations. Days without
    tickets count as 0. In an account's first ``window_days`` days nothing is
    known as usual, and nothing is a spike.
    """
    created = tickets.select(*K, F.to_date("created_at").alias("created_date"))
    first = created.groupBy("source_relation").agg(F.min("created_date").alias("_first"))
    tagged = tags.filter(F.col("tag").isNotNull()).select(*K, F.lower(F.trim("tag")).alias("tag")).distinct()
    days = tagged.join(created, K).groupBy("source_relation", "tag", "created_date").agg(F.count(F.lit(1)).alias("ticket_count"))
    before = Window.partitionBy("source_relation", "tag").orderBy(F.unix_date("created_date")).rangeBetween(-window_days, -1)
    count = F.col("ticket_count").cast("double")
    total, squares = (F.coalesce(F.sum(c).over(before), F.lit(0.0)) for c in (count, count * count))
    known = F.date_diff("created_date", "_first") >= window_days
    d = days.select("*", total.alias("_total"), squares.alias("_squares")).join(first, "source_relation").select(
        "source_relation", "tag", "created_date", "ticket_count",
        F.when(known, F.col("_total") / window_days).alias("usual_count"),
        F.when(known, F.sqrt(F.greatest(window_days * F.col("_squares") - F.col("_total") * F.col("_total"), F.lit(0.0))) / window_days).alias("usual_deviation"),
    )
    spike = (F.col("ticket_count") >= min_tickets) & (F.col("ticket_count") > F.col("usual_count") + factor * F.col("usual_deviation"))
    return d.withColumn("is_spike", F.coalesce(spike, F.lit(False)))
