"""Conversations: who wrote each comment, customer waits and the agent
replies that end them, and comment counts per ticket."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.keys import with_lookup
from deskpulse.functions.ordering import TICKET_KEY, is_true
from deskpulse.functions.sequences import HighestOfAll, LastSet, TotalBefore, minute_of, with_looks
from deskpulse.functions.time import fractional_minutes
from deskpulse.operators.people import role_at

K = list(TICKET_KEY)

EXTERNAL = "external_comment"
INTERNAL = "internal_comment"
UNKNOWN = "unknown"


def user_roles(users: DataFrame) -> DataFrame:
    """The staged role of each user (``users`` holds one row per
    (source_relation, user_id), as the staged user context does)."""
    return users.select("source_relation", "user_id", "role")


def classify_comments(comments: DataFrame, users: DataFrame, busy: DataFrame | None = None) -> DataFrame:
    """Label each comment by its author's current role, then put it in
    sequence. Authors are looked up in the same account; comments of unknown
    authors are dropped. ``busy`` names tickets with very many comments, here
    and below."""
    roles = user_roles(users).withColumnRenamed("role", "author_role")
    d = comments.join(roles, ["source_relation", "user_id"], "inner")
    role = F.col("author_role")
    commenter_role = (
        F.when(role.isin("end-user", "not set"), F.lit(EXTERNAL))
        .when(role.isin("agent", "admin"), F.lit(INTERNAL))
        .otherwise(F.lit(UNKNOWN))
    )
    return sequence_comments(d.withColumn("commenter_role", commenter_role), busy)


def label_by_past_role(comments: DataFrame, roles: DataFrame, busy: DataFrame | None = None) -> DataFrame:
    """As :func:`classify_comments`, by the role the author had when they
    wrote the comment (``roles`` from ``people.role_logs``). Every role but
    those of customers is internal then, such as that of light agents."""
    d = with_lookup(comments, roles, "user_id").filter(F.col("role_log").isNotNull())
    role = role_at("created_at")
    label = (
        F.when(role.isNull(), F.lit(UNKNOWN)).when(role.isin("end-user", "not set"), F.lit(EXTERNAL)).otherwise(F.lit(INTERNAL))
    )
    return sequence_comments(d.withColumn("commenter_role", label), busy)


def sequence_comments(labelled: DataFrame, busy: DataFrame | None = None) -> DataFrame:
    """Attach the role of the previous public commenter to comments labelled
    with ``commenter_role``. Within a ticket, comments are ordered by time,
    then role, then id."""
    d = labelled.withColumn("_private", F.coalesce(~F.col("is_public"), F.lit(False)))
    looks = {
        "_prev_public": LastSet(F.when(is_true("is_public"), F.struct("commenter_role"))),
        "previous_internal_comment_count": TotalBefore(F.when(F.col("_private"), F.lit(1)).otherwise(F.lit(0))),
        "last_comment_at": HighestOfAll(F.col("created_at")),
    }
    d = with_looks(d, K, ["created_at", "commenter_role", "comment_id"], looks, busy, minute_of("created_at"))
    return d.select(
        *K,
        "comment_id",
        "user_id",
        "created_at",
        "is_public",
        "commenter_role",
        F.when(F.col("_private"), F.lit("non_public_comment"))
        .otherwise(F.when(F.col("_prev_public").isNull(), F.lit("first_comment")).otherwise(F.col("_prev_public.commenter_role")))
        .alias("previous_commenter_role"),
        "previous_internal_comment_count",
        "last_comment_at",
    )


CLASSIFY_COLUMNS = [
    "source_relation", "ticket_id", "comment_id", "created_at", "is_public", "commenter_role",
    "previous_commenter_role", "previous_internal_comment_count", "last_comment_at",
]


def reply_pairs(classified: DataFrame, tickets: DataFrame, busy: DataFrame | None = None) -> DataFrame:
    """Pair each customer wait with the agent reply that ends it.

    A wait opens at the ticket's first public comment and at each public
    external comment that does not follow another external one. Its reply is
    the earliest public internal comment strictly later than the opening;
    a first public comment that is internal and follows a private note is
    its own reply. The first wait is timed from ticket creation.
    """
    public = is_true("is_public")
    is_first_public = public & (F.col("previous_commenter_role") == "first_comment")
    opens = is_first_public | (
        public & (F.col("commenter_role") == EXTERNAL) & (F.col("previous_commenter_role") != EXTERNAL)
    )
    reply_candidate = public & (F.col("commenter_role") == INTERNAL)
    # At equal times replies sort before openings, so that an opening finds
    # only what comes strictly later.
    waits = classified.filter(opens).select(
        *K, "created_at", "commenter_role", "previous_commenter_role", "previous_internal_comment_count", "is_public",
        F.lit(True).alias("_opens"),
    )
    replies = classified.filter(reply_candidate).select(*K, "created_at", F.lit(False).alias("_opens"))
    reply = LastSet(F.when(~F.col("_opens"), F.col("created_at")), reverse=True)
    u = with_looks(
        waits.unionByName(replies, allowMissingColumns=True), K, ["created_at", "_opens"], {"_next_reply": reply}, busy, minute_of("created_at")
    )
    d = u.filter("_opens")
    self_reply = is_first_public & (F.col("commenter_role") == INTERNAL) & (F.col("previous_internal_comment_count") > 0)
    reply_at = F.when(self_reply, F.col("created_at")).otherwise(F.col("_next_reply"))
    d = d.select(
        *K,
        F.col("created_at").alias("end_user_comment_created_at"),
        reply_at.alias("agent_responded_at"),
        is_first_public.alias("is_first_comment"),
    )
    d = d.join(tickets.select(*K, F.col("created_at").alias("_ticket_created_at")), K, "left")
    start = F.when(F.col("is_first_comment"), F.col("_ticket_created_at")).otherwise(F.col("end_user_comment_created_at"))
    return d.select(
        *K,
        "end_user_comment_created_at",
        "agent_responded_at",
        "is_first_comment",
        fractional_minutes(start, F.col("agent_responded_at")).alias("reply_time_calendar_minutes"),
    )


def reply_time_calendar(pairs: DataFrame) -> DataFrame:
    """First reply time and total reply time per ticket, in calendar minutes."""
    return pairs.groupBy(*K).agg(
        F.max(F.when(F.col("is_first_comment"), F.col("reply_time_calendar_minutes"))).alias(
            "first_reply_time_calendar_minutes"
        ),
        F.sum("reply_time_calendar_minutes").alias("total_reply_time_calendar_minutes"),
    )


def comment_counts(classified: DataFrame) -> DataFrame:
    """Seven comment counts per ticket."""
    return classified.groupBy(*K).agg(*_seven_counts())


def _seven_counts() -> list[Column]:
    public = is_true("is_public")
    private = F.col("is_public") == F.lit(False)
    internal = F.col("commenter_role") == INTERNAL
    external = F.col("commenter_role") == EXTERNAL

    def n(cond):
        return F.count_if(F.coalesce(cond, F.lit(False)))

    return [
        n(public & internal).alias("count_public_agent_comments"),
        n(internal).alias("count_agent_comments"),
        n(external).alias("count_end_user_comments"),
        n(public).alias("count_public_comments"),
        n(private).alias("count_internal_comments"),
        F.count(F.lit(1)).alias("total_comments"),
        n(public & internal & (F.col("previous_commenter_role") != "first_comment")).alias("count_agent_replies"),
    ]


def conversation_metrics(classified_with_authors: DataFrame) -> DataFrame:
    """Comment counts plus handoffs (distinct internal authors) and the
    one-touch / two-touch flags."""
    counts = comment_counts(classified_with_authors)
    handoffs = classified_with_authors.groupBy(*K).agg(
        F.countDistinct(F.when(F.col("commenter_role") == INTERNAL, F.col("user_id"))).alias("count_ticket_handoffs")
    )
    d = counts.join(handoffs, K, "inner")
    return d.withColumn(
        "is_one_touch_resolution", F.col("count_public_agent_comments") == 1
    ).withColumn("is_two_touch_resolution", F.col("count_public_agent_comments") == 2)


def agent_replies(comments: DataFrame, users: DataFrame) -> DataFrame:
    """Public comments written by agents or admins: candidate replies for
    reply SLAs."""
    roles = user_roles(users).filter(F.col("role").isin("agent", "admin"))
    return (
        comments.filter(is_true("is_public"))
        .join(roles, ["source_relation", "user_id"], "inner")
        .select(*K, "comment_id", F.col("created_at").alias("reply_at"), "role")
    )


def past_agent_replies(comments: DataFrame, roles: DataFrame) -> DataFrame:
    """As :func:`agent_replies`, by the role the author had when they replied
    (``roles`` from ``people.role_logs``)."""
    d = with_lookup(comments.filter(is_true("is_public")), roles, "user_id").withColumn("role", role_at("created_at"))
    return d.filter(~F.col("role").isin("end-user", "not set")).select(*K, "comment_id", F.col("created_at").alias("reply_at"), "role")


def chat_messages(chat_events: DataFrame) -> DataFrame:
    """Chat messages attached to their ticket, shaped like public comments.

    ``chat_events`` are staged events (human actors only). Only events of
    type ``chatmessage`` (any case) count, and only in chats with a ticket.
    """
    return chat_events.filter((F.lower("type") == "chatmessage") & F.col("ticket_id").isNotNull()).select(
        "source_relation",
        "ticket_id",
        "chat_id",
        F.col("actor_id").alias("user_id"),
        "created_at",
        F.col("message").alias("body"),
        F.lit(True).alias("is_public"),
    )


def chat_session_counts(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Comment-style counts over chat sessions: each chat counts once per
    kind, for whichever roles took part in it."""
    roles = user_roles(users)
    d = messages.join(roles, ["source_relation", "user_id"], "left")
    internal = F.coalesce(F.col("role").isin("agent", "admin"), F.lit(False))
    external = F.coalesce(F.col("role").isin("end-user", "not set"), F.lit(False))
    sessions = d.groupBy(*K, "chat_id").agg(
        F.bool_or(internal).alias("_has_agent"),
        F.bool_or(external).alias("_has_end_user"),
    )
    return sessions.groupBy(*K).agg(
        F.count_if("_has_agent").alias("count_public_agent_comments"),
        F.count_if("_has_agent").alias("count_agent_comments"),
        F.count_if("_has_end_user").alias("count_end_user_comments"),
        F.count(F.lit(1)).alias("count_public_comments"),
        F.lit(0).cast("bigint").alias("count_internal_comments"),
        F.count(F.lit(1)).alias("total_comments"),
        F.count_if("_has_agent").alias("count_agent_replies"),
    )


def with_chat_messages(comments: DataFrame, chat_events: DataFrame) -> DataFrame:
    """Comments and the messages of live chats as one feed.

    Messages count as public comments of the actor, whose id may follow
    ``agent:``; other actors are nobody. ``comment_id`` becomes a struct that
    puts comments before messages of the same instant, and messages in the
    order of their chat. Messages of chats without a ticket are left out.
    """
    actor = F.expr("try_cast(regexp_replace(actor_id, '^agent:', '') as bigint)")
    messages = chat_events.filter((F.lower("type") == "chatmessage") & F.col("ticket_id").isNotNull()).select(
        *K, F.struct("chat_id", F.col("chat_index").cast("bigint").alias("position")).alias("comment_id"),
        actor.alias("user_id"), "created_at", F.lit(True).alias("is_public"), F.col("message").alias("body"),
    )
    plain = comments.select(
        *K, F.struct(F.lit(None).cast("bigint").alias("chat_id"), F.col("comment_id").alias("position")).alias("comment_id"),
        "user_id", "created_at", "is_public", "body",
    )
    return plain.unionByName(messages)


def chat_comment_metrics(classified: DataFrame) -> DataFrame:
    """Comment counts, handoffs and touch flags over the feed of
    :func:`with_chat_messages`, once classified. A chat counts once in each
    count that any of its messages falls under."""
    chat = F.col("comment_id.chat_id")
    parts = classified.groupBy(*K, chat.alias("_chat")).agg(*_seven_counts(), F.max("created_at").alias("_last"))
    names = [c for c in parts.columns if c not in (*K, "_chat", "_last")]

    def total(name: str) -> Column:
        return F.sum(F.when(F.col("_chat").isNull(), F.col(name)).otherwise(F.least(F.col(name), F.lit(1)))).alias(name)

    counts = parts.groupBy(*K).agg(*[total(c) for c in names], F.max("_last").alias("last_comment_at"))
    handoffs = classified.groupBy(*K).agg(
        F.countDistinct(F.when(F.col("commenter_role") == INTERNAL, F.col("user_id"))).alias("count_ticket_handoffs")
    )
    touches = F.col("count_public_agent_comments")
    return counts.join(handoffs, K).select(
        *K, *names, "count_ticket_handoffs", "last_comment_at",
        (touches == 1).alias("is_one_touch_resolution"), (touches == 2).alias("is_two_touch_resolution"),
    )
