"""Staging: rename, cast and conform landed rows.

Staged tables keep every landed row, soft-deleted ones included; the flag
``is_deleted`` becomes a plain boolean (null means live).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.ordering import is_not_true, is_true
from deskpulse.settings import PassthroughColumn
from deskpulse.sources.readers import apply_passthrough


def stage_tickets(raw: DataFrame, passthrough: tuple[PassthroughColumn, ...] = ()) -> DataFrame:
    """One row per landed ticket row, keyed by (source_relation, ticket_id)."""
    base = [
        F.col("source_relation"),
        F.col("id").alias("ticket_id"),
        F.col("created_at"),
        F.col("updated_at"),
        F.col("status"),
        F.col("priority"),
        F.col("type"),
        F.col("subject"),
        F.col("requester_id"),
        F.col("submitter_id"),
        F.col("assignee_id"),
        F.col("group_id"),
        F.col("organization_id"),
        F.col("via_channel").alias("created_channel"),
        is_true("is_deleted").alias("is_deleted"),
    ]
    return apply_passthrough(raw, base, passthrough)


def ticket_context(raw: DataFrame) -> DataFrame:
    """Staged tickets with the extra columns later jobs need, one row per
    (source_relation, ticket_id). Landed copies of a ticket are identical,
    so keeping one of them is exact."""
    return raw.select(
        "source_relation",
        F.col("id").alias("ticket_id"),
        "created_at",
        "updated_at",
        "due_at",
        "status",
        "priority",
        "type",
        "subject",
        "description",
        "requester_id",
        "submitter_id",
        "assignee_id",
        "group_id",
        "organization_id",
        "brand_id",
        "ticket_form_id",
        "problem_id",
        "external_id",
        "recipient",
        "url",
        "is_public",
        F.col("via_channel").alias("created_channel"),
        is_true("is_deleted").alias("is_deleted"),
    ).dropDuplicates(["source_relation", "ticket_id"])


def stage_users(
    raw: DataFrame,
    criteria: str | None = None,
    passthrough: tuple[PassthroughColumn, ...] = (),
) -> DataFrame:
    """One row per landed user row. With ``criteria`` (a SQL predicate over
    user columns), a user who is neither admin nor agent and matches it is
    treated as an agent."""
    role = F.col("role")
    if criteria:
        admin_or_agent = F.coalesce(role.isin("admin", "agent"), F.lit(False))
        role = F.when(~admin_or_agent & F.coalesce(F.expr(criteria), F.lit(False)), F.lit("agent")).otherwise(role)
    base = [
        F.col("source_relation"),
        F.col("id").alias("user_id"),
        F.col("name"),
        F.col("email"),
        role.alias("role"),
        F.col("active").alias("is_active"),
        F.col("suspended").alias("is_suspended"),
        F.col("organization_id"),
        F.col("time_zone"),
        F.col("locale"),
        F.col("created_at"),
        F.col("last_login_at"),
        is_true("is_deleted").alias("is_deleted"),
    ]
    return apply_passthrough(raw, base, passthrough)


def user_context(raw: DataFrame, criteria: str | None = None) -> DataFrame:
    """Staged users with the extra columns later jobs need, one row per
    (source_relation, user_id)."""
    staged = stage_users(raw, criteria)
    extra = raw.select(
        "source_relation",
        F.col("id").alias("user_id"),
        "external_id",
        "phone",
        "ticket_restriction",
        "updated_at",
    )
    return staged.join(extra, ["source_relation", "user_id"], "left").dropDuplicates(["source_relation", "user_id"])


def stage_comments(raw: DataFrame) -> DataFrame:
    """One row per landed comment row; bodies are kept exactly as landed."""
    return raw.select(
        "source_relation",
        F.col("id").alias("comment_id"),
        "ticket_id",
        "user_id",
        F.col("created").alias("created_at"),
        "body",
        F.col("public").alias("is_public"),
        F.col("facebook_comment").alias("is_facebook_comment"),
        F.col("tweet").alias("is_tweet"),
        F.col("voice_comment").alias("is_voice_comment"),
        is_true("is_deleted").alias("is_deleted"),
    )


def stage_organizations(raw: DataFrame, passthrough: tuple[PassthroughColumn, ...] = ()) -> DataFrame:
    base = [
        F.col("source_relation"),
        F.col("id").alias("organization_id"),
        F.col("name").alias("organization_name"),
        F.col("details"),
        F.col("external_id"),
        F.col("created_at"),
        F.col("updated_at"),
    ]
    return apply_passthrough(raw, base, passthrough)


def live_groups(raw: DataFrame) -> DataFrame:
    """Agent groups that are not soft-deleted."""
    return raw.filter(is_not_true("is_deleted")).select(
        "source_relation", F.col("id").alias("group_id"), F.col("name").alias("group_name")
    )


def live_brands(raw: DataFrame) -> DataFrame:
    return raw.filter(is_not_true("is_deleted")).select(
        "source_relation", F.col("id").alias("brand_id"), F.col("name").alias("brand_name"),
        "brand_url", "subdomain", F.col("active").alias("is_active"),
    )


def stage_chat_events(raw: DataFrame) -> DataFrame:
    """Chat events with a human actor: trigger and system actors, bare
    ``agent:`` prefixes and empty actors are dropped, and the ``agent:``
    prefix is stripped so the actor becomes a user id."""
    actor = F.col("actor_id")
    keep = (
        actor.isNotNull()
        & (F.trim(actor) != "")
        & ~actor.isin("__trigger", "__system", "agent:")
    )
    return raw.filter(keep).select(
        "source_relation",
        "chat_id",
        "ticket_id",
        F.expr("try_cast(regexp_replace(actor_id, '^agent:', '') as bigint)").alias("actor_id"),
        "created_at",
        "type",
        "message",
    )
