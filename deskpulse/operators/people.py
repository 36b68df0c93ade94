"""Dimensions: ticket attributes, users, organizations, forms and role
history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.keys import with_lookup
from deskpulse.functions.ordering import TICKET_KEY, is_not_true
from deskpulse.functions.time import ts

K = list(TICKET_KEY)
INTERNAL_ROLES = ("agent", "admin")


def _joined_sorted(col: str, sep: str = ", "):
    """Values of ``col`` sorted by code point, repeats kept, joined; null
    when there are none."""
    values = F.array_sort(F.collect_list(col))
    return F.when(F.size(values) > 0, F.array_join(values, sep))


def ticket_attributes(tickets: DataFrame, tags: DataFrame, brands: DataFrame | None = None) -> DataFrame:
    """Per ticket: its tags joined into one string, the incident flag and,
    when brands are given, the brand name."""
    tag_lists = tags.groupBy(*K).agg(_joined_sorted("tag").alias("ticket_tags"))
    d = tickets.select(*K, "type", "brand_id").join(tag_lists, K, "left")
    d = d.withColumn("is_incident", F.coalesce(F.lower("type") == "incident", F.lit(False)))
    if brands is not None:
        b = brands.select("source_relation", "brand_id", F.col("brand_name").alias("ticket_brand_name")).dropDuplicates(
            ["source_relation", "brand_id"]
        )
        d = d.join(b, ["source_relation", "brand_id"], "left")
    else:
        d = d.withColumn("ticket_brand_name", F.lit(None).cast("string"))
    return d.select(*K, "ticket_tags", "is_incident", "ticket_brand_name")


def user_profiles(users: DataFrame, user_tags: DataFrame | None = None) -> DataFrame:
    """Per user: the internal-role flag and the user's tags (null without a
    tag table)."""
    d = users.withColumn("is_internal_role", F.coalesce(F.col("role").isin(*INTERNAL_ROLES), F.lit(False)))
    if user_tags is not None:
        t = user_tags.groupBy("source_relation", "user_id").agg(_joined_sorted("tag").alias("user_tags"))
        d = d.join(t, ["source_relation", "user_id"], "left")
    else:
        d = d.withColumn("user_tags", F.lit(None).cast("string"))
    return d


def organization_profiles(
    organizations: DataFrame, org_tags: DataFrame | None = None, domains: DataFrame | None = None
) -> DataFrame:
    """Per organization: its tags and domain names joined into strings.
    The two lists are aggregated separately so they do not multiply."""
    d = organizations
    if org_tags is not None:
        t = org_tags.groupBy("source_relation", "organization_id").agg(_joined_sorted("tag").alias("organization_tags"))
        d = d.join(t, ["source_relation", "organization_id"], "left")
    else:
        d = d.withColumn("organization_tags", F.lit(None).cast("string"))
    if domains is not None:
        n = domains.groupBy("source_relation", "organization_id").agg(_joined_sorted("domain_name").alias("domain_names"))
        d = d.join(n, ["source_relation", "organization_id"], "left")
    else:
        d = d.withColumn("domain_names", F.lit(None).cast("string"))
    return d


def updater_profiles(users: DataFrame, organizations: DataFrame, labels: DataFrame) -> DataFrame:
    """What the history can say about who made a change: one row per user with
    thirteen attributes. The organization is null if it is unknown, as are its
    tags and domains."""
    own = joined_labels(labels, "user_tag", "user_id", "updater_user_tags")
    places = organizations.select("source_relation", "organization_id").distinct()
    places = places.join(
        joined_labels(labels, "organization_tag", "organization_id", "updater_organization_organization_tags"), ["source_relation", "organization_id"], "left"
    ).join(joined_labels(labels, "domain_name", "organization_id", "updater_organization_domain_names"), ["source_relation", "organization_id"], "left")
    d = users.join(own, ["source_relation", "user_id"], "left")
    d = with_lookup(d, places.withColumn("updater_organization_id", F.col("organization_id")), "organization_id", "user_id")
    first, last = ("user_id", "name", "role", "email", "external_id", "locale", "is_active"), ("last_login_at", "time_zone")
    return d.select(
        "source_relation", *[F.col(c).alias(f"updater_{c}") for c in first], "updater_user_tags",
        *[F.col(c).alias(f"updater_{c}") for c in last], "updater_organization_id",
        "updater_organization_domain_names", "updater_organization_organization_tags",
    )


def latest_forms(form_history: DataFrame) -> DataFrame:
    """The newest live version of each ticket form, by update time. Forms
    whose versions are all deleted are left out."""
    live = form_history.filter(is_not_true("is_deleted"))
    newest = live.groupBy("source_relation", "ticket_form_id").agg(F.max(F.struct("updated_at", "name")).alias("_f"))
    return newest.select("source_relation", "ticket_form_id", F.col("_f.name").alias("ticket_form_name"), "_f.updated_at")


def role_change_events(audit_log: DataFrame) -> DataFrame:
    """Changes of users' support roles in the audit log: ``old`` and ``new``,
    lower-cased. One entry can report several, one per line; lines end at a
    line break or at the characters ``\\n``. ``created_at, id, line`` is their
    order. Lines that change nothing are left out."""
    lines = audit_log.filter(F.col("source_type") == "user").select(
        "source_relation", F.col("source_id").alias("user_id"), "created_at", "id",
        F.posexplode(F.split(F.lower("change_description"), r"\r?\n|\\n")).alias("line", "_text"),
    )
    pattern = r"support role changed from (.*?) to (.*)"
    old, new = (F.trim(F.regexp_extract("_text", pattern, i)) for i in (1, 2))
    changes = lines.filter(F.col("_text").rlike(pattern) & (old != new))
    return changes.select("source_relation", "user_id", "created_at", "id", "line", old.alias("old"), new.alias("new"))


def role_history(
    users: DataFrame, role_changes: DataFrame, as_of: dt.datetime, internal_users: DataFrame | None = None
) -> DataFrame:
    """Each user's role over time.

    The role before the first change runs from the user's creation (or
    1970-01-01), each new role to the next change or ``as_of``. Of changes at
    one instant the last counts. Users without a change keep their current
    role. Internal means neither 'end-user' nor 'not set'; where a rule names
    further ``internal_users``, it means agent, admin or one of them.
    """
    keys = ["source_relation", "user_id"]
    epoch, now = ts(dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)), ts(as_of)
    order = Window.partitionBy(*keys).orderBy("created_at", "id", "line")
    changes = role_changes.select(
        *keys, "old", F.col("new").alias("role"), F.col("created_at").alias("valid_starting_at"),
        F.row_number().over(order).alias("_n"), F.lead("created_at").over(order).alias("_next"),
    )
    first = changes.filter(F.col("_n") == 1).select(*keys, "old", F.col("valid_starting_at").alias("_changed_at"))
    spans = users.select(*keys, "role", "created_at").join(first, keys, "full").select(
        *keys, F.when(F.col("_changed_at").isNull(), F.col("role")).otherwise(F.col("old")).alias("role"),
        F.coalesce("created_at", epoch).alias("valid_starting_at"), F.coalesce("_changed_at", now).alias("valid_ending_at"),
    )
    later = changes.filter(F.col("_next").isNull() | (F.col("_next") > F.col("valid_starting_at")))
    spans = spans.unionByName(later.select(*keys, "role", "valid_starting_at", F.coalesce("_next", now).alias("valid_ending_at")))
    if internal_users is None:
        return spans.withColumn("is_internal_role", F.coalesce(~F.col("role").isin("end-user", "not set"), F.lit(False)))
    named = internal_users.select(*keys, F.lit(True).alias("_named")).distinct()
    internal = F.coalesce(F.col("role").isin(*INTERNAL_ROLES), F.lit(False)) | F.col("_named").isNotNull()
    return spans.join(named, keys, "left").withColumn("is_internal_role", internal).drop("_named")


def role_logs(users: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Per user, ``role_log``: the current role and the logged changes of the
    support role in order (a handful per user), for :func:`role_at`."""
    changes = role_change_events(audit_log).groupBy("source_relation", "user_id").agg(
        F.array_sort(F.collect_list(F.struct("created_at", "id", "line", "old", "new"))).alias("changes")
    )
    return users.select("source_relation", "user_id", "role").join(changes, ["source_relation", "user_id"], "left").select(
        "source_relation", "user_id", F.struct("role", "changes").alias("role_log")
    )


def role_at(time: str, role_log: str = "role_log") -> Column:
    """The role at ``time``: that of the last change by then, before the first
    change the role it replaced, and without changes the current role."""
    changes = F.col(f"{role_log}.changes")
    made = F.filter(changes, lambda c: c["created_at"] <= F.col(time))
    return (
        F.when(changes.isNull(), F.col(f"{role_log}.role"))
        .when(F.size(made) > 0, F.try_element_at(made, F.lit(-1))["new"])
        .otherwise(changes[0]["old"])
    )


def roles_at_creation(tickets: DataFrame, logs: DataFrame) -> DataFrame:
    """Roles of each ticket's requester, submitter and assignee when the
    ticket was created; null for unknown users."""
    d = tickets.select(*K, "created_at", "requester_id", "submitter_id", "assignee_id")
    for person in ("requester", "submitter", "assignee"):
        d = with_lookup(d, logs.withColumnRenamed("user_id", f"{person}_id"), f"{person}_id")
        d = d.withColumn(f"{person}_role", role_at("created_at")).drop("role_log")
    return d.select(*K, "requester_role", "submitter_role", "assignee_role")


def live_labels(labels: DataFrame, kind: str) -> DataFrame:
    """The labels of one kind that are not soft-deleted."""
    return labels.filter((F.col("kind") == kind) & is_not_true("is_deleted"))


def joined_labels(labels: DataFrame, kind: str, id_column: str, name: str) -> DataFrame:
    """The live labels of one kind (tags or mail domains) per user or
    organization, sorted and joined into one string."""
    return live_labels(labels, kind).groupBy("source_relation", id_column).agg(_joined_sorted("label").alias(name))


def newest_labels(labels: DataFrame, kind: str, name: str) -> DataFrame:
    """The newest live name of each brand or ticket form (``kind``)."""
    return live_labels(labels, kind).groupBy("source_relation", f"{kind}_id").agg(F.max_by("label", F.struct("updated_at", "id")).alias(name))
