"""Declared schemas of the landed helpdesk source tables.

Sources are read with these schemas, never by inference. A column the
landed file lacks is added as a typed null, so configuration alone decides
the shape of every output.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_B = T.BooleanType()
_TS = T.TimestampType()
_D = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "ticket": _schema(
        ("id", _L), ("source_relation", _S), ("created_at", _TS), ("updated_at", _TS),
        ("due_at", _TS), ("status", _S), ("priority", _S), ("type", _S), ("subject", _S),
        ("description", _S), ("requester_id", _L), ("submitter_id", _L), ("assignee_id", _L),
        ("group_id", _L), ("organization_id", _L), ("brand_id", _L), ("ticket_form_id", _L),
        ("problem_id", _L), ("external_id", _S), ("recipient", _S), ("via_channel", _S),
        ("url", _S), ("is_public", _B), ("is_deleted", _B), ("synced_at", _TS),
    ),
    "ticket_field_history": _schema(
        ("ticket_id", _L), ("source_relation", _S), ("field_name", _S), ("value", _S),
        ("updated", _TS), ("user_id", _L), ("synced_at", _TS),
    ),
    "ticket_comment": _schema(
        ("id", _L), ("source_relation", _S), ("ticket_id", _L), ("user_id", _L),
        ("created", _TS), ("body", _S), ("public", _B), ("facebook_comment", _B),
        ("tweet", _B), ("voice_comment", _B), ("is_deleted", _B), ("synced_at", _TS),
    ),
    "ticket_tag": _schema(
        ("ticket_id", _L), ("source_relation", _S), ("tag", _S), ("synced_at", _TS),
    ),
    "ticket_schedule": _schema(
        ("ticket_id", _L), ("schedule_id", _L), ("source_relation", _S), ("created_at", _TS),
        ("synced_at", _TS),
    ),
    "users": _schema(
        ("id", _L), ("source_relation", _S), ("external_id", _S), ("name", _S), ("email", _S),
        ("phone", _S), ("role", _S), ("time_zone", _S), ("locale", _S),
        ("ticket_restriction", _S), ("active", _B), ("suspended", _B), ("organization_id", _L),
        ("created_at", _TS), ("updated_at", _TS), ("last_login_at", _TS), ("is_deleted", _B),
        ("synced_at", _TS),
    ),
    "organization": _schema(
        ("id", _L), ("source_relation", _S), ("name", _S), ("details", _S), ("external_id", _S),
        ("created_at", _TS), ("updated_at", _TS), ("synced_at", _TS),
    ),
    "agent_group": _schema(
        ("id", _L), ("source_relation", _S), ("name", _S), ("is_deleted", _B),
        ("created_at", _TS), ("synced_at", _TS),
    ),
    "schedule": _schema(
        ("id", _L), ("source_relation", _S), ("name", _S), ("time_zone", _S),
        ("start_time", _I), ("end_time", _I), ("created_at", _TS), ("is_deleted", _B),
        ("synced_at", _TS),
    ),
    "schedule_holiday": _schema(
        ("id", _L), ("schedule_id", _L), ("source_relation", _S), ("name", _S),
        ("start_date", _D), ("end_date", _D), ("is_deleted", _B), ("synced_at", _TS),
    ),
    "time_zone": _schema(
        ("time_zone", _S), ("standard_offset", _S), ("synced_at", _TS),
    ),
    "daylight_time": _schema(
        ("time_zone", _S), ("year", _I), ("daylight_start_utc", _TS), ("daylight_end_utc", _TS),
        ("daylight_offset", _I), ("synced_at", _TS),
    ),
    # Optional sources: not every connection lands them.
    "organization_tag": _schema(
        ("organization_id", _L), ("source_relation", _S), ("tag", _S), ("synced_at", _TS),
    ),
    "domain_name": _schema(
        ("organization_id", _L), ("source_relation", _S), ("domain_name", _S), ("index", _I),
        ("synced_at", _TS),
    ),
    "user_tag": _schema(
        ("user_id", _L), ("source_relation", _S), ("tag", _S), ("synced_at", _TS),
    ),
    "brand": _schema(
        ("id", _L), ("source_relation", _S), ("name", _S), ("brand_url", _S),
        ("subdomain", _S), ("active", _B), ("is_deleted", _B), ("synced_at", _TS),
    ),
    # Tags and mail domains, brand names and form versions in one table.
    "record_label": _schema(
        ("id", _L), ("source_relation", _S), ("kind", _S), ("user_id", _L), ("organization_id", _L),
        ("brand_id", _L), ("ticket_form_id", _L), ("label", _S), ("updated_at", _TS),
        ("is_deleted", _B), ("synced_at", _TS),
    ),
    "ticket_form_history": _schema(
        ("id", _L), ("source_relation", _S), ("name", _S), ("display_name", _S),
        ("active", _B), ("created_at", _TS), ("updated_at", _TS), ("is_deleted", _B),
        ("synced_at", _TS),
    ),
    "audit_log": _schema(
        ("id", _L), ("source_relation", _S), ("action", _S), ("actor_id", _L),
        ("change_description", _S), ("created_at", _TS), ("source_id", _L),
        ("source_label", _S), ("source_type", _S), ("synced_at", _TS),
    ),
    "ticket_chat_event": _schema(
        ("chat_id", _L), ("source_relation", _S), ("ticket_id", _L), ("chat_index", _I),
        ("created_at", _TS), ("actor_id", _S), ("type", _S), ("message", _S), ("synced_at", _TS),
    ),
    "sla_policy_metric_history": _schema(
        ("sla_policy_id", _L), ("source_relation", _S), ("sla_policy_name", _S),
        ("sla_policy_updated_at", _TS), ("metric", _S), ("priority", _S), ("target", _L),
        ("business_hours", _B), ("synced_at", _TS),
    ),
}

# Tables every connection is expected to land. The others are optional.
REQUIRED_SOURCES = (
    "ticket", "ticket_field_history", "ticket_comment", "ticket_tag", "ticket_schedule",
    "users", "organization", "agent_group", "schedule", "schedule_holiday", "time_zone",
    "daylight_time",
)
