"""Jobs on the sources that only some connections land: the audit log, chats,
labels and SLA policy versions."""

from __future__ import annotations

from deskpulse.plans import jobs
from deskpulse.settings import Settings
from tests.tables import t, write_tables

ACCOUNT = {"source_relation": "acme"}


def user(i, role):
    return {**ACCOUNT, "id": i, "role": role, "email": f"user{i}@acme.example", "created_at": t("2023-01-01 00:00")}


def role_change(i, user_id, at, text):
    return {**ACCOUNT, "id": i, "source_type": "user", "source_id": user_id, "created_at": t(at), "change_description": text}


def test_roles_over_time(spark, scratch):
    folder = write_tables(spark, scratch, {
        "users": [user(1, "admin"), user(2, "end-user"), user(3, None)],
        "audit_log": [
            role_change(1, 1, "2024-01-05 00:00", "Locale changed\\nSupport role changed from end-user to Agent\\n"),
            role_change(2, 1, "2024-02-05 00:00", "Support role changed from Agent to Agent\nSupport role changed from Agent to Admin\n"),
        ],
    })

    def spans(settings):
        rows = jobs.role_history(spark, folder, settings).orderBy("user_id", "valid_starting_at").collect()
        return [(r.user_id, r.role, str(r.valid_starting_at.date()), str(r.valid_ending_at.date()), r.is_internal_role) for r in rows]

    as_of = t("2024-04-01 00:00")
    expected = [
        (1, "end-user", "2023-01-01", "2024-01-05", False),
        (1, "agent", "2024-01-05", "2024-02-05", True),
        (1, "admin", "2024-02-05", "2024-04-01", True),
        (2, "end-user", "2023-01-01", "2024-04-01", False),
        (3, None, "2023-01-01", "2024-04-01", False),
    ]
    assert spans(Settings(as_of=as_of)) == expected
    named = spans(Settings(as_of=as_of, internal_user_criteria="email like 'user2@%'"))
    assert [s[4] for s in named] == [False, True, True, True, False]


def label(i, kind, text, at="2024-01-01 00:00", **more):
    return {**ACCOUNT, "id": i, "kind": kind, "label": text, "updated_at": t(at), **more}


def test_forms_and_organization_labels(spark, scratch):
    folder = write_tables(spark, scratch, {
        "organization": [{**ACCOUNT, "id": 7, "name": "Globex"}, {**ACCOUNT, "id": 8, "name": "Initech"}],
        "record_label": [
            label(1, "ticket_form", "Old", ticket_form_id=5),
            label(2, "ticket_form", "Live", "2024-01-02 00:00", ticket_form_id=5),
            label(3, "ticket_form", "Removed", "2024-01-03 00:00", ticket_form_id=5, is_deleted=True),
            label(4, "ticket_form", "Gone", ticket_form_id=6, is_deleted=True),
            label(5, "organization_tag", "vip", organization_id=7),
            label(6, "organization_tag", "eu", organization_id=7),
            label(7, "domain_name", "globex.example", organization_id=7),
        ],
    })
    forms = jobs.latest_forms(spark, folder).collect()
    assert [(r.ticket_form_id, r.ticket_form_name) for r in forms] == [(5, "Live")]
    rows = jobs.organization_profiles(spark, folder).orderBy("organization_id").collect()
    assert [(r.organization_tags, r.domain_names) for r in rows] == [("eu, vip", "globex.example"), (None, None)]


def event(chat, index, actor, kind="ChatMessage", ticket=1):
    return {**ACCOUNT, "chat_id": chat, "chat_index": index, "ticket_id": ticket, "actor_id": actor, "type": kind,
            "message": f"message {index}", "created_at": t("2024-01-01 00:00")}


def test_chats_become_comments(spark, scratch):
    # The chat turns are made up for this test.
    folder = write_tables(spark, scratch, {
        "users": [user(1, "agent"), user(2, "end-user")],
        "ticket_chat_event": [
            event(10, 1, "2"), event(10, 2, "agent:1", "chatmessage"), event(10, 3, "__system"), event(10, 4, "2", "ChatLeave"),
            event(11, 1, "2"), event(12, 1, "2", ticket=None),
        ],
    })
    rows = jobs.chat_comments(spark, folder).orderBy("chat_id", "body").collect()
    assert [(r.chat_id, r.user_id, r.body, r.is_public) for r in rows] == [
        (10, 2, "message 1", True), (10, 1, "message 2", True), (11, 2, "message 1", True),
    ]
    assert {(r.chat_session_count, r.agent_chat_session_count, r.end_user_chat_session_count) for r in rows} == {(2, 1, 2)}


def test_policy_target_versions(spark, scratch):
    def version(at, target, metric="first_reply_time"):
        return {**ACCOUNT, "sla_policy_id": 1, "sla_policy_name": "Gold", "sla_policy_updated_at": t(at), "metric": metric,
                "priority": "High", "target": target, "business_hours": True}

    folder = write_tables(spark, scratch, {"sla_policy_metric_history": [
        version("2024-01-01 00:00", 60), version("2024-02-01 00:00", 30, "First_Reply_Time"), version("2024-02-01 00:00", 30),
    ]})
    rows = jobs.sla_target_versions(spark, folder).orderBy("valid_starting_at").collect()
    assert [(r.metric, r.priority, r.target, r.is_most_recent_record) for r in rows] == [
        ("first_reply_time", "high", 60, False), ("first_reply_time", "high", 30, True),
    ]
    assert rows[0].valid_ending_at == rows[1].valid_starting_at
