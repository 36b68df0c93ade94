"""SLA evaluation on a small hand-built ticket."""

from __future__ import annotations

import datetime as dt

import pytest

from deskpulse.plans import jobs
from deskpulse.settings import Settings
from tests.tables import UTC_ZONE, t, weekday_shifts, write_tables

ACCOUNT = "acme"


@pytest.fixture()
def paused_ticket(spark, scratch):
    """An agent-work SLA of 60 calendar minutes that runs 30 minutes, pauses
    while pending, and runs again until the ticket is solved."""
    changes = [
        ("status", "new", "2024-01-08 09:00"),
        ("agent_work_time", '{"minutes": 60, "in_business_hours": false}', "2024-01-08 09:00"),
        ("first_reply_time", '{"minutes": "30", "in_business_hours": false}', "2024-01-08 09:00"),
        ("sla_policy", " Standard ", "2024-01-08 09:00"),
        ("status", "pending", "2024-01-08 09:30"),
        ("status", "open", "2024-01-08 10:00"),
        ("status", "solved", "2024-01-08 11:00"),
    ]
    return write_tables(spark, scratch, {
        "ticket": [{"id": 5, "source_relation": ACCOUNT, "created_at": t("2024-01-08 09:00"), "status": "solved",
                    "priority": "high", "requester_id": 1}],
        "ticket_field_history": [
            {"ticket_id": 5, "source_relation": ACCOUNT, "field_name": f, "value": v, "updated": t(at)}
            for f, v, at in changes
        ],
        "users": [{"id": 1, "source_relation": ACCOUNT, "role": "end-user"},
                  {"id": 2, "source_relation": ACCOUNT, "role": "agent"}],
        "ticket_comment": [
            {"id": 1, "source_relation": ACCOUNT, "ticket_id": 5, "user_id": 1, "created": t("2024-01-08 09:00"), "public": True},
            {"id": 2, "source_relation": ACCOUNT, "ticket_id": 5, "user_id": 2, "created": t("2024-01-08 09:20"), "public": True},
        ],
        "schedule": weekday_shifts(1, 540, 1020),
        "time_zone": UTC_ZONE,
    })


def test_sla_events_read_targets_policy_and_priority(spark, paused_ticket):
    events = {r["metric"]: r for r in jobs.sla_events(spark, paused_ticket).collect()}
    assert set(events) == {"agent_work_time", "first_reply_time"}
    assert events["first_reply_time"]["target"] == 30
    assert events["agent_work_time"]["sla_policy_name"] == " Standard "
    assert events["agent_work_time"]["ticket_current_priority"] == "high"


def test_pausable_sla_breaches_after_the_pause(spark, paused_ticket):
    results = {r["metric"]: r for r in jobs.build_sla_results(spark, paused_ticket).collect()}
    work = results["agent_work_time"]
    assert work["sla_breach_at"] == dt.datetime(2024, 1, 8, 10, 30)
    assert work["is_sla_breach"] is True
    assert work["sla_elapsed_time"] == pytest.approx(90.0)


def test_reply_sla_met_by_the_first_agent_reply(spark, paused_ticket):
    results = {r["metric"]: r for r in jobs.build_sla_results(spark, paused_ticket).collect()}
    reply = results["first_reply_time"]
    assert reply["sla_breach_at"] == dt.datetime(2024, 1, 8, 9, 30)
    assert reply["is_sla_breach"] is False
    assert reply["sla_elapsed_time"] == pytest.approx(20.0)


def test_business_hours_pausable_sla_runs_only_in_working_time(spark, scratch):
    # Office hours Monday to Friday 09:00-17:00 UTC; the SLA applies on a
    # Friday at 16:30 with 60 working minutes: 30 on Friday, 30 on Monday.
    changes = [
        ("status", "new", "2024-01-05 16:30"),
        ("agent_work_time", '{"minutes": 60, "in_business_hours": true}', "2024-01-05 16:30"),
        ("status", "open", "2024-01-06 10:00"),
        ("status", "solved", "2024-01-08 12:00"),
    ]
    folder = write_tables(spark, scratch, {
        "ticket": [{"id": 6, "source_relation": ACCOUNT, "created_at": t("2024-01-05 16:30"), "status": "solved",
                    "priority": "normal"}],
        "ticket_field_history": [
            {"ticket_id": 6, "source_relation": ACCOUNT, "field_name": f, "value": v, "updated": t(at)}
            for f, v, at in changes
        ],
        "schedule": weekday_shifts(1, 540, 1020),
        "time_zone": UTC_ZONE,
    })
    work = {r["metric"]: r for r in jobs.build_sla_results(spark, folder).collect()}["agent_work_time"]
    assert work["sla_breach_at"] == dt.datetime(2024, 1, 8, 9, 30)
    assert work["is_sla_breach"] is True
    # Working minutes while the clock ran: Friday 16:30-17:00 and Monday 09:00-12:00.
    assert work["sla_elapsed_time"] == pytest.approx(210.0)
    spells = jobs.pausable_sla_business(spark, folder).collect()
    # Both running spells are kept, including the one that starts on a Saturday.
    assert any(r["start_time"] == dt.datetime(2024, 1, 6, 10, 0) for r in spells)


@pytest.mark.parametrize("name", ["build_sla_results", "build_sla_compliance", "reconcile_sla_counts", "reconcile_sla_minutes"])
def test_business_slas_of_busy_tickets_give_the_same_rows(spark, scratch, name):
    changes = [
        ("status", "new", "2024-01-05 16:30"),
        ("agent_work_time", '{"minutes": 60, "in_business_hours": true}', "2024-01-05 16:30"),
        ("requester_wait_time", '{"minutes": 300, "in_business_hours": true}', "2024-01-05 16:40"),
        ("agent_work_time", '{"minutes": 60, "in_business_hours": true}', "2024-01-08 09:30"),
        ("status", "hold", "2024-01-08 10:00"),
        ("status", "solved", "2024-01-09 12:00"),
    ]
    folder = write_tables(spark, scratch, {
        "ticket": [{"id": 6, "source_relation": ACCOUNT, "created_at": t("2024-01-05 16:30"), "status": "solved",
                    "requester_id": 1, "submitter_id": 1}],
        "users": [{"id": 1, "source_relation": ACCOUNT, "role": "end-user"}],
        "ticket_field_history": [
            {"ticket_id": 6, "source_relation": ACCOUNT, "field_name": f, "value": v, "updated": t(at)} for f, v, at in changes
        ],
        "schedule": weekday_shifts(1, 540, 1020),
        "time_zone": UTC_ZONE,
    })
    plain, spread = (getattr(jobs, name)(spark, folder, Settings(busy_ticket_rows=n)).collect() for n in (10**9, 2))
    assert sorted(map(str, plain)) == sorted(map(str, spread)) and bool(plain) == (name != "reconcile_sla_counts")
