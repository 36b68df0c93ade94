"""Reports on agents, transfers, routes and tags, and the wide metrics with
chats, past roles and past working hours."""

from __future__ import annotations

import datetime as dt

import pytest

from deskpulse.plans import jobs
from deskpulse.settings import Settings
from tests.tables import t, write_tables

ACCOUNT = {"source_relation": "acme"}


@pytest.mark.parametrize("name", ["build_transfer_flows", "build_lifecycle_paths"])
def test_cutting_busy_tickets_changes_nothing(spark, data_dir, name):
    job, source = getattr(jobs, name), f"{data_dir}/sf0.001"
    whole = job(spark, source).collect()
    assert whole and sorted(map(str, job(spark, source, Settings(busy_ticket_rows=2)).collect())) == sorted(map(str, whole))


def _change(ticket, field, value, at, user=1):
    return {**ACCOUNT, "ticket_id": ticket, "field_name": field, "value": value, "updated": t(at), "user_id": user}


def test_transfers_skip_repeats_and_clearings(spark, scratch):
    moves = [("7", "08:00"), ("7", "08:10"), (None, "08:20"), ("7", "08:30"), ("8", "09:00"), ("sales", "09:05"), ("7", "09:30")]
    source = write_tables(spark, scratch, {
        "ticket_field_history": [_change(1, "group_id", value, f"2024-01-31 {at}") for value, at in moves],
        "agent_group": [{**ACCOUNT, "id": 7, "name": "Billing", "is_deleted": True}],
    })
    rows = jobs.build_transfer_flows(spark, source).orderBy("from_group_id").collect()
    assert [(r.from_group_id, r.to_group_id, r.from_group_name, r.return_count, r.median_stay_minutes) for r in rows] == [
        (7, 8, "Billing", 0, 60.0), (8, 7, None, 1, 30.0),
    ]
    assert {r.transfer_month for r in rows} == {dt.date(2024, 1, 1)}


def test_a_burst_of_one_tag_is_a_spike(spark, scratch):
    """One 'login' ticket on each of 30 days, then six on one day."""
    first = t("2024-01-01 12:00")
    days = [*range(30), *[30] * 6]
    source = write_tables(spark, scratch, {
        "ticket": [{**ACCOUNT, "id": i, "created_at": first + dt.timedelta(days=day)} for i, day in enumerate(days)],
        "ticket_tag": [{**ACCOUNT, "ticket_id": i, "tag": tag} for i in range(len(days)) for tag in ("Login ", "login")],
    })
    rows = jobs.build_tag_trends(spark, source).orderBy("created_date").collect()
    assert [r.is_spike for r in rows] == [False] * 30 + [True]
    assert [r.usual_count for r in rows[27:]] == [None, 1.0, 1.0, 1.0]
    assert (rows[-1].tag, rows[-1].ticket_count, rows[-1].usual_deviation) == ("login", 6, 0.0)
    assert not any(r.is_spike for r in jobs.build_tag_trends(spark, source, min_tickets=7).collect())
