"""The wide ticket metrics agree with the jobs they are assembled from."""

from __future__ import annotations

import os

import pytest

from deskpulse.plans import jobs
from deskpulse.plans.model import HelpdeskModel
from tests.tables import t, write_tables

STATUS_GROUPS = (
    "agent_wait_time", "requester_wait_time", "solve_time", "agent_work_time", "on_hold_time",
    "new_status_duration", "open_status_duration",
)
COUNTS = (
    "count_agent_comments", "count_public_agent_comments", "count_end_user_comments", "count_internal_comments",
    "count_public_comments", "total_comments", "count_ticket_handoffs",
)


def _by_key(df):
    return {(r["source_relation"], r["ticket_id"]): r for r in df.collect()}


@pytest.fixture(scope="module")
def parts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    return {
        "metrics": _by_key(jobs.build_ticket_metrics(spark, folder)),
        "enriched": _by_key(jobs.build_ticket_enriched(spark, folder)),
        "status_calendar": _by_key(jobs.status_time_calendar(spark, folder)),
        "status_business": _by_key(jobs.status_time_business(spark, folder)),
        "conversation": _by_key(jobs.conversation_metrics(spark, folder)),
        "reply": _by_key(jobs.reply_time_calendar(spark, folder)),
        "groups": _by_key(jobs.group_stations(spark, folder)),
        "resolutions": _by_key(jobs.resolution_events(spark, folder)),
    }


def test_one_metrics_row_per_enriched_ticket(parts):
    assert set(parts["metrics"]) == set(parts["enriched"])


def test_status_times_and_counts_come_from_their_jobs(parts):
    for key, m in parts["metrics"].items():
        cal = parts["status_calendar"].get(key)
        bus = parts["status_business"].get(key)
        conv = parts["conversation"].get(key)
        for g in STATUS_GROUPS:
            assert m[f"{g}_in_calendar_minutes"] == (cal[f"{g}_in_minutes"] if cal else 0)
            expected = round(bus[f"{g}_in_business_minutes"], 4) if bus else 0
            assert m[f"{g}_in_business_minutes"] == pytest.approx(expected, abs=1e-4)
            assert m[f"{g}_in_business_minutes"] <= m[f"{g}_in_calendar_minutes"] + 1
        for c in COUNTS:
            assert m[c] == (conv[c] if conv else 0)
        groups = parts["groups"].get(key)
        assert m["group_stations_count"] == (groups["group_stations_count"] if groups else 0)


def test_reply_and_resolution_columns(parts):
    for key, m in parts["metrics"].items():
        reply = parts["reply"].get(key)
        if m["count_public_agent_comments"] > 0 and reply is not None:
            expected = reply["first_reply_time_calendar_minutes"]
            if expected is None:
                assert m["first_reply_time_calendar_minutes"] is None
            else:
                assert m["first_reply_time_calendar_minutes"] == pytest.approx(expected, abs=1e-4)
        else:
            assert m["first_reply_time_calendar_minutes"] is None
        res = parts["resolutions"].get(key)
        assert m["first_solved_at"] == (res["first_solved_at"] if res else None)
        assert m["count_reopens"] == (res["count_reopens"] if res else None)


def test_metrics_do_not_join_all_parts_at_once(spark, scratch):
    # The sorts of all joins of a stage lie in a task's memory at the same time.
    folder = write_tables(spark, scratch, {"ticket": [{"id": 1, "source_relation": "acme", "created_at": t("2024-01-08 09:00")}]})
    model = HelpdeskModel(spark, folder)
    own = [df._jdf.queryExecution().optimizedPlan().toString().count("Join ") for df in (model.ticket_metrics, model.ticket_enriched)]
    assert own[0] - own[1] <= 5, own


def test_metrics_compute_shared_parts_once(spark, scratch):
    folder = write_tables(spark, scratch, {
        "ticket": [{"id": 1, "source_relation": "acme", "created_at": t("2024-01-08 09:00"), "requester_id": 2, "submitter_id": 2}],
        "users": [{"id": 2, "source_relation": "acme"}],
    })
    model = HelpdeskModel(spark, folder)
    assert model.ticket_metrics.count() == 1
    for part in (model.reply_pairs, model.conversation_metrics, model.assignment_stats, model.resolution_events):
        plan = part._jdf.queryExecution().optimizedPlan().toString()
        assert not any(step in plan for step in ("Join", "Aggregate", "Window")), plan
