"""Business-hours clocks on small hand-built schedules, checked against
values worked out by hand and against a brute-force count of working
seconds."""

from __future__ import annotations

import datetime as dt

import pytest

from deskpulse.plans import jobs
from tests.tables import UTC_ZONE, t, weekday_shifts, write_tables

ACCOUNT = "acme"


def office_seconds(start: dt.datetime, end: dt.datetime, holidays=()) -> float:
    """Working seconds in [start, end) for Monday to Friday 09:00-17:00 UTC,
    minus whole holiday days, counted one second at a time per minute step."""
    total = 0
    cur = start
    while cur < end:
        nxt = min(end, (cur + dt.timedelta(minutes=1)).replace(second=0, microsecond=0))
        day = cur.date()
        works = cur.isoweekday() <= 5 and 9 <= cur.hour < 17 and day not in holidays
        if works:
            total += (nxt - cur).total_seconds()
        cur = nxt
    return total


def test_worked_example_first_reply_across_a_schedule_change(spark, scratch):
    # Made-up ticket: created on one schedule, moved to another, replied to 21 s later.
    shifts = [
        {"id": 1, "source_relation": ACCOUNT, "name": "late", "time_zone": "UTC",
         "start_time": 720 + 1440 * i, "end_time": 1560 + 1440 * i, "created_at": t("2019-01-01 00:00")}
        for i in range(7)
    ] + [
        {"id": 2, "source_relation": ACCOUNT, "name": "evening", "time_zone": "UTC",
         "start_time": 2340 + 1440 * i, "end_time": 2910 + 1440 * i, "created_at": t("2019-06-01 00:00")}
        for i in range(5)
    ]
    folder = write_tables(spark, scratch, {
        "ticket": [{"id": 7, "source_relation": ACCOUNT, "created_at": t("2020-09-29 17:01:38"), "status": "open",
                    "requester_id": 100}],
        "ticket_schedule": [{"ticket_id": 7, "schedule_id": 2, "source_relation": ACCOUNT,
                             "created_at": t("2020-09-30 19:01:25")}],
        "schedule": shifts,
        "time_zone": UTC_ZONE,
        "users": [{"id": 100, "source_relation": ACCOUNT, "role": "end-user"},
                  {"id": 200, "source_relation": ACCOUNT, "role": "agent"}],
        "ticket_comment": [
            {"id": 1, "source_relation": ACCOUNT, "ticket_id": 7, "user_id": 100, "created": t("2020-09-29 17:01:38"), "public": True},
            {"id": 2, "source_relation": ACCOUNT, "ticket_id": 7, "user_id": 200, "created": t("2020-09-30 19:01:46"), "public": True},
        ],
    })
    row = jobs.first_reply_business(spark, folder).collect()
    assert len(row) == 1
    assert row[0]["first_reply_time_business_minutes"] == pytest.approx(960.1333, abs=1e-3)


@pytest.fixture()
def office_folder(spark, scratch):
    """One ticket on office hours, Monday to Friday 09:00-17:00 UTC, with a
    status history over a weekend and a holiday."""
    changes = [
        ("new", "2024-01-05 16:00:00"),      # Friday
        ("open", "2024-01-08 10:00:00"),     # Monday
        ("pending", "2024-01-08 12:30:30"),
        ("open", "2024-01-15 08:00:00"),     # Monday, a holiday
        ("solved", "2024-01-16 09:45:10"),
    ]
    return write_tables(spark, scratch, {
        "ticket": [{"id": 1, "source_relation": ACCOUNT, "created_at": t("2024-01-05 16:00"), "status": "solved",
                    "updated_at": t("2024-01-16 09:45:10")}],
        "ticket_field_history": [
            {"ticket_id": 1, "source_relation": ACCOUNT, "field_name": "status", "value": v, "updated": t(at)}
            for v, at in changes
        ],
        "schedule": weekday_shifts(1, 540, 1020),
        "schedule_holiday": [{"id": 1, "schedule_id": 1, "source_relation": ACCOUNT, "name": "closed",
                              "start_date": dt.date(2024, 1, 15), "end_date": dt.date(2024, 1, 15)}],
        "time_zone": UTC_ZONE,
    })


def test_status_business_minutes_match_brute_force(spark, office_folder):
    spells = jobs.status_intervals(spark, office_folder).collect()
    minutes = {r["valid_starting_at"]: r["business_minutes"] for r in jobs.business_minutes(spark, office_folder).collect()}
    as_of = dt.datetime(2024, 4, 1)
    holidays = {dt.date(2024, 1, 15)}
    assert len(minutes) == len(spells) == 5
    for s in spells:
        end = s["valid_ending_at"] or as_of
        expected = office_seconds(s["valid_starting_at"], end, holidays) / 60
        assert minutes[s["valid_starting_at"]] == pytest.approx(expected, abs=1e-6), s


def test_business_time_is_at_most_calendar_time(spark, office_folder):
    business = {r["ticket_id"]: r for r in jobs.status_time_business(spark, office_folder).collect()}
    calendar = {r["ticket_id"]: r for r in jobs.status_time_calendar(spark, office_folder).collect()}
    for name in ("agent_wait_time", "requester_wait_time", "solve_time", "agent_work_time", "on_hold_time"):
        b = business[1][f"{name}_in_business_minutes"]
        c = calendar[1][f"{name}_in_minutes"]
        assert 0 <= b <= c + 1


def test_round_the_clock_schedule_counts_calendar_minutes(spark, scratch):
    folder = write_tables(spark, scratch, {
        "ticket": [{"id": 3, "source_relation": ACCOUNT, "created_at": t("2024-02-01 10:00:07"), "status": "open"}],
        "ticket_field_history": [
            {"ticket_id": 3, "source_relation": ACCOUNT, "field_name": "status", "value": "new", "updated": t("2024-02-01 10:00:07")},
            {"ticket_id": 3, "source_relation": ACCOUNT, "field_name": "status", "value": "open", "updated": t("2024-02-13 23:59:59")},
        ],
        "schedule": [{"id": 9, "source_relation": ACCOUNT, "name": "always", "time_zone": "UTC", "start_time": 0,
                      "end_time": 10080, "created_at": t("2020-01-01 00:00")}],
        "time_zone": UTC_ZONE,
    })
    rows = jobs.business_minutes(spark, folder).orderBy("valid_starting_at").collect()
    first = rows[0]
    assert first["business_minutes"] == pytest.approx((t("2024-02-13 23:59:59") - t("2024-02-01 10:00:07")).total_seconds() / 60)


@pytest.mark.parametrize("mode, expected", [("reply", "2024-01-08 09:00"), ("pausable", "2024-01-05 17:00")])
def test_deadline_at_closing_time(spark, office_folder, mode, expected):
    requests = spark.createDataFrame(
        [(ACCOUNT, 1, dt.datetime(2024, 1, 5, 16, 0), 60)],
        "source_relation string, ticket_id bigint, start timestamp, budget_minutes bigint",
    )
    out = jobs.business_deadline(spark, office_folder, requests, mode).collect()
    assert out[0]["deadline"] == dt.datetime.fromisoformat(expected)


def test_deadline_skips_weekend_and_holiday(spark, office_folder):
    requests = spark.createDataFrame(
        [(ACCOUNT, 1, dt.datetime(2024, 1, 12, 16, 30), 90)],
        "source_relation string, ticket_id bigint, start timestamp, budget_minutes bigint",
    )
    out = jobs.business_deadline(spark, office_folder, requests, "pausable").collect()
    # 30 minutes on Friday, Monday is a holiday, 60 minutes on Tuesday.
    assert out[0]["deadline"] == dt.datetime(2024, 1, 16, 10, 0)


def test_reply_deadlines_spend_exactly_the_target(spark, data_dir):
    import os

    from pyspark.sql import functions as F

    from deskpulse.operators.business_time import interval_business_minutes
    from deskpulse.plans.model import HelpdeskModel

    folder = os.path.join(data_dir, "sf0.001")
    deadlines = jobs.reply_deadline_business(spark, folder)
    assert deadlines.count() == jobs.sla_events(spark, folder).filter(
        F.col("metric").isin("first_reply_time", "next_reply_time") & F.col("in_business_hours") & F.col("target").isNotNull()
    ).count()
    found = deadlines.filter(F.col("sla_breach_at").isNotNull()).dropDuplicates()
    m = HelpdeskModel(spark, folder)
    keys = ["source_relation", "ticket_id", "metric", "sla_applied_at", "target"]
    spent = interval_business_minutes(found, keys, "sla_applied_at", "sla_breach_at", m.ticket_schedule_intervals, m.clock)
    wrong = spent.filter(F.abs(F.col("business_minutes") - F.col("target")) > 1e-6)
    assert found.count() > 0
    assert wrong.count() == 0, wrong.limit(5).collect()
