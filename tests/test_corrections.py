"""Results that depend on nulls and on events before a deadline."""

from __future__ import annotations

import datetime as dt

import pytest

from deskpulse.functions.digests import differing_parts
from deskpulse.operators import validation
from deskpulse.plans import jobs
from deskpulse.settings import Settings
from tests.tables import UTC_ZONE, t, weekday_shifts, write_tables

ACCOUNT = "acme"


def changed(ticket, *rows):
    return [{"ticket_id": ticket, "source_relation": ACCOUNT, "field_name": f, "value": v, "updated": t(at)} for f, v, at in rows]


def test_answered_reply_sla_is_not_active_and_cleared_status_has_working_time(spark, scratch):
    folder = write_tables(spark, scratch, {
        "ticket": [{"id": 1, "source_relation": ACCOUNT, "created_at": t("2024-01-08 09:00"), "status": "open", "requester_id": 1}],
        "users": [{"id": 1, "source_relation": ACCOUNT, "role": "end-user"}, {"id": 2, "source_relation": ACCOUNT, "role": "agent"}],
        "ticket_field_history": changed(
            1, ("status", "new", "2024-01-08 09:00"), ("first_reply_time", '{"minutes": 600, "in_business_hours": false}', "2024-01-08 09:00"),
            ("status", None, "2024-01-08 10:00"), ("status", "open", "2024-01-08 11:30"),
        ),
        "ticket_comment": [
            {"id": 1, "ticket_id": 1, "source_relation": ACCOUNT, "user_id": 1, "created": t("2024-01-08 09:00"), "public": True, "body": "a"},
            {"id": 2, "ticket_id": 1, "source_relation": ACCOUNT, "user_id": 2, "created": t("2024-01-08 09:30"), "public": True, "body": "b"},
        ],
        "schedule": weekday_shifts(1, 540, 1020),
        "time_zone": UTC_ZONE,
    })
    settings = Settings(as_of=dt.datetime(2024, 1, 8, 12, tzinfo=dt.timezone.utc))
    [sla] = jobs.build_sla_results(spark, folder, settings).collect()
    assert (sla["is_active_sla"], sla["is_sla_breach"]) == (False, False)
    minutes = {r["status"]: r["business_minutes"] for r in jobs.business_minutes(spark, folder, settings).collect()}
    assert minutes[None] == pytest.approx(90.0)


def test_snapshot_diff_keeps_rows_without_a_date_and_ignores_repeats(spark):
    day = dt.date(2024, 1, 1)
    old = spark.createDataFrame([(1, day), (1, day), (2, None)], "id int, at date")
    new = spark.createDataFrame([(1, day), (3, None)], "id int, at date")
    found = validation.snapshot_diff(old, new, cutoff_column="at", cutoff=day).collect()
    assert {(r["id"], r["side"]) for r in found} == {(2, "old"), (3, "new")}


def test_snapshot_diff_reads_rows_of_differing_partitions_only(spark, scratch):
    """Day 1 is equal but for the order of its rows, day 2 has a null in another
    column, and rows without a day differ."""
    schema = "day date, a string, b string, tags array<string>"
    one, two = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    old = [(one, "x", None, ["p"]), (one, "y", "z", None), (two, "x", None, None), (None, "x", "y", None)]
    new = [(one, "y", "z", None), (one, "x", None, ["p"]), (two, None, "x", None), (None, "x", "z", None)]
    builds = [spark.createDataFrame(rows, schema) for rows in (old, new)]
    assert set(differing_parts(*builds, "day")) == {two, None}
    whole = validation.snapshot_diff(*builds).collect()
    parted = validation.snapshot_diff(*builds, partition_column="day").collect()
    assert len(whole) == 4 and sorted(map(str, parted)) == sorted(map(str, whole))
    ignoring = validation.snapshot_diff(*builds, ignored_columns=("day",), partition_column="day")
    assert ignoring.columns == ["a", "b", "tags", "side"]
