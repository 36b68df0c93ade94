"""Reports over past working hours, SLA targets and teams, on small tables."""

from __future__ import annotations

import statistics

from deskpulse.operators.marts import exact_median
from deskpulse.plans import jobs
from tests.tables import UTC_ZONE, t, weekday_shifts, write_tables


def testexact_median(spark):
    groups = {"a": [5.0, 1.0, 9000.0], "b": [3.0, 3.0, 2000.5, 4000.0], "c": [7.0]}
    rows = [(name, v) for name, values in groups.items() for v in values] + [("a", None), ("d", None)]
    found = exact_median(spark.createDataFrame(rows, "team string, v double"), ["team"], "v", "median").collect()
    assert {r["team"]: r["median"] for r in found} == {name: statistics.median(v) for name, v in groups.items()}


def _past_minutes(spark, scratch, days, edits):
    """Business minutes of one ticket for each day, open on that day."""
    def edit(i, day, workweek):
        # Made-up audit entries in the format of the log.
        return {
            "id": i, "source_relation": "acme", "created_at": t(f"{day} 09:00"), "source_id": 1,
            "source_type": "business_hours/workweek", "change_description": f"Workweek changed from {{}} to {workweek}",
        }

    spell = {"source_relation": "acme", "field_name": "status", "value": "open"}
    tables = {
        "ticket": [{"id": i, "source_relation": "acme", "created_at": t(f"{day} 00:00"), "status": "solved"} for i, day in enumerate(days, 1)],
        "ticket_field_history": [
            row for i, day in enumerate(days, 1) for row in (
                {**spell, "ticket_id": i, "updated": t(f"{day} 00:00")},
                {**spell, "ticket_id": i, "updated": t(f"{day} 23:00"), "value": "solved"},
            )
        ],
        "schedule": weekday_shifts(1, 540, 1020),
        "time_zone": UTC_ZONE,
        "audit_log": [edit(i, *e) for i, e in enumerate(edits, 1)],
    }
    rows = jobs.build_past_schedule_times(spark, write_tables(spark, scratch, tables)).collect()
    return {r["ticket_id"]: r["open_status_duration_in_business_minutes"] for r in rows}


def test_policy_target_replaces_the_logged_one(spark, scratch):
    def change(field, value):
        return {"source_relation": "acme", "ticket_id": 1, "field_name": field, "value": value, "updated": t("2024-01-08 10:00")}

    def version(day, target):
        return {
            "sla_policy_id": 1, "source_relation": "acme", "sla_policy_name": "Gold", "sla_policy_updated_at": t(f"{day} 00:00"),
            "metric": "Next_Reply_Time", "priority": "HIGH", "target": target,
        }

    tables = {
        "ticket": [{"id": 1, "source_relation": "acme", "created_at": t("2024-01-08 09:00"), "status": "open", "priority": "high"}],
        "ticket_field_history": [
            change("sla_policy", " gold"), change("next_reply_time", '{"minutes": 60, "in_business_hours": false}'),
            change("agent_work_time", '{"in_business_hours": false}'),
        ],
        "sla_policy_metric_history": [version("2023-01-01", 30), version("2024-01-01", 90), version("2024-02-01", 10)],
    }
    source = write_tables(spark, scratch, tables)
    found = {r["metric"]: r for r in jobs.build_sla_compliance(spark, source).collect()}
    assert found["next_reply_time"]["changed_target_count"] == found["next_reply_time"]["breached_count"] == 1
    # An SLA without a target and without a running clock is counted, too.
    assert (found["agent_work_time"]["sla_count"], found["agent_work_time"]["breached_count"]) == (1, 0)
    assert jobs.reconcile_sla_counts(spark, source).count() == 0


def test_named_backlog_has_the_rows_of_the_backlog(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    plain = jobs.build_ticket_backlog(spark, source)
    named = jobs.build_named_backlog(spark, source)
    assert sorted(map(str, named.select(plain.columns).collect())) == sorted(map(str, plain.collect()))
    assert named.filter("group_name is not null and brand_name is not null").count() > 0


def test_history_of_one_configured_field(spark, data_dir):
    settings = jobs.Settings(tracked_fields=("group_id",))
    rows = jobs.build_daily_field_history(spark, f"{data_dir}/sf0.001", settings)
    assert rows.columns == ["source_relation", "ticket_id", "date_day", "group_id", "ticket_day_id"]
    assert rows.filter("group_id is not null").count() > 0
