"""Reading several accounts, comparing builds and the account summary, on
hand-built rows."""

from __future__ import annotations

from deskpulse.operators import validation
from deskpulse.plans import jobs
from tests.tables import t, write_tables


def test_rows_of_two_connections_name_their_account(spark, scratch):
    ticket = {"created_at": t("2024-01-01 08:00")}
    one = write_tables(spark, scratch, {"ticket": [{**ticket, "id": 1}]})
    two = write_tables(spark, scratch, {"ticket": [{**ticket, "id": 1}, {**ticket, "id": 2, "source_relation": "shared"}]})
    rows = jobs.union_sources(spark, {"north": one, "south": two}).collect()
    assert sorted((r["source_relation"], r["id"]) for r in rows) == [("north", 1), ("shared", 2), ("south", 1)]


def test_accounts_with_other_ticket_counts_are_reported(spark):
    staged = spark.createDataFrame([("a",), ("a",), ("b",), ("c",)], "source_relation string")
    metrics = spark.createDataFrame([("a",), ("b",), ("d",)], "source_relation string")
    found = {tuple(r) for r in validation.reconcile_ticket_counts(staged, metrics).collect()}
    assert found == {("a", 2, 1), ("c", 1, None), ("d", None, 1)}


def test_sla_minutes_are_compared_with_a_tolerance(spark):
    results = spark.createDataFrame(
        [("a", i, metric, business, minutes) for i, metric, business, minutes in (
            (1, "agent_work_time", True, 14.9), (2, "agent_work_time", True, 15.0), (3, "agent_work_time", False, 99.0),
            (4, "first_reply_time", True, 11.4), (5, "first_reply_time", True, 11.6), (6, "next_reply_time", True, 99.0),
        )], "source_relation string, ticket_id long, metric string, in_business_hours boolean, sla_elapsed_time double",
    )
    columns = "source_relation string, ticket_id long, " + ", ".join(f"{c} double" for c in validation.SLA_METRIC_COLUMNS.values())
    metrics = spark.createDataFrame([("a", i, 10.0, 10.0, 10.0) for i in range(1, 7)], columns)
    assert {r["ticket_id"] for r in validation.reconcile_sla_minutes(results, metrics).collect()} == {2, 5}


def test_drift_beyond_the_tolerance_is_reported(spark):
    old = spark.createDataFrame([(1, 10.0, 1), (2, 10.0, 1), (3, None, 1), (4, 10.0, 1)], "id int, minutes double, n int")
    new = spark.createDataFrame([(1, 15.0, 2), (2, 15.1, 1), (3, 1.0, 1), (5, 10.0, 1)], "id int, minutes double, n int")
    found = {(r["id"], r["metric"]) for r in validation.metric_drift(old, new, ["id"], {"minutes": 5.0, "n": 0.0}).collect()}
    assert found == {(1, "n"), (2, "minutes"), (3, "minutes"), (4, "minutes"), (4, "n"), (5, "minutes"), (5, "n")}


def test_summary_counts_tickets_by_state_and_history(spark, scratch):
    """Ticket 1 was solved twice and passed on, 2 is new and nobody's, 3 has an unknown requester."""
    def change(ticket, field, value, at):
        return {"source_relation": "acme", "ticket_id": ticket, "field_name": field, "value": value, "updated": t(at)}

    base = {"source_relation": "acme", "created_at": t("2024-01-01 08:00"), "requester_id": 1, "submitter_id": 1}
    source = write_tables(spark, scratch, {
        "users": [{"id": 1, "source_relation": "acme", "role": "end-user", "active": True}, {"id": 2, "source_relation": "acme", "role": "agent", "active": True}],
        "ticket": [{**base, "id": 1, "status": "solved", "assignee_id": 2}, {**base, "id": 2, "status": "new"}, {**base, "id": 3, "status": "new", "requester_id": 9}],
        "ticket_field_history": [
            change(1, "assignee_id", "7", "2024-01-01 09:00"), change(1, "assignee_id", "2", "2024-01-01 10:00"),
            change(1, "status", "solved", "2024-01-02 09:00"), change(1, "status", "deleted", "2024-01-03 09:00"),
            change(1, "status", "open", "2024-01-03 10:00"), change(1, "status", "solved", "2024-01-04 09:00"),
            change(1, "satisfaction_score", "good", "2024-01-05 09:00"),
        ],
        "ticket_comment": [
            {"id": i, "source_relation": "acme", "ticket_id": 1, "user_id": user, "created": t(f"2024-01-01 0{7 + i}:00"), "public": True}
            for i, user in ((1, 1), (2, 2))
        ],
    })
    row = jobs.build_ticket_summary(spark, source).collect()[0].asDict()
    ones = {
        "new_ticket_count", "solved_ticket_count", "reassigned_ticket_count", "reopened_ticket_count", "surveyed_satisfaction_ticket_count",
        "unassigned_unsolved_ticket_count", "unreplied_ticket_count", "unreplied_unsolved_ticket_count", "unsolved_ticket_count",
        "assigned_ticket_count", "recovered_ticket_count",
    }
    assert {name for name, n in row.items() if name.endswith("ticket_count") and n} == ones and {row[name] for name in ones} == {1}
    assert (row["user_count"], row["end_user_count"]) == (2, 1)
