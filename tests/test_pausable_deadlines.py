"""Agent-work and requester-wait SLAs against a count of every minute."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from deskpulse.plans import jobs
from deskpulse.settings import Settings
from tests.tables import UTC, UTC_ZONE, t, weekday_shifts, write_tables

ACCOUNT = {"source_relation": "acme"}
START, AS_OF, HOLIDAY = t("2024-01-05 00:00"), t("2024-01-24 11:00"), dt.date(2024, 1, 15)
RUNS_IN = {"agent_work_time": {"new", "open"}, "requester_wait_time": {"new", "open", "hold"}}
MINUTE = dt.timedelta(minutes=1)


def _works(at: dt.datetime) -> bool:
    return at.isoweekday() <= 5 and 9 <= at.hour < 17 and at.date() != HOLIDAY


def _count(metric, applied, target, business, statuses):
    """Minutes counted by AS_OF, whether the target is breached by then, and
    the instant it runs out. Business targets run out when they are reached,
    calendar ones when the clock goes on after that."""
    needed = target if business else target + 1
    total, elapsed, at, status = 0, None, applied, None
    while True:
        if at == AS_OF:
            elapsed = total
            if total >= needed:
                return elapsed, True, breach
            if status not in RUNS_IN[metric]:
                return elapsed, False, None
        while statuses and statuses[0][0] <= at:
            status = statuses.pop(0)[1]
        if status in RUNS_IN[metric] and (not business or _works(at)):
            total += 1
            if total == needed:
                breach = at + MINUTE if business else at
                if elapsed is not None:
                    return elapsed, False, breach
        at += MINUTE


def test_deadlines_match_a_count_of_minutes(spark, scratch):
    rng = random.Random(5)
    minutes = int((AS_OF - START) / MINUTE)
    changes, cases = [], {}
    for ticket in range(40):
        # Some changes fall on opening and closing times.
        moments = sorted({START + MINUTE * (m if rng.random() < 0.6 else m // 480 * 480 + 60) for m in rng.sample(range(minutes), 12)})
        statuses = [(at, rng.choice(["new", "open", "hold", "pending", "solved"])) for at in moments]
        changes += [{"ticket_id": ticket, "field_name": "status", "value": s, "updated": at} for at, s in statuses]
        for metric in RUNS_IN:
            for applied in rng.sample(moments[:6], 2):
                target, business = rng.choice([30, 60, 480, 960, 2400, 9000]), rng.random() < 0.6
                cases[ticket, metric, applied] = (target, business, statuses)
                text = '{"minutes": %d, "in_business_hours": %s}' % (target, str(business).lower())
                changes.append({"ticket_id": ticket, "field_name": metric, "value": text, "updated": applied})
    source = write_tables(spark, scratch, {
        "ticket": [{**ACCOUNT, "id": i, "created_at": START, "status": "open"} for i in range(40)],
        "ticket_field_history": [{**ACCOUNT, **change} for change in changes],
        "schedule": weekday_shifts(1, 540, 1020),
        "schedule_holiday": [{**ACCOUNT, "id": 1, "schedule_id": 1, "start_date": HOLIDAY, "end_date": HOLIDAY}],
        "time_zone": UTC_ZONE,
    })
    rows = jobs.build_sla_results(spark, source, Settings(as_of=AS_OF)).collect()
    assert len(rows) == len(cases)
    breached = 0
    for r in rows:
        applied = r.sla_applied_at.replace(tzinfo=UTC)
        target, business, statuses = cases[r.ticket_id, r.metric, applied]
        elapsed, is_breached, breach = _count(r.metric, applied, target, business, list(statuses))
        found = r.sla_breach_at and r.sla_breach_at.replace(tzinfo=UTC)
        assert (found, bool(r.is_sla_breach)) == (breach, is_breached), (r, business, statuses)
        assert r.sla_elapsed_time == pytest.approx(elapsed), (r, business, statuses)
        breached += is_breached
    assert 20 < breached < len(rows) - 20
