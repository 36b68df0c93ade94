"""Incremental refresh of the stored daily history: rows from the latest
stored day on equal a full build, earlier rows keep their stored values,
and running the refresh again or after an interruption changes nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from deskpulse.functions.time import ts
from deskpulse.operators import history
from deskpulse.plans.model import HelpdeskModel
from deskpulse.plans.publish import write_partitioned_by_day
from deskpulse.plans import refresh
from deskpulse.plans.refresh import refresh_daily_field_history, repair_daily_field_history, start_daily_field_history
from deskpulse.settings import Settings
from tests.tables import t, write_tables

CUT = dt.datetime(2024, 3, 15, tzinfo=dt.timezone.utc)


def _rows(df):
    return sorted(tuple(r) for r in df.select(*history.HISTORY_COLUMNS).collect())


@pytest.mark.parametrize("carried", [True, False])
def test_refresh_equals_full_build_from_the_latest_stored_day(spark, data_dir, scratch, carried):
    source = os.path.join(data_dir, "sf0.001")
    path = os.path.join(tempfile.mkdtemp(prefix="history-", dir=scratch), "daily_field_history")

    old = HelpdeskModel(spark, source, Settings(as_of=CUT))
    for table in ("ticket", "ticket_field_history"):
        old.src.override(table, old.src.raw(table).filter(F.col("synced_at") <= ts(CUT)))
    stored = old.daily_field_history.select(*history.HISTORY_COLUMNS)
    if carried:
        start_daily_field_history(spark, path, old.src.changes, old.src.tickets, old.settings)
        assert _rows(spark.read.parquet(path)) == _rows(stored)
    else:
        write_partitioned_by_day(stored, path)
    before = _rows(spark.read.parquet(path))
    latest = max(r[2] for r in before)

    new = HelpdeskModel(spark, source)
    refreshed = _rows(refresh_daily_field_history(spark, path, new.src.changes, new.src.tickets, new.settings))
    full = _rows(new.daily_field_history)

    assert [r for r in refreshed if r[2] >= latest] == [r for r in full if r[2] >= latest]
    assert [r for r in refreshed if r[2] < latest] == [r for r in before if r[2] < latest]
    assert len({r[6] for r in refreshed}) == len(refreshed)

    again = _rows(refresh_daily_field_history(spark, path, new.src.changes, new.src.tickets, new.settings))
    assert again == refreshed


def test_busy_days_are_spread_over_several_files(spark, data_dir, scratch):
    import glob

    from deskpulse.plans import jobs

    source = os.path.join(data_dir, "sf0.001")
    root = tempfile.mkdtemp(prefix="history-", dir=scratch)
    one = jobs.build_daily_field_history(spark, source, path=os.path.join(root, "one"))
    spread = jobs.build_daily_field_history(
        spark, source, Settings(history_rows_per_file=50), path=os.path.join(root, "spread")
    )
    assert _rows(one) == _rows(spread)
    per_day = {}
    for f in glob.glob(os.path.join(root, "spread", "date_day=*", "*.parquet")):
        per_day.setdefault(os.path.basename(os.path.dirname(f)), []).append(f)
    assert max(len(v) for v in per_day.values()) > 1


def _change(ticket: int, field: str, value: str | None, updated: str, synced: str) -> dict:
    return {"ticket_id": ticket, "source_relation": "acme", "field_name": field, "value": value, "updated": t(updated), "synced_at": t(synced)}


@pytest.fixture
def landed(spark, scratch):
    """Two tickets; one change lands late, one is replaced by a later one, and
    the second ticket turns out to have been closed."""
    ticket = {"source_relation": "acme", "created_at": t("2024-01-01 08:00"), "updated_at": t("2024-01-02 09:00")}
    changes = [
        _change(1, "status", "new", "2024-01-01 08:00", "2024-01-01 09:00"),
        _change(1, "priority", "low", "2024-01-02 08:00", "2024-01-02 09:00"),
        _change(2, "status", "open", "2024-01-02 08:00", "2024-01-02 09:00"),
        _change(1, "status", "open", "2024-01-01 20:00", "2024-01-05 09:00"),
        _change(1, "priority", "high", "2024-01-01 10:00", "2024-01-05 09:00"),
        _change(1, "status", "solved", "2024-01-05 08:00", "2024-01-05 09:00"),
    ]
    first = write_tables(spark, scratch, {"ticket": [{**ticket, "id": 1, "status": "new"}, {**ticket, "id": 2, "status": "open"}], "ticket_field_history": changes[:3]})
    second = write_tables(spark, scratch, {"ticket": [{**ticket, "id": 1, "status": "solved"}, {**ticket, "id": 2, "status": "closed"}], "ticket_field_history": changes})
    return first, second, os.path.join(tempfile.mkdtemp(prefix="history-", dir=scratch), "table")


def _states(df):
    return {(r["ticket_id"], r["date_day"].day): (r["status"], r["priority"]) for r in df.collect()}


LATER = {(1, 1): ("new", None), (1, 2): ("new", "low"), (1, 3): ("open", "low"), (1, 4): ("open", "low"), (1, 5): ("solved", "low"), (1, 6): ("solved", "low"),
         (2, 1): (None, None), (2, 2): ("open", None)}


def test_late_changes_take_their_place_and_vanished_days_go(spark, landed):
    first, second, path = landed
    m = HelpdeskModel(spark, first, Settings(as_of=t("2024-01-03 12:00")))
    assert max(_states(start_daily_field_history(spark, path, m.src.changes, m.src.tickets, m.settings))) == (2, 3)
    m = HelpdeskModel(spark, second, Settings(as_of=t("2024-01-06 12:00")))
    new_only = m.src.changes.filter(F.col("synced_at") > ts(t("2024-01-02 09:00")))  # all that a refresh may need
    assert _states(refresh_daily_field_history(spark, path, new_only, m.src.tickets, m.settings)) == LATER
    # No ticket lasts until the stored days any more: they become empty.
    gone = m.src.tickets.withColumn("status", F.lit("closed"))
    assert {day for _, day in _states(refresh_daily_field_history(spark, path, new_only, gone, m.settings))} == {1, 2, 3, 4, 5}


@pytest.mark.parametrize("stop_at", ["first write", "refresh", "carried rows"])
def test_an_interrupted_run_is_repeated(spark, landed, monkeypatch, stop_at):
    first, second, path = landed
    whole = refresh.write_partitioned_by_day

    def broken(df, *args, **kwargs):
        whole(df.filter(F.dayofmonth("date_day") % 2 == 0), *args, **kwargs)
        raise OSError("stopped")

    def run(folder, as_of, job):
        m = HelpdeskModel(spark, folder, Settings(as_of=t(as_of)))
        return job(spark, path, m.src.changes, m.src.tickets, m.settings)

    def stopped(folder, as_of, job, name, replacement):
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(refresh, name, replacement)
            run(folder, as_of, job)

    if stop_at == "first write":
        stopped(first, "2024-01-03 12:00", start_daily_field_history, "write_partitioned_by_day", broken)
        run(first, "2024-01-03 12:00", refresh_daily_field_history)
    else:
        run(first, "2024-01-03 12:00", start_daily_field_history)
    if stop_at == "refresh":
        stopped(second, "2024-01-06 12:00", refresh_daily_field_history, "write_partitioned_by_day", broken)
    if stop_at == "carried rows":
        def fail(*_):
            raise OSError("stopped")
        stopped(second, "2024-01-06 12:00", refresh_daily_field_history, "empty_days", fail)
    assert _states(run(second, "2024-01-06 12:00", refresh_daily_field_history)) == LATER


def test_repair_rewrites_wrong_days_only(spark, landed, monkeypatch):
    """The refresh leaves 1 to 2 January as they were; the change of the evening
    of the 1st and the priority of that morning landed later."""
    first, second, path = landed
    m = HelpdeskModel(spark, first, Settings(as_of=t("2024-01-03 12:00")))
    start_daily_field_history(spark, path, m.src.changes, m.src.tickets, m.settings)
    m = HelpdeskModel(spark, second, Settings(as_of=t("2024-01-06 12:00")))
    args = (spark, path, m.src.changes, m.src.tickets, m.settings)
    refresh_daily_field_history(*args)

    def files(day):
        return sorted(os.listdir(os.path.join(path, f"date_day=2024-01-0{day}")))

    untouched = {day: files(day) for day in (3, 4, 5, 6)}
    with monkeypatch.context() as patch, pytest.raises(OSError):
        def stop(*_, **__):
            raise OSError("stopped")
        patch.setattr(refresh, "write_partitioned_by_day", stop)
        repair_daily_field_history(*args)
    found = {str(r["date_day"]): tuple(r[1:]) for r in repair_daily_field_history(*args).collect()}
    assert found == {"2024-01-01": (0, 0, 1), "2024-01-02": (0, 0, 1)}
    assert _rows(spark.read.parquet(path)) == _rows(m.daily_field_history)
    assert untouched == {day: files(day) for day in (3, 4, 5, 6)}
    assert repair_daily_field_history(*args).count() == 0
    # A ticket that is gone leaves days without rows.
    nobody = m.src.tickets.filter("ticket_id = 2")
    assert {tuple(r[1:]) for r in repair_daily_field_history(*args[:3], nobody, m.settings).collect()} == {(0, 1, 0)}
    assert {day for _, day in _states(spark.read.parquet(path))} == {1, 2}
