"""Look-ups along a key's rows: against a plain loop, and the same whether a
key's rows stay in one task or are cut into slices."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from deskpulse.functions.sequences import HighestOfAll, LastSet, TotalBefore, busy_keys, with_looks
from deskpulse.plans import jobs
from deskpulse.settings import Settings

def _by_loop(rows):
    for key in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == key), key=lambda r: (-1 if r[1] is None else r[1], r[2]))
        for i, (_, at, n, v, w) in enumerate(own):
            earlier, later = [r[3] for r in own[:i] if r[3] is not None], [r[3] for r in own[i + 1 :] if r[3] is not None]
            yield key, n, earlier[-1] if earlier else None, (v,), later[0] if later else None, sum(r[4] for r in own[:i]), max(r[4] for r in own)


def test_looks_match_a_loop_with_and_without_slices(spark):
    draw = random.Random(5)
    rows = [
        (draw.choice("aaab"), draw.choice([None, *range(40)]), n, draw.choice([None, None, n]), draw.randrange(9)) for n in range(300)
    ] + [("c", 1, 300, None, 1)]
    table = spark.createDataFrame(rows, "key string, at int, n int, v int, w int")
    looks = {
        "before": LastSet(F.col("v")),
        "upto": LastSet(F.struct("v"), include=True),
        "after": LastSet(F.col("v"), reverse=True),
        "sum": TotalBefore(F.col("w")),
        "top": HighestOfAll(F.col("w")),
    }
    busy = busy_keys(table, ["key"], 100)
    assert [r["key"] for r in busy.collect()] == ["a"]
    expected = sorted(_by_loop(rows), key=str)
    for named in (None, busy):
        found = with_looks(table, ["key"], ["at", "n"], looks, named, F.floor(F.col("at") / 7)).select("key", "n", *looks)
        assert sorted(((*r[:3], tuple(r[3]), *r[4:]) for r in found.collect()), key=str) == expected


@pytest.mark.parametrize("name", ["classify_comments", "field_intervals", "reply_pairs", "sla_events", "reply_sla_outcomes", "document_chunks"])
def test_busy_tickets_give_the_same_rows(spark, data_dir, name):
    source = f"{data_dir}/sf0.001"
    plain, spread = (getattr(jobs, name)(spark, source, Settings(busy_ticket_rows=n)).collect() for n in (10**9, 5))
    assert len(plain) > 0 and sorted(map(str, plain)) == sorted(map(str, spread))
