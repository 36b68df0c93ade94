"""Groups of similar tickets against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from deskpulse.llm.covering_keys import covering_keys
from deskpulse.llm.similar_tickets import group_similar


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"wört{i}" for i in range(40)]
    rows = [("acme", 900, None), ("acme", 901, " ?! "), ("acme", 902, "Printer, printer!"), ("acme", 903, "PRINTER"), ("acme", 903, "PRINTER"), ("globex", 902, "printer")]
    for i in range(25):
        base = rng.sample(vocabulary, 12)
        for copy in range(rng.randint(1, 4)):
            words = base[:-1] + [rng.choice(vocabulary)] if copy else base
            rows.append((rng.choice(["acme", "globex"]), 10 * i + copy, ", ".join(rng.sample(words, len(words))).title()))

    words = {(s, i): set(re.findall(r"\w+", (text or "").lower())) for s, i, text in rows}
    group = {k: k for k in words}
    before = None
    while group != before:  # the smallest id spreads along the links
        before = dict(group)
        for a in words:
            for b in words:
                if a[0] == b[0] and words[a] and words[b] and 100 * len(words[a] & words[b]) >= 80 * len(words[a] | words[b]):
                    group[a] = group[b] = min(group[a], group[b])
    sizes = {g: list(group.values()).count(g) for g in group.values()}
    expected = {(*k, g[1], sizes[g]) for k, g in group.items() if sizes[g] > 1}

    tickets = spark.createDataFrame(rows, "source_relation string, id long, description string")
    found = [tuple(r) for r in group_similar(tickets).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected
    assert group_similar(tickets.where("false")).count() == 0


@pytest.mark.parametrize("percent", [60, 80, 95, 100])
def test_similar_word_sets_meet(percent):
    rng = np.random.default_rng(percent)
    met = 0
    for size in [*range(1, 40), 77, 149]:
        words = rng.integers(1, 2**63, 2 * size, dtype=np.uint64)
        # Drop and add words up to the last pair that is similar enough.
        for dropped in range(size):
            added = 100 * (size - dropped) // percent - size
            if added < 0 or dropped + added == 0:
                continue
            one, two, none = covering_keys([words[:size], words[dropped : size + added], words[:0]], percent).to_pylist()
            assert set(one) & set(two), (size, dropped, added)
            assert none == []
            met += 1
    assert met or percent == 100


def test_tickets_with_common_phrases_seldom_meet():
    rng = np.random.default_rng(3)
    vocabulary = rng.integers(1, 2**63, 300, dtype=np.uint64)
    phrases = [rng.choice(vocabulary, 12) for _ in range(40)]
    tickets = [np.unique(np.concatenate([phrases[i] for i in rng.choice(40, 3, replace=False)])) for _ in range(2000)]
    tickets = [np.frombuffer(t, np.uint64) for t in {t.tobytes() for t in tickets}]
    keys = Counter(key for found in covering_keys(tickets, 80).to_pylist() for key in found)
    # A fifth of all pairs have a phrase in common, and nearly all a word.
    assert sum(n * (n - 1) // 2 for n in keys.values()) < 0.02 * len(tickets) ** 2 / 2
