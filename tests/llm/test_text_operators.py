"""Corpus operators against brute force, on small rows with odd ones among them."""

from __future__ import annotations

import random
import re
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_near_duplicate
from deskpulse.llm.byte_text import Words, slices
from deskpulse.llm.decontamination import WORD_BYTES, BenchmarkIndex, find_benchmark_passages
from deskpulse.llm.language_id import identify_language, train_language_model
from deskpulse.llm.mixing import mix_sources
from deskpulse.llm.ngram_join import near_duplicate_components
from deskpulse.llm.suffix_dedup import remove_repeated_passages
from deskpulse.llm.toxicity import draw_labels, score_toxicity, train_toxicity_model

SCHEMA = "doc_id long, text string, id string, anchor int"  # the last two clash with names used inside


def sentence(draw: random.Random, n: int) -> str:
    return " ".join("".join(draw.choices("abcdeé", k=4)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    draw = random.Random(5)
    shared, long = sentence(draw, 40), sentence(draw, 3000)
    out = [None, "", "  \n", "one", "One", "two words", shared, shared, long, long + " end", "ab " * 200]
    for _ in range(12):
        words = shared.split()
        words[draw.randrange(40)] = "changed"
        out += [" ".join(words), sentence(draw, 30) + " " + shared + " " + sentence(draw, 5)]
    return out


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, x, "x", 1) for i, x in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("percent", [70, 90])
def test_near_duplicates_match_all_pairs(documents, texts, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    component = list(range(len(sets)))
    for _ in sets:
        for a, one in enumerate(sets):
            for b, two in enumerate(sets):
                if one and 100 * len(one & two) >= percent * len(one | two):
                    component[a] = component[b] = min(component[a], component[b])
    found = near_duplicate_components(documents, percent=percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(s), component[i]) for i, s in enumerate(sets)}


def test_only_copies_leave_the_corpus(spark):
    copies = " ".join(map(str, range(40)))
    rows = [(3, copies), (2, copies), (5, "another text"), (None, copies), (None, "a text without an id"), (7, None)]
    kept = keep_one_near_duplicate(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [rows[1], *rows[2:]]))


def test_repeated_passages_match_every_string(documents, texts):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = [True] * 100
            seen.add(data[k : k + 100])
        expected[i] = (len(data), sum(gone), bytes(b for b, g in zip(data, gone) if not g))
    found = remove_repeated_passages(documents).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], bytes(r["kept"])) for r in found} == expected
    whole = remove_repeated_passages(documents, whole_characters=True, keep=("anchor",)).collect()
    assert all(bytes(r["kept"]).decode() is not None and r["anchor"] == 1 for r in whole)


def test_benchmark_passages_match_every_window(spark, documents, texts):
    items = [(1, " ".join(texts[6].split()[3:20])), (2, "ONE"), (3, None), (None, "two words"), (4, "absent words only")]
    windows = {}
    for key, text in items:
        words = (text or "").lower().split()
        for k in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[k : k + 13]), set()).add(key)
    expected = {}
    for i, text in enumerate(texts):
        words, hit, keys = (text or "").lower().split(), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if found := windows.get(tuple(words[k : k + n])):
                    hit |= set(range(k, k + n))
                    keys |= found - {None}
        expected[i] = (len(words), len(hit), sorted(map(str, keys)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 20, 20):
        found = find_benchmark_passages(documents, benchmark, block_bytes=block_bytes).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found} == expected


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, toxic int, source string")
    assert near_duplicate_components(none).count() == 0
    assert remove_repeated_passages(none).count() == 0
    assert find_benchmark_passages(none, none.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
    assert mix_sources(none, {"lang": F.col("lang")}).count() == 0
    some = spark.createDataFrame([(1, "abc"), (2, None)], "doc_id long, text string")
    assert {r["lang_pred"] for r in identify_language(some, train_language_model(none)).collect()} == {"und"}
    assert all(0 <= r["score"] <= 1 for r in score_toxicity(some, train_toxicity_model(none)).collect())


def test_classifiers_on_held_out_texts(spark):
    draw = random.Random(3)
    # Made-up languages and a made-up insult.
    rows = []
    for i in range(400):
        letters, lang = (("abcde", "p"), ("defgh", "q"))[i % 2]
        words = ["".join(draw.choices(letters, k=5)) for _ in range(20)]
        bad = i % 5 == 0
        if bad:
            words[draw.randrange(20)] = "grumblehead"
        rows.append((i, " ".join(words), lang, int(bad)))
    data = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    train, test = data.where("doc_id < 300"), data.where("doc_id >= 300")
    odd = spark.createDataFrame([(900, None, None, None), (901, "12 !", None, None)], data.schema)
    languages = {r["doc_id"]: r["lang_pred"] for r in identify_language(test.union(odd), train_language_model(train)).collect()}
    assert languages == {r[0]: r[2] for r in rows[300:]} | {900: "und", 901: "und"}
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(test.union(odd), train_toxicity_model(train)).collect()}
    assert all((scores[r[0]] >= 0.3) == bool(r[3]) for r in rows[300:]) and len(scores) == 102


def test_shortage_goes_to_siblings_before_other_branches(spark):
    # Branch a holds x (100 tokens) and y (10,000); branch b holds z (10,000).
    rows = [(i, "a", "x", 10) for i in range(10)] + [(100 + i, "a", "y", 10) for i in range(1000)] + [(5000 + i, "b", "z", 10) for i in range(1000)] + [(9000, None, None, 0)]
    data = spark.createDataFrame(rows, "doc_id long, top string, low string, size int")
    mixed = mix_sources(data, {"top": F.col("top"), "low": F.col("low")}, total_tokens=8000, max_epochs=2, tokens=F.col("size"))
    used = {r["low"]: r["n"] for r in mixed.groupBy("low").agg(F.sum(F.col("epochs") * F.col("n_tokens")).alias("n")).collect()}
    assert used["x"] == 200 and used["y"] == pytest.approx(3800, abs=10) and used["z"] == pytest.approx(4000, abs=10)


def test_rows_that_share_an_id_keep_their_first_copy(spark):
    draw = random.Random(9)
    one, two = sentence(draw, 60), sentence(draw, 60)
    rows = [(4, one), (4, one), (4, two), (4, two), (7, one), (9, None), (None, one)]
    data = spark.createDataFrame(rows, "doc_id long, text string")
    groups = near_duplicate_components(data).collect()
    assert sorted((str(r["doc_id"]), r["n_shingles"], str(r["component_id"])) for r in groups) == sorted(
        [("4", 58, "4")] * 4 + [("7", 58, "4"), ("9", 0, "9"), ("None", 58, "None")]
    )
    cut = remove_repeated_passages(data).collect()
    kept = [(r["doc_id"], bytes(r["kept"]).decode()) for r in cut]
    assert sorted(map(str, kept)) == sorted(map(str, [(4, one), (4, two), (4, ""), (4, ""), (7, ""), (9, ""), (None, one)]))
    left = keep_one_near_duplicate(spark, data, "").collect()
    assert sorted(str(tuple(r)) for r in left) == sorted(map(str, [(4, one), (4, two), (9, None), (None, one)]))


def test_equal_words_on_both_sides_need_little_memory():
    same = BenchmarkIndex(["a", "b"], ["x " * 10_000, "x " * 12], window=13, gram=8)
    words = Words(next(slices(pa.array(["x " * 1_000_000, "x " * 12]))), WORD_BYTES)
    tracemalloc.start()
    hit, documents, items = same.matches(words)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert hit.all() and sorted(zip(documents.tolist(), items.tolist())) == [(0, 0), (0, 1), (1, 1)] and peak < 1 << 28


def test_labels_are_drawn_once_for_each_key(spark):
    labels = spark.createDataFrame([(i % 500, i % 2) for i in range(2000)], "doc_id long, toxic int")
    drawn = [r["doc_id"] for r in draw_labels(labels, max_rows=400).collect()]
    assert len(drawn) == len(set(drawn)) and 50 < len(drawn) < 160
    assert draw_labels(labels).count() == 500
