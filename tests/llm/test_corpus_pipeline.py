"""The corpus pipeline, stage by stage and as a whole, on small tables."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

import corpus_pipeline

# Extra columns named like those that the operators add.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, kept int, n_hit int, epochs int, row int, id int, key int"


def words(draw: random.Random, letters: str, n: int) -> str:
    return " ".join("".join(draw.choices(letters, k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, scratch):
    """Made-up documents in two languages, with copies, a passage that three
    share, one that quotes the benchmark, and texts without words."""
    draw = random.Random(8)
    texts = [(words(draw, "abcde" if i % 2 else "vwxyz", 60), "pq"[i % 2]) for i in range(80)]
    passage, quoted = words(draw, "abcde", 55), words(draw, "abcde", 20)
    texts += [(texts[5][0], "q"), (texts[5][0] + " more", "q"), (quoted + " " + words(draw, "abcde", 5), "q"), ("12 34", None), (None, None), ("", "p")]
    texts += [(f"{words(draw, 'abcde', 90)} {passage}", "q") for _ in range(3)]
    rows = [(i, text, lang, f"src{i % 3}", len(text or ""), "x", 1, 2, 3, 4, 5, 6) for i, (text, lang) in enumerate(texts)]
    path = tempfile.mkdtemp(dir=scratch)
    spark.createDataFrame([*rows, rows[7]], SCHEMA).write.parquet(os.path.join(path, "documents.parquet"))
    spark.createDataFrame([(1, quoted)], "item_id long, text string").write.parquet(os.path.join(path, "benchmark.parquet"))
    return path


def test_each_stage_keeps_columns_and_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    kept = {}
    for name in ("language", "near duplicates", "repeated passages", "benchmark passages"):
        found = stages[name](spark, docs, folder)
        assert found.columns == docs.columns
        rows = found.collect()
        assert all((r["score"], r["kept"], r["n_hit"], r["epochs"], r["row"], r["id"], r["key"]) == ("x", 1, 2, 3, 4, 5, 6) for r in rows)
        kept[name] = sorted(r["doc_id"] for r in rows)
    everything = sorted([*range(89), 7])
    assert kept["language"] == [i for i in everything if i not in (83, 84, 85)]
    assert kept["near duplicates"] == [i for i in range(89) if i not in (80, 81)]
    assert kept["repeated passages"] == [i for i in range(89) if i not in (80, 84, 85)]
    assert kept["benchmark passages"] == [i for i in everything if i != 82]


def test_all_stages_leave_only_their_results(spark, folder):
    base = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = set(os.listdir(base))
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(found) <= set(range(80)) | {86, 87, 88} and len(found) > 40 and all(r["epochs"] >= 1 for r in found.values())
    assert len(set(os.listdir(base)) - before) == len(corpus_pipeline.STAGES)


def test_an_empty_table_passes(spark, folder, scratch):
    path = tempfile.mkdtemp(dir=scratch)
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{path}/{name}.parquet")
    assert corpus_pipeline.run(spark, path).count() == 0
