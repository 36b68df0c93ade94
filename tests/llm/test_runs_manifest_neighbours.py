"""Periodic runs, the dataset manifest and nearest neighbours against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from deskpulse.llm.merkle_manifest import folded_root, log_place, membership_proofs, row_digest, tree_height
from deskpulse.llm.nearest_neighbours import nearest_neighbours
from deskpulse.llm.periodic_runs import find_periodic_runs


def runs_by_definition(words: list[str], min_length: int, min_repeats: int) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(words) // min_repeats + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            run = words[i : j + q]
            smaller = any(run[d:] == run[:-d] for d in range(1, q))
            if len(run) >= max(min_length, min_repeats * q) and not smaller:
                found.append((i, len(run), q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_their_definition(spark):
    draw = random.Random(2)
    texts = [None, "", " \n", "a", "a " * 7, "a A " * 5, "é\té\né é é é", "x y " * 150]
    for _ in range(150):
        words = [str(draw.randrange(draw.choice([2, 9]))) for _ in range(draw.choice([8, 40, 120]))]
        start, period = draw.randrange(len(words)), draw.randrange(1, 12)
        for i in range(start, len(words)):
            words[i] = words[start + (i - start) % period]
        texts.append(" ".join(words) + " end" * draw.randrange(2))
    rows = [(i, x, i) for i, x in enumerate(texts)] + [(None, texts[4], 1), (4, texts[4], 4)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    for min_length, min_repeats in ((6, 4), (30, 3)):
        found = find_periodic_runs(documents.drop("runs"), min_length=min_length, min_repeats=min_repeats).collect()
        assert len(found) == len(rows)
        for r in found:
            words = (texts[4 if r["doc_id"] is None else r["doc_id"]] or "").split()
            expected = runs_by_definition(words, min_length, min_repeats)
            gone = {i for start, length, period in expected for i in range(start + period, start + length)}
            assert [tuple(x) for x in r["runs"]] == expected
            assert (r["n_words"], r["collapsed"]) == (len(words), " ".join(w for i, w in enumerate(words) if i not in gone))
    assert find_periodic_runs(documents.limit(0)).count() == 0


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels_above(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i : i + 3])) for i in range(0, len(levels[-1]), 3)])
    return levels


def test_log_places_follow_the_order_of_completion():
    for total in (1, 2, 3, 4, 9, 10, 26, 27, 28, 100):
        height, places = tree_height(total), {}
        for leaf in range(total):
            for level in range(height + 1):
                if (leaf + 1) % 3**level == 0 or leaf == total - 1:  # the node's last leaf has arrived
                    places[level, leaf // 3**level] = len(places)
        for level in range(height + 1):
            index = np.arange(-(-total // 3**level))
            assert log_place(level, index, total).tolist() == [places[level, i] for i in index.tolist()]


def test_manifest_proves_every_row(spark):
    sizes = {None: 1, "": 3, "a": 729, "b": 730, "é": 2300}
    rows = [(g, i, "x") for g, n in sizes.items() for i in range(n)] + [("a", None, "x"), ("é", 5, "x")]
    data = spark.createDataFrame(rows, "part string, id long, tree string").withColumn("leaf", row_digest("part", "id", "tree"))
    proofs = membership_proofs(data, group="part", order="id", digest="leaf", keep=("part", "id", "tree", "leaf"))
    found = proofs.withColumn("same", folded_root("leaf", "proof")).withColumn("other", folded_root(F.sha2("leaf", 256), "proof")).collect()
    trees = {}
    for group in (None, "", "a", "b", "é"):
        own = sorted((r for r in rows if r[0] == group), key=lambda r: -1 if r[1] is None else r[1])
        trees[group] = levels_above([digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r)) for r in own])
    top = levels_above([t[-1][0] for t in trees.values()])
    assert len(found) == len(rows)
    for r in found:
        assert (r["subroot"], r["root"], r["same"]) == (trees[r["part"]][-1][0], top[-1][0], top[-1][0]) and r["other"] != r["root"]
        assert len(r["proof"]) == len(trees[r["part"]]) + len(top) - 2 and r["leaf"] in trees[r["part"]][0]
    assert membership_proofs(data.limit(0), "part", "id", "leaf", ("id",)).count() == 0


def test_neighbours_match_all_distances(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(6, 5)) * [1, 100, 1e-3, 10, 1]
    vectors = [(centres[i % 6] + draw.normal(size=5) * (0 if i % 4 == 0 else 10.0 ** -(i % 9))).tolist() for i in range(700)]
    odd = [(900, None), (None, vectors[0]), (910, [1.0, None, 0.0]), (920, [float("nan")] * 5), (930, [0.0] * 5), (940, []), (950, [1.0, float("-inf")]), (960, [3.0]), (0, vectors[7])]
    rows = list(enumerate(vectors)) + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("vector", F.lit(1)).withColumn("score", F.lit("x"))
    found = nearest_neighbours(table, table.where("vec_id % 20 = 0 and vec_id > 0"), k=7, block_rows=90).collect()
    usable = [(i, np.array(v)) for i, v in enumerate(vectors)] + [(960, np.array([3.0, 0, 0, 0, 0])), (0, np.array(vectors[7]))]
    queries = [(i, v) for i, v in usable if i % 20 == 0 and i > 0]
    assert {r["query_id"] for r in found} == {i for i, _ in queries}
    for query, v in queries:
        expected = sorted((float(np.sqrt(((v - w) ** 2).sum())), i) for i, w in usable if i != query)[:7]
        mine = sorted((r["rank"], r["score"], r["vec_id"]) for r in found if r["query_id"] == query)
        assert [(score, i) for _, score, i in mine] == expected and [r for r, _, _ in mine] == list(range(1, 8))
    few = table.where("vec_id in (1, 2, 3)")
    assert nearest_neighbours(few, few).count() == 6 and nearest_neighbours(few.limit(0), few).count() == 0


def test_neighbours_meet_every_block_on_many_partitions(spark):
    table = spark.range(1, 61).select(F.col("id").alias("vec_id"), F.array(F.col("id").cast("double")).alias("embedding"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=59, block_rows=7).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {(r["query_id"], r["vec_id"], r["score"]) for r in found} == {(q, i, abs(q - i)) for q in (20, 40, 60) for i in range(1, 61) if i != q}
