"""Toxicity scores from a linear classifier over character n-grams, with
features scaled by naive Bayes log-count ratios."""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.llm.byte_text import TextSlice, distinct, slices
from deskpulse.llm.char_grams import CharGrams
from deskpulse.llm.shared import stored
from deskpulse.llm.vectors import VECTOR_SCHEMA, sum_vectors, vector_batches


@dataclasses.dataclass(frozen=True)
class ToxicityModel:
    """``feature[bucket]`` is the number of the feature in a hash bucket or -1;
    ``weight`` has one weight for each feature, its log-count ratio included."""

    feature: np.ndarray
    weight: np.ndarray
    bias: float
    lengths: tuple[int, ...]
    bits: int


def _present(texts: TextSlice, lengths: tuple[int, ...], bits: int, feature: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each document and hash bucket (or feature) that occurs in it, once."""
    grams = CharGrams(texts)
    keys = []
    for n in lengths:
        bucket, whole = grams.buckets(n, bits)
        if feature is not None:
            bucket = feature[bucket]
            whole = whole & (bucket >= 0)
        at = np.flatnonzero(whole)
        keys.append(((np.searchsorted(grams.first, at, "right") - 1) << bits) + bucket[at])
    keys = distinct(np.concatenate(keys))
    return keys >> bits, keys & ((1 << bits) - 1)


def _fit(documents: np.ndarray, features: np.ndarray, ratio: np.ndarray, labels: np.ndarray, penalty: float, steps: int) -> tuple[np.ndarray, float]:
    """Logistic regression on the scaled features by accelerated gradient steps."""
    scale = ratio[features]
    norm = np.bincount(documents, scale**2, len(labels)).max(initial=1.0) + 1
    weight = ahead = np.zeros(len(ratio) + 1)
    for step in range(steps):
        margin = np.bincount(documents, scale * ahead[features], len(labels)) + ahead[-1]
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) / len(labels)
        slope = np.append(np.bincount(features, scale * error[documents], len(ratio)) + penalty * ahead[:-1], error.sum())
        new = ahead - 4 / norm * slope
        ahead = new + step / (step + 3) * (new - weight)
        weight = new
    return weight[:-1] * ratio, float(weight[-1])


def draw_labels(labels: DataFrame, key: str = "doc_id", max_rows: int = 40_000) -> DataFrame:
    """About ``max_rows`` of the labels, or all if there are fewer, drawn by a
    hash of ``key``; of a repeated key one row. Labels are small rows: joining
    the drawn ones with the texts spares a shuffle of all texts."""
    share = min(1.0, max_rows / max(1, labels.count()))
    return labels.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(share * 1_000_000)).dropDuplicates([key])


def train_toxicity_model(
    labelled: DataFrame,
    text: str = "text",
    label: str = "toxic",
    lengths: tuple[int, ...] = (4, 5),
    bits: int = 18,
    features: int = 2000,
    max_rows: int | None = 40_000,
    smoothing: float = 1.0,
    penalty: float = 1e-6,
    steps: int = 1500,
) -> ToxicityModel:
    """Learn from texts labelled 1 (toxic) or 0.

    At most about ``max_rows`` labelled rows are used, drawn by a hash of their
    text; with None all are, which must then be few (see ``draw_labels``). Rows
    with the same text and label count once. Executors count in how many texts of each class a hash bucket occurs;
    the ``features`` buckets that tell the classes apart best are kept, and the
    driver fits their weights on the sample's features. Rows without text or
    label teach nothing.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).where("text is not null and label in (0, 1)")
    if max_rows is not None:
        share = min(1.0, max_rows / max(1, rows.count()))
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = stored(rows.dropDuplicates(), "labelled")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, (1 << bits) + 1), np.int64)
        for batch in batches:
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            for texts in slices(batch.column(0)):
                own = labels[texts.first : texts.first + len(texts)]
                document, bucket = _present(texts, lengths, bits)
                for k in (0, 1):
                    totals[k, :-1] += np.bincount(bucket[own[document] == k], minlength=1 << bits)
                    totals[k, -1] += (own == k).sum()
        yield from vector_batches({"0": totals[0], "1": totals[1]})

    totals = sum_vectors(rows.mapInArrow(count, VECTOR_SCHEMA))
    none = np.zeros((1 << bits) + 1, np.int64)
    clean, toxic = (totals.get(k, none).astype(float) for k in ("0", "1"))
    if not clean[-1] or not toxic[-1]:
        return ToxicityModel(np.full(1 << bits, -1, np.int32), np.zeros(1), float(np.log((toxic[-1] + 0.5) / (clean[-1] + 0.5))), lengths, bits)
    ratio = np.log((toxic[:-1] + smoothing) / (toxic[-1] + 2 * smoothing)) - np.log((clean[:-1] + smoothing) / (clean[-1] + 2 * smoothing))
    deviation = np.sqrt(1 / (toxic[:-1] + smoothing) + 1 / (clean[:-1] + smoothing))
    chosen = np.argsort(-np.abs(ratio) / deviation, kind="stable")[:features]
    feature = np.full(1 << bits, -1, np.int32)
    feature[chosen] = np.arange(len(chosen))
    shared = rows.sparkSession.sparkContext.broadcast(feature)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for texts in slices(batch.column(0)):
                document, number = _present(texts, lengths, bits, shared.value)
                until = np.searchsorted(document, np.arange(len(texts) + 1))
                found += [number[a:b].astype(np.int32).tobytes() for a, b in zip(until, until[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.binary())], names=["label", "features"])

    drawn = rows.mapInArrow(sample, "label int, features binary").toPandas()
    each = [np.frombuffer(x, np.int32) for x in drawn["features"]]
    document = np.repeat(np.arange(len(each)), [len(x) for x in each])
    weight, bias = _fit(document, np.concatenate(each), ratio[chosen], drawn["label"].to_numpy(float), penalty, steps)
    return ToxicityModel(feature, weight, bias, lengths, bits)


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add ``score`` (0 to 1, higher: likelier toxic) to the columns ``keep``.

    Every whole text gets a score; a null or empty text has no n-gram and gets
    the score of the bias alone. Other columns of ``documents`` are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = shared.value
        for batch in batches:
            margins = [np.zeros(0)]
            for texts in slices(batch.column(0)):
                document, number = _present(texts, learned.lengths, learned.bits, learned.feature)
                margins.append(np.bincount(document, learned.weight[number], len(texts)) + learned.bias)
            scores = 1 / (1 + np.exp(-np.clip(np.concatenate(margins), -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(scores, pa.float64())], names=[*batch.schema.names[1:], "score"])

    kept = documents.select(F.col(text).alias("_text"), *keep)
    return kept.mapInArrow(score, T.StructType([*kept.schema.fields[1:], T.StructField("score", T.DoubleType())]))
