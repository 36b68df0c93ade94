"""Language identification by multinomial naive Bayes over hashed character
n-grams."""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.llm.byte_text import TextSlice, slices
from deskpulse.llm.char_grams import CharGrams
from deskpulse.llm.vectors import VECTOR_SCHEMA, sum_vectors, vector_batches

UNKNOWN = "und"


@dataclasses.dataclass(frozen=True)
class LanguageModel:
    """``log_probability[bucket, language]``, and the languages' priors."""

    languages: tuple[str, ...]
    log_prior: np.ndarray
    log_probability: np.ndarray
    lengths: tuple[int, ...]
    bits: int


def train_language_model(
    labelled: DataFrame, text: str = "text", language: str = "lang", lengths: tuple[int, ...] = (2, 3), bits: int = 16, smoothing: float = 0.5
) -> LanguageModel:
    """Count the n-grams of every labelled text on the executors.

    Rows without a text or language teach nothing. The driver receives one
    vector of ``2 ** bits`` counts for each language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            codes = batch.column(1).dictionary_encode()
            names, code = codes.dictionary.to_pylist(), codes.indices.to_numpy(zero_copy_only=False)
            for texts in slices(batch.column(0)):
                grams = CharGrams(texts)
                own = code[texts.first : texts.first + len(texts)].astype(np.int64)
                of_char = np.repeat(own << bits, np.diff(grams.first))
                found = np.zeros(len(names) << bits, np.int64)
                for n in lengths:
                    bucket, whole = grams.buckets(n, bits)
                    found += np.bincount((bucket + of_char[: len(bucket)])[whole], minlength=len(found))
                for k in np.unique(own):
                    counts = totals.setdefault(names[k], np.zeros((1 << bits) + 1, np.int64))
                    counts[:-1] += found[k << bits : (k + 1) << bits]
                    counts[-1] += (own == k).sum()
        yield from vector_batches(totals)

    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("lang")).where("text is not null and lang is not null")
    totals = sum_vectors(rows.mapInArrow(count, VECTOR_SCHEMA))
    languages = tuple(sorted(totals))
    counts = np.array([totals[k][:-1] for k in languages], float).reshape(len(languages), 1 << bits).T + smoothing
    documents = np.array([totals[k][-1] for k in languages], float)
    return LanguageModel(languages, np.log(documents / max(1.0, documents.sum())), np.log(counts / counts.sum(axis=0)).astype(np.float32), lengths, bits)


def _has_letter(texts: TextSlice) -> np.ndarray:
    letter = ((texts.data | 32) >= 97) & ((texts.data | 32) <= 122)
    wide = texts.data >= 128
    found = np.diff(np.concatenate([[0], np.cumsum(letter)])[texts.offsets]) > 0
    maybe = np.diff(np.concatenate([[0], np.cumsum(wide)])[texts.offsets]) > 0
    for i in np.flatnonzero(maybe & ~found):
        found[i] = any(map(str.isalpha, texts.data[texts.offsets[i] : texts.offsets[i + 1]].tobytes().decode("utf-8", "replace")))
    return found


def _classify(texts: TextSlice, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Code of the likeliest language of each text (-1: no letter) and its posterior probability."""
    if not model.languages:
        return np.full(len(texts), -1), np.zeros(len(texts))
    grams = CharGrams(texts)
    scores = np.tile(model.log_prior, (len(texts), 1))
    for n in model.lengths:
        bucket, whole = grams.buckets(n, model.bits)
        if not len(bucket):
            continue
        until = np.minimum(grams.first, len(bucket))
        for k in range(len(model.languages)):
            each = model.log_probability[:, k][bucket]
            each[~whole] = 0
            scores[:, k] += np.diff(np.concatenate([[0.0], np.cumsum(each, dtype=float)])[until])
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    scores /= scores.sum(axis=1, keepdims=True)
    best = np.where(_has_letter(texts), scores.argmax(axis=1), -1)
    return best, np.where(best < 0, 0.0, scores.max(axis=1))


def identify_language(documents: DataFrame, model: LanguageModel, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the posterior probability, to the columns ``keep``.

    Texts that are null or hold no letter are ``und`` with score 0, and so is
    every text if nothing was learned. Equal probabilities go to the language
    that sorts first. The model is broadcast; its size is fixed by the number
    of languages and hash buckets. Other columns of ``documents`` are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = shared.value
        names = np.array([*learned.languages, UNKNOWN], object)
        for batch in batches:
            found = [_classify(texts, learned) for texts in slices(batch.column(0))]
            best, scores = (np.concatenate(x) if found else np.zeros(0, int) for x in (zip(*found) if found else ((), ())))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(names[best], pa.string()), pa.array(scores, pa.float64())], names=[*batch.schema.names[1:], "lang_pred", "score"]
            )

    kept = documents.select(F.col(text).alias("_text"), *keep)
    schema = T.StructType([*kept.schema.fields[1:], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return kept.mapInArrow(score, schema)


def held_out(key: Column) -> Column:
    """Whether a row is kept from training: a fixed quarter of the ids."""
    return F.crc32(key.cast("string")) % 4 == 2
