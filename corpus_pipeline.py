"""Prepare a text corpus for training a language model.

Each stage takes what the one before it kept and returns a table with the
columns of ``documents``; the last adds how often to use each document.
``run`` applies all stages to a source folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.decontamination import find_benchmark_passages
from deskpulse.llm.language_id import UNKNOWN, held_out, identify_language, train_language_model
from deskpulse.llm.ngram_join import near_duplicate_components
from deskpulse.llm.queries import mixed
from deskpulse.llm.shared import has_own_keys, new_folder, temporary_folders, with_row_numbers
from deskpulse.llm.suffix_dedup import remove_repeated_passages


def _rows(docs: DataFrame) -> DataFrame:
    """Documents with their whole row in ``row``, whatever its columns are named."""
    return docs.select("doc_id", "text", "lang", F.struct("*").alias("row"))


def _unpacked(found: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The rows that came along, some columns changed."""
    return found.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the predicted language in ``lang``. Texts without a letter or
    without a likely language go."""
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))))
    found = identify_language(_rows(docs), model, keep=("row",))
    return _unpacked(found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= 0.5)), docs, lang=F.col("lang_pred"))


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its
    five-word shingles: the one with the smallest id, and of rows that share an
    id one. Documents without an id stay."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    rows = rows.withColumn("key", F.col("doc_id")) if has_own_keys(rows, "doc_id") else with_row_numbers(rows, "doc_id", "text", "key")
    known = rows.select("text", F.when(F.col("doc_id").isNotNull(), F.col("key")).alias("key"))
    copies = near_duplicate_components(known, key="key", n=5, percent=80).where("doc_id <> component_id").select(F.col("doc_id").alias("key"))
    return _unpacked(rows.join(copies, "key", "left_anti"), docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut every string of 100 bytes that also starts earlier. Documents of
    which nothing but white space is left go."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    cut = remove_repeated_passages(docs.select("doc_id", "text", F.struct(*others).alias("row")), whole_characters=True, keep=("row",))
    text = F.decode("kept", "UTF-8")
    return _unpacked(cut.where(text.rlike(r"\S")), docs, text=text, n_chars=F.length(text).cast("long"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in the benchmark."""
    found = find_benchmark_passages(_rows(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), keep=("row",))
    return _unpacked(found.where("n_hit = 0 or 20 * n_hit < n_words"), docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix domains, languages and sources; ``epochs`` says how often to use a document."""
    return mixed(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_near_duplicate),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_contaminated),
    ("mixture", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` of a source folder. Each stage's
    result is written to the shared folder and read back; the tables that a
    stage makes on its way are deleted once its result is written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_folder(spark, name.replace(" ", "-"))
        with temporary_folders(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
