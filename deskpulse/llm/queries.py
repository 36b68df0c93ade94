"""Corpus jobs: each applies one operator, with production parameters, to a
whole table of a source folder and returns a digest of its result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.chat_format import format_turns, read_back
from deskpulse.llm.decontamination import find_benchmark_passages
from deskpulse.llm.html_extraction import extract_main_text, train_extraction_model
from deskpulse.llm.language_id import held_out, identify_language, train_language_model
from deskpulse.llm.merkle_manifest import folded_root, membership_proofs, row_digest
from deskpulse.llm.mixing import mix_sources
from deskpulse.llm.nearest_neighbours import nearest_neighbours
from deskpulse.llm.ngram_join import near_duplicate_components
from deskpulse.llm.periodic_runs import find_periodic_runs
from deskpulse.llm.shared import new_folder
from deskpulse.llm.suffix_dedup import remove_repeated_passages
from deskpulse.llm.toxicity import draw_labels, score_toxicity, train_toxicity_model
from deskpulse.llm.vector_search import quantize, top_k_inner_products
from deskpulse.llm.warc import assemble_captures, read_records, write_archives


def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are nine tenths
    alike, directly or through others."""
    return near_duplicate_components(table(spark, source, "documents"), n=3, percent=90)


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """What is left of each document once every string of 100 bytes that also
    starts earlier is gone."""
    found = remove_repeated_passages(table(spark, source, "documents"), min_bytes=100)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The five vectors nearest to each query (ids divisible by 50) by the
    inner product of the integer vectors ``floor(256 * x)``."""
    vectors = table(spark, source, "embeddings").select("vec_id", quantize("embedding").alias("vector"))
    return top_k_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def euclidean_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """The ten vectors nearest to each query (ids divisible by 100) by Euclidean
    distance."""
    vectors = table(spark, source, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def archived_pages(spark: SparkSession, source: str) -> DataFrame:
    """Write every page to WARC archives, read them back and report size,
    digest and record type of each capture."""
    path = new_folder(spark, "archives")
    write_archives(table(spark, source, "pages"), path, date="2024-04-01T00:00:00Z")
    captures = assemble_captures(read_records(spark, path, with_payload=False))
    return captures.select(
        F.regexp_extract("metadata.fields", r"page-id: (-?\d*)", 1).try_cast("long").alias("page_id"),
        "payload_bytes",
        F.col("digest").alias("payload_digest"),
        "record_type",
        F.regexp_extract("refers_to", r"capture:(-?\d*):", 1).try_cast("long").alias("refers_to"),
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """How much of each document lies in passages of 13 or more words shared
    with benchmark items. A document is contaminated if that is a twentieth of
    its words or more."""
    found = find_benchmark_passages(table(spark, source, "documents"), table(spark, source, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )


def mixed(documents: DataFrame, tokens: Column | None = None) -> DataFrame:
    """Mix documents by domain, language and source to the size of the input.

    Domain 0 gets twice the weight of the others and English three times that
    of other languages; sources share alike, and none is used more than four
    times. A source's domain is its number modulo 4.
    """
    weights = documents.sparkSession.createDataFrame([(1, "0", 2.0), (2, "en", 3.0)], "depth int, name string, weight double")
    domain = F.pmod(F.regexp_extract("source", r"(\d{1,9})$", 1).try_cast("int"), F.lit(4))
    return mix_sources(documents, {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}, weights, seed=7, tokens=tokens)


def source_mixture(spark: SparkSession, source: str) -> DataFrame:
    """The documents that the mixture uses, with their tokens and epochs."""
    documents = table(spark, source, "documents").select("doc_id", "lang", "source", F.ceil(F.octet_length("text") / 4).alias("tokens"))
    return mixed(documents, F.col("tokens")).drop("tokens")


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Toxicity score of every document. Labels of the held-out quarter of the
    ids are never learned."""
    documents = table(spark, source, "documents").select("doc_id", "text")
    labels = table(spark, source, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    model = train_toxicity_model(documents.join(F.broadcast(draw_labels(labels)), "doc_id"), max_rows=None)
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def predicted_languages(spark: SparkSession, source: str) -> DataFrame:
    """Language of every document. The held-out quarter of the ids is never
    learned from."""
    documents = table(spark, source, "documents").select("doc_id", "text", "lang")
    model = train_language_model(documents.where(~held_out(F.col("doc_id"))))
    return identify_language(documents, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations for instruction tuning and read the result back."""
    return read_back(format_turns(conversations))


def main_texts(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """Main text of every page, by a model trained on labelled pages."""
    return extract_main_text(pages, train_extraction_model(labelled))


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Stretches of six or more words that hold the same words four times or
    more in a row: their number, the longest one (the first, if several are)
    and digests of all of them and of the text without the repeats."""
    found = find_periodic_runs(documents, min_length=6, min_repeats=4)
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        "best.length",
        (-F.col("best.period")).alias("period"),
        F.floor(1000 * F.col("best.length") / -F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def verified_copies(documents: DataFrame) -> DataFrame:
    """Check a copy of the documents against their manifest.

    ``copied_text`` is each document's text as found in the copy. A document is
    verified if the manifest's root follows from its copy and its proof.
    """
    others = ("doc_id", "source", "lang", "n_chars")
    rows = documents.select("doc_id", "source", row_digest(*others, "text").alias("leaf"), row_digest(*others, "copied_text").alias("copy"))
    proofs = membership_proofs(rows, group="source", order="doc_id", digest="leaf", keep=("doc_id", "leaf", "copy"))
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    folded = proofs.withColumn("folded_root", folded_root("copy", "proof")).withColumn("proof_sha256", F.sha2(siblings, 256))
    return folded.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
