"""Text documents for search and language models.

Each ticket becomes a markdown header followed by its comments, packed into
chunks of about ``max_tokens`` tokens (a token is estimated as four
characters). Private comments are included; deleted tickets, deleted
comments and the work of deleted users are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.ordering import TICKET_KEY, is_not_true
from deskpulse.functions.sequences import TotalBefore, minute_of, with_looks

K = list(TICKET_KEY)

PASSAGE_BREAK = "\n\n"
CHARS_PER_TOKEN = 4


def _text_time(c: str) -> Column:
    return F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss")


def _tokens(text: Column) -> Column:
    return F.char_length(text) / F.lit(float(CHARS_PER_TOKEN))


def _live_users(users: DataFrame, prefix: str) -> DataFrame:
    return users.select(
        "source_relation",
        F.col("user_id").alias(f"{prefix}_id"),
        F.col("name").alias(f"{prefix}_name"),
        F.col("email").alias(f"{prefix}_email"),
        F.col("is_deleted").alias(f"{prefix}_deleted"),
    )


def _person(name: str, email: str) -> Column:
    """``name <email>``, as far as known."""
    address = F.concat(F.lit("<"), F.col(email), F.lit(">"))
    return F.coalesce(F.nullif(F.concat_ws(" ", F.col(name), address), F.lit("")), F.lit("someone unknown"))


def ticket_headers(tickets: DataFrame, users: DataFrame) -> DataFrame:
    """Per live ticket whose requester is not deleted: a short introduction
    for search, and its token estimate. It has the subject as its heading and
    one sentence with requester, opening time, priority and status; what is
    null is left out."""
    req = _live_users(users, "requester")
    d = tickets.filter(is_not_true("is_deleted")).join(req, ["source_relation", "requester_id"], "left")
    d = d.filter(is_not_true("requester_deleted"))
    facts = F.concat_ws(
        ", ",
        F.concat(F.lit("Opened by "), _person("requester_name", "requester_email")),
        F.concat(F.lit("on "), _text_time("created_at")),
        F.concat(F.col("priority"), F.lit(" priority")),
        F.concat(F.lit("now "), F.col("status")),
    )
    markdown = F.concat(F.lit("## "), F.coalesce("subject", F.lit("(no subject)")), F.lit("\n"), facts, F.lit("."))
    return d.select(*K, markdown.alias("ticket_markdown")).withColumn("ticket_tokens", _tokens(F.col("ticket_markdown")))


def _piece(said: Column, text: Column) -> Column:
    return F.struct(F.concat(said, text).alias("markdown"), _tokens(text).alias("tokens"))


def comment_passages(comments: DataFrame, users: DataFrame, max_tokens: int = 5000) -> DataFrame:
    """Per live comment whose author is not a deleted user: body length,
    token estimate (characters / 4, at most ``max_tokens``), whether the body
    is longer than that, and ``pieces``: the whole body as markdown passages of
    up to ``4 * max_tokens`` characters."""
    au = _live_users(users, "author")
    d = comments.filter(is_not_true("is_deleted")).join(
        au, (comments["source_relation"] == au["source_relation"]) & (comments["user_id"] == au["author_id"]), "left"
    ).drop(au["source_relation"])
    d = d.filter(is_not_true("author_deleted"))
    body = F.coalesce(F.col("body"), F.lit(""))
    limit = CHARS_PER_TOKEN * max_tokens
    length = F.char_length(body).cast("bigint")
    said = F.concat(F.lit("**"), _person("author_name", "author_email"), F.lit("**, "), F.coalesce(_text_time("created_at"), F.lit("at an unknown time")), F.lit(":\n"))
    starts = F.sequence(F.lit(1), F.greatest(length, F.lit(1)), F.lit(limit).cast("bigint"))
    pieces = F.transform(starts, lambda start: _piece(said, F.substring(body, start.cast("int"), F.lit(limit))))
    return d.select(
        *K,
        "comment_id",
        "created_at",
        length.alias("body_length"),
        F.least(length / F.lit(float(CHARS_PER_TOKEN)), F.lit(float(max_tokens))).alias("comment_tokens"),
        (length > limit).alias("is_truncated"),
        pieces.alias("pieces"),
    )


def assign_chunks(passages: DataFrame, tickets: DataFrame, max_tokens: int = 5000, busy: DataFrame | None = None) -> DataFrame:
    """Passages of live tickets with their chunk index: running tokens in
    time order (then comment id), chunk = floor((running - 1) / max_tokens),
    never below 0."""
    live = tickets.filter(is_not_true("is_deleted")).select(*K)
    d = passages.join(live, K, "left_semi")
    order = [c for c in ("created_at", "comment_id", "piece") if c in passages.columns]
    d = with_looks(d, K, order, {"_running": TotalBefore(F.col("comment_tokens"), include=True)}, busy, minute_of("created_at"))
    return d.withColumn(
        "chunk_index", F.greatest(F.floor((F.col("_running") - 1) / F.lit(max_tokens)), F.lit(0)).cast("bigint")
    ).drop("_running")


def document_chunks(chunked: DataFrame) -> DataFrame:
    """Per ticket and chunk: passage count and token total."""
    return chunked.groupBy(*K, "chunk_index").agg(
        F.count(F.lit(1)).alias("passage_count"), F.sum("comment_tokens").alias("chunk_tokens")
    )


def split_passages(passages: DataFrame) -> DataFrame:
    """One row per piece of a comment, each with its own tokens, so that a
    comment over the limit fills several chunks and loses no text."""
    pieces = passages.select(*K, "comment_id", "created_at", F.posexplode("pieces").alias("piece", "_p"))
    return pieces.select(*K, "comment_id", "created_at", "piece", F.col("_p.markdown").alias("comment_markdown"), F.col("_p.tokens").alias("comment_tokens"))


def ticket_documents(headers: DataFrame, chunked: DataFrame) -> DataFrame:
    """The document chunks: the ticket's header and the chunk's passages in
    time order. Tickets without comments yield no chunks."""
    grouped = chunked.groupBy(*K, "chunk_index").agg(
        F.sort_array(F.collect_list(F.struct("created_at", "comment_id", "piece", "comment_markdown"))).alias("_p"),
        F.sum("comment_tokens").alias("chunk_tokens_approximate"),
    )
    text = F.array_join(F.transform("_p", lambda p: p["comment_markdown"]), PASSAGE_BREAK)
    d = grouped.join(headers, K, "inner")
    return d.select(
        "source_relation",
        F.col("ticket_id").cast("string").alias("document_id"),
        "chunk_index",
        "chunk_tokens_approximate",
        F.concat(F.col("ticket_markdown"), F.lit(PASSAGE_BREAK), text).alias("chunk"),
    )
