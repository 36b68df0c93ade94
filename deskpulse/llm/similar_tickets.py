"""Groups of support tickets that describe nearly the same problem."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.ngram_join import near_duplicate_components
from deskpulse.llm.shared import stored


def group_similar(tickets: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Group tickets of one account whose descriptions share most of their words.

    A ticket's words are the distinct runs of letters, marks and digits of its
    description, in lower case. Two tickets are similar if they share at least
    ``threshold`` (in hundredths) of the words in either, and a group holds all
    tickets linked by chains of similar pairs. Returns the tickets in groups of
    two or more: ``source_relation, ticket_id, group_ticket_id`` (the group's
    smallest id) and ``group_size``. Copies of a ticket count once; tickets
    without words are in no group.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("description"), F.lit(r"([\p{L}\p{M}\p{Nd}]+)")))
    # Each word carries its account, so tickets of two accounts never share one.
    account = F.hex(F.col("source_relation"))
    text = F.array_join(F.transform(words, lambda word: F.concat(account, F.lit("/"), word)), " ")
    known = tickets.dropDuplicates(["source_relation", "id"])
    keyed = stored(known.select("source_relation", F.col("id").alias("ticket_id"), F.xxhash64("source_relation", "id").alias("key"), text.alias("words")), "tickets")
    found = near_duplicate_components(keyed, text="words", key="key", n=1, percent=round(100 * threshold))
    members = keyed.drop("words").join(found.select(F.col("doc_id").alias("key"), "component_id"), "key")
    groups = members.groupBy("component_id").agg(F.min("ticket_id").alias("group_ticket_id"), F.count("*").alias("group_size"))
    return members.join(groups.where("group_size > 1"), "component_id").select("source_relation", "ticket_id", "group_ticket_id", "group_size")


def similar_tickets(spark: SparkSession, source: str) -> DataFrame:
    """Recurring problems among all tickets, to link or merge."""
    return group_similar(spark.read.parquet(f"{source}/ticket.parquet"))
