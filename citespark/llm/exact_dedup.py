"""Exact duplicates: equal texts after white space is made uniform."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citespark.llm.groups import attach
from citespark.session import materialized


def normalized(text: Column) -> Column:
    """Runs of ASCII white space become one blank; null becomes empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """The group of equal texts that each document belongs to.

    Columns: ``doc_id``, ``keep_id`` (smallest id of the group), ``group_size``,
    ``kept``, ``text_sha256`` of the normalised text.  Documents with a null id
    stand after all others; rows that share the smallest id are
    one document and are all kept.

    Documents are grouped by a 128-bit hash together with the text itself, so
    grouping compares the bytes and a collision makes two groups.  Each task
    first combines its own copies: a text crosses the network once per task,
    however many documents hold it.
    """
    text = normalized(docs["text"])
    hashed = docs.select(docs["doc_id"], text.alias("text")).withColumn("hash", F.unhex(F.md5("text")))
    groups = hashed.groupBy("hash", "text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = materialized(groups.select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"), "equal-texts")
    members = docs.select(docs["doc_id"], F.sha2(text, 256).alias("text_sha256"))
    found = attach(members, groups, "text_sha256", "group_size")
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")
