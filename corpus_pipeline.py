"""From raw documents to training tokens: filter, deduplicate, decontaminate, encode.

Each stage takes the session, the documents that its predecessor kept, and the
folder with the tables ``labels`` and ``benchmark``.  All but the last return
documents with their columns unchanged and a key of each row, by which rows are
dropped: ids can be null or repeated.  The key's column is known by its metadata
and takes a name that is free, so documents may have columns of any name.  ``run`` writes every stage's result
under ``spark.checkpoint.dir`` before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citespark.llm import bpe, decontamination, exact_dedup, quality, simhash
from citespark.llm.queries import table, vocabulary
from citespark.session import materialized


#: Marks the column of row keys; Parquet files keep it.
KEY = {"content": "row keys of the corpus pipeline"}


def key_of(docs: DataFrame) -> str | None:
    """The name of the column with the rows' keys."""
    return next((f.name for f in docs.schema if f.metadata == KEY), None)


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key that no two rows share, written so that it can't change.

    Keys are in the order of ``doc_id``, null ids last; rows with one id are told apart.
    """
    if key_of(docs):
        return docs
    name = "row_key"
    while name in docs.columns:
        name = f"_{name}"
    step = F.lit(str(2**63)).cast("decimal(19,0)")
    key = F.coalesce(F.col("doc_id").cast("decimal(19,0)"), step) * step + F.monotonically_increasing_id().cast("decimal(19,0)")
    return materialized(docs.select("*", key.cast("decimal(38,0)").alias(name, metadata=KEY)), "keyed")


def by_key(docs: DataFrame) -> DataFrame:
    """``docs`` with the row's key in place of its id."""
    return docs.withColumn("doc_id", F.col(key_of(docs)))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose keys are the ids in ``dropped``."""
    key = key_of(docs)
    kept = docs.join(dropped.select(F.col("doc_id").alias(key)), key, "left_anti")
    return kept.select(*(F.col(c).alias(c, metadata=KEY) if c == key else c for c in docs.columns))


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    docs = keyed(docs)
    return without(docs, quality.quality_scores(docs, table(spark, folder, "labels"), id_column=key_of(docs)).where("not accepted"))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts, one row with the smallest id."""
    docs = keyed(docs)
    return without(docs, exact_dedup.duplicate_groups(by_key(docs)).where("not kept"))


def no_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each near-duplicate group, one row with the smallest id."""
    docs = keyed(docs)
    return without(docs, simhash.near_duplicates(by_key(docs), shingle=3, distance=3).where("doc_id <> component_id"))


def no_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that benchmark passages don't cover to a twentieth or more."""
    return decontamination.without_contamination(docs, table(spark, folder, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of each document."""
    return bpe.encode_documents(docs, vocabulary("byte_bpe_50k.tiktoken")).select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality", good_quality),
    ("exact duplicates", distinct_texts),
    ("near duplicates", no_near_duplicates),
    ("benchmark decontamination", no_benchmark_texts),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
