"""Corpus jobs over a folder of tables, each as a function of session and folder."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citespark.llm import bpe, chat, decontamination, exact_dedup, language, manifest, quality, repeated_passages, simhash, token_store, toxicity, whitening, wrappers
from citespark.llm.training import held_out
from citespark.session import scratch_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as coded token blocks and list them from the blocks."""
    path = scratch_path(spark, "tokens")
    token_store.write_tokens(table(spark, folder, "documents"), path, vocabulary("byte_bpe_50k.json"), end_id=2)
    return token_store.token_index(spark, path)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents to token ids and decode them again."""
    return bpe.encoding_digests(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.tiktoken"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document."""
    return exact_dedup.duplicate_groups(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle=3, distance=3)


def rendered_chats(spark: SparkSession, folder: str) -> DataFrame:
    """All logged conversations as training texts, without snapshots of longer ones."""
    return chat.render_chats(table(spark, folder, "conversations"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document consists of benchmark passages, and of which items."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.contamination(docs, table(spark, folder, "benchmark"))
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, by a lexicon learned from the labelled ones."""
    docs = table(spark, folder, "documents")
    lexicon = toxicity.learn_lexicon(docs, table(spark, folder, "labels"))
    scores = toxicity.toxicity_scores(docs, lexicon)
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document and the shares of all its languages."""
    docs = table(spark, folder, "documents")
    found = language.predict_languages(docs, language.learn_languages(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "shares")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document by its text and its site."""
    return quality.quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All passages of fifty words or more that several documents share."""
    return repeated_passages.repeated_passages(table(spark, folder, "documents"))


def tamper_checks(spark: SparkSession, folder: str) -> DataFrame:
    """A manifest of all documents, and whether it shows that some of their texts were put into lower case."""
    docs = table(spark, folder, "documents")
    columns = ["doc_id", "source", "lang", "n_chars"]
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    text = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, lowered).otherwise(F.col("text"))
    changed = manifest.leaf_digest(*(F.col(c) for c in columns), text).alias("changed")
    leaf = manifest.leaf_digest(*(F.col(c) for c in columns), F.col("text"))
    found = manifest.dataset_manifest(docs, "lang", "doc_id", leaf, ["doc_id", changed])
    found = found.select("doc_id", "leaf", "subroot", "root", F.sha2(manifest.siblings(F.col("witness")), 256).alias("proof_sha256"),
                         manifest.folded_root(F.col("changed"), F.col("witness")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, by the template of its site."""
    return wrappers.main_texts(table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on a grid of 1/64, whitened; entries that are null, not finite or beyond the grid's longs drop theirs."""
    usable = F.forall("embedding", lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < 2.0 ** 56), F.lit(False)))
    grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    vectors = table(spark, folder, "embeddings").where(usable).select("vec_id", grid.alias("x"))
    return whitening.whitened(vectors, ["vec_id"])
