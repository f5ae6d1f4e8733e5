"""Long passages that several documents share, found by the stretches they consist of.

Of every stretch of ``min_words`` words, the position with the least hash of
the next ``GRAM`` words is selected; equal stretches select the same place.
Only stretches whose selected words occur in several documents are compared.
They are grouped by their hash, so each one meets all of its copies, however
many there are.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citespark.llm.batches import text_chunks
from citespark.llm.decontamination import words_of
from citespark.llm.groups import attach
from citespark.session import materialized

GRAM = 8
#: An odd number and its inverse modulo 2**64, for hashes of stretches from running sums.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


def word_codes(text: str | None) -> np.ndarray:
    words = words_of(text)
    return np.fromiter(map(zlib.crc32, words), np.uint32, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def stretches(codes: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """Runs of stretches that select the same position, and the hash of every stretch.

    The arrays ``low`` and ``high`` hold the first and last stretch of each run,
    ``gram`` the hash of the words at its position, ``whole`` the hash of all
    its words, and ``keys`` the hashes of the single stretches.
    """
    n = len(codes) - GRAM + 1
    window = min_words - GRAM + 1
    if n < window:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    grams = np.zeros(n, np.uint64)
    for i in range(GRAM):
        grams = (grams ^ codes[i:i + n]) * np.uint64(BASE)
        grams ^= grams >> np.uint64(29)
    # The least hash with its position, over windows that double in length.
    least = (grams & np.uint64(0xFFFFFFFFF0000000)) | np.arange(n, dtype=np.uint64)
    width = 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        least = np.minimum(least[:len(least) - (window - width)], least[window - width:])
    places = (least & np.uint64(0xFFFFFFF)).astype(np.int64)

    powers, back = (np.cumprod(np.full(len(codes), b, np.uint64)) for b in (BASE, INVERSE))
    sums = np.append(np.uint64(0), np.cumsum(mixed(codes.astype(np.uint64) + np.uint64(1)) * powers))
    keys = mixed((sums[min_words:] - sums[:-min_words]) * back[:len(places)])
    ends = np.flatnonzero(np.diff(places))
    low, high = np.append(0, ends + 1), np.append(ends, len(places) - 1)
    # A run is shorter than a stretch, so its first and last stretch hold all its words.
    whole = mixed(keys[low] * np.uint64(BASE) + keys[high] + (high - low).astype(np.uint64))
    return low, high, grams[places[low]].view(np.int64), whole.view(np.int64), keys.view(np.int64)


def _runs(docs: DataFrame, min_words: int) -> DataFrame:
    """``doc_id``, ``gram``, ``whole`` of all runs of stretches."""
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            found = [stretches(word_codes(t), min_words)[2:4] for t in batch.column("text").to_pylist()]
            ids = np.repeat(batch.column("doc_id").to_numpy(), [len(g) for g, _ in found])
            yield pa.RecordBatch.from_arrays([pa.array(ids), *(pa.array(np.concatenate(x)) for x in zip(*found))], ["doc_id", "gram", "whole"])

    return docs.mapInArrow(select, "doc_id long, gram long, whole long")


def _candidates(docs: DataFrame, min_words: int) -> DataFrame:
    """``doc_id``, ``start``, ``stop``, ``key`` of what can have copies, by the ``grams`` of each document.

    Where a gram has the same run around it everywhere (``alike``), the run is
    one row, since all its stretches have the same copies.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            rows = []
            for doc_id, text, grams in zip(*(batch.column(c) for c in ("doc_id", "text", "grams"))):
                low, high, gram, whole, keys = stretches(word_codes(text.as_py()), min_words)
                wanted, alike = (grams.values.field(c).to_numpy(zero_copy_only=False) for c in ("gram", "alike"))
                single, one = np.isin(gram, wanted[~alike]), np.isin(gram, wanted[alike])
                at = np.flatnonzero(np.repeat(single, high - low + 1))
                start, stop = np.append(low[one], at), np.append(high[one], at) + min_words
                rows.append((np.full(len(start), doc_id.as_py()), start, stop, np.append(whole[one], keys[at])))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*rows)], ["doc_id", "start", "stop", "key"])

    return docs.mapInArrow(cut, "doc_id long, start long, stop long, key long")


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Stretches of at least ``min_words`` words that another document has too.

    Columns: ``doc_id``, ``start`` and ``stop`` (word positions), ``other_id``
    (the least other id with a part of it) and ``first`` (no smaller id has any
    stretch of it, so this copy can stay).  Touching stretches with the same
    ``first`` are one; those that differ in it can overlap.  Case and ASCII
    punctuation don't matter.  Documents without repeats don't appear, nor do
    those with a null id or text; rows with one id are one document.
    """
    docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"]).where("doc_id is not null and text is not null")
    several = F.min("doc_id") < F.max("doc_id")
    runs = materialized(_runs(docs, min_words), "runs")
    grams = runs.groupBy("gram").agg(F.count("*").alias("size"), (F.min("whole") == F.max("whole")).alias("alike"), several.alias("several"))
    repeated = attach(runs.select("doc_id", "gram"), materialized(grams.where("several").drop("several"), "repeated-words"), "gram", "size").where("size is not null")
    wanted = repeated.groupBy("doc_id").agg(F.collect_set(F.struct("gram", "alike")).alias("grams"))
    candidates = materialized(_candidates(docs.join(wanted, "doc_id"), min_words), "candidates")

    copies = candidates.groupBy("key").agg(F.count("*").alias("size"), F.min("doc_id").alias("least"), several.alias("several"))
    copies = materialized(copies.where("several").drop("several"), "copies")
    spans = materialized(attach(candidates, copies, "key", "size").where("size is not null").drop("size"), "spans")
    later = spans.where("doc_id <> least")
    # The least document has its copies in others, of which the next one is named.
    following = later.groupBy("key").agg(F.min("doc_id").alias("other_id"))
    first = spans.where("doc_id = least").join(following, "key").select("doc_id", "start", "stop", "other_id")
    spans = first.unionByName(later.select("doc_id", "start", "stop", F.col("least").alias("other_id")))

    # What can stay and what can go is joined apart, or a kept passage would go with the one it touches.
    spans = spans.withColumn("first", F.col("doc_id") < F.col("other_id"))
    in_doc = Window.partitionBy("doc_id", "first").orderBy("start", "stop")
    reached = F.max("stop").over(in_doc.rowsBetween(Window.unboundedPreceding, -1))
    islands = spans.withColumn("fresh", (F.col("start") > F.coalesce(reached, F.lit(-1))).cast("int")).withColumn("island", F.sum("fresh").over(in_doc))
    found = islands.groupBy("doc_id", "first", "island").agg(F.min("start").alias("start"), F.max("stop").alias("stop"), F.min("other_id").alias("other_id"))
    return found.select("doc_id", "start", "stop", "other_id", "first")
