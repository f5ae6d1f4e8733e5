"""Training tokens written as range-coded blocks, in document order.

The store is a Parquet table with one row per block, so that Spark's writer
commits it safely on any storage.  Columns: ``part`` and ``block`` (the order
of the blocks), ``doc_ids`` and ``sizes`` (the documents in the block, ids per
document), ``payload`` (see ``range_coder``).  A document lies in one block.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citespark.llm.batches import text_chunks
from citespark.llm.bpe import PieceEncoder, in_a_row
from citespark.llm.range_coder import decode_block, encode_block

#: Pre-tokens handed to the library as one text.
JOINED = 500
BLOCKS = "part int, block int, doc_ids array<long>, sizes array<long>, payload binary"


@lru_cache(1)
def library_encoder(path: str) -> PieceEncoder:
    """An encoder by a ``tokenizers`` file whose pre-tokenizer is byte-level.

    A process keeps its encoder, so later tasks profit from what it has learned.
    The library gets each distinct pre-token once.  Those that begin with a blank
    are handed over as texts of many: it cuts a text before each blank, so their ids
    are the same as alone.  Special tokens written out in a text are ordinary text.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    lengths = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, number in tokenizer.get_vocab().items():
        # In the vocabulary, each byte is written as one character.
        lengths[number] = len(token)

    def ids_of(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def merge(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        texts = [p.decode() for p in pieces]
        led = np.fromiter((t[0] == " " and not t.isspace() for t in texts), bool, len(texts))
        joined = np.flatnonzero(led)
        words = [texts[i] for i in joined.tolist()]
        found, _ = in_a_row(ids_of(["".join(words[i:i + JOINED]) for i in range(0, len(words), JOINED)]))
        ends = np.cumsum([len(pieces[i]) for i in joined.tolist()])
        last = np.searchsorted(np.cumsum(lengths[found]), ends) + 1
        alone, sizes_alone = in_a_row(ids_of([texts[i] for i in np.flatnonzero(~led).tolist()]))
        sizes = np.empty(len(pieces), np.int64)
        sizes[led], sizes[~led] = np.diff(last, prepend=0), sizes_alone
        ids = np.empty(sizes.sum(), np.int32)
        of_joined = np.repeat(led, sizes)
        ids[of_joined], ids[~of_joined] = found, alone
        return ids, sizes

    return PieceEncoder(merge)


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode all texts and write them to ``path`` in ascending ``doc_id`` order.

    ``end_id`` closes each document.  A null text is written like an empty one;
    documents with null or equal ids are all kept, nulls first.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = library_encoder(tokenizer_path), TaskContext.get().partitionId()
        for number, batch in enumerate(text_chunks(batches)):
            ids, offsets = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
            closed = np.insert(ids, offsets[1:], end_id)
            yield pa.RecordBatch.from_pylist([{
                "part": part, "block": number, "doc_ids": batch.column("doc_id").to_pylist(),
                "sizes": (np.diff(offsets) + 1).tolist(), "payload": encode_block(closed)}],
                pa.schema([("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("payload", pa.binary())]))

    ordered = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"]).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCKS).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a store: ``doc_id``, ``ids array<int>``, in no order."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, sizes, ids in _decoded(batches):
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), lists], ["doc_id", "ids"])

    return spark.read.schema(BLOCKS).parquet(path).mapInArrow(documents, "doc_id long, ids array<int>")


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[int], np.ndarray]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            yield row.column("doc_ids")[0].as_py(), row.column("sizes")[0].as_py(), decode_block(row.column("payload")[0].as_py())


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies in the stream of all ids, with a checksum.

    Columns: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens``, ``ids_crc32`` (of its ids as little-endian 32-bit integers).
    Blocks are decoded where they lie; only their sizes are put in order.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                (doc_ids, sizes, ids), = _decoded([row])
                ends = np.cumsum(sizes)
                data = memoryview(ids.astype("<u4")).cast("B")
                sums = [zlib.crc32(data[4 * (b - n):4 * b]) for b, n in zip(ends.tolist(), sizes)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row.column(c)[0].as_py()] * len(sizes), pa.int32()) for c in ("part", "block")]
                    + [pa.array(x, pa.int64()) for x in (doc_ids, ends - sizes, sizes, sums)],
                    ["part", "block", "doc_id", "offset", "n_tokens", "ids_crc32"])

    stored = spark.read.schema(BLOCKS).parquet(path)
    total = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n)
    blocks = stored.select("part", "block", total.alias("size"))
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("size").alias("size")).select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("part_start"))
    starts = blocks.withColumn("block_start", F.coalesce(F.sum("size").over(within), F.lit(0))).drop("size").join(parts, "part")
    documents = stored.select("part", "block", "doc_ids", "sizes", "payload").mapInArrow(sums, "part int, block int, doc_id long, offset long, n_tokens long, ids_crc32 long")
    return documents.join(starts, ["part", "block"]).select(
        "doc_id", (F.col("part_start") + F.col("block_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
