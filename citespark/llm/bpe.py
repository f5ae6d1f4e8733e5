"""Byte-level BPE encoding and decoding of whole documents."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from citespark.llm.batches import ragged_take, slices, text_chunks, to_bytes
from citespark.llm.pretokens import boundaries

#: Distinct pre-tokens whose ids a process remembers; beyond it those seen only once are forgotten.
CACHE_SIZE = 500_000
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class PieceEncoder:
    """Encodes batches of texts, merging each distinct pre-token once.

    ``merge`` turns a list of distinct pre-tokens (bytes) into their ids in a row
    and the number of ids of each.
    """

    def __init__(self, merge: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]):
        self.merge = merge
        self.known: dict[bytes, int] = {}
        self.ids = np.empty(1 << 16, np.int32)
        self.starts = np.zeros(1, np.int64)
        #: In how many batches each pre-token occurred.
        self.uses = np.zeros(0, np.int64)

    def _forget(self) -> None:
        """Keep what occurred in several batches, unless that is most of it."""
        kept = np.flatnonzero(self.uses > 1)
        kept = kept if len(kept) <= CACHE_SIZE // 2 else kept[:0]
        sizes = np.diff(self.starts)[kept]
        self.ids = ragged_take(self.ids, self.starts[kept], sizes)
        pieces = list(self.known)
        self.known = {pieces[old]: new for new, old in enumerate(kept.tolist())}
        self.starts, self.uses = np.append(0, np.cumsum(sizes)), np.zeros(len(kept), np.int64)

    def _learn(self, pieces: list[bytes]) -> None:
        flat, sizes = self.merge(pieces)
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        self.uses = np.append(self.uses, np.zeros(len(pieces), np.int64))
        used = self.starts[-1]
        if used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty(len(self.ids) + len(flat), np.int32)])
        self.ids[used:used + len(flat)] = flat
        self.starts = np.append(self.starts, used + np.cumsum(sizes))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the offsets of each text's ids."""
        joined = "\n" + "\n".join(texts)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        text_starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        starts = np.flatnonzero(boundaries(points, text_starts[:-1]))
        data = joined.encode()
        if len(data) == len(points):
            cuts = np.append(starts, len(data))
        else:
            width = 1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)
            cuts = np.append(0, np.cumsum(width))[np.append(starts, len(points))]
        coded = slices(data, cuts).dictionary_encode()
        distinct = to_bytes(coded.dictionary)
        if len(self.known) > CACHE_SIZE:
            self._forget()
        if new := [p for p in distinct if p not in self.known]:
            self._learn(new)
        place = np.array([self.known[p] for p in distinct], np.int64)
        self.uses[place] += 1
        first, size = self.starts[place], self.starts[place + 1] - self.starts[place]
        which = coded.indices.to_numpy()
        sizes = size[which]
        separators = np.searchsorted(starts, text_starts[:-1])
        sizes[separators] = 0
        ends = np.append(0, np.cumsum(sizes))
        return ragged_take(self.ids, first[which], sizes), np.append(ends[separators], ends[-1])


def in_a_row(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all lists in a row, and the length of each."""
    return np.fromiter(chain.from_iterable(lists), np.int32), np.fromiter(map(len, lists), np.int64, len(lists))


def read_ranks(path: str) -> dict[bytes, int]:
    """Merge ranks of a ``.tiktoken`` vocabulary file: token bytes to id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def rank_encoder(ranks: dict[bytes, int]) -> PieceEncoder:
    """An encoder that merges byte pairs by the given ranks."""
    import tiktoken

    merger = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return PieceEncoder(lambda pieces: in_a_row([merger._encode_single_piece(p) for p in pieces]))


class Decoder:
    """Turns ids back into bytes, keeping each text's offsets."""

    def __init__(self, ranks: dict[bytes, int]):
        table = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            table[rank] = token
        self.data = np.frombuffer(b"".join(table), np.uint8)
        self.sizes = np.array([len(t) for t in table], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all texts in a row, and the offsets of each text's bytes."""
        sizes = self.sizes[ids]
        ends = np.append(0, np.cumsum(sizes))
        return ragged_take(self.data, self.starts[ids], sizes), ends[offsets]


@lru_cache(1)
def coders(ranks_path: str) -> tuple[PieceEncoder, Decoder]:
    """The encoder and decoder of a ``.tiktoken`` vocabulary, which a process keeps for its later tasks."""
    ranks = read_ranks(ranks_path)
    return rank_encoder(ranks), Decoder(ranks)


def encode_documents(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every text: ``doc_id``, ``ids array<int>``.

    A null text is encoded like an empty one, to no ids.  Ids may be null or
    repeated; each row is encoded by itself, in place, without a shuffle.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, _ = coders(ranks_path)
        for batch in text_chunks(batches):
            ids, offsets = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "ids"])

    source = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))
    return source.mapInArrow(encode, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The bytes that the ids of ``encode_documents`` stand for: ``doc_id``, ``data``."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, decoder = coders(ranks_path)
        for batch in batches:
            lists = batch.column("ids")
            data, offsets = decoder.decode(lists.flatten().to_numpy(), np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy())))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), slices(data.tobytes(), offsets).cast(pa.binary())], ["doc_id", "data"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, data binary")


def encoding_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode each text, decode the ids again, and report digests of both.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by blanks) and ``decoded_sha256`` (of the decoded bytes).  Encoding and
    decoding share one task, so neither ids nor bytes are written or shuffled.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = coders(ranks_path)
        decimals = Decoder({b"%d " % i: i for i in range(len(decoder.sizes))})
        for batch in text_chunks(batches):
            ids, offsets = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
            found = []
            for values, ends, cut in ((*decimals.decode(ids, offsets), 1), (*decoder.decode(ids, offsets), 0)):
                view, ends = memoryview(values), ends.tolist()
                found.append([hashlib.sha256(view[a:max(a, b - cut)]).hexdigest() for a, b in zip(ends, ends[1:])])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(offsets), pa.int64()), pa.array(found[0]), pa.array(found[1])],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    source = docs.select("doc_id", "text")
    return source.mapInArrow(digest, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string")
