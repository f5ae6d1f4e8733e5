"""SimHash fingerprints and the groups of documents with close fingerprints.

Two fingerprints within ``distance`` bits are found by the general pigeonhole
principle: cut the bits into m parts with thresholds that sum to distance - m
+ 1, and any close pair agrees within its threshold on at least one part.
Parts hold bits that tend to change together, and the number of parts and
their thresholds are those with the least estimated work.
"""

from __future__ import annotations

import itertools
import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citespark.llm.batches import text_chunks
from citespark.llm.components import connected_components
from citespark.llm.groups import attach
from citespark.session import materialized

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
SPACES = re.compile(rb"[\x20\x09-\x0D]+")
#: Fingerprints compared with each other in one piece of work; larger buckets
#: are cut into pieces, and each pair of pieces is one piece of work.
BUCKET = 2048
#: Estimated cost of one shuffled row, counted in comparisons of two fingerprints.
ROW_COST = 200


#: Hashes whose bits are laid out together.
BITS_AT_ONCE = 1 << 20


def fingerprint(text: bytes, shingle: int) -> int:
    """A bit is set if it is set in over half of the hashes of all word shingles."""
    words = SPACES.sub(b" ", text.translate(LOWER)).strip(b" ")
    if not words:
        return 0
    blanks = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    count = max(1, len(blanks) + 2 - shingle)
    starts = np.append(0, blanks + 1)[:count].tolist()
    ends = np.append(blanks, len(words))[-count:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(words[a:b], 42) for a, b in zip(starts, ends)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for i in range(0, count, BITS_AT_ONCE):
        part = hashes[i:i + BITS_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of each text; null counts as empty."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            found = [fingerprint((t or "").encode(), shingle) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "bits"])

    source = docs.select("doc_id", "text")
    return source.mapInArrow(hashed, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, bits long")


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have each pair of bits set (64 x 64)."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, pairs = 0, np.zeros((64, 64))
        for batch in batches:
            values = batch.column("bits").to_numpy()
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total, pairs = total + len(values), pairs + bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(4097)), pa.array(np.append(pairs.ravel(), total).astype(np.int64))], ["cell", "n"])

    rows = prints.select("bits").mapInArrow(counts, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    cells = np.zeros(4097)
    cells[rows["cell"]] = rows["n"]
    return int(cells[-1]), cells[:-1].reshape(64, 64)


def bit_parts(total: int, pairs: np.ndarray, parts: int) -> list[list[int]]:
    """Cut the 64 bits into equal parts, each grown from the bit with the strongest correlations."""
    share = np.diag(pairs) / max(total, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    link = np.abs(pairs / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(link, 0)
    free, found = set(range(64)), []
    for k in range(parts):
        size = len(free) // (parts - k)
        left = sorted(free)
        part = [max(left, key=lambda b: link[b, left].sum())]
        while len(part) < size:
            left = sorted(free - set(part))
            part.append(max(left, key=lambda b: link[b, part].sum()))
        free -= set(part)
        found.append(sorted(part))
    return found


def choose_parts(total: int, pairs: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """The parts and thresholds with the least estimated work.

    For each number of parts, dynamic programming deals the thresholds out.
    The work of a part is its rows (one for each value within the threshold)
    and its candidates: all pairs times the chance that two fingerprints differ
    within the threshold, given how often each bit is set.
    """
    share = np.diag(pairs) / max(total, 1)
    differ = 2 * share * (1 - share)

    def work(part: list[int], threshold: int) -> float:
        if threshold < 0:
            return 0.0
        chance = np.zeros(threshold + 1)
        chance[0] = 1
        for b in part:
            chance[1:] = chance[1:] * (1 - differ[b]) + chance[:-1] * differ[b]
            chance[0] *= 1 - differ[b]
        values = sum(math.comb(len(part), t) for t in range(threshold + 1))
        return total * (1 + values * (threshold > 0)) * ROW_COST + total * total / 2 * chance.sum()

    best = (math.inf, [])
    for m in range(1, distance + 2):
        parts = bit_parts(total, pairs, m)
        # plans[s]: least work and thresholds of the parts so far, with thresholds that sum to s.
        plans = {0: (0.0, [])}
        for part in parts:
            following = {}
            for s, (cost, chosen) in plans.items():
                for t in range(-1, distance + 1):
                    new = (cost + work(part, t), [*chosen, t])
                    if s + t not in following or new < following[s + t]:
                        following[s + t] = new
            plans = following
        cost, thresholds = plans[distance - m + 1]
        best = min(best, (cost, [(p, t) for p, t in zip(parts, thresholds) if t >= 0]), key=lambda x: x[0])
    return best[1]


def _bucket_rows(prints: DataFrame, parts: list[tuple[list[int], int]]) -> DataFrame:
    """``part``, ``value``, ``bits``, ``probe``: where each fingerprint lies and where it looks."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column("bits").to_numpy().view(np.uint64)
            for k, (part, threshold) in enumerate(parts):
                own = bits & np.uint64(sum(1 << b for b in part))
                flips = [sum(1 << b for b in c) for t in range(threshold + 1) for c in itertools.combinations(part, t)]
                for i, flip in enumerate(flips):
                    for probe in ([False, True] if threshold and not i else [bool(i)]):
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(bits), k, np.int32)), pa.array((own ^ np.uint64(flip)).view(np.int64)), batch.column("bits"), pa.array(np.full(len(bits), probe))],
                                                         ["part", "value", "bits", "probe"])

    return prints.select("bits").mapInArrow(rows, "part int, value long, bits long, probe boolean")


def close_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``distance`` bits.

    Not every close pair gets a link of its own: within one piece of work,
    fingerprints that are connected anyhow are linked to the same one.
    """
    total, pairs = bit_statistics(prints)
    rows = materialized(_bucket_rows(prints, choose_parts(total, pairs, distance)), "buckets")
    key = F.xxhash64("part", "value")
    sizes = rows.groupBy(key.alias("key")).agg(F.count("*").alias("size")).where(F.col("size") > 1)
    pieces = attach(rows.withColumn("key", key), materialized(sizes, "bucket-sizes"), "key", "size").where("size > 1")
    count = F.ceil(F.col("size") / BUCKET).cast("int")
    own = F.pmod(F.xxhash64("bits", F.lit(7)), count).cast("int")
    others = F.explode(F.sequence(F.lit(0), count - 1))
    pieces = pieces.select("key", "bits", own.alias("own"), others.alias("other"))
    pieces = pieces.select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "bits")
    pieces = pieces.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j", "bits")

    def links(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, bits in _whole_pieces(frames):
            a, b = _linked(keys, bits, distance)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return pieces.mapInArrow(links, "a long, b long")


def _whole_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Piece numbers and fingerprints of sorted rows, never cutting a piece of work."""
    held = None
    for batch in batches:
        now = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("key", "i", "j", "bits")])
        held = now if held is None else np.concatenate([held, now], axis=1)
        fresh = np.flatnonzero((np.diff(held[:3], axis=1) != 0).any(axis=0))
        if len(fresh):
            cut = fresh[-1] + 1
            yield _numbered(held[:, :cut])
            held = held[:, cut:]
    if held is not None and held.shape[1]:
        yield _numbered(held)


def _numbered(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    changed = (np.diff(rows[:3], axis=1) != 0).any(axis=0)
    return np.append(0, np.cumsum(changed)), rows[3].view(np.uint64)


def _linked(piece: np.ndarray, bits: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Link each row to the first row of its piece that it is connected with."""
    n = len(bits)
    root = np.arange(n)
    left, lag = np.arange(n), 1
    found: list[tuple[np.ndarray, np.ndarray]] = []
    held = 0
    while len(left):
        left = left[left + lag < n]
        left = left[piece[left] == piece[left + lag]]
        close = left[np.bitwise_count(bits[left] ^ bits[left + lag]) <= distance]
        if len(close := close[root[close] != root[close + lag]]):
            found.append((close, close + lag))
            held += len(close)
        if held > 4 * n or held and not len(left):
            root, found, held = _joined(root, found), [], 0
        lag += 1
    root = _joined(root, found)
    linked = np.flatnonzero((root != np.arange(n)) & (bits != bits[root]))
    return bits[linked], bits[root[linked]]


def _joined(root: np.ndarray, links: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Roots after more links: each row's least connected row."""
    if not links:
        return root
    a, b = (np.concatenate(x) for x in zip(*links))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        new = new[root]
        while not np.array_equal(new, again := new[new]):
            new = again
        if np.array_equal(new[a], new[b]):
            return new
        root = new


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of each document.

    Documents whose fingerprints differ in at most ``distance`` bits are linked,
    empty texts (fingerprint zero) like any other; ``component_id`` is the least
    ``doc_id`` that links lead to.  Equal fingerprints are first made one.
    Null ids belong to the group of their text but never name it.
    """
    prints = materialized(fingerprints(docs, shingle), "fingerprints")
    groups = materialized(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("size")), "distinct-fingerprints")
    near = connected_components(close_links(groups, distance))
    joined = groups.join(near, groups["bits"] == near["node"], "left").select("bits", "first_id", "size", F.coalesce("component", "bits").alias("component"))
    joined = materialized(joined, "joined-fingerprints")
    names = joined.groupBy("component").agg(F.min("first_id").alias("component_id"), F.count("*").alias("prints"))
    named = attach(joined, names, "component", "prints").select("bits", "size", "component_id")
    found = attach(prints, materialized(named, "named-fingerprints"), "bits", "size")
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
