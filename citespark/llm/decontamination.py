"""Benchmark passages in training texts, found with a suffix automaton."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citespark.llm.batches import text_chunks
from citespark.session import materialized

#: Bytes of benchmark text in one automaton; a larger benchmark takes several scans.
AUTOMATON_BYTES = 1_000_000
#: Lower case for A-Z; blanks for all other ASCII characters but digits and letters.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class ItemAutomaton:
    """Generalised suffix automaton over the words of all benchmark items.

    Reading a text word by word, it knows the longest stretch that ends at each
    word and occurs in some item.  A window is ``length`` words of an item, or
    the whole of a shorter one.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], length: int):
        self.length, self.words = length, {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.size = [-1], [0]
        texts = [(name, [self.words.setdefault(w, len(self.words) + 1) for w in words]) for name, words in items if words]
        for _, text in texts:
            last = 0
            for word in text:
                last = self._extend(last, word)
        self.ends: dict[int, list[tuple[int, set[str]]]] = {}
        for name, text in texts:
            window = min(length, len(text))
            for state, matched, i in self._walk(text, 0, window):
                if i >= window - 1:
                    found = self.ends.setdefault(state, [])
                    names = next((n for size, n in found if size == window), None)
                    if names is None:
                        found.append((window, names := set()))
                    names.add(name)
        self.shortest = min((min(length, len(t)) for _, t in texts), default=0)

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            old = self.next[last][word]
            return old if self.size[old] == self.size[last] + 1 else self._split(last, word, old)
        new = self._state({}, self.size[last] + 1, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            old = self.next[last][word]
            self.link[new] = old if self.size[old] == self.size[last] + 1 else self._split(last, word, old)
        return new

    def _state(self, following: dict[int, int], size: int, link: int) -> int:
        self.next.append(following)
        self.size.append(size)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, last: int, word: int, old: int) -> int:
        """Part the shorter strings of ``old`` from the longer ones."""
        new = self._state(dict(self.next[old]), self.size[last] + 1, self.link[old])
        self.link[old] = new
        while last >= 0 and self.next[last].get(word) == old:
            self.next[last][word] = new
            last = self.link[last]
        return new

    def _walk(self, text: list[int], first: int, longest: int) -> Iterator[tuple[int, int, int]]:
        """The state and length of the longest match that ends at each word, of up to ``longest`` words."""
        state = matched = 0
        for i, word in enumerate(text, first):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.size[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], min(matched + 1, longest)
                while self.size[self.link[state]] >= matched:
                    state = self.link[state]
            yield state, matched, i

    def spans(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges that windows cover, joined where they touch, and the items they are from."""
        found: list[tuple[int, int]] = []
        names: set[str] = set()
        if not self.shortest:
            return found, names
        codes = np.fromiter((self.words.get(w, 0) for w in words), np.int32, len(words))
        # Only runs of known words can hold a window.
        edges = np.flatnonzero(np.diff(np.concatenate([[False], codes > 0, [False]]).astype(np.int8)))
        starts, stops = edges[::2], edges[1::2]
        long = stops - starts >= self.shortest
        for start, stop in zip(starts[long].tolist(), stops[long].tolist()):
            for state, matched, i in self._walk(codes[start:stop].tolist(), start, self.length):
                while state > 0:
                    for size, items in self.ends.get(state, ()):
                        if size <= matched:
                            names |= items
                            low = i + 1 - size
                            while found and found[-1][1] >= low:
                                low = min(low, found.pop()[0])
                            found.append((low, i + 1))
                    state = self.link[state]
        return found, names


def joined(spans: list[dict[str, int]]) -> list[dict[str, int]]:
    """Word ranges in order, those that touch or overlap as one."""
    found: list[dict[str, int]] = []
    for span in sorted(spans, key=lambda s: s["start"]):
        if found and span["start"] <= found[-1]["stop"]:
            found[-1]["stop"] = max(found[-1]["stop"], span["stop"])
        else:
            found.append(dict(span))
    return found


def benchmark_matches(docs: DataFrame, items: DataFrame, length: int = 13) -> DataFrame:
    """Each document with the benchmark windows in its text.

    Columns: ``row`` (all columns of the document), ``n_words``, ``spans`` (word
    ranges ``start``, ``stop`` within windows) and ``items`` (their ids as text).
    Null texts have no words, and an item without words no window.  Documents
    stay where they are; what each task holds of the benchmark is bounded, and
    a benchmark beyond ``AUTOMATON_BYTES`` is searched part by part, which
    doesn't change the result.
    """
    wanted = items.select(items["item_id"].cast("string").alias("item_id"), F.coalesce(items["text"], F.lit("")).alias("text"))
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // AUTOMATON_BYTES + 1
    kind = docs.select(F.struct("*").alias("row")).schema["row"].dataType.simpleString()
    found = docs.select(F.struct("*").alias("row"), F.lit(0).cast("long").alias("n_words"), F.array().cast("array<struct<start:long,stop:long>>").alias("spans"), F.array().cast("array<string>").alias("items"))
    schema = found.schema
    for part in range(parts):
        chosen = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        texts = [(r["item_id"] or "", words_of(r["text"])) for r in chosen.collect()]

        def search(batches: Iterator[pa.RecordBatch], texts=texts) -> Iterator[pa.RecordBatch]:
            automaton = ItemAutomaton(texts, length)
            for batch in batches:
                counts, spans, names = [], [], []
                for text, old_spans, old_names in zip(batch.column("row").field("text"), batch.column("spans"), batch.column("items")):
                    words = words_of(text.as_py())
                    now, items_now = automaton.spans(words)
                    counts.append(len(words))
                    now = [{"start": a, "stop": b} for a, b in now]
                    spans.append(joined(old_spans.as_py() + now) if parts > 1 else now)
                    names.append((old_names.as_py() if parts > 1 else []) + sorted(items_now))
                types = batch.schema
                yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(counts, pa.int64()), pa.array(spans, types.field("spans").type), pa.array(names, types.field("items").type)], ["row", "n_words", "spans", "items"])

        found = found.mapInArrow(search, schema)
        if part + 1 < parts:
            # A task holds one part of the benchmark at a time.
            found = materialized(found, "benchmark-matches")
    return found


def contamination(docs: DataFrame, items: DataFrame, length: int = 13, share: float = 0.05) -> DataFrame:
    """``benchmark_matches`` with ``n_hit`` words inside windows and ``contaminated``.

    A document is contaminated if windows cover some words and at least
    ``share`` of all words.
    """
    found = benchmark_matches(docs, items, length)
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["stop"] - 1))))
    found = found.withColumn("n_hit", F.size(covered).cast("long")).withColumn("items", F.array_sort(F.array_distinct("items")))
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(share) * F.col("n_words")))


def without_contamination(docs: DataFrame, items: DataFrame, length: int = 13, share: float = 0.05, longest: int | None = None) -> DataFrame:
    """Documents that aren't contaminated, with the columns of ``docs``.

    With ``longest``, passages of more words than that are also cut out of the
    documents that stay, whose words are then joined by single blanks as they
    were written.  Without it texts stay as they are.
    """
    found = contamination(docs, items, length, share).where("not contaminated")
    columns = [F.col("row")[c].alias(c) for c in docs.columns]
    if longest is not None:
        def keeps(i):
            return ~F.exists("spans", lambda s: (s["stop"] - s["start"] > longest) & (i >= s["start"]) & (i < s["stop"]))

        # Each element is one word with the marks around it.
        pieces = F.regexp_extract_all(F.col("row")["text"], F.lit(r"[^0-9A-Za-z\x{80}-\x{10FFFF}]*[0-9A-Za-z\x{80}-\x{10FFFF}]+[^0-9A-Za-z\x{80}-\x{10FFFF}]*"), F.lit(0))
        cut = F.array_join(F.filter(pieces, lambda _, i: keeps(i)), "")
        text = F.when(F.exists("spans", lambda s: s["stop"] - s["start"] > longest), cut).otherwise(F.col("row")["text"])
        columns = [text.alias(c) if c == "text" else column for c, column in zip(docs.columns, columns)]
    return found.select(*columns)
