"""The languages of a text and their shares, as a mixture over its words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citespark.llm.batches import text_chunks
from citespark.llm.pretokens import LETTER, _classes
from citespark.llm.training import sample_of

#: Hashed letter trigrams that a model tells apart.
SLOTS = 1 << 16
ROUNDS = 8


@dataclass
class LanguageModel:
    """Log-likelihood of each hashed trigram in each language."""

    names: list[str]
    table: np.ndarray


def _trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram slots of all words in a row, where each word starts, and each text's first word.

    Words are runs of letters in lower case with a blank on either side.
    """
    joined = " " + " ".join((t or "").lower() for t in texts) + " "
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    letters = _classes()[points] == LETTER
    codes = np.where(letters, points, 0).astype(np.uint64)
    middle = np.flatnonzero(letters)
    a, b, c = codes[middle - 1], codes[middle], codes[middle + 1]
    mixed = (a * np.uint64(0x9E3779B97F4A7C15)) ^ (b * np.uint64(0xC2B2AE3D27D4EB4F)) ^ (c * np.uint64(0x165667B19E3779F9))
    slots = ((mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(48)).astype(np.int64)
    word_starts = np.flatnonzero(a == 0)
    text_ends = np.cumsum([len((t or "").lower()) + 1 for t in texts])
    return slots, word_starts, np.searchsorted(middle[word_starts], np.append(0, text_ends))


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Trigram frequencies by ``lang``, from at most ``training.SAMPLE`` documents that have one."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in text_chunks(batches):
            langs = np.array(batch.column("lang").to_pylist(), object)
            texts = np.array(batch.column("text").to_pylist(), object)
            for lang in set(langs.tolist()):
                slots, _, _ = _trigrams(texts[langs == lang].tolist())
                sums[lang] = sums.get(lang, 0) + np.bincount(slots, minlength=SLOTS)
        for lang, counts in sums.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])], ["lang", "slot", "n"])

    chosen = sample_of(docs.select("doc_id", "lang").where("lang is not null")).select("doc_id")
    sample = docs.select("doc_id", "lang", "text").where("lang is not null").join(chosen.distinct(), "doc_id", "left_semi").select("lang", "text")
    rows = sample.mapInArrow(counted, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(rows["lang"].unique())
    counts = np.full((SLOTS, len(names)), 0.05)
    counts[rows["slot"], rows["lang"].map({n: i for i, n in enumerate(names)}).astype(int)] += rows["n"]
    return LanguageModel(names, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def _mixture(likely: np.ndarray, first: np.ndarray, sizes: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages by expectation-maximisation, and the log-likelihood, for each text."""
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        owned = likely * np.repeat(shares, sizes, axis=0)
        total = owned.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(owned / np.maximum(total, 1e-30), first, axis=0) / sizes[:, None]
    total = (likely * np.repeat(shares, sizes, axis=0)).sum(axis=1)
    return shares, np.add.reduceat(np.log(np.maximum(total, 1e-30)), first)


def text_languages(texts: list[str | None], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Shares of each language in each text (texts x languages), and which texts have words.

    Every word was written in one language, which its trigrams make more or
    less likely.  The languages are ordered by their shares in a mixture of all, and
    added one by one until the likelihood, less a penalty for each, stops improving.
    """
    slots, word_starts, text_words = _trigrams(texts)
    sizes = np.diff(text_words)
    filled = sizes > 0
    shares = np.zeros((len(texts), len(model.names)))
    if not filled.any() or not model.names:
        return shares, filled
    logs = np.add.reduceat(model.table[slots], word_starts, axis=0)
    top = logs.max(axis=1, keepdims=True)
    likely = np.exp(logs - top)
    first, sizes = text_words[:-1][filled], sizes[filled]
    best, _ = _mixture(likely, first, sizes, np.ones((len(sizes), len(model.names)), np.float32))
    order = np.argsort(-best, axis=1)
    penalty = np.log(sizes + 1.0) / 2
    score = np.full(len(sizes), -np.inf)
    growing = np.arange(len(sizes))
    for n in range(1, len(model.names) + 1):
        allowed = np.zeros((len(growing), len(model.names)), np.float32)
        np.put_along_axis(allowed, order[growing, :n], 1, axis=1)
        own = sizes[growing]
        starts = np.cumsum(own) - own
        words = likely if len(growing) == len(sizes) else likely[np.repeat(first[growing] - starts, own) + np.arange(own.sum())]
        found, likelihood = _mixture(words, starts, own, allowed)
        likelihood -= n * penalty[growing]
        better = likelihood > score[growing]
        growing = growing[better]
        if not len(growing):
            break
        score[growing], best[growing] = likelihood[better], found[better]
    shares[filled] = best
    return shares, filled


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``shares map<string,double>`` of each text.

    ``lang_pred`` has the largest share, which is ``score``; texts that are null
    or without a letter are ``und`` with score 0 and no shares.
    """
    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            shares, filled = text_languages(batch.column("text").to_pylist(), model)
            known = filled & (len(model.names) > 0)
            best = shares.argmax(axis=1) if model.names else np.zeros(len(shares), int)
            names = [model.names[i] if k else "und" for i, k in zip(best.tolist(), known.tolist())]
            scores = np.where(known, shares.max(axis=1, initial=0), 0.0).clip(0, 1)
            maps = [[(n, x) for n, x in zip(model.names, row) if x > 0.001] for row in shares.tolist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores), pa.array(maps, pa.map_(pa.string(), pa.float64()))], ["doc_id", "lang_pred", "score", "shares"])

    source = docs.select("doc_id", "text")
    return source.mapInArrow(predicted, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, shares map<string,double>")
