"""Toxicity of texts by a weighted lexicon, matched with Aho-Corasick."""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from citespark.llm.batches import text_chunks
from citespark.llm.training import fit_logistic, sample_of
from citespark.session import materialized

#: Letters of other scripts that look like Latin ones, and digits and signs that stand for letters.
HOMOGLYPHS = str.maketrans("авеікмнорсухѕјԁոαβεικνορτυχ", "abeikmhopcyxsjdnabeikvoptux") | str.maketrans("013457@$", "oieastas")
WORD = re.compile(r"[^\W_]+")
SHORTEST, LONGEST = 4, 12
#: A term needs so many toxic documents, and no more than this chance of being spread so unevenly by accident.
LEAST_DOCUMENTS, CHANCE = 4, 1e-4


def folded(text: str | None) -> str:
    """Lower case with look-alike letters, digits and signs as plain letters."""
    return (text or "").lower().translate(HOMOGLYPHS)


@dataclass
class Lexicon:
    """Word beginnings with their weights, phrases that excuse them, and the scale of scores."""

    terms: dict[str, float]
    exceptions: set[str] = field(default_factory=set)
    scale: tuple[float, ...] = (1.0, 0.0, 0.0, -2.0)

    def matcher(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            automaton.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            automaton.add_word(phrase, (len(phrase), None))
        automaton.make_automaton()
        return automaton


def evidence(text: str, matcher: ahocorasick.Automaton) -> tuple[float, float, float]:
    """Total weight of terms, the same by length of text, and distinct terms.

    A term counts where a word begins with it, unless an exception covers it.
    """
    found, excused = [], []
    if len(matcher):
        for end, (size, weight) in matcher.iter(text):
            start = end + 1 - size
            if not start or not text[start - 1].isalnum():
                (excused if weight is None else found).append((start, end, weight))
    # How far the exceptions reach that begin at or before each place.
    excused.sort()
    begins, reach = [a for a, _, _ in excused], list(accumulate((b for _, b, _ in excused), max, initial=-1))
    kept = [f for f in found if reach[bisect_right(begins, f[0])] < f[1]]
    total = sum(f[2] for f in kept)
    return math.log1p(total), math.log1p(1000 * total / max(len(text), 200)), math.log1p(len({text[a:b + 1] for a, b, _ in kept}))


def _openings(text: str) -> set[str]:
    """The beginnings of all words."""
    return {w[:n] for w in set(WORD.findall(text)) for n in range(SHORTEST, min(len(w), LONGEST) + 1)}


def _least_shingle(text: str) -> int:
    """The least hash of five words in a row, which near copies mostly share."""
    words = text.lower().split()
    return min(xxh64_intdigest(" ".join(words[i:i + 5])) for i in range(max(len(words) - 4, 1))) >> 1


def learn_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Weigh the word beginnings that mark ``labels.toxic`` in at most ``training.SAMPLE`` documents.

    A term must be much more frequent in toxic documents, by a likelihood-ratio test,
    however rare its language is among them.  Only such terms reach the driver; the
    sample bounds their number.  A longer word or a pair of words that begins with a
    term, but is found in clean documents only, becomes an exception.
    """
    labelled = sample_of(labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic is not null"))
    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            marks = [_least_shingle(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("text"), batch.column("toxic"), pa.array(marks, pa.int64())], ["text", "toxic", "mark"])

    # One text stands for its near copies, so that their chance words don't count as many.
    texts = docs.select("doc_id", "text").join(labelled, "doc_id").select("text", "toxic").mapInArrow(marked, "text string, toxic int, mark long")
    sample = materialized(texts.groupBy("toxic", "mark").agg(F.min("text").alias("text")).select("text", "toxic"), "labelled-texts")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            counts = Counter(), Counter()
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                counts[toxic == 1].update(_openings(folded(text)))
            terms = list(counts[0].keys() | counts[1].keys())
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in counts)], ["term", "clean", "bad"])

    n = dict(sample.groupBy((F.col("toxic") == 1).alias("toxic")).count().collect())
    bad, clean = n.get(True, 0), n.get(False, 0)
    if not bad or not clean:
        return Lexicon({}, scale=(0.0, 0.0, 0.0, 3.0 if bad else -3.0))
    ratio = F.ln((F.col("bad") + 0.5) / (bad + 1)) - F.ln((F.col("clean") + 0.5) / (clean + 1))
    terms = sample.mapInArrow(counted, "term string, clean long, bad long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("bad").alias("bad"))
    seen, share = F.col("bad") + F.col("clean"), bad / (bad + clean)
    surprise = F.col("bad") * F.ln(F.col("bad") / (seen * share)) + F.when(F.col("clean") > 0, F.col("clean") * F.ln(F.col("clean") / (seen * (1 - share)))).otherwise(0)
    strong = terms.where((F.col("bad") >= LEAST_DOCUMENTS) & (surprise > -math.log(CHANCE))).withColumn("weight", ratio).where("weight > 3")
    rows = {r["term"]: (r["bad"], r["weight"]) for r in strong.collect()}
    chosen: dict[str, float] = {}
    for term in sorted(rows, key=lambda t: (len(t), t)):
        if term.startswith(tuple(chosen)):
            continue
        # The longest form that is found in as many toxic documents.
        while longer := [t for t in rows if len(t) == len(term) + 1 and t.startswith(term) and rows[t][0] >= 0.97 * rows[term][0]]:
            term = longer[0]
        chosen[term] = rows[term][1]

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        openings = tuple(chosen)
        for batch in text_chunks(batches):
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                text = folded(text)
                words = [(m.start(), m.end()) for m in WORD.finditer(text)]
                found = {text[a:stop] for (a, b), (_, c) in zip(words, [*words[1:], (0, 0)]) if text.startswith(openings, a) for stop in (b, c) if stop > a}
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(sorted(found)), pa.array([toxic] * len(found), pa.int32())], ["phrase", "toxic"])

    exceptions = set()
    if chosen:
        seen = sample.mapInArrow(phrases, "phrase string, toxic int").groupBy("phrase").agg(F.count("*").alias("n"), F.max("toxic").alias("toxic"))
        exceptions = {r["phrase"] for r in seen.where("toxic = 0 and n >= 3").collect()} - chosen.keys()
    lexicon = Lexicon(chosen, exceptions)

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = lexicon.matcher()
        for batch in text_chunks(batches):
            found = np.array([evidence(folded(t), matcher) for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([*(pa.array(found[:, i]) for i in range(3)), batch.column("toxic")], ["a", "b", "c", "toxic"])

    x = sample.mapInArrow(weighed, "a double, b double, c double, toxic int").toPandas()
    weights, offset = fit_logistic(x[["a", "b", "c"]].to_numpy(), x["toxic"].to_numpy(), ridge=0.1)
    lexicon.scale = (*weights.tolist(), offset)
    return lexicon


def toxicity_scores(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every text; null is scored like an empty text."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = lexicon.matcher()
        scale = np.array(lexicon.scale)
        for batch in text_chunks(batches):
            found = np.array([evidence(folded(t), matcher) for t in batch.column("text").to_pylist()])
            odds = np.clip(found @ scale[:3] + scale[3], -30, 30)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-odds)))], ["doc_id", "score"])

    source = docs.select("doc_id", "text")
    return source.mapInArrow(scored, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, score double")
