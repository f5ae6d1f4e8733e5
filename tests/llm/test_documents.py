"""Operators on documents against brute force and planted cases, odd rows included."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from citespark.llm import chat, components, decontamination, exact_dedup, language, quality, repeated_passages, simhash, toxicity
from citespark.llm.groups import attach

SCHEMA = "doc_id long, text string, lang string, source string, size string, key string"
WORDS = [a + b for a in "ba co du fe gi ho ju ka li mo".split() for b in "n r st x l m".split()]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def frame(spark, texts):
    """Documents with two more columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "s", "-", "-") for i, t in texts], SCHEMA).repartition(3)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_exact_duplicates(spark):
    docs = frame(spark, [(5, "a  b"), (2, "a\n\tb"), (3, "a b "), (4, None), (1, ""), (9, "a b"), (8, prose(1, 50_000))])
    got = by_id(exact_dedup.duplicate_groups(docs))
    assert {i: (r.keep_id, r.group_size, r.kept) for i, r in got.items()} == {
        5: (2, 3, False), 2: (2, 3, True), 9: (2, 3, False), 3: (3, 1, True), 4: (1, 2, False), 1: (1, 2, True), 8: (8, 1, True)}
    assert exact_dedup.duplicate_groups(docs.limit(0)).count() == 0


def test_attach_joins_large_and_small_groups(spark):
    members = spark.range(20_000).selectExpr("id", "if(id % 3 = 0, 'hot', cast(id % 5000 as string)) AS k")
    groups = members.groupBy("k").agg(F.count("*").alias("n"), F.min("id").alias("least"))
    got = attach(members, groups.where("k <> '1'"), "k", "n")
    assert got.count() == 20_000 and got.where("n is null").select("k").distinct().collect()[0].k == "1"
    assert {(r.n, r.least) for r in got.where("k = 'hot'").select("n", "least").distinct().collect()} == {(6667, 0)}


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(300, 299), (7, 7)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, **{i: 100 for i in range(101, 160)}, 300: 299}


@pytest.mark.parametrize("distance", [0, 3])
def test_close_fingerprints_by_brute_force(spark, distance):
    rng = random.Random(3)
    base = [rng.getrandbits(63) for _ in range(300)]
    prints = sorted(set(base + [b ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for b in base for _ in range(3)]))
    links = simhash.close_links(spark.createDataFrame([(p,) for p in prints], "bits long"), distance)
    found = {r.node: r.component for r in components.connected_components(links).collect()} if distance else {r.a: r.b for r in links.collect()}
    root = {p: p for p in prints}
    for i, p in enumerate(prints):
        for q in prints[i + 1:]:
            if (p ^ q).bit_count() <= distance and root[p] != root[q]:
                low, high = sorted((root[p], root[q]))
                root = {k: low if v == high else v for k, v in root.items()}
    assert {p: found.get(p, p) for p in prints} == root


def test_near_duplicates(spark):
    text = prose(1, 400)
    docs = frame(spark, [(4, text), (2, text + " once"), (3, text.upper()), (7, prose(2, 400)), (8, None), (6, " \n"), (9, "one")])
    got = by_id(simhash.near_duplicates(docs))
    assert {i: r.component_id for i, r in got.items()} == {4: 2, 2: 2, 3: 2, 7: 7, 8: 6, 6: 6, 9: 9}
    assert got[8].fingerprint == "0" * 16
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_contamination_by_brute_force(spark, monkeypatch):
    items = [("a", prose(1, 30)), ("b", prose(2, 5)), ("c", prose(1, 20)), ("d", None), ("e", "!"), ("b", prose(2, 5))]
    texts = [(1, prose(9, 40) + " " + prose(1, 30)), (2, prose(2, 5).upper().replace(" ", ", ") + " " + prose(8, 300)), (3, None), (4, ""), (5, prose(7, 90_000))]
    docs, table = frame(spark, texts), spark.createDataFrame(items, "item_id string, text string")
    for size in (1_000_000, 100):
        monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", size)
        got = {r.row.doc_id: r for r in decontamination.contamination(docs, table).collect()}
        for i, text in texts:
            words, hit, names = decontamination.words_of(text), set(), set()
            for name, item in items:
                item = decontamination.words_of(item)
                n = min(13, len(item))
                for w in {tuple(item[j:j + n]) for j in range(len(item) - n + 1)} if item else ():
                    for j in range(len(words) - n + 1) if words else ():
                        if words[j] == w[0] and tuple(words[j:j + n]) == w:
                            hit |= set(range(j, j + n))
                            names.add(name)
            assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(words), len(hit), sorted(names)), i
    kept = decontamination.without_contamination(docs, table, longest=4)
    assert kept.columns == docs.columns and {r.doc_id: r.text for r in kept.collect()}[2] == prose(8, 300)


def test_repetitive_texts_and_benchmark_parts(spark, monkeypatch):
    items = spark.createDataFrame([("same", "a " * 2000), ("short", "b b"), ("one", prose(61, 30)), ("two", " ".join(prose(61, 30).split()[15:] + prose(62, 20).split()))], "item_id string, text string")
    docs = frame(spark, [(1, "a " * 50_000), (2, "a " * 12 + "b b b"), (3, f"{prose(63, 2000)} {prose(61, 30)} {prose(62, 20)}"), (4, "a " * 20 + prose(64, 5000))])
    found = []
    for size in (1_000_000, 60):
        monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", size)
        got = {r.row.doc_id: (r.n_hit, r["items"]) for r in decontamination.contamination(docs, items).collect()}
        assert got == {1: (50_000, ["same"]), 2: (3, ["short"]), 3: (50, ["one", "two"]), 4: (20, ["same"])}
        # Both items together make a passage of over 40 words.
        found.append({r.doc_id: r.text.strip() for r in decontamination.without_contamination(docs, items, longest=40).collect()})
    assert found[0] == found[1] == {3: prose(63, 2000), 4: "a " * 20 + prose(64, 5000)}


def test_repeated_passages(spark):
    shared = prose(50, 60)
    docs = frame(spark, [(1, prose(1, 100) + " " + shared), (2, shared + ". " + prose(2, 80)), (3, prose(3, 500)), (4, None), (5, "short"), (6, prose(4, 70) + " " + " ".join(shared.split()[:30]))])
    got = {r.doc_id: (r.start, r.stop, r.other_id, r["first"]) for r in repeated_passages.repeated_passages(docs).collect()}
    assert got == {1: (100, 160, 2, True), 2: (0, 60, 1, False)}
    assert repeated_passages.repeated_passages(docs.limit(0)).count() == 0


def test_passages_in_many_different_surroundings(spark):
    shared = prose(51, 60)
    texts = [(i, f"{prose(1000 + i, 44)} a{i} {shared} z{i} {prose(5000 + i, 44)}") for i in range(400)]
    texts += [(900, " ".join(f"{prose(9000 + i, 44)} a{i} {prose(52, 55)}" for i in range(100))), (901, prose(52, 55))]
    got = repeated_passages.repeated_passages(frame(spark, texts)).collect()
    assert {(r.doc_id, r.start, r.stop, r.other_id, r["first"]) for r in got if r.doc_id < 900} == {(i, 45, 105, int(i == 0), i == 0) for i in range(400)}
    assert sorted(r.start for r in got if r.doc_id == 900) == list(range(45, 10_000, 100))


def test_touching_passages_keep_a_first_copy_each(spark):
    one, two = prose(53, 60), prose(54, 60)
    docs = frame(spark, [(3, one), (10, f"{one} {two}"), (20, two)])
    got = {(r.doc_id, r.start, r.stop, r.other_id, r["first"]) for r in repeated_passages.repeated_passages(docs).collect()}
    assert got == {(3, 0, 60, 10, True), (10, 0, 60, 3, False), (10, 60, 120, 20, True), (20, 0, 60, 10, False)}


def test_one_first_copy_among_very_many(spark):
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.lit(prose(55, 52)).alias("text"))
    got = repeated_passages.repeated_passages(docs).groupBy("first", "other_id").count().collect()
    assert {(r["first"], r.other_id, r["count"]) for r in got} == {(True, 1, 1), (False, 0, 59_999)}


def test_snapshots_of_longer_chats_go(spark):
    # Made-up chats: 1 and 2 begin 3, 4 equals 3, 5 differs in a role, 6 has repeated and unnumbered turns.
    talk = [("user", "hi"), ("assistant", "hello"), ("user", "bye")]
    rows = [(c, i, r, t) for c, n in ((1, 1), (2, 2), (3, 3), (4, 3)) for i, (r, t) in enumerate(talk[:n])]
    rows += [(5, 0, "system", "hi"), (6, 0, None, "a"), (6, 0, None, "a"), (6, None, "user", None), (None, 0, "user", "lost")]
    rows += [(7, i, "user", str(i)) for i in range(2500)]
    got = chat.render_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), "%s:%s;").collect()
    assert {(r.conv_id, r.text) for r in got if r.conv_id < 7} == {(3, "user:hi;assistant:hello;user:bye;"), (5, "system:hi;"), (6, "unknown:a;user:;")}
    parts = sorted((r.part, r.n_turns) for r in got if r.conv_id == 7)
    assert parts == [(0, 1000), (1, 1000), (2, 500)]


def test_chats_are_cut_by_length_not_by_turn_number(spark):
    # Made-up chats: 1 has high turn numbers, 3 begins 2 but is numbered from 1, 4 is long and ends without a number.
    rows = [(1, i, "user", str(i)) for i in range(998, 1002)] + [(2, i, "user", str(i)) for i in range(1200)] + [(3, i + 1, "user", str(i)) for i in range(1100)]
    rows += [(4, i, "user", f"n{i}") for i in range(1500)] + [(4, None, "user", "end")]
    got = chat.render_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), "%s:%s;").collect()
    assert sorted((r.conv_id, r.part, r.n_turns) for r in got) == [(1, 0, 4), (2, 0, 1000), (2, 1, 200), (4, 0, 1000), (4, 1, 501)]
    assert next(r.text for r in got if r.conv_id == 4 and r.part == 1).endswith("user:n1499;user:end;")


def test_toxic_words_and_their_disguises(spark):
    # Made-up insult and texts; the exception is a phrase that holds it harmlessly.
    texts = [(i, prose(i, 60) + (" you zorgle " if i % 4 == 0 else " ") + prose(-i, 20)) for i in range(400)]
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i, _ in texts], "doc_id long, quality int, toxic int")
    lexicon = toxicity.learn_lexicon(frame(spark, texts), labels)
    assert "zorgle" in lexicon.terms
    lexicon.exceptions.add("zorgle bird")
    new = frame(spark, [(1, prose(991, 50) + " Z0rgl3"), (2, prose(992, 50)), (3, None), (4, prose(993, 50) + " zorgle bird"), (5, prose(994, 50) + " zоrgle")])
    got = {i: r.score >= 0.3 for i, r in by_id(toxicity.toxicity_scores(new, lexicon)).items()}
    assert got == {1: True, 2: False, 3: False, 4: False, 5: True}
    assert toxicity.learn_lexicon(frame(spark, texts), labels.limit(0)).terms == {}


def test_exceptions_cover_terms_by_place():
    # Made-up terms and exceptions, some of which overlap, in random order and number.
    words = ["bad", "badly", "bad luck", "luck", "too bad", "xbad", "worse", "worse luck bad"]
    lexicon = toxicity.Lexicon({"bad": 1.0, "worse": 2.0, "luck": 0.5}, {"bad luck", "badly", "worse luck"})
    matcher = lexicon.matcher()
    for seed in range(200):
        text = " ".join(random.Random(seed).choices(words, k=12))
        starts = [i for i in range(len(text)) if not i or not text[i - 1].isalnum()]
        hidden = [(i, i + len(e)) for i in starts for e in lexicon.exceptions if text.startswith(e, i)]
        total = sum(w for i in starts for t, w in lexicon.terms.items() if text.startswith(t, i) and not any(a <= i and i + len(t) <= b for a, b in hidden))
        assert toxicity.evidence(text, matcher)[0] == pytest.approx(math.log1p(total))
    assert toxicity.evidence("bad luck bad " * 100_000, matcher)[0] == pytest.approx(math.log1p(100_000))


def test_texts_in_several_of_many_languages():
    # Six made-up languages with letters of their own.
    alphabets = ["abc", "def", "ghi", "jkl", "mno", "pqr"]
    def text(i, n):
        return " ".join("".join(random.Random(1000 * i + k).choices(alphabets[i], k=5)) for k in range(n))
    counts = np.full((language.SLOTS, 6), 0.05)
    for i in range(6):
        slots, _, _ = language._trigrams([text(i, 3000)])
        counts[:, i] += np.bincount(slots, minlength=language.SLOTS)
    model = language.LanguageModel(alphabets, np.log(counts / counts.sum(axis=0)).astype(np.float32))
    texts = [text(1, 30), f"{text(0, 60)} {text(3, 30)} {text(5, 10)}", None, " ".join(text(i, 10) for i in range(6))]
    shares, filled = language.text_languages(texts, model)
    assert filled.tolist() == [True, True, False, True]
    assert np.allclose(shares, [[0, 1, 0, 0, 0, 0], [.6, 0, 0, .3, 0, .1], [0] * 6, [1 / 6] * 6], atol=0.01)


def test_language_shares(spark):
    other = ["".join(w[::-1]) for w in WORDS]
    def foreign(seed, n):
        return " ".join(random.Random(seed).choices(other, k=n))
    docs = spark.createDataFrame([(i, prose(i, 50) if i % 2 else foreign(i, 50), "aa" if i % 2 else "bb") for i in range(200)] + [(999, "x", None)], "doc_id long, text string, lang string")
    model = language.learn_languages(docs)
    assert model.names == ["aa", "bb"]
    got = by_id(language.predict_languages(frame(spark, [(1, prose(500, 40)), (2, foreign(501, 40)), (3, None), (4, "12 !"), (5, prose(502, 60) + " " + foreign(503, 30))]), model))
    assert {i: r.lang_pred for i, r in got.items()} == {1: "aa", 2: "bb", 3: "und", 4: "und", 5: "aa"}
    assert got[1].score > 0.99 and 0.6 < got[5].score < 0.73
    empty = language.learn_languages(docs.limit(0))
    assert by_id(language.predict_languages(docs.limit(3), empty)).popitem()[1].lang_pred == "und"


def test_quality_leans_on_the_site(spark):
    rows = [(i, (prose(i, 60) if i % 5 else "### $$$ %%% " * 30), "en", "good" if i % 5 else "bad") for i in range(600)] + [(900, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(400)], "doc_id long, quality int")
    got = by_id(quality.quality_scores(docs, labels))
    assert len(got) == 601 and all(got[i].accepted == (i % 5 > 0) for i in range(600))
    assert got[1].site_quality > 0.95 > 0.2 > got[0].site_quality
    assert quality.quality_scores(docs.limit(0), labels).count() == 0
