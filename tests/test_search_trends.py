"""Keyword search, author search and monthly trends against brute force."""

import datetime as dt
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from citespark.operators import search as S
from citespark.operators import trends as TR
from citespark.plans import jobs as J
from tests import model as M

D = dt.date


def _typed_rows(spark, root):
    return [r.asDict() for r in J.exports(spark, root).collect()]


def test_search_and_top_matches(spark, sf001):
    papers = J.exports(spark, sf001)
    kw = J.top_keyword(papers)
    lo, hi = D(2000, 1, 1), D(2019, 12, 31)
    got = Counter((r.pmid, r.score) for r in S.search_papers(papers, kw, lo, hi).collect())
    want = Counter()
    for r in _typed_rows(spark, sf001):
        s = M.score(r["title"], r["abstract"], r["keywords"], kw)
        if s > 0 and r["pubdate"] is not None and lo <= r["pubdate"] <= hi:
            want[(r["pmid"], s)] += 1
    assert got == want and got
    best = {}
    for (p, s) in want:
        if p is not None:
            best[p] = max(best.get(p, 0), s)
    order = sorted(best.items(), key=lambda x: (-x[1], x[0]))[:5]
    top = S.top_matches(papers, kw, lo, hi, 5).orderBy("rank").collect()
    assert [(r.rank, r.pmid, r.score) for r in top] == [(i + 1, p, s) for i, (p, s) in enumerate(order)]


def test_phrase_rules(spark):
    # Made-up texts for whole-word, case and overlap rules.
    df = spark.createDataFrame([(1, "HIV hiv-1 xhiv hiv_x", "hiv. Hiv", ["HIV", "hivx"], D(2020, 1, 1)),
                                (2, "gene therapy", "Gene  therapy; gene therapy", None, D(2020, 1, 1))],
                               "pmid long, title string, abstract string, keywords array<string>, pubdate date")
    got = {r.pmid: r.score for r in S.scored(df, " HIV ").collect()}
    assert got == {1: 5, 2: 0}
    got = {r.pmid: r.score for r in S.scored(df, "gene therapy").collect()}
    assert got == {1: 0, 2: 2}


def test_request_matches_brute_force(spark, sf001):
    papers = J.exports(spark, sf001)
    rows = _typed_rows(spark, sf001)
    kw = J.top_keyword(papers)
    # Made-up requests: one word, a phrase, punctuation only, no match.
    reqs = [(1, kw, D(1990, 1, 1), D(2030, 1, 1)), (2, kw, D(2010, 1, 1), D(2012, 12, 31)),
            (3, "gene therapy", D(1990, 1, 1), D(2030, 1, 1)), (4, "?!", D(1990, 1, 1), D(2030, 1, 1)),
            (5, "zzzz-none", D(1990, 1, 1), D(2030, 1, 1))]
    dated = [r for r in rows if r["pmid"] is not None and r["pubdate"] is not None and r["title"]]
    phrase = next(m.group(0) for r in dated for m in [re.search(r"\w+ \w+", r["title"].lower())] if m)
    reqs.append((6, phrase, D(1990, 1, 1), D(2030, 1, 1)))
    # Made-up requests without any word character, some found in the text.
    reqs += [(7, "&", D(1990, 1, 1), D(2030, 1, 1)), (8, "-", D(2005, 1, 1), D(2030, 1, 1)),
             (9, ",", D(1990, 1, 1), D(2030, 1, 1)), (10, ". &", D(1990, 1, 1), D(2030, 1, 1))]
    rdf = spark.createDataFrame(reqs, "request_id long, keyword string, start date, end date")
    got = set(map(tuple, S.request_matches(papers, rdf).collect()))
    want = set()
    for rid, k, lo, hi in reqs:
        for r in rows:
            if r["pmid"] is None or r["pubdate"] is None or not (lo <= r["pubdate"] <= hi):
                continue
            if M.score(r["title"], r["abstract"], r["keywords"], k) > 0:
                want.add((rid, r["pmid"]))
    assert got == want
    assert any(x[0] == 6 for x in want)
    assert any(x[0] in (7, 8, 9, 10) for x in want)


def _like(value, term):
    pat = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in term)
    return re.fullmatch(".*" + pat + ".*", value, re.S) is not None


def test_match_authors_brute_force(spark, sf001):
    _, authors, _ = J._store(spark, sf001)
    queries = J.table(spark, sf001, "author_queries")
    extra = spark.createDataFrame(
        # Made-up term sets: wildcards only, an apostrophe, two terms, none, a backslash.
        [(1, "%", None, None, None), (2, None, None, "o'%", None), (3, None, "a_", None, "z"),
         (4, None, None, None, None), (5, "\\", None, None, None), (6, "  ", None, None, None)],
        queries.schema)
    qs = queries.unionByName(extra)
    got = set(map(tuple, S.match_authors(authors, qs).select("query_id", "fullname").collect()))
    want = set()
    arows = [a for a in authors.collect() if a.last not in ("None Listed", "Failed Capture")]
    for q in qs.collect():
        terms = []
        for name, fields in (("any_nm", ("first", "last", "initials")), ("first_nm", ("first",)),
                             ("last_nm", ("last",)), ("initials_nm", ("initials",))):
            if q[name] is not None:
                terms += [(f, q[name].strip().lower()) for f in fields]
        for a in arows:
            if not terms or any(a[f] is not None and _like(a[f].lower(), t) for f, t in terms):
                want.add((q.query_id, a.fullname))
    assert got == want


def test_matches_are_not_shuffled(spark):
    # Made-up authors and term sets: the rows of all queries come from one last step.
    authors = spark.createDataFrame([(i, f"a b{i}", f"ann{i}", "bo", "a") for i in range(50)], "pmid long, fullname string, first string, last string, initials string")
    queries = spark.createDataFrame([(i, *terms) for i, terms in enumerate([("a", None, None, None), (None, "ann", "bo", None), (None, None, None, None), ("b_", "7", None, "a")] * 5)],
                                    "query_id long, any_nm string, first_nm string, last_nm string, initials_nm string")
    found = S.match_authors(authors, queries)
    assert sorted((r.query_id, r.pmid) for r in found.collect()) == [(q, p) for q in range(20) for p in range(50)]
    assert found._jdf.queryExecution().optimizedPlan().toString().startswith("Union")


def _series(spark, counts, start=D(2020, 1, 1)):
    months = [D(start.year + (start.month - 1 + i) // 12, (start.month - 1 + i) % 12 + 1, 1)
              for i in range(len(counts))]
    return spark.createDataFrame(list(zip(months, counts)), "month date, n_papers bigint")


def test_series_statistics(spark):
    s = _series(spark, [0, 2, 0, 1, 9, 0])
    assert [r.n_papers for r in TR.trim_months(s).orderBy("month").collect()] == [2, 0, 1, 9]
    d = TR.describe_months(s).first()
    assert (d.months, d.mean, round(d.std, 6), d.min, d.q1, d.median, d.q3, d.max) == (
        6, 2.0, 3.521363, 0, 0.0, 0.5, 1.75, 9)
    c = TR.range_summary(s).first()
    assert c.caption == "Articles between January 2020 -- June 2020: 12 articles"
    b = TR.trend_band(s).collect()
    assert {(round(r.low, 6), round(r.high, 6)) for r in b} == {(0.0, 8.901872)}
    box = {r.month: r for r in TR.box_stats(s).collect()}
    assert box[D(2020, 5, 1)].is_outlier and sum(r.is_outlier for r in box.values()) == 1
    assert (box[D(2020, 1, 1)].lower_whisker, box[D(2020, 1, 1)].upper_whisker) == (0, 2)
    h = {r.bin: r.n_months for r in TR.count_histogram(s).collect()}
    assert h[1] == 2 and h[7] == 1 and sum(h.values()) == 3 and len(h) == 20


def test_series_edge_cases(spark):
    empty = spark.createDataFrame([], "month date, n_papers bigint")
    assert TR.trim_months(empty).count() == 0
    assert TR.describe_months(empty).first().months == 0
    assert TR.range_summary(empty).count() == 0
    zeros = _series(spark, [0, 0, 0])
    assert TR.trim_months(zeros).count() == 3
    one = _series(spark, [4])
    r = TR.trend_band(one).first()
    assert r.low is None and r.high is None and r.mean == 4.0
    top = _series(spark, [24, 1])
    h = {r.bin: r.n_months for r in TR.count_histogram(top).collect()}
    assert h[20] == 1 and h[1] == 1


def test_fill_months_ranges(spark):
    counts = spark.createDataFrame([(D(2020, 3, 1), 2), (D(2020, 6, 1), 1)], "month date, n_papers bigint")
    observed = TR.fill_months(counts).orderBy("month").collect()
    assert [r.n_papers for r in observed] == [2, 0, 0, 1]
    explicit = TR.fill_months(counts, "2020-02-15", "2020-04-03").orderBy("month").collect()
    assert [(r.month, r.n_papers) for r in explicit] == [(D(2020, 2, 1), 0), (D(2020, 3, 1), 2), (D(2020, 4, 1), 0)]
    assert TR.fill_months(counts, "2021-01-01", "2020-01-01").count() == 0
    empty = spark.createDataFrame([], "month date, n_papers bigint")
    assert TR.fill_months(empty).count() == 0
    assert TR.fill_months(empty, "2020-01-01", "2020-03-31").agg(F.sum("n_papers")).first()[0] == 0


def test_monthly_counts_brute_force(spark, sf001):
    got = {r.month: r.n_papers for r in TR.monthly_counts(J.exports(spark, sf001)).collect()}
    want = {}
    seen = set()
    for r in _typed_rows(spark, sf001):
        if r["pmid"] is not None and r["pubdate"] is not None:
            m = r["pubdate"].replace(day=1)
            if (m, r["pmid"]) not in seen:
                seen.add((m, r["pmid"]))
                want[m] = want.get(m, 0) + 1
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_author_papers_and_search_brute_force(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    papers, authors, pairs = J._store(spark, root)
    matched = S.match_authors(authors, J.table(spark, root, "author_queries"))
    cols = ["pmid", "title", "pubdate", "journal", "numauthors"]
    by_name = {}
    for r in pairs.collect():
        by_name.setdefault(r.fullname, []).append(r)
    by_pmid = {}
    for r in papers.select(*cols).collect():
        by_pmid.setdefault(r.pmid, []).append(tuple(r))
    want = Counter()
    for m in matched.select("query_id", "fullname").collect():
        for pr in by_name.get(m.fullname, []):
            for p in by_pmid.get(pr.pmid, []) if pr.pmid is not None else []:
                want[(m.query_id, m.fullname, pr.firstauthor) + p] += 1
    rows = S.author_papers(matched, pairs, papers).select("query_id", "fullname", "firstauthor", *cols)
    assert Counter(map(tuple, rows.collect())) == want and want

    best = {}
    for q, name, first, pmid, *rest in want:
        key = (pmid, not first)
        if (q, name) not in best or key < best[(q, name)][0]:
            best[(q, name)] = (key, set())
        if key == best[(q, name)][0]:
            best[(q, name)][1].add(tuple(rest))
    found = S.search_authors(S.author_papers(matched, pairs, papers)).select(
        "query_id", "fullname", "firstauthor", *cols).collect()
    assert len(found) == len(best)
    for q, name, first, pmid, *rest in map(tuple, found):
        key, payloads = best[(q, name)]
        assert (pmid, not first) == key and tuple(rest) in payloads


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_facet_values_brute_force(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = J.prepared(spark, root).select("pubdate", "journal", "numauthors", "language").collect()
    dates = [r.pubdate for r in rows if r.pubdate is not None]
    counts = [r.numauthors for r in rows if r.numauthors is not None]
    want = {("journal", r.journal) for r in rows if r.journal is not None}
    want |= {("language", x) for r in rows for x in (r.language or []) if x is not None}
    if dates:
        want |= {("first_month", min(dates).replace(day=1).isoformat()),
                 ("last_month", max(dates).replace(day=1).isoformat())}
    if counts:
        want.add(("max_authors", str(max(counts))))
    got = [tuple(r) for r in TR.facet_values(J.prepared(spark, root)).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_ranks_across_many_ranges(spark):
    matches = spark.range(5000).selectExpr("id AS pmid", "id % 7 AS score").repartition(9)
    want = sorted(((-(i % 7), i) for i in range(5000)))[:3000]
    got = [(r["rank"], r.pmid, r.score) for r in S.rank_matches(matches, 3000).orderBy("rank").collect()]
    assert got == [(n, i, -s) for n, (s, i) in enumerate(want, 1)]


def test_harvest_takes_the_newest_usable_version(spark):
    """A paper whose newest version lacks its article is found through the one before."""
    from citespark.plans.pipelines import harvest
    from citespark.schemas import MEDLINE_CITATION_DDL
    def cite(pmid, title):
        date = {"Year": "2010", "Month": "May", "Day": "3"}
        return {"PMID": pmid, "Article": title and {"ArticleTitle": title, "Journal": {"Title": "j", "JournalIssue": {"PubDate": date}}}}
    # Made-up citations: paper 1 was fetched again without its article, paper 2 with another title.
    rows = [(1, dt.datetime(2024, 1, 1), cite("1", "Heart one")), (2, dt.datetime(2024, 2, 1), cite("1", None)),
            (1, dt.datetime(2024, 1, 1), cite("2", "Heart two")), (2, dt.datetime(2024, 2, 1), cite("2", "Lung"))]
    citations = spark.createDataFrame(rows, f"batch_id long, fetched_at timestamp_ntz, MedlineCitation struct<{MEDLINE_CITATION_DDL}>")
    assert [(r.pmid, r.title) for r in harvest(citations, "heart", D(2000, 1, 1), D(2020, 1, 1)).collect()] == [(1, "heart one")]


def test_languages_leave_records_in_place(spark, sf0001):
    """Even if the planner may broadcast next to nothing, no exchange carries paper records."""
    from citespark.operators.authors import author_rows
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    try:
        found = author_rows(J.exports(spark, sf0001), J.lookup(spark, sf0001))
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
