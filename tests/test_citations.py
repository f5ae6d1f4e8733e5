"""Citation cleaning jobs against the row-at-a-time model, on whole tables."""

import datetime as dt
from collections import Counter

import pytest

from citespark.operators import citations as C
from citespark.plans import jobs as J
from tests import model as M


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def cites(request, spark):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    df = J.table(spark, root, "citations")
    return df, [r.asDict(recursive=True) for r in df.collect()]


def _bag(rows):
    return Counter(tuple(r) for r in rows)


def _pmid(mc):
    return M.strip(mc["PMID"])


def test_assemble_dates(cites):
    df, raw = cites
    got = _bag(C.assemble_dates(df).collect())
    want = _bag((r["batch_id"], _pmid(r["MedlineCitation"]), M.journal_date(r["MedlineCitation"])) for r in raw)
    assert got == want


def test_resolve_pubdates(cites):
    df, raw = cites
    got = _bag(C.resolve_pubdates(df).collect())
    want = _bag((r["batch_id"], _pmid(r["MedlineCitation"]), M.pubdate(r["MedlineCitation"])) for r in raw)
    assert got == want


def test_normalize_authors(cites):
    df, raw = cites
    got = _bag(C.normalize_authors(df).collect())
    want = []
    for r in raw:
        mc = r["MedlineCitation"]
        authors = (((mc.get("Article") or {}).get("AuthorList") or {}).get("Author")) or []
        for i, a in enumerate(authors):
            want.append((r["batch_id"], _pmid(mc)) + M.norm_author(a, i + 1))
    assert got == _bag(want)


def test_split_volume_issue(cites):
    df, raw = cites
    got = _bag(C.split_volume_issue(df).collect())
    want = []
    for r in raw:
        mc = r["MedlineCitation"]
        ji = (((mc.get("Article") or {}).get("Journal") or {}).get("JournalIssue")) or {}
        v = M.split_number(ji.get("Volume"))
        i = M.split_number(ji.get("Issue"))
        q = v[1:] if (v[1] is not None or v[2] is not None) else i[1:]
        want.append((r["batch_id"], _pmid(mc), v[0], i[0]) + q)
    assert got == _bag(want)


def test_extract_pages_and_article(cites):
    df, raw = cites
    got = _bag(C.extract_pages(df).collect())
    want = _bag((r["batch_id"], _pmid(r["MedlineCitation"]))
                + M.pages((r["MedlineCitation"].get("Article") or {}).get("Pagination")) for r in raw)
    assert got == want
    got = _bag((x.batch_id, x.pmid, x.title, x.abstract, tuple(x.language) if x.language is not None else None)
               for x in C.extract_article(df).collect())
    want = []
    for r in raw:
        art = r["MedlineCitation"].get("Article")
        title = art["ArticleTitle"].lower().strip() if art and art["ArticleTitle"] is not None else None
        secs = [s for s in (((art or {}).get("Abstract") or {}).get("AbstractText") or []) if s is not None]
        lang = (art or {}).get("Language")
        want.append((r["batch_id"], _pmid(r["MedlineCitation"]), title, " ".join(secs) if secs else None,
                     tuple(lang) if lang is not None else None))
    assert got == _bag(want)


def test_collect_keywords(cites):
    df, raw = cites
    got = _bag((x.batch_id, x.pmid, tuple(x.keywords) if x.keywords is not None else None)
               for x in C.collect_keywords(df).collect())
    want = []
    for r in raw:
        k = M.keywords(r["MedlineCitation"].get("KeywordList"))
        want.append((r["batch_id"], _pmid(r["MedlineCitation"]), tuple(k) if k is not None else None))
    assert got == _bag(want)


def test_reject_plus_accept_is_input(cites):
    df, raw = cites
    rejected = C.reject_citations(df).collect()
    accepted = C.normalize_citations(df).count()
    assert accepted + len(rejected) == len(raw)
    want = []
    for r in raw:
        mc = r["MedlineCitation"]
        p = M.strip(mc["PMID"])
        if not p:
            reason = "missing_pmid"
        elif M.valid_id(p) is None:
            reason = "invalid_pmid"
        elif mc.get("Article") is None:
            reason = "missing_article"
        elif mc["Article"].get("Journal") is None:
            reason = "missing_journal"
        else:
            continue
        want.append((r["batch_id"], r["fetched_at"], p, reason))
    assert _bag(rejected) == _bag(want)


def test_normalize_citations_is_one_narrow_stage(cites):
    df, _ = cites
    plan = C.normalize_citations(df)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_author_name_pieces(spark):
    from citespark.functions.names import normalize_author_array
    # Made-up names: dotted and comma-separated initials, repeated and padded
    # spaces, hyphens, accents, and initials that do or do not match the pieces.
    people = [("Doe", " J. P. ", "JP"), ("X", "a b  c", None), ("Y", ". ,", ""), ("Z", "Ann  Marie", "am"),
              ("W", "j .k", "JK"), ("V", "Jean-Luc  Ça", "JC"), ("T", "Mary Ann", "M"),
              ("S", "li,  wei", None), ("R", "O' Neil", "ON"), ("Q", "anna", "A")]
    df = spark.createDataFrame(
        [([(last, first, ini, None) for last, first, ini in people],)],
        "a array<struct<LastName:string,ForeName:string,Initials:string,CollectiveName:string>>")
    got = [tuple(x) for x in df.select(normalize_author_array("a").alias("x")).first().x]
    want = [M.norm_author({"LastName": last, "ForeName": first, "Initials": ini}, i + 1)
            for i, (last, first, ini) in enumerate(people)]
    assert got == want


def test_journal_by_hand(spark):
    # Made-up journal entries with the values that follow from the rules by hand.
    schema = """batch_id int, MedlineCitation struct<PMID:string, Article:struct<Journal:struct<Title:string, ISOAbbreviation:string, JournalIssue:struct<Volume:string, Issue:string,
        PubDate:struct<Year:string, Month:string, Day:string, MedlineDate:string>>>, ArticleDate:array<struct<Year:string, Month:string, Day:string>>>>"""
    article = [("2001", "1", "1")]
    def row(i, *date):
        return i, ("1", ((" Journal OF A ", "J. A", ("12", "3", date)), article))
    rows = [row(1, "2020", "Feb", "30", None), row(2, None, None, None, "2019 Spring"), row(3, "2018", None, "7", "1999"), row(4, None, None, None, None), (5, None)]
    got = {r.batch_id: r for r in C.extract_journal(spark.createDataFrame(rows, schema)).collect()}
    assert {i: r.pubdate for i, r in got.items()} == {1: dt.date(2020, 2, 1), 2: dt.date(2019, 3, 1), 3: dt.date(2018, 1, 1), 4: None, 5: None}
    assert (got[1].journal, got[1].isoabbrev, got[1].volume, got[1].issue) == ("journal of a", "j. a", 12, 3)
