"""Expected values, worked out by hand, for whole records and reports."""

import datetime as dt

from citespark.operators import authors as A
from citespark.operators import citations as C
from citespark.plans import pipelines as P
from citespark.schemas import MEDLINE_CITATION_DDL, PAPER

# Made-up records; every value is chosen to exercise one rule.
CITATION = {
    "PMID": " 007 ",
    "Article": {
        "Journal": {"Title": " Journal Of Tests ", "ISOAbbreviation": "J Tests", "JournalIssue": {
            "Volume": "12", "Issue": "Suppl 2", "PubDate": {"Year": "2020", "Month": "Mar", "Day": "31", "MedlineDate": None}}},
        "ArticleTitle": " On <i>X</i> ", "Pagination": {"StartPage": "10", "EndPage": None, "MedlinePgn": "1-2"},
        "Abstract": {"AbstractText": ["First.", "Second."]},
        "AuthorList": {"Author": [{"LastName": "Jones", "ForeName": "Mary A", "Initials": "MA", "CollectiveName": None}]},
        "Language": ["eng"], "ArticleDate": None},
    "KeywordList": [{"Keyword": ["HIV ", "care"]}, {"Keyword": ["hiv"]}],
}
LOOKUP = [("eng", "English"), ("fre", "French")]


def _paper(pmid, day, journal="j", language=("eng",), authors=1):
    listed = [(i + 1, "ann", f"name{i}", "a") for i in range(authors)]
    return (pmid, f"t{pmid}", day, listed, [], journal, None, None, None, None, None, list(language), None, None, None)


def test_fifteen_columns_of_a_citation(spark):
    cites = spark.createDataFrame([(CITATION,)], f"MedlineCitation STRUCT<{MEDLINE_CITATION_DDL}>")
    row = C.normalize_citations(cites).first().asDict(recursive=True)
    authors = row.pop("authors")
    assert [(a["order"], a["last"], a["initials"]) for a in authors] == [(1, "jones", "ma")]
    assert row == {
        "pmid": 7, "title": "on <i>x</i>", "pubdate": dt.date(2020, 3, 31), "keywords": ["care", "hiv"],
        "journal": "journal of tests", "isoabbrev": "j tests", "volume": 12, "issue": None, "page_start": "10",
        "page_end": "10", "language": ["eng"], "abstract": row["abstract"], "other_type": "Supplement", "other_val": "2"}
    assert row["abstract"].lower().split() == ["first.", "second."]


def test_report_counts_papers_with_several_dates(spark):
    papers = spark.createDataFrame([
        _paper(1, dt.date(2020, 1, 5)), _paper(1, dt.date(2020, 2, 5)), _paper(2, dt.date(2020, 2, 9)),
        _paper(2, dt.date(2020, 2, 9)), _paper(3, dt.date(2020, 1, 1), "k"), _paper(3, dt.date(2020, 1, 2), "k")], PAPER)
    lookup = spark.createDataFrame(LOOKUP, "code string, language string")
    assert {(r.scope, r.total, r.conflicting_papers) for r in P.trend_report(papers, lookup).collect()} == {("full", 4, 2), ("trimmed", 4, 2)}
    assert {r.conflicting_papers for r in P.trend_report(papers, lookup, journals=["j"]).collect()} == {1}


def test_every_paper_of_matching_authors(spark, tmp_path):
    # Made-up papers: one author listed twice, one paper without authors.
    ann, bob = ("ann", "lee", "a"), ("bob", "ray", "b")
    listed = {1: [(1, *ann), (2, *bob), (3, *ann)], 2: [(1, *bob), (2, *ann)], 3: []}
    papers = spark.createDataFrame([(*_paper(i, dt.date(2020, 1, 5))[:3], a, *_paper(i, None)[4:]) for i, a in listed.items()], PAPER)
    lookup = spark.createDataFrame(LOOKUP, "code string, language string")
    queries = spark.createDataFrame([(1, None, None, "lee", None), (2, None, None, None, None), (3, None, None, "zzz", None)],
                                    "query_id long, any_nm string, first_nm string, last_nm string, initials_nm string")
    found = P.load_and_list(papers, lookup, queries, str(tmp_path), {"papers": "p"}).collect()
    lee = [(True, 1), (False, 1), (False, 2)]
    assert sorted((r.firstauthor, r.pmid) for r in found if r.query_id == 1) == sorted(lee)
    assert sorted((r.firstauthor, r.pmid) for r in found if r.query_id == 2) == sorted([*lee, (False, 1), (True, 2)])
    assert {r.query_id for r in found} == {1, 2}


def test_paper_store_refresh_in_any_order(spark, tmp_path):
    def version(batch, day, title, pmid="7"):
        citation = {**CITATION, "PMID": pmid, "Article": {**CITATION["Article"], "ArticleTitle": title}}
        return batch, dt.datetime(2020, 1, day), citation

    # Made-up batches: a re-fetched paper, its newest version without a usable id, another paper.
    batches = [[version(1, 1, "old"), version(1, 1, "other", "8")], [version(2, 5, "new")], [version(3, 9, "bad", "x")]]
    schema = f"batch_id long, fetched_at timestamp_ntz, MedlineCitation STRUCT<{MEDLINE_CITATION_DDL}>"
    for run, order in enumerate([(0, 1, 2), (2, 1, 0, 1)]):
        stored = None
        for step, i in enumerate(order):
            path = f"{tmp_path}/{run}-{step}"
            papers = P.refresh_paper_store(spark.createDataFrame(batches[i], schema), path, stored)
            stored = path
        assert sorted((r.pmid, r.title, r.batch_id) for r in papers.collect()) == [(7, "new", 2), (8, "other", 1)]
