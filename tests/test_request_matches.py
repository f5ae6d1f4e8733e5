"""Requests matched to papers that come with several dates."""

import datetime as dt

from citespark.operators.search import request_matches


def test_matches_of_papers_with_several_dates(spark):
    # Made-up records: papers 1 and 2 come more than once, and one record of paper 3 doesn't match.
    rows = [(1, "gene", "2020-01-01"), (1, "gene", "2020-03-01"), (1, "gene", "2020-05-01"), (2, "a gene", "2020-02-01"), (2, "gene", "2020-02-01"),
            (3, "gene", "2020-01-15"), (3, "other", "2020-04-01"), (None, "gene", "2020-01-01"), (4, "gene", None)]
    papers = spark.createDataFrame(rows, "pmid long, title string, day string").selectExpr("pmid", "title", "'' AS abstract", "array('x') AS keywords", "date(day) AS pubdate")
    asked = [(1, "gene", (1, 1), (12, 31)), (2, "gene", (2, 15), (4, 15)), (3, "gene", (3, 2), (4, 30)), (4, "a gene", (1, 1), (12, 31)), (5, "nothing", (1, 1), (12, 31))]
    requests = spark.createDataFrame([(i, k, dt.date(2020, *start), dt.date(2020, *end)) for i, k, start, end in asked], "request_id long, keyword string, start date, end date")
    found = request_matches(papers, requests)
    assert sorted(map(tuple, found.collect())) == [(1, 1), (1, 2), (1, 3), (2, 1), (4, 2)]
    # What grows with requests times papers isn't shuffled.
    assert "hashpartitioning(request_id" not in found._jdf.queryExecution().executedPlan().toString()
    twice = request_matches(papers, requests.union(requests))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, found.collect()))
