"""A harvest in steps, stopped and resumed, against one run."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from citespark.operators import search as S
from citespark.plans import jobs as J
from citespark.plans import pipelines as P
from citespark.session import scratch_path

SPAN = dt.date(1990, 1, 1), dt.date(2030, 1, 1)


def test_a_stopped_harvest_goes_on(spark, sf0001, monkeypatch):
    citations = J.table(spark, sf0001, "citations").withColumn("batch_id", F.pmod(F.xxhash64("MedlineCitation.PMID"), F.lit(50)))
    keyword = J.top_keyword(J.exports(spark, sf0001))
    want = P.harvest(citations, keyword, *SPAN, max_returns=40).collect()
    path, search, calls = scratch_path(spark, "harvest"), S.search_papers, []

    def failing(*args):
        calls.append(args)
        if len(calls) == 3:
            raise RuntimeError("made up for the test")
        return search(*args)

    monkeypatch.setattr(S, "search_papers", failing)
    with pytest.raises(RuntimeError):
        P.harvest_in_chunks(citations, keyword, *SPAN, path, batches=9, max_returns=40)
    got = P.harvest_in_chunks(citations, keyword, *SPAN, path, batches=20, max_returns=40).collect()
    # Two of the first steps were done; 32 batches were left for two larger ones.
    assert got == want and want and len(calls) == 5
    assert P.harvest_in_chunks(citations, keyword, *SPAN, path, max_returns=40).collect() == want and len(calls) == 5
    with pytest.raises(ValueError):
        P.harvest_in_chunks(citations, "other", *SPAN, path)
    assert P.harvest_in_chunks(citations.limit(0), keyword, *SPAN, scratch_path(spark, "harvest")).count() == 0
