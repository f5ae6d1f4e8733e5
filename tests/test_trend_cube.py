"""Filter choices answered from the summary against the same filters on the records."""

import datetime as dt
import os

import pytest

from citespark.operators import trends as TR
from citespark.plans import jobs as J
from citespark.plans.pipelines import filtered

CHOICES = [{}, {"languages": ["English", "French"]}, {"num_authors": (2, 5)}, {"dates": (dt.date(2001, 2, 1), dt.date(2010, 4, 30)), "languages": ["English"]}]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cube_answers_like_the_records(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    # The law holds where a paper's records agree, so one record of each is kept.
    papers = J.prepared(spark, root).dropDuplicates(["pmid"]).persist()
    cube = TR.trend_cube(papers).persist()
    journals = [r.journal for r in J.busiest_journals(papers, 2).collect()]
    for choice in [*CHOICES, {"journals": journals, "num_authors": (1, 9)}]:
        want = sorted(map(tuple, TR.monthly_counts(filtered(papers, **choice)).collect()))
        months = {"months" if k == "dates" else k: v for k, v in choice.items()}
        assert sorted(map(tuple, TR.cube_counts(cube, **months).collect())) == want
        assert want, choice


def test_cube_rows(spark):
    # Made-up records: a repeat, one that differs, and missing values.
    day = dt.date(2020, 5, 17)
    rows = [(1, day, "a", 2, ["French", "English", "French", None]), (1, day, "a", 2, ["English", "French"]), (1, day, None, 2, None), (2, day, None, 2, []),
            (None, day, "a", 1, []), (3, None, "a", 1, [])]
    cube = TR.trend_cube(spark.createDataFrame(rows, "pmid long, pubdate date, journal string, numauthors int, language array<string>"))
    first = dt.date(2020, 5, 1)
    assert sorted(map(tuple, cube.collect()), key=str) == sorted([(first, "a", 2, ["English", "French"], 1), (first, None, 2, [], 2)], key=str)
