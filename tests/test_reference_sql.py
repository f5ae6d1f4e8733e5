"""Each job that has a DuckDB statement returns the same rows as it."""

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest

from citespark.plans import jobs as J
from citespark.plans.reference_sql import BY_JOB

TABLES = ["citations", "medline_xml", "paper_exports", "search_requests", "fetch_lists",
          "author_queries", "language_codes"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def duck(root, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    rel = con.sql(sql)
    return rel.columns, [tuple(r) for r in rel.fetchall()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_job_equals_reference_sql(spark, name, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    df = getattr(J, f"{name}_job")(spark, root)
    cols, want = duck(root, BY_JOB[name])
    assert cols == df.columns
    got = Counter(_norm(tuple(r)) for r in df.collect())
    assert got == Counter(_norm(r) for r in want)
