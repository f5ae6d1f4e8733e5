"""The stored paper table, batch by batch, against one run over all batches."""

import os

import pytest
from pyspark.sql import functions as F

from citespark.operators.citations import normalize_citations
from citespark.plans import jobs as J
from citespark.session import scratch_path
from citespark.sources import papers as store
from citespark.streaming.papers import stream_into_store


@pytest.fixture(params=["sf0.001", "odd"])
def citations(spark, request):
    return J.table(spark, os.path.join(os.environ["TEST_DATA_DIR"], request.param), "citations")


def parts_of(citations, n):
    return [citations.where(F.pmod(F.xxhash64("batch_id"), F.lit(n)) == i) for i in range(n)]


def months_of(spark, path):
    return sorted(map(tuple, store.stored_monthly_counts(spark, path).collect()))


def folders(spark, path):
    return {r.bucket: r.folder for r in store._commits(spark, path)[1]}


def assert_same(got, want):
    assert got.count() == want.count()
    assert got.select(*want.columns).exceptAll(want).isEmpty()


def test_empty_store(spark, citations):
    path = scratch_path(spark, "store")
    store.add_batches(citations.limit(0), path)
    assert store.stored_papers(spark, path).count() == 0 and months_of(spark, path) == []


def test_tasks_follow_the_papers(spark, sf0001, monkeypatch):
    path = scratch_path(spark, "store")
    monkeypatch.setattr(store, "ROWS_PER_TASK", 10)
    store.add_batches(J.table(spark, sf0001, "citations"), path, buckets=2)
    task = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)
    sizes = [r["count"] for r in store.stored_papers(spark, path).groupBy(task).count().collect()]
    assert sum(sizes) > 200 and max(sizes) <= 40
