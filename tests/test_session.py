"""Folders for intermediate tables."""

from citespark.session import scratch_path


def test_folders_do_not_nest(spark):
    first = scratch_path(spark, "table")
    paths = {scratch_path(spark, "table") for _ in range(300)}
    assert len(paths) == 300 and first not in paths
    assert {len(p) for p in paths} == {len(first)}
