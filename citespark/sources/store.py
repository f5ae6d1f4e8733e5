"""The three-table author store on storage, under caller-chosen names.

Tables are written into a new folder.  A small table under ``tables`` then says
which folder holds the table of each name, and appears as a whole or not at all,
so a run that fails leaves the old tables in place together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citespark.session import read_if_written, scratch_name

DEFAULT_NAMES = {"papers": "papers", "authors": "authors", "pairs": "pairs_authorpapers"}


def _current(spark: SparkSession, root: str) -> tuple[int, dict[str, str]]:
    """Number of the latest write, and the folder of each stored table."""
    rows = read_if_written(spark, f"{root}/tables", "name string, folder string, version int").collect()
    version = max((r.version for r in rows), default=0)
    return version, {r["name"]: r.folder for r in rows if r.version == version}


def write_tables(papers: DataFrame, authors: DataFrame, pairs: DataFrame, root: str,
                 names: dict[str, str] | None = None) -> dict[str, str]:
    """Replace the three tables under ``root`` at once; returns their locations.

    Tables of other names stay.
    """
    root, names = root.rstrip("/"), {**DEFAULT_NAMES, **(names or {})}
    spark, folder = papers.sparkSession, scratch_name("written")
    version, stored = _current(spark, root)
    for key, df in (("papers", papers), ("authors", authors), ("pairs", pairs)):
        df.write.parquet(f"{root}/{folder}/{names[key]}")
        stored[names[key]] = folder
    spark.createDataFrame(list(stored.items()), "name string, folder string").coalesce(1).write.parquet(f"{root}/tables/version={version + 1}")
    return {key: f"{root}/{folder}/{name}" for key, name in names.items()}


def read_tables(spark: SparkSession, root: str, names: dict[str, str] | None = None
                ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The stored ``(papers, authors, pairs)``; fails when one is missing."""
    root, names = root.rstrip("/"), {**DEFAULT_NAMES, **(names or {})}
    _, stored = _current(spark, root)
    for key in ("papers", "authors", "pairs"):
        if names[key] not in stored:
            raise FileNotFoundError(f"table {names[key]!r} not found under {root}")
    papers, authors, pairs = (spark.read.parquet(f"{root}/{stored[names[key]]}/{names[key]}") for key in ("papers", "authors", "pairs"))
    return papers, authors, pairs
