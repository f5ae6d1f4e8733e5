"""A stored paper table that takes fetch batches as they arrive, with its monthly counts.

Papers are dealt out to buckets by id.  New batches rewrite only the buckets of
their papers, into a folder of their own with the monthly counts of these buckets.
A small table under ``commits`` then names the folder that holds each bucket, and
appears as a whole or not at all: readers see the store as it was before or after,
and a run that fails leaves it as it was.  Of two runs that add batches at one
time, one fails and can be repeated.  Folders that the latest commit doesn't name
are no longer read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citespark.operators.citations import normalize_citations
from citespark.schemas import PAPER
from citespark.session import materialized, read_if_written

#: Buckets of a new store, and parts (so files) of one at least.
BUCKETS, FILES = 256, 8
#: About how many fetched and stored papers one task merges.
ROWS_PER_TASK = 50_000
VERSION = StructType().add("pmid", "long").add("batch_id", "long").add("fetched_at", "timestamp_ntz")
COMMIT = "bucket int, folder string, buckets int"


def _commits(spark: SparkSession, path: str) -> tuple[int, list]:
    """The latest commit's number and rows; 0 and none for a new store."""
    commits = read_if_written(spark, f"{path}/commits", f"{COMMIT}, version int")
    version = commits.agg(F.max("version")).first()[0] or 0
    return version, commits.where(F.col("version") == version).collect()


def _papers(spark: SparkSession, path: str, rows: list, schema: StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*[f"{path}/{r.folder}/papers/bucket={r.bucket}" for r in rows])


def add_batches(citations: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Add fetched citations to the store at ``path``, which is made if it is new.

    Each paper keeps its most recently fetched usable version, so batches may come
    late, in any order and more than once.  ``buckets`` counts for a new store only.
    """
    spark = citations.sparkSession
    version, stored = _commits(spark, path)
    buckets = stored[0].buckets if stored else buckets
    papers = materialized(normalize_citations(citations, keep=("batch_id", "fetched_at")), "fetched-papers")
    bucket = (F.col("pmid") % buckets).cast("int")
    touched = {r.bucket for r in papers.select(bucket.alias("bucket")).distinct().collect()}
    if not touched:
        return
    rewritten = [r for r in stored if r.bucket in touched]
    merged = papers.unionByName(_papers(spark, path, rewritten, papers.schema)) if rewritten else papers
    payload = [c for c in papers.columns if c not in ("pmid", "fetched_at", "batch_id")]
    # Tasks and parts follow the papers, so that no task reads more as batches and store grow.
    tasks = max(spark.sparkContext.defaultParallelism, merged.count() // ROWS_PER_TASK)
    files = max(FILES, FILES * tasks // len(touched))
    merged = merged.withColumn("bucket", bucket).withColumn("_file", F.floor(F.col("pmid") / buckets) % files)
    newest = merged.repartition(tasks, "bucket", "_file").groupBy("bucket", "_file", "pmid").agg(F.max(F.struct("fetched_at", "batch_id", *payload)).alias("_row"))
    folder = f"papers-{version + 1}-{uuid.uuid4().hex[:12]}"
    newest.select("bucket", "pmid", "_row.*").write.partitionBy("bucket").parquet(f"{path}/{folder}/papers")
    written = spark.read.parquet(f"{path}/{folder}/papers").where("pubdate is not null")
    months = written.groupBy("bucket", F.trunc("pubdate", "month").alias("month")).agg(F.count("*").alias("n_papers"))
    months.withColumn("folder", F.lit(folder)).coalesce(1).write.parquet(f"{path}/{folder}/months")
    rows = [(r.bucket, r.folder, buckets) for r in stored if r.bucket not in touched] + [(b, folder, buckets) for b in sorted(touched)]
    spark.createDataFrame(rows, COMMIT).coalesce(1).write.parquet(f"{path}/commits/version={version + 1}")


def stored_papers(spark: SparkSession, path: str) -> DataFrame:
    """One row per paper: its record with ``batch_id`` and ``fetched_at``."""
    _, rows = _commits(spark, path)
    return _papers(spark, path, rows) if rows else spark.createDataFrame([], StructType([*VERSION, *[f for f in PAPER if f.name != "pmid"]]))


def stored_monthly_counts(spark: SparkSession, path: str) -> DataFrame:
    """Papers per month of publication, ``month`` and ``n_papers``, without reading the papers."""
    _, rows = _commits(spark, path)
    if not rows:
        return spark.createDataFrame([], "month date, n_papers long")
    current = spark.createDataFrame([(r.bucket, r.folder) for r in rows], "bucket int, folder string")
    months = spark.read.parquet(*[f"{path}/{folder}/months" for folder in sorted({r.folder for r in rows})])
    # There is one row per bucket, so this is small whatever the store's size.
    return months.join(F.broadcast(current), ["bucket", "folder"]).groupBy("month").agg(F.sum("n_papers").alias("n_papers"))
