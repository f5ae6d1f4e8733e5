"""Incremental cleaning of arriving XML delivery files into a paper table.

The stream reads new files as text split at ``</PubmedArticle>``, cleans the
usable citations with the same expressions as the bulk job, and appends them
to a Parquet table.  The file sink and the checkpoint together give
exactly-once output: a restarted run resumes after the last committed batch
and a finished run re-run adds nothing.  ``availableNow`` processes whatever
has arrived in bounded batches and stops, so the job can be scheduled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citespark.operators.authors import translate_languages
from citespark.operators.citations import normalize_citations
from citespark.sources.xml import END_TAG, accepted_fragments, split_articles


def clean_articles(articles: DataFrame, lookup: DataFrame | None = None,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed, usable article elements to paper records (bulk and stream alike)."""
    papers = normalize_citations(accepted_fragments(articles), keep=keep)
    return translate_languages(papers, lookup) if lookup is not None else papers


def ingest_xml_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                      lookup: DataFrame | None = None, files_per_trigger: int = 1,
                      timeout_seconds: float | None = None) -> DataFrame:
    """Append the papers of all files that have arrived under ``source``.

    The stored table keeps language codes.  They are translated when it is
    read, so a changed lookup applies to all papers at once.  Returns the
    target table as read back after the run, with names if ``lookup`` is given.
    """
    lines = (spark.readStream.option("lineSep", END_TAG)
             .option("maxFilesPerTrigger", files_per_trigger)
             .option("recursiveFileLookup", "true")
             .text(source)
             .withColumn("file_name", F.col("_metadata.file_name")))
    papers = clean_articles(split_articles(lines), keep=("file_name",))
    query = (papers.writeStream.format("parquet")
             .option("path", target)
             .option("checkpointLocation", checkpoint)
             .outputMode("append")
             .trigger(availableNow=True)
             .start())
    finished = query.awaitTermination(timeout_seconds) if timeout_seconds else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError("ingest did not finish in time")
    if query.exception() is not None:
        raise query.exception()
    stored = spark.read.parquet(target)
    return translate_languages(stored, lookup) if lookup is not None else stored
