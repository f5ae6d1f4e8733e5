"""Fetched citations streamed into the stored paper table."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from citespark.sources.papers import BUCKETS, add_batches


def stream_into_store(spark: SparkSession, source: str, schema: StructType, path: str, checkpoint: str, files_per_trigger: int = 100, buckets: int = BUCKETS) -> None:
    """Add all Parquet files of citations that are new in the folder ``source`` to the store at ``path``.

    Call it again whenever files have arrived: ``checkpoint`` remembers which are
    done.  After a crash the last files may be added once more, which changes
    nothing, as the store keeps each paper's newest version.
    """
    files = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source)
    query = (files.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
             .foreachBatch(lambda batch, _: add_batches(batch, path, buckets)).start())
    query.awaitTermination()
