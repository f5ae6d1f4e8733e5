"""Document quality from text evidence and the record of the site it is from."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citespark.llm.batches import text_chunks
from citespark.llm.groups import attach
from citespark.llm.training import fit_logistic, sample_of
from citespark.session import materialized


def features(text: str) -> np.ndarray:
    """Shares of each byte value, and the length, variety and size of the words."""
    data = text.encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words = data.split()
    distinct = len(set(words)) / max(len(words), 1)
    more = [np.log1p(len(words)), distinct, len(data) / max(len(words), 1) / 10, counts[65:91].sum() / max(counts[65:91].sum() + counts[97:123].sum(), 1)]
    return np.append(np.log1p(200 * counts / max(len(data), 1)), more)


def fit_evidence(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """A classifier of ``labels.quality`` from at most ``training.SAMPLE`` labelled documents."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            found = [features(t or "").astype(np.float32).tolist() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float32())), batch.column("quality")], ["x", "quality"])

    labelled = sample_of(labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("quality is not null"))
    sample = docs.select("doc_id", "text").join(labelled, "doc_id").select("text", "quality").mapInArrow(rows, "x array<float>, quality int").toPandas()
    if sample["quality"].nunique() < 2:
        return np.zeros(260), 3.0 if sample["quality"].eq(1).any() or sample.empty else -3.0
    return fit_logistic(np.array(sample["x"].tolist()), sample["quality"].to_numpy())


def quality_scores(docs: DataFrame, labels: DataFrame, host: Column | None = None, path: Column | None = None, threshold: float = 0.5, id_column: str = "doc_id") -> DataFrame:
    """``doc_id``, ``host``, ``path``, ``evidence``, ``site_quality``, ``score``, ``accepted``.

    ``evidence`` is the chance of good quality by the text alone.  Its mean over
    a host is shrunk toward the global mean, and that over a path toward its
    host's, the more the fewer documents it has; the strength of the shrinkage
    is estimated from how much sites really differ.  The resulting prior then
    takes the place of the global one in the document's own odds.  By default
    the host is ``source`` and the path its documents of one ``lang``.  Null
    hosts and paths are sites of their own; null and empty texts are judged by
    the same evidence.  ``id_column`` is the column given back as ``doc_id``;
    labels always belong to the document's own ``doc_id``.
    """
    weights, offset = fit_evidence(docs, labels)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            x = np.array([features(t or "") for t in batch.column("text").to_pylist()])
            odds = np.clip(x @ weights + offset, -12, 12)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "host", "path")), pa.array(1 / (1 + np.exp(-odds)))], ["doc_id", "host", "path", "evidence"])

    host = docs["source"] if host is None else host
    path = docs["lang"] if path is None else path
    source = docs.select(docs[id_column].alias("doc_id"), docs["text"], F.coalesce(host.cast("string"), F.lit("")).alias("host"), F.coalesce(path.cast("string"), F.lit("")).alias("path"))
    judged = materialized(source.mapInArrow(judge, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, host string, path string, evidence double"), "evidence")

    paths = judged.groupBy("host", "path").agg(F.count("*").alias("size"), F.sum("evidence").alias("good"))
    hosts = paths.groupBy("host").agg(F.sum("size").alias("host_size"), F.sum("good").alias("host_good"))
    total, good = hosts.agg(F.sum("host_size"), F.sum("host_good")).first()
    mean = min(max((good or 0.0) / max(total or 1, 1), 1e-3), 1 - 1e-3)

    def strength(sites: DataFrame, size: str, share: Column, around: Column) -> float:
        """Documents that the prior is worth: the variance of one over that between sites."""
        n, between, squares = sites.agg(F.sum(size), F.sum(F.col(size) * (share - around) ** 2), F.count("*")).first()
        excess = ((between or 0.0) - mean * (1 - mean) * (squares or 0)) / max(n or 1, 1)
        return float(np.clip(mean * (1 - mean) / max(excess, 1e-6) - 1, 1, 1e4))

    k = strength(hosts, "host_size", F.col("host_good") / F.col("host_size"), F.lit(mean))
    hosts = hosts.select("host", "host_size", ((F.col("host_good") + k * mean) / (F.col("host_size") + k)).alias("host_quality"))
    paths = materialized(paths.join(hosts, "host"), "sites")
    k = strength(paths, "size", F.col("good") / F.col("size"), F.col("host_quality"))
    quality = (F.col("good") + k * F.col("host_quality")) / (F.col("size") + k)
    key = F.concat_ws("\n", "host", "path")
    sites = paths.select(key.alias("site"), "size", quality.alias("site_quality"))

    found = attach(judged.withColumn("site", key), sites, "site", "size")
    odds = F.ln(F.col("evidence") / (1 - F.col("evidence"))) + F.ln(F.col("site_quality") / (1 - F.col("site_quality"))) - float(np.log(mean / (1 - mean)))
    found = found.withColumn("site_quality", F.greatest(F.lit(1e-3), F.least(F.lit(1 - 1e-3), "site_quality"))).withColumn("score", 1 / (1 + F.exp(-odds)))
    return found.select("doc_id", "host", "path", "evidence", "site_quality", "score", (F.col("score") >= threshold).alias("accepted"))
