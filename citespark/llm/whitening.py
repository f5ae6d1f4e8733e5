"""Whitening of embeddings that counts repeated vectors once.

Equal vectors are grouped first.  The fit list holds each distinct vector once,
with its number of rows or one as its weight.  Sums and the centred products are
added up by the tasks; only they, whose size depends on the dimensions alone,
reach the driver, which finds the components.  Each distinct vector is whitened
once and joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citespark.llm.groups import attach
from citespark.session import materialized

#: Components whose share of the largest eigenvalue is less are rounding errors.
LEAST_SHARE = 1e-12
LARGEST_LONG = 2 ** 63 - 1
RESULT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def _matrix(batch: pa.RecordBatch, column: str, dimensions: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _sums(vectors: DataFrame, dimensions: int) -> tuple[int, list[int]]:
    """Total weight and weighted sum of each dimension, exact for any number of rows."""
    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, weight = _matrix(batch, "x", dimensions), batch.column("weight").to_numpy()
                # High and low halves can't overflow in one batch.
                high, low = (weight[:, None] * part for part in (x >> 32, x & 0xFFFFFFFF))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(-1, dimensions), pa.int32()), pa.array(np.append(0, high.sum(axis=0)), pa.int64()),
                    pa.array(np.append(weight.sum(), low.sum(axis=0)), pa.int64())], ["i", "high", "low"])

    parts = vectors.select("x", "weight").mapInArrow(added, "i int, high long, low long")
    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low")]
    totals = {r["i"]: (int(r["high"]) << 32) + int(r["low"]) for r in parts.groupBy("i").agg(*exact).collect()}
    return totals.get(-1, 0), [totals.get(i, 0) for i in range(dimensions)]


def _products(vectors: DataFrame, column: str, centre: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Weighted sum of the products of each two dimensions, after ``centre`` is taken away.

    The centre comes as whole numbers and fractions, so that nothing is lost to rounding.
    """
    whole, fraction = centre
    dimensions = len(whole)

    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions, dimensions))
        for batch in batches:
            x = (_matrix(batch, column, dimensions) - whole).astype(np.float64) - fraction
            total += (x * batch.column("weight").to_numpy()[:, None]).T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dimensions), pa.int32()), pa.array(list(total))], ["i", "line"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, line in zip(batch.column("i").to_pylist(), _matrix(batch, "line", dimensions)):
                lines[i] = lines.get(i, 0) + line
        if lines:
            yield pa.RecordBatch.from_arrays([pa.array(list(lines), pa.int32()), pa.array(list(lines.values()))], ["i", "line"])

    schema = "i int, line array<double>"
    rows = vectors.select(column, "weight").mapInArrow(multiplied, schema).repartition("i").mapInArrow(added, schema).collect()
    return np.array([r["line"] for r in sorted(rows, key=lambda r: r["i"])])


def _squares(x: np.ndarray) -> list[int | None]:
    """The exact sum of squares of each row; null where it is beyond a long."""
    if np.abs(x.astype(np.float64)).max(initial=0) ** 2 * x.shape[1] < LARGEST_LONG:
        return (x * x).sum(axis=1).tolist()
    return [s if (s := sum(v * v for v in row)) <= LARGEST_LONG else None for row in x.tolist()]


def whitened(vectors: DataFrame, keep: list[str], column: str = "x", components: int = 16, weighted: bool = False) -> DataFrame:
    """Whitened coordinates of whole-number vectors, one row per vector and component.

    ``vectors`` has arrays of longs in ``column``; the columns ``keep`` go along.
    Embeddings become such arrays when they are cut to a grid.  With ``weighted`` a
    distinct vector counts as often as it occurs, else once.

    Further columns: ``component`` from 1 by falling variance; ``n``, the weight of
    the fit list; ``deviation``, the squared distance from the mean times ``n``
    squared (null beyond a long); ``whitened``; ``explained``, the component's
    share of all variance; ``identity_error``, how far the covariance of the result
    is from the identity.  Null vectors, and those of another length than most
    (of equally common lengths the greater counts), give no rows.  Directions in which
    the fit list doesn't vary can't be whitened and are left out, so a table with one
    distinct vector or none gives no rows.
    """
    rows = vectors.select(F.struct(*keep).alias("row"), F.col(column).cast("array<bigint>").alias("x")).where("x is not null")
    # The digest stands for the vector, which is then moved once.
    rows = materialized(rows.withColumn("key", F.sha2(F.array_join("x", ","), 256)), "vectors")
    length = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    dimensions = length["size"] if length else 0
    distinct = rows.where(F.size("x") == dimensions).groupBy("key", "x").agg(F.count("*").alias("copies"))
    distinct = materialized(distinct.withColumn("weight", F.col("copies") if weighted else F.lit(1).cast("long")), "distinct-vectors")
    n, sums = _sums(distinct, dimensions)
    whole = np.array([s // n for s in sums] if n else [], np.int64)
    rest = np.array([s % n for s in sums] if n else [], np.int64)
    variances, directions = np.zeros(0), np.zeros((dimensions, 0))
    if n and dimensions:
        covariance = _products(distinct, "x", (whole, rest / n)) / n
        variances, directions = np.linalg.eigh(covariance)
        variances, directions = variances[::-1], directions[:, ::-1]
    total = variances.sum()
    used = np.flatnonzero(variances[:components] > LEAST_SHARE * variances.max(initial=0))
    if not len(used):
        kind = rows.schema["row"].dataType.simpleString()
        return vectors.sparkSession.createDataFrame([], f"row {kind}, {RESULT}").select("row.*", *(c.split()[0] for c in RESULT.split(", ")))
    scale = directions[:, used] / np.sqrt(variances[used])

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch, "x", dimensions) - whole
            found = (x.astype(np.float64) - rest / n) @ scale
            exact = x * n - rest if np.abs(x).max(initial=0) < LARGEST_LONG // (2 * n) else x.astype(object) * n - rest
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("copies"), batch.column("weight"), pa.array(_squares(exact), pa.int64()), pa.array(list(found))],
                                             ["key", "copies", "weight", "deviation", "whitened"])

    once = materialized(distinct.mapInArrow(projected, "key string, copies long, weight long, deviation long, whitened array<double>"), "whitened-vectors")
    means = once.select(*[(F.sum(F.col("whitened")[i] * F.col("weight")) / n).alias(f"c{i}") for i in range(len(used))]).first()
    error = np.abs(_products(once, "whitened", (np.zeros(len(used)), np.array(list(means)))) / n - np.eye(len(used))).max()
    explained = F.array(*[F.lit(float(v / total)) for v in variances[used]])
    found = attach(rows.select("row", "key"), once.drop("weight"), "key", "copies").where("whitened is not null")
    return (found.select("row", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("row.*", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error")))

