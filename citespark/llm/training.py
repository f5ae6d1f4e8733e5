"""Labelled samples, and the small logistic regression fitted on them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled documents that any model here is fitted on.
SAMPLE = 20_000


def held_out(doc_id: Column) -> Column:
    """One document in four, by its id, never takes part in fitting."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2, F.lit(False))


def sample_of(labelled: DataFrame, most: int = SAMPLE) -> DataFrame:
    """At most ``most`` rows outside the held-out part, chosen evenly by a hash of ``doc_id``."""
    rows = labelled.where(~held_out(F.col("doc_id")))
    count = rows.count()
    share = min(1.0, 0.98 * most / max(count, 1)) if count > most else 1.0
    return rows.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights and offset of a ridge-penalised logistic regression (Newton steps)."""
    x = np.column_stack([x, np.ones(len(x))]).astype(np.float64)
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - penalty * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
        w += step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return w[:-1], float(w[-1])
