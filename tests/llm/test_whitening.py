"""Whitened vectors against numpy on all rows at once."""

import random

import numpy as np
import pytest

from citespark.llm.whitening import whitened


def vectors(n, dimensions, seed=1):
    rng = random.Random(seed)
    scale = [3 ** (i % 5) * 40 + i for i in range(dimensions)]
    return [[1_000_000 + int(rng.gauss(0, s)) for s in scale] for _ in range(n)]


def frame(spark, rows):
    return spark.createDataFrame([(i, x, "-", 1) for i, x in enumerate(rows)], "vec_id long, x array<long>, key string, copies int").repartition(4)


@pytest.mark.parametrize("weighted", [False, True])
def test_whitening_by_numpy(spark, weighted):
    distinct = vectors(300, 20)
    rows = distinct + [distinct[0]] * 150 + distinct[5:30]
    fit = np.array(rows if weighted else distinct, dtype=np.float64)
    got = {}
    for r in whitened(frame(spark, rows), ["vec_id", "key"], weighted=weighted).collect():
        got.setdefault(r.vec_id, {})[r.component] = r
    assert set(got) == set(range(len(rows))) and all(sorted(c) == list(range(1, 17)) for c in got.values())
    n, sums = len(fit), [sum(int(v) for v in column) for column in fit.T]
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (np.array(rows) - fit.mean(axis=0)) @ directions[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    found = np.array([[got[i][c].whitened for c in range(1, 17)] for i in range(len(rows))])
    assert np.allclose(found * np.sign((found * want).sum(axis=0)), want, atol=1e-6)
    for i, x in enumerate(rows):
        assert got[i][1].deviation == sum((n * v - s) ** 2 for v, s in zip(x, sums)) and got[i][1].n == n and got[i][1].key == "-"
    assert np.allclose([got[0][c].explained for c in range(1, 17)], (values / values.sum())[::-1][:16], rtol=1e-6)
    assert got[0][1].identity_error < 1e-6


def test_odd_vectors(spark):
    rows = vectors(50, 3) + [None, [], [1, 2], [1, 2]]
    got = whitened(frame(spark, rows), ["vec_id"]).collect()
    assert {r.vec_id for r in got} == set(range(50)) and {r.component for r in got} == {1, 2, 3}
    # A direction without variance can't be whitened.
    flat = [[*x, 5] for x in vectors(50, 2)]
    assert {r.component for r in whitened(frame(spark, flat), ["vec_id"]).collect()} == {1, 2}
    for rows in ([], [None], [[1, 2, 3]] * 4):
        empty = whitened(frame(spark, rows), ["vec_id"])
        assert empty.count() == 0 and empty.columns[0] == "vec_id"
