"""Manifests against a tree built in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from citespark.llm import manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def proofs(nodes):
    """The root over ``nodes`` and the siblings of each node, level by level."""
    found, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for member in below[i]:
                    found[member] += [nodes[j] for j in run if j != i]
        below = [[m for i in run for m in below[i]] for run in runs]
        nodes = [digest("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], found


def expected(rows):
    """``(leaf, subroot, root, siblings)`` of each row ``(doc_id, group, text)``."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for group in order:
        members = sorted(groups[group], key=lambda r: (r[0] is not None, r[0], leaf(*r)))
        trees[group] = members, *proofs([leaf(*r) for r in members])
    root, above = proofs([trees[g][1] for g in order])
    return sorted((leaf(*row), trees[g][1], root, "".join(path + above[i]))
                  for i, g in enumerate(order) for row, path in zip(trees[g][0], trees[g][2]))


def manifest_of(spark, rows):
    # The further columns have names that the operator uses itself.
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").selectExpr("*", "1 AS tree", "2 AS position", "3 AS digest", "4 AS row", "5 AS size")
    return manifest.dataset_manifest(docs.repartition(5), "lang", "doc_id", manifest.leaf_digest(F.col("doc_id"), F.col("lang"), F.col("text")), ["doc_id", "text", "position"])


@pytest.mark.parametrize("sizes", [
    {"en": 1}, {"en": 8, None: 9, "": 1}, {"a": 512, "b": 513, "é": 64, "z": 65, None: 2}, {"hot": 5000, **{f"g{i}": 1 + i % 3 for i in range(70)}}])
def test_manifest_equals_a_tree_built_in_order(spark, sizes):
    rows, n = [], 0
    for group, size in sizes.items():
        for _ in range(size):
            n += 1
            rows.append((n * 7919 % 100_003 - 50, group, None if n % 11 == 0 else "Ü" * (n % 5)))
    found = manifest_of(spark, rows).withColumn("folded", manifest.folded_root(F.col("leaf"), F.col("witness")))
    got = found.withColumn("proof", manifest.siblings(F.col("witness"))).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proof) for r in got) == expected(rows)
    assert all(r.folded == r.root and r.position == 2 for r in got)


def test_odd_rows(spark):
    rows = [(1, "en", "x" * 3_000_000), (1, "en", "b"), (1, "en", "b"), (None, "en", None), (None, None, "")]
    got = manifest_of(spark, rows).withColumn("proof", manifest.siblings(F.col("witness"))).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proof) for r in got) == expected(rows)
    assert manifest_of(spark, []).count() == 0


def test_a_changed_row_leads_to_another_root(spark):
    found = manifest_of(spark, [(i, "en" if i % 3 else "de", f"text {i}") for i in range(100)])
    changed = manifest.leaf_digest(F.col("doc_id"), F.lit("en"), F.lit("other"))
    assert found.where(manifest.folded_root(changed, F.col("witness")) == F.col("root")).count() == 0
