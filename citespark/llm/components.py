"""Connected components of large graphs by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citespark.session import materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach: ``node``, ``component``.

    ``edges`` has the columns ``a`` and ``b``; nodes without an edge don't
    appear.  Each round links every node's larger neighbours, and then its
    smaller ones, to the least node around it, until all components are stars.
    The rounds grow with the logarithm of the longest path.  Minima are
    combined before the shuffle, and a node's neighbours are never gathered.
    """
    edges = materialized(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct()
        large = materialized(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        small = materialized(small.select("e.*").where("a > b").distinct(), "links")
        stars = small.groupBy("a").agg(F.count("*").alias("n")).where("n > 1").isEmpty() and small.join(small.select(F.col("a").alias("b")), "b", "left_semi").isEmpty()
        if stars:
            return small.select(F.col("a").alias("node"), F.col("b").alias("component"))
        edges = small
