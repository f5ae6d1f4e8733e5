"""Joins of many rows to their group, safe when a few groups hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group with more than one row in so many is joined by broadcast; there can't
#: be more such groups than this number, whatever the size of the data.
MOST_LARGE_GROUPS = 1000


def attach(members: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Left join of ``members`` to ``groups`` on ``key``, one row per member.

    ``groups`` has one row per ``key`` with its number of members in ``size``;
    its other columns mustn't occur in ``members``.  Large groups are few, so
    they are broadcast, and only the members of the others are shuffled by key.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) * MOST_LARGE_GROUPS > total
    columns = [c for c in groups.columns if c != key]
    first = groups.where(large).select(F.col(key), F.struct(*columns).alias("_large"))
    rest = groups.where(~large).select(F.col(key).alias("_key"), F.struct(*columns).alias("_small"))
    found = members.join(F.broadcast(first), key, "left")
    # A member that has its group gets a key of its own, which spreads it and matches nothing.
    spread = F.when(F.col("_large").isNull(), F.col(key).cast("string")).otherwise(F.concat(F.lit("#"), F.uuid()))
    found = found.withColumn("_own", spread).join(rest.withColumn("_key", F.col("_key").cast("string")), F.col("_own") == F.col("_key"), "left")
    group = F.coalesce("_large", "_small")
    return found.select(*members.columns, *(group[c].alias(c) for c in columns))
