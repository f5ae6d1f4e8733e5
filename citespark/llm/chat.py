"""Logged chats rendered as training texts, without snapshots of longer chats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citespark.session import materialized

#: Turn numbers that are handled together, and by default the most turns in one text.
PART_TURNS = 1000


def render_chats(turns: DataFrame, template: str = "<|%s|>\n%s\n", most_turns: int = PART_TURNS) -> DataFrame:
    """Render every conversation that isn't the beginning of a longer one.

    ``turns`` has ``conv_id``, ``turn``, ``role``, ``text``.  A rolling hash over
    role and text of all turns so far marks each beginning of a conversation;
    one whose full hash is another's beginning is dropped, and of equal ones the
    least ``conv_id`` stays.  Columns: ``conv_id``, ``part``, ``n_turns``,
    ``text``.  A conversation is one row, or one for each ``most_turns`` turns if
    it has more, in the order of ``part``, so that a huge one is never gathered.
    Only the order of turn numbers counts, not where they begin.

    Repeated turns count once; turns without a number come last; a null role is
    ``unknown`` and a null text empty.  Turns without ``conv_id`` are left out.
    """
    part = F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(2**31)).cast("long")
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).where("conv_id is not null").distinct()
    rows = rows.withColumn("part", part)
    in_part = Window.partitionBy("conv_id", "part").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    rows = rows.withColumn("place", F.row_number().over(in_part))
    rows = materialized(rows.select("conv_id", "part", "place", "role", "text"), "turns")
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("conv_id")
    sizes = rows.groupBy("conv_id", "part").agg(F.max("place").alias("n"))
    sizes = materialized(sizes.select("conv_id", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"), F.sum("n").over(whole).alias("n_all")), "parts")
    # From here on, a turn's place is that in the whole conversation.
    rows = rows.join(sizes, ["conv_id", "part"]).withColumn("place", F.col("place") + F.col("n_before"))

    # Two hashes of 40 bits each: their sums can't overflow within eight million turns.
    hashes = [F.shiftrightunsigned(F.xxhash64("place", "role", "text", F.lit(seed)), 24) for seed in (1, 2)]
    so_far = Window.partitionBy("conv_id", "part").orderBy("place")
    prefixes = materialized(rows.select("conv_id", "part", "place", "n_all", *(F.sum(h).over(so_far).alias(f"h{i}") for i, h in enumerate(hashes))), "beginnings")
    parts = prefixes.groupBy("conv_id", "part", "n_all").agg(F.max("h0").alias("h0"), F.max("h1").alias("h1"))
    names = ("n", "h0", "h1")
    parts = parts.select("conv_id", "part", "n_all", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in names[1:]), *(F.sum(c).over(whole).alias(f"{c}_all") for c in names[1:]))
    prefixes = prefixes.drop("n_all").join(parts, ["conv_id", "part"])
    own = [F.col("place"), F.col("h0") + F.col("h0_before"), F.col("h1") + F.col("h1_before")]
    begun = prefixes.where(own[0] < F.col("n_all")).select(*(c.alias(n) for c, n in zip(own, names))).distinct()
    full = parts.groupBy(*(F.col(f"{c}_all").alias(c) for c in names)).agg(F.min("conv_id").alias("conv_id"))
    kept = full.join(begun, list(names), "left_anti").select("conv_id")

    turn = F.struct("place", F.format_string(template, "role", "text").alias("text"))
    rows = rows.withColumn("part", F.floor((F.col("place") - 1) / most_turns))
    texts = rows.join(kept, "conv_id", "left_semi").groupBy("conv_id", "part").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return texts.select("conv_id", "part", F.size("turns").alias("n_turns"), F.array_join("turns.text", "").alias("text"))
