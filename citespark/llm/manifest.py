"""A Merkle tree over the rows of a dataset, with a witness for every row.

Rows are hashed to leaves.  The leaves of each group lie in one tree, whose root
is the group's; the groups' roots lie in a tree of their own.  Every run of
``FANOUT`` consecutive nodes is hashed into one node, until one is left.

Trees are cut into aligned blocks of ``BLOCK`` leaves.  A task reads the nodes of
a block in order and appends them to the open subtrees.  Each node starts with an
empty witness; whenever a run of siblings is complete, the witnesses of all nodes
below them are extended.  The roots of the blocks are appended to a smaller tree
in the same way, and what that adds to a block's witness is handed down to its
nodes.  So no task holds more than a block, however large a group is.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citespark.session import materialized, sent_if_small

FANOUT, BLOCK_LEVELS = 8, 3
BLOCK = FANOUT ** BLOCK_LEVELS
#: What stands before and after a node when it is hashed with its siblings, from the leaf up.
WITNESS = "array<struct<before:string,after:string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values as text, each with its length in bytes; ``-`` stands for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to; a changed row leads to another root."""
    return F.aggregate(witness, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def siblings(witness: Column) -> Column:
    """The digests in a witness as one text, level by level from the leaf up."""
    return F.array_join(F.transform(witness, lambda level: F.concat(level["before"], level["after"])), "")


def digest(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


class Subtrees:
    """The open subtrees of a block while nodes are appended to it."""

    def __init__(self) -> None:
        self.witnesses: list[list[tuple[str, str]]] = []
        # For each level the nodes of its open run, each with the appended nodes below it, and how many it had.
        self.open: list[list[tuple[str, list[int]]]] = [[]]
        self.made = [0]

    def append(self, node: str) -> None:
        self.witnesses.append([])
        self._add(0, node, [len(self.witnesses) - 1])

    def _add(self, level: int, node: str, below: list[int]) -> None:
        if level == len(self.open):
            self.open.append([])
            self.made.append(0)
        self.open[level].append((node, below))
        self.made[level] += 1
        if len(self.open[level]) == FANOUT:
            self._complete(level)

    def _complete(self, level: int) -> None:
        """Hash the open run into a node, and extend the witnesses of all nodes below it."""
        run, self.open[level] = self.open[level], []
        nodes = [node for node, _ in run]
        for i, (_, below) in enumerate(run):
            part = ("".join(nodes[:i]), "".join(nodes[i + 1:]))
            for leaf in below:
                self.witnesses[leaf].append(part)
        self._add(level + 1, digest(nodes), [leaf for _, below in run for leaf in below])

    def root(self, levels: int | None) -> str:
        """Complete all runs up to ``levels``, or until one node is left."""
        level = 0
        while level < levels if levels is not None else self.made[level] > 1:
            if self.open[level]:
                self._complete(level)
            level += 1
        return self.open[level][0][0]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each block, from batches sorted by tree and block."""
    held, last = [], None
    for batch in batches:
        start = 0
        for i, key in enumerate(zip(batch.column("tree").to_pylist(), batch.column("block").to_pylist())):
            if key != last:
                if i > start:
                    held.append(batch.slice(start, i - start))
                if held:
                    yield pa.Table.from_batches(held)
                held, start, last = [], i, key
        if batch.num_rows > start:
            held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def _levels(size: int) -> int | None:
    """Levels of a block in a tree of ``size`` nodes; a tree of one block has as many as it needs."""
    return BLOCK_LEVELS if size > BLOCK else None


def _in_blocks(rows: DataFrame) -> DataFrame:
    return rows.repartition("tree", "block").sortWithinPartitions("tree", "block", "position")


def _block_roots(nodes: DataFrame) -> DataFrame:
    """``tree``, ``block``, ``size`` (of the tree, in nodes) and ``digest`` of each block's root."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            subtrees, size = Subtrees(), block["size"][0].as_py()
            for node in block["digest"].to_pylist():
                subtrees.append(node)
            yield pa.RecordBatch.from_pydict({"tree": block["tree"][:1].combine_chunks(), "block": block["block"][:1].combine_chunks(),
                                              "size": pa.array([size], pa.int64()), "digest": [subtrees.root(_levels(size))]})

    columns = nodes.select("tree", F.floor(F.col("position") / BLOCK).alias("block"), "position", "size", "digest")
    return _in_blocks(columns).mapInArrow(hashed, "tree string, block long, size long, digest string")


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with their ``position`` within their ``tree`` and its ``size``.

    They are sorted in ranges; a node's position is its place in the range plus
    the tree's nodes in the ranges before.
    """
    ranges = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranges = materialized(ranges.withColumn("at", F.monotonically_increasing_id()), "ordered-nodes").withColumn("range", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    pieces = ranges.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        "tree", "range", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"), F.sum("n").over(tree).alias("size"))
    return (ranges.join(sent_if_small(pieces, "tree-pieces"), ["tree", "range"])
            .select(*nodes.columns, (F.col("at") - F.col("first") + F.col("earlier")).alias("position"), "size"))


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels of block roots above ``nodes``, and the roots of the trees.

    A root's ``level`` tells at which of the levels its tree fits into one block.
    """
    levels, roots = [nodes], []
    most = nodes.agg(F.max("size")).first()[0] or 0
    while True:
        up = materialized(_block_roots(levels[-1]), "block-roots")
        roots.append(up.where(F.col("size") <= BLOCK).select("tree", "digest", F.lit(len(levels) - 1).alias("level")))
        if most <= BLOCK:
            break
        most = -(-most // BLOCK)
        levels.append(up.where(F.col("size") > BLOCK).select(
            "tree", F.col("block").alias("position"), F.ceil(F.col("size") / BLOCK).alias("size"), "digest",
            F.struct("tree", F.col("block")).alias("row")))
    found = roots[0]
    for more in roots[1:]:
        found = found.unionByName(more)
    return levels, found


def _descend(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """``row``, ``root`` (of its tree) and ``witness`` of every node of the lowest level.

    ``roots`` has for each tree its ``level``, its ``root`` and the ``witness`` of that.
    """
    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            # The block's own witness comes first.
            above = [(w["before"], w["after"]) for w in block["witness"][0].as_py()]
            nodes, subtrees = block.slice(1), Subtrees()
            for node in nodes["digest"].to_pylist():
                subtrees.append(node)
            subtrees.root(_levels(nodes["size"][0].as_py()))
            whole = [part for witness in subtrees.witnesses for part in (*witness, *above)]
            ends = [0]
            for witness in subtrees.witnesses:
                ends.append(ends[-1] + len(witness) + len(above))
            parts = pa.StructArray.from_arrays([pa.array([w[i] for w in whole], pa.string()) for i in (0, 1)], ["before", "after"])
            yield pa.RecordBatch.from_arrays(
                [nodes["row"].combine_chunks(), pa.array([block["root"][0].as_py()] * nodes.num_rows, pa.string()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), parts)],
                ["row", "root", "witness"])

    found = None
    for level in reversed(range(len(levels))):
        nodes = levels[level]
        kind = nodes.schema["row"].dataType.simpleString()
        above = roots.where(F.col("level") == level).select("tree", F.lit(0).cast("long").alias("block"), "root", "witness")
        if found is not None:
            above = above.unionByName(found.select("row.tree", "row.block", "root", "witness"))
        rows = nodes.select("tree", F.floor(F.col("position") / BLOCK).alias("block"), "position", "size", "digest", "row").unionByName(
            above.withColumn("position", F.lit(-1).cast("long")), allowMissingColumns=True)
        found = _in_blocks(rows).mapInArrow(extended, f"row {kind}, root string, witness {WITNESS}")
    return found


def dataset_manifest(rows: DataFrame, group: str, order: str, leaf: Column, keep: list[Column | str]) -> DataFrame:
    """Each row's ``leaf``, its group's ``subroot``, the dataset's ``root`` and its ``witness``.

    Within a group, leaves lie by ``order``, nulls first, equal ones by digest, so
    repeated rows may change places without any effect.  Groups lie by their value
    in bytes; a null group comes first and is a group like any other.  The columns
    ``keep`` go along under their names.  Without rows there is no root and the
    result is empty.
    """
    # A sign before the value tells the empty text from null and keeps the order.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree")
    leaves = materialized(rows.select(tree, F.col(order).alias("order"), leaf.alias("digest"), F.struct(*keep).alias("row")), "leaves")
    leaves = leaves.withColumn("row", F.struct("digest", "row"))
    levels, subroots = _climb(_numbered(leaves, "order", "digest"))
    trees = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("order"), "digest", F.struct("tree", "level", F.col("digest").alias("root")).alias("row"))
    upper, top = _climb(_numbered(trees, "order"))
    root = top.agg(F.first("digest")).first()[0]
    top = top.select("tree", "level", F.col("digest").alias("root"), F.array().cast(WITNESS).alias("witness"))
    above = materialized(_descend(upper, top).select("row.*", "witness"), "subroot-witnesses")
    return _descend(levels, above).select(
        "row.row.*", F.col("row.digest").alias("leaf"), F.col("root").alias("subroot"), F.lit(root).cast("string").alias("root"), "witness")
