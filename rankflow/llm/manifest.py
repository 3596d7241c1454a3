"""A Merkle manifest of a table: one root for all rows, and a witness for each.

Rows are leaves of one tree per group; the groups' roots are leaves of a tree of
their own. Every two neighbouring nodes are hashed together; a node left without
a neighbour is hashed alone.

A row's witness, the siblings on its way to the root, is built while leaves are
appended. The appended subtrees that wait for a neighbour are open. When the next
subtree of equal height is complete, each of the two becomes the sibling that the
witnesses in the other one lacked. Blocks of leaves, aligned to their
positions, are appended to by separate tasks. Their roots are the leaves of the
next round, whose witnesses extend those of the rows below, so the number of
rounds grows with the logarithm of the table and no task holds more than a block.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from rankflow.llm.store import stored
from rankflow.operators.ranking import rank_within

#: Height of the subtrees that tasks append to on their own: 4,096 leaves.
HEIGHT = 12

#: The side that a sibling stands on; a step without one is empty.
LEFT, RIGHT = "<", ">"


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, a colon and the value; ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _hash(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def append_all(leaves: Sequence[str], height: int | None = None) -> tuple[str, list[list[str]]]:
    """The root over ``leaves`` and each leaf's witness, lowest sibling first.

    With a ``height`` the tree is completed up to it, as part of a larger one.
    """
    witnesses: list[list[str]] = [[] for _ in leaves]
    open_: list[tuple[int, int, str]] = []  # height, first leaf, root; each reaches to the next one's first leaf

    def join_last_two(end: int) -> None:
        (level, middle, right), (_, first, left) = open_.pop(), open_.pop()
        for w in witnesses[first:middle]:
            w.append(RIGHT + right)
        for w in witnesses[middle:end]:
            w.append(LEFT + left)
        open_.append((level + 1, first, _hash(left, right)))

    def settle(end: int) -> None:
        while len(open_) > 1 and open_[-1][0] == open_[-2][0]:
            join_last_two(end)

    for at, leaf in enumerate(leaves):
        open_.append((0, at, leaf))
        settle(at + 1)
    while len(open_) > 1 or (height is not None and open_[0][0] < height):
        level, first, alone = open_.pop()
        for w in witnesses[first:]:
            w.append("")
        open_.append((level + 1, first, _hash(alone)))
        settle(len(leaves))
    return open_[0][2], witnesses


def _append_blocks(height: int):
    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        whole = None if block["tree_size"][0].as_py() <= 1 << height else height
        root, witnesses = append_all(block["digest"].to_pylist(), whole)
        block = block.append_column("steps", pa.array(witnesses, pa.list_(pa.string())))
        return block.append_column("block_root", pa.array([root] + [None] * (len(block) - 1), pa.string()))

    return run


def _witnesses(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes with their witness, ``steps``, and ``tree, root`` for every tree.

    ``nodes`` has ``tree, position, digest, tree_size`` and other columns, which
    stay; positions count from 0.
    """
    size, block = 1 << HEIGHT, F.shiftright("position", HEIGHT)
    extended = StructType([*nodes.schema, StructField("steps", ArrayType(StringType())), StructField("block_root", StringType())])
    made = stored(nodes.groupBy("tree", block).applyInArrow(_append_blocks(HEIGHT), extended))
    roots = made.where("block_root is not null").select("tree", block.alias("position"), F.col("block_root").alias("digest"), "tree_size")
    trees = roots.where(F.col("tree_size") <= size).select("tree", F.col("digest").alias("root"))
    larger = roots.where(F.col("tree_size") > size)
    if larger.isEmpty():
        return made.drop("block_root"), trees
    upper, upper_trees = _witnesses(stored(larger.withColumn("tree_size", F.ceil(F.col("tree_size") / size).cast("long"))))
    upper = upper.select("tree", F.col("position").alias("block"), F.col("steps").alias("more"))
    steps = F.concat("steps", F.coalesce("more", F.array().cast("array<string>")))
    joined = made.withColumn("block", block).join(upper, ["tree", "block"], "left")
    return joined.select(*nodes.columns, steps.alias("steps")), trees.union(upper_trees)


def build_manifest(rows: DataFrame, group: str, order: str, digest: str = "leaf") -> tuple[DataFrame, str | None]:
    """Adds ``subroot`` and ``witness`` to every row; also returns the root, or None for an empty table.

    ``rows`` are leaves with a ``digest`` column. A group's leaves stand by
    ``order``, equal ones by digest; groups stand by name; nulls come first in
    both. Repeated rows are leaves of their own. The result's other columns are
    those of ``rows``; ones named like the added columns are replaced.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "witness")]
    packed = stored(rows.select(F.col(group).alias("of"), F.col(order).alias("by"), F.col(digest).alias("digest"), F.struct(*kept).alias("row")))
    groups = stored(packed.groupBy("of").agg(F.count("*").alias("tree_size")))
    first = [F.col("of").asc_nulls_first()]
    groups = stored(rank_within(groups, [], first, "tree", split=True))
    leaves = packed.join(groups.withColumnRenamed("of", "g"), F.col("of").eqNullSafe(F.col("g"))).drop("g", "of")
    leaves = rank_within(leaves, ["tree"], [F.col("by").asc_nulls_first(), F.col("digest")], "position", split=True)
    leaves = stored(leaves.withColumn("position", F.col("position") - 1))

    leaves, subroots = _witnesses(leaves.drop("by"))
    subroots = stored(subroots)
    count = subroots.count()
    if not count:
        return leaves.select("row.*", F.lit("").alias("subroot"), F.col("steps").alias("witness")), None
    tops = subroots.select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("position"), F.col("root").alias("digest"))
    over, whole = _witnesses(tops.withColumn("tree_size", F.lit(count).cast("long")))
    over = subroots.join(over.select((F.col("position") + 1).alias("tree"), F.col("steps").alias("over")), "tree")
    return leaves.join(over, "tree").select("row.*", F.col("root").alias("subroot"), F.concat("steps", "over").alias("witness")), whole.first().root


def witness_digest(witness: str | Column = "witness") -> Column:
    """SHA-256 of all siblings of a witness in turn."""
    return F.sha2(F.array_join(F.transform(witness, lambda s: F.substring(s, 2, 64)), ""), 256)


def folded(leaf: str | Column, witness: str | Column = "witness") -> Column:
    """The root that a leaf and a witness lead to."""

    def up(node: Column, step: Column) -> Column:
        sibling = F.substring(step, 2, 64)
        return F.sha2(F.when(F.startswith(step, F.lit(LEFT)), F.concat(sibling, node)).otherwise(F.concat(node, sibling)), 256)

    return F.aggregate(witness, F.col(leaf) if isinstance(leaf, str) else leaf, up)
