"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.llm.store import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Gives every linked id the smallest id it can reach.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and
    self links do not matter. Returns ``id, component`` for the ids that
    are linked to another one. Each round connects the neighbours of an id
    to the smallest of them, first the larger neighbours, then the smaller
    ones, until every component is a star around its smallest id. The number
    of rounds grows with the logarithm of the longest chain.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    before = None
    while (now := _state(edges)) != before:
        before = now
        edges = stored(_towards_smallest(edges))
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))


def _state(edges: DataFrame) -> tuple:
    """Equal for equal edge sets: the count and two order-free digests."""
    digest = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count("*"), F.bit_xor(digest), F.sum(F.shiftright(digest, 24))).first())


def _towards_smallest(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    larger = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    root = larger.groupBy("u").agg(F.min("v").alias("m"))
    rest = larger.join(root, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return rest.union(root).distinct()
