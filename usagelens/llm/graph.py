"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.common import stored


def _least(edges: DataFrame) -> DataFrame:
    """Every edge (a, b) with ``low``, the smallest neighbour of ``a`` or ``a`` itself."""
    low = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return edges.join(low, "a")


def components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: rows (node, root), root being its smallest node.

    ``links`` holds pairs (a, b) of integers in any order; repeated pairs and
    loops change nothing, pairs with a null are ignored.  Without links there
    are no rows.  Each round ties the larger neighbours of a node, then the
    smaller ones, to the smallest of them, until only stars are left.
    """
    def fold(edges: DataFrame) -> tuple[DataFrame, tuple]:
        kept = stored(edges.where("a != b").distinct(), "components")
        return kept, tuple(kept.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges, state = fold(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before = None
    while state != before:
        turned = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
        larger = _least(edges.union(turned)).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        smaller = _least(larger.where("a != b").distinct())
        tied = smaller.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        before, (edges, state) = state, fold(tied)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())
