"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.stored import store


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b) that is not its component's smallest.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its
    smallest one, then its smaller ones.  Each step is an aggregation and an equi-join, so a
    node with many neighbours is split like any skewed join key.  Loops and repeated edges are
    ignored; no edges give no rows.
    """
    tree = edges.where("a <> b").select(F.greatest("a", "b").alias("node"),
                                        F.least("a", "b").alias("parent")).distinct()
    tree, before = store(tree, "components"), None
    while True:
        state = tree.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return tree.select("node", F.col("parent").alias("component"))
        before = state
        both = tree.select(F.col("node").alias("u"), F.col("parent").alias("v")).union(
            tree.select(F.col("parent").alias("u"), F.col("node").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m"))
        large = both.join(low, "u").where("v > u").select(
            F.col("v").alias("node"), F.least("u", "m").alias("parent")).distinct()
        low = large.groupBy("node").agg(F.min("parent").alias("m"))
        moved = large.join(low, "node").where("parent <> m").select(
            F.col("parent").alias("node"), F.col("m").alias("parent"))
        tree = store(moved.union(low).distinct(), "components")
