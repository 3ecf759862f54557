"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginlens.operators.reuse import materialize


def _hook(edges: DataFrame, upwards: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them and the node itself.

    ``edges`` are pairs with ``node > parent``.  Upwards, the neighbours above
    a node are linked; otherwise those below it and the node.  The smallest
    neighbour is aggregated before the shuffle and joined back, so no task ever
    holds all neighbours of a node, and a skewed join can be split.
    """
    if upwards:
        back = edges.select(F.col("parent").alias("node"), F.col("node").alias("parent"))
        low = edges.unionByName(back).groupBy("node").agg(F.min("parent").alias("_low"))
        low = low.select("node", F.least("node", "_low").alias("_low"))
        # The upper neighbours of a node are the edges in which it is the parent.
        linked = edges.join(low.withColumnRenamed("node", "parent"), "parent").select("node", F.col("_low").alias("parent"))
    else:
        low = edges.groupBy("node").agg(F.min("parent").alias("_low"))
        between = edges.join(low, "node").select(F.col("parent").alias("node"), F.col("_low").alias("parent"))
        linked = between.unionByName(low.withColumnRenamed("_low", "parent"))
    return linked.where(F.col("node") > F.col("parent")).distinct()


def _is_finished(edges: DataFrame) -> bool:
    """Whether every node has one parent and no parent has a parent itself."""
    roles = edges.select("node", F.lit(1).alias("below"), F.lit(0).alias("above")).unionByName(
        edges.select(F.col("parent").alias("node"), F.lit(0).alias("below"), F.lit(1).alias("above"))
    )
    nodes = roles.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return nodes.where("below + above > 1 AND below > 0").isEmpty()


def smallest_connected(edges: DataFrame) -> DataFrame:
    """The smallest node that each node is connected with, over any number of edges.

    ``edges`` has two columns of one type; direction, repeated edges and loops
    don't matter.  Returns ``node, parent`` for all nodes but the smallest of
    each component.  Every round shortens all paths at once, so the number of
    rounds grows with the logarithm of the longest path, not with its length.
    Each round is written to the checkpoint folder, which cuts the lineage.
    """
    a, b = (F.col(c) for c in edges.columns)
    pairs = materialize(
        edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")).distinct()
    )
    while not _is_finished(pairs):
        pairs = materialize(_hook(_hook(pairs, upwards=True), upwards=False))
    return pairs
