"""Connected components of a graph given as pairs, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.rows import checkpointed


def _stars(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour at most, which has none itself."""
    ends = edges.selectExpr("a AS node", "1 AS up", "0 AS down").union(edges.selectExpr("b", "0", "1"))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """(node, component) for every node of ``pairs`` (a, b); the component is its smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones, on the smallest
    node near it.  The number of pairs never grows and the rounds follow the logarithm of
    the longest chain.  Pairs of a node with itself give a component of one; pairs with a
    null are left out.
    """
    by_node = Window.partitionBy("a")
    pairs = pairs.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL")
    nodes = pairs.select("a").union(pairs.select("b")).distinct()
    edges = checkpointed(pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _stars(edges):
        both = edges.union(edges.select("b", "a"))
        large = (both.withColumn("m", F.least("a", F.min("b").over(by_node)))
                     .where("b > a AND b <> m").selectExpr("b AS a", "m AS b").distinct())
        small = (large.withColumn("m", F.min("b").over(by_node))
                      .select(F.explode(F.array(F.struct(F.col("a"), F.col("m").alias("b")),
                                                F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
                      .select("e.*").where("a <> b").distinct())
        edges = checkpointed(small)
    labels = edges.withColumnsRenamed({"a": "node", "b": "component"})
    return nodes.withColumnRenamed("a", "node").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
