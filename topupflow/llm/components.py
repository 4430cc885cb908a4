"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _crossing_stars(edges: DataFrame) -> int:
    """Nodes that hang below several others, or below one while others hang below them."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("above")), F.struct(F.col("b").alias("node"), F.lit(0).alias("above")))).alias("end"))
    nodes = ends.groupBy("end.node").agg(F.sum("end.above").alias("above"), F.min("end.above").alias("least"))
    return nodes.where("above > 1 OR (above = 1 AND least = 0)").count()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node is connected to: ``node`` and ``component``.

    ``links`` has the columns ``a`` and ``b``. Nodes are hung below smaller and smaller
    nodes in alternating steps until every component is a star around its smallest node.
    The number of steps grows with the logarithm of the graph's size. Each step is
    checkpointed, so lost executors cost no more than the step at hand.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while _crossing_stars(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a != b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a")
        edges = smaller.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m")).where("a != b").distinct().checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
