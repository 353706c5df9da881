"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def are_stars(edges: DataFrame) -> bool:
    """Whether every node of the edges (a, b) has either one edge as ``a`` or only edges as ``b``."""
    node = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("hangs")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("hangs")))).alias("n"))
    uses = node.groupBy("n.node").agg(F.sum("n.hangs").alias("hangs"), F.count("*").alias("edges"))
    return uses.where("hangs > 0 and edges > 1").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """Least node that each node of the edges (a, b) is connected to: node, component.

    The least nodes themselves have no row. Every step hangs the neighbours of
    a node under the least of them, first the larger and then the smaller
    ones, until the edges form stars. Only minima are computed per node, so a
    node with very many edges is combined in parts. Steps are checkpointed to
    the shared checkpoint folder.
    """
    now = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while not are_stars(now):
        both = now.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
                          .alias("e")).select("e.a", "e.b")
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.join(least, "a").where("b > a and b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select("b", "m")
        now = small.union(least).toDF("a", "b").distinct().checkpoint()
    return now.toDF("node", "component")
