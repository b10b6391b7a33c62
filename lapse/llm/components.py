"""Connected components of a table of links, found by joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.llm.spread import written


def _undirected(links: DataFrame, a: str, b: str) -> DataFrame:
    return links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return (node, component): the smallest node that each linked node reaches.

    Each round, a node points at its smallest neighbour if that is smaller
    than itself; following pointers to their end contracts every such tree to
    one node, and the links left between trees go into the next round. The
    number of links left at least halves in practice, and no task needs more
    than its share of them. Nodes without a link to another node are absent.
    """
    edges = written(_undirected(links, a, b))
    labels = None
    while labels is None or not edges.isEmpty():
        ends = edges.select(F.col("a").alias("node"), F.col("b").alias("near")).union(edges.select("b", "a"))
        up = written(ends.groupBy("node").agg(F.min("near").alias("near")).select("node", F.least("node", "near").alias("up")))
        while True:
            above = up.select(F.col("node").alias("up"), F.col("up").alias("top"))
            up = written(up.join(above, "up").select("node", F.col("top").alias("up"), (F.col("top") != F.col("up")).alias("moved")))
            moved = not up.where("moved").isEmpty()
            up = up.drop("moved")
            if not moved:
                break
        if labels is None:
            labels = up
        else:
            over = up.select(F.col("node").alias("up"), F.col("up").alias("top"))
            labels = written(labels.join(over, "up", "left").select("node", F.coalesce("top", "up").alias("up")))
        tops = up.select(F.col("node"), F.col("up"))
        contracted = (
            edges.join(tops.toDF("a", "top_a"), "a").join(tops.toDF("b", "top_b"), "b").select("top_a", "top_b")
        )
        edges = written(_undirected(contracted, "top_a", "top_b"))
    return labels.toDF("node", "component")
