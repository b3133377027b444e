"""Connected components of a link table, as repeated joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxrates.llm.storage import saved


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Move each node's larger (or smaller) neighbours to the least node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both if larger else both.where("b < a")
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    moved = around.join(least, "a")
    if larger:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
    own = least.select("a", F.col("low").alias("b"))
    return moved.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(own).distinct()


def _all_stars(links: DataFrame) -> bool:
    """Whether every node has a single smaller neighbour, or only larger ones."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg((F.sum("up") + F.max("down")).alias("uses")).where("uses > 1").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node in ``links(a, b)``; the component is its smallest node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014)
    until every node hangs on its component's smallest one. The number of rounds
    grows with the logarithm of the longest chain, and a node with very many
    links only adds rows to grouped minima and to joins that can be split.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _all_stars(links):
        links = saved(_star(_star(links, larger=True), larger=False), "links")
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
