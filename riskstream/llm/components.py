"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskstream.session import checkpoint_root

LINKS_IN_PART = 250_000


def components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``links`` (a, b); the component is the
    smallest node that can be reached.

    Large-star and small-star steps take turns: every node's larger, then smaller,
    neighbours are linked to the smallest of them, until the graph is a set of stars. Each
    step is one grouped minimum and one join on links that never grow in number, and is
    written to the shared checkpoint folder, so a lost executor costs one step.
    """
    checkpoint_root(links.sparkSession)

    def both(edges: DataFrame) -> DataFrame:
        return edges.union(edges.select("b", "a")).toDF("a", "b")

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def packed(edges: DataFrame, links: int) -> DataFrame:
        """The links in as many parts as they are worth: a step over few links takes few tasks."""
        return edges.coalesce(max(1, links // LINKS_IN_PART))

    # a > b throughout
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    before = state(edges)
    while before[0]:
        near = both(packed(edges, before[0]))
        least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = near.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = packed(large.checkpoint(), before[0])
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = (small.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", "m")).distinct().checkpoint())
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
