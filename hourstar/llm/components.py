"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourstar.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges (a, b)``; a component is named by its smallest node.

    Every step ties the neighbours of a node to the smallest of them, until
    each component is a star around its smallest node.  Every step is written to
    the shared folder; the driver sees only its row count and checksum.  Nodes
    are whole numbers; loops and repeated edges do no harm.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    seen = None
    while True:
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        seen = now
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("low"))
        tied = both.where("b > a").join(lowest, F.col("a") == F.col("of")).select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        lowest = tied.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("low"))
        down = tied.join(lowest, F.col("a") == F.col("of"))
        edges = stored(
            down.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(down.select("a", "low")).distinct(), "edges")
