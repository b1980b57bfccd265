"""Connected components of a graph given as an edge table.

Each round replaces every edge by edges to the smallest neighbour seen
(alternating over larger and smaller neighbours), so paths shorten by a
constant factor and the graph ends as stars around each component's smallest
node.  A hot node costs no list: minima combine inside tasks, and the join
that hands them back is one that adaptive execution splits when skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transferlens.llm.staging import stage


def with_least_neighbour(edges: DataFrame) -> DataFrame:
    """Add to each edge (a, b) ``least``: the smallest of a and its neighbours b."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    # The key is rebuilt after grouping: both sides are then shuffled for the join alone and can be split.
    least = least.select(F.struct(F.col("a").alias("node")).alias("key"), F.least("a", "least").alias("least"))
    return edges.withColumn("key", F.struct(F.col("a").alias("node"))).join(least, "key").drop("key")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``edges`` (columns ``a``, ``b``).

    component is the smallest node reachable.  Loops, repeated edges and
    either direction are fine; edges with a null end are ignored.  An empty
    table gives an empty result.
    """
    ordered = lambda df: df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pair = lambda df: ordered(df.filter("a <> b"))
    nodes = stage(ordered(edges.filter("a IS NOT NULL AND b IS NOT NULL")), "edges")  # edges can be costly to work out, so that is done once
    current = nodes.filter("a <> b")
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = with_least_neighbour(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smaller = with_least_neighbour(pair(larger))
        stars = smaller.select("b", "least").union(smaller.select("a", "least")).toDF("a", "b")
        following = stage(pair(stars), "edges")
        # Stars: no centre is itself the leaf of another, and no leaf has two centres.
        centres = following.select(F.col("b").alias("a")).distinct()
        tangled = following.join(centres, "a", "left_semi").select("a").union(
            following.groupBy("a").count().filter("count > 1").select("a")
        )
        current = following
        if tangled.isEmpty():
            break
    alone = nodes.select("a").union(nodes.select("b")).distinct()
    return alone.join(current, "a", "left").select(F.col("a").alias("node"), F.coalesce("b", "a").alias("component"))
