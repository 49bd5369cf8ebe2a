"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Rows (node, component): each node of an edge with the smallest node that it is connected to.

    Every round hangs each node's larger neighbours, then its smaller ones, on its
    smallest neighbour, until only stars are left. Rounds grow with the logarithm of the
    number of nodes, not with the length of the longest path, and no round holds more
    edges than the input. Each round is written to the session's checkpoint folder.
    Edges with a null end are ignored; an edge from a node to itself keeps the node.
    """
    both = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    links = both.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct().checkpoint()
    alone = links.where("hi = lo").select(F.col("hi").alias("node"))
    links, before = links.where("hi <> lo"), None
    while True:
        ends = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(links.select("lo", "hi"))
        least = ends.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = ends.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo"))
        roots = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(roots, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        links = small.union(roots.select("hi", F.col("m").alias("lo"))).distinct().checkpoint()
        # A sum of hashes tells whether the edges changed; its decimal type cannot overflow.
        state = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    stars = links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    centres = links.select(F.col("lo").alias("node")).union(alone).distinct().join(stars, "node", "left_anti")
    return stars.union(centres.select("node", F.col("node").alias("component")))
