"""Connected components of an undirected graph held as an edge DataFrame.

Alternating large-star and small-star contraction: each step points nodes at the
smallest id in a neighbourhood, so the graph turns into stars centred on each
component's smallest node after a number of rounds polylogarithmic in its size
(a chain no longer needs one round per hop). Every step is a grouped minimum
(partially aggregated, so a node with very many edges does not concentrate work)
and a join, and emits no more edges than it reads. The edge table is checkpointed
every round to keep lineage short; the driver only sees a digest of the edges, which
no longer changes at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _neighbours(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, without self-loops or repeats, as (a, b)."""
    return (edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
            .filter(F.col("a") != F.col("b")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest node of its neighbourhood.

    Edges may repeat and point from the larger node to the smaller one.
    """
    nb = _neighbours(edges)
    low = nb.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("m", "a"))
    return (nb.join(low, "a").filter(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them; edges point to the smaller node."""
    nb = edges.select("a", "b").distinct()
    low = nb.groupBy("a").agg(F.min("b").alias("m"))
    members = nb.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    centre = low.select(F.col("a"), F.col("m").alias("b"))
    return members.unionByName(centre).filter(F.col("a") != F.col("b")).distinct()


def _digest(edges: DataFrame) -> tuple:
    """Number of edges and two 64-bit sums over them: equal for equal edge sets, whatever their order."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(20,0)"))).first())


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node of ``edges``; component is the smallest node id."""
    clean = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter(
        F.col("a").isNotNull() & F.col("b").isNotNull())
    nodes = (clean.select(F.col("a").alias("node")).unionByName(clean.select(F.col("b").alias("node")))
             .distinct().checkpoint(eager=True))
    current = _neighbours(clean).filter(F.col("a") > F.col("b")).checkpoint(eager=True)
    before, now = None, _digest(current)
    while now != before:
        current = _small_star(_large_star(current)).checkpoint(eager=True)
        before, now = now, _digest(current)
    centres = _neighbours(current).groupBy("a").agg(F.min("b").alias("m"))
    return (nodes.join(centres, nodes["node"] == centres["a"], "left")
            .select("node", F.least(F.coalesce(F.col("m"), F.col("node")), F.col("node")).alias("component")))
