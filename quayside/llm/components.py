"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked node with the smallest node it can reach.

    ``links`` has the columns ``a`` and ``b``; the result has ``node`` and
    ``component``. Rounds of star contraction hang the neighbours of every node
    on its smallest neighbour until only stars are left; the rounds needed grow
    with the logarithm of the longest chain. Each round is written, so a lost
    executor repeats one round at most. Nodes without links are absent.
    """
    edges = materialize(
        links.filter("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
        .distinct(), "links")
    before = None
    while True:
        fingerprint = edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if fingerprint == before:
            return edges
        before = fingerprint
        edges = materialize(_small_star(_large_star(edges)), "links")


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the smallest node around it."""
    both = edges.unionByName(
        edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
    lowest = both.groupBy("node").agg(F.min("component").alias("lowest"))
    return (both.join(lowest, "node").filter("component > node")
            .select(F.col("component").alias("node"),
                    F.least("lowest", "node").alias("component"))
            .distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    lowest = edges.groupBy("node").agg(F.min("component").alias("lowest"))
    return (edges.join(lowest, "node")
            .select(F.explode(F.array(
                F.struct(F.col("node"), F.col("lowest").alias("component")),
                F.struct(F.col("component").alias("node"), F.col("lowest").alias("component"))
            )).alias("edge"))
            .select("edge.*").filter("node <> component").distinct())
