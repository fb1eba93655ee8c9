"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (columns ``a`` and ``b``, one type).

    Returns ``node`` and ``component`` for every node that has an edge to another one. Each round
    hangs a node's neighbours onto its smallest neighbour, first the larger ones and then the
    smaller ones, until only stars around the smallest nodes are left; the number of rounds grows
    with the logarithm of the component's size. Minima are aggregated before the shuffle and the
    edges are joined to them, so that no node's neighbours are gathered in one task.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(least, "a").select(F.when(F.col("b") == F.col("root"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                                 F.col("root").alias("b"))
        after = smaller.where("a <> b").distinct().checkpoint()
        if _fingerprint(after) == _fingerprint(edges):
            return after.select(F.col("a").alias("node"), F.col("b").alias("component"))
        edges = after


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
