"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.session import materialize


def connected_components(edges: DataFrame, most_rounds: int = 60) -> DataFrame:
    """Label every node of ``edges`` (columns ``a`` and ``b``) with the smallest node it can reach.

    Alternates two steps until nothing changes: every node links its larger neighbours,
    then its smaller ones, to the smallest node around it.  Components shrink to stars
    in a number of rounds that grows with the logarithm of their size.  Neighbours are
    reduced to their minimum in each task before the shuffle, so a node with very many
    links gathers nowhere.  Returns ``node`` and ``component``.
    """
    current, before = _ordered(edges), None
    for _ in range(most_rounds):
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        current = materialize(_ordered(_link(both, both.where("b > a"))))
        least = current.groupBy("a").agg(F.min("b").alias("m"))
        stars = current.join(least, "a").select(F.col("b").alias("x"), F.col("a").alias("y"), "m")
        current = materialize(_ordered(
            stars.select(F.col("x").alias("a"), F.col("m").alias("b"))
            .union(least.select("a", F.col("m").alias("b")))))
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return current.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).union(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
    raise RuntimeError(f"components did not settle in {most_rounds} rounds")


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node to the smaller one; loops are dropped."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _link(neighbours: DataFrame, larger: DataFrame) -> DataFrame:
    """Each larger neighbour of a node, linked to the smallest of the node and its neighbours."""
    least = neighbours.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
