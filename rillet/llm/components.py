"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.common import discard, stored


def _towards_least(links: DataFrame, node: str, other: str) -> DataFrame:
    """Rows of ``links`` with ``least``, the smallest of the node and its others.

    The minimum is aggregated before the join, so a node with very many links
    is no single group.
    """
    least = links.groupBy(F.col(node).alias("_node")).agg(F.min(other).alias("_least"))
    return links.join(least, F.col(node) == F.col("_node")).select(node, other, F.least(node, "_least").alias("least"))


def connected_components(links: DataFrame, rounds: int = 60) -> DataFrame:
    """Component of each linked node from rows (a, b): node, component (the smallest node in it).

    Each round links all larger neighbours of a node to its smallest neighbour,
    then all smaller ones, until every component is a star around its smallest
    node; the number of rounds grows with the logarithm of the longest path.
    Links of a node to itself and rows with nulls are ignored.  Every round is
    written to shared storage.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    for _ in range(rounds):
        if links.isEmpty():
            break
        both = links.union(links.select("b", "a"))
        large = _towards_least(both, "a", "b").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _towards_least(large, "a", "b")
        ends = F.array(*[F.struct(F.col(end).alias("a"), F.col("least").alias("b")) for end in ("a", "b")])
        small = small.select(F.explode(ends).alias("x"))
        moved = stored(small.select(F.col("x.a"), F.col("x.b")).where("a <> b").distinct(), "links")
        # Done when no node is both a centre and linked to another centre, and each has one centre.
        crossing = moved.select("a").intersect(moved.select("b"))
        done = crossing.isEmpty() and moved.count() == moved.select("a").distinct().count()
        discard(links)
        links = moved
        if done:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
