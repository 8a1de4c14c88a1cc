"""Connected components by alternating large-star and small-star steps.

Both steps replace links by links to smaller nodes: the large star moves a node's larger
neighbours to its smallest one, the small star its smaller neighbours.  The links become
stars around each component's smallest node after a few rounds, without any task holding a
whole component: minima are partial aggregates, and the joins on a node with very many
links can be split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.tables import materialize


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.min("b").alias("m"))
    return both.where("b > a").join(smallest, "a").select(
        F.col("b").alias("a"), F.least("m", "a").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(smallest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return smallest.select("a", F.col("m").alias("b")).union(moved).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` for every node that is larger than its component's smallest.

    ``links`` has two columns of comparable ids.  Repeated links and links of a node with
    itself are harmless, links with a null are ignored; nodes that are missing from the
    result are their own component's smallest.  Steps repeat until nothing changes.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    current = materialize(links.where(a != b).select(
        F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    before = _state(current)
    while before[0]:
        current = materialize(_small_star(_large_star(current)), "links")
        after = _state(current)
        if after == before:
            break
        before = after
    return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
