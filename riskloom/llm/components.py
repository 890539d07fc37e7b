"""Connected components of an undirected graph that may be larger than any one machine.

Alternates two steps until nothing changes: every node links its larger
neighbours to its smallest neighbour, then every node links itself and its
smaller neighbours to the smallest of them. Each step halves long chains, and
no node's neighbours are ever gathered in one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.scratch import Scratch


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    others = edges.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return others.union(lowest).distinct()


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``node`` and ``component_id``, the smallest node it can reach, for every node with a link.

    ``edges`` has two long columns; loops and repeated links are fine. Nodes
    without a link to another node are left out.
    """
    left, right = edges.columns
    a, b = F.col(left), F.col(right)
    state = scratch.write(edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    seen = None
    while True:
        digest = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if digest == seen:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component_id")).union(
                state.select(F.col("b").alias("node"), F.col("b").alias("component_id")).distinct()
            )
        seen = digest
        following = scratch.write(_small_star(_large_star(state)))
        scratch.drop(state)
        state = following
