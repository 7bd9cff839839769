"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.llm.text import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges (a, b)`` with the smallest node it can reach.

    Alternates two steps until the edges stop changing.  The first hangs every
    larger neighbour of a node under the node's smallest neighbour, the second
    does the same with the smaller ones.  Both keep the components as they are
    and turn each into a star around its smallest node, in a number of steps
    that grows with the logarithm of the longest path.  A node's smallest
    neighbour is an aggregate with partial results, and its neighbours are
    joined, not gathered, so a node with very many edges is spread over tasks.

    Returns ``node``, ``component`` for every node that has an edge to another
    one.  Loops and repeated edges change nothing; no edges give no rows.
    """
    ends = edges.where("a <> b").select(
        F.greatest("a", "b").cast("bigint").alias("a"), F.least("a", "b").cast("bigint").alias("b")
    )
    stars, before = materialise(ends.distinct(), "edges"), None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        stars = materialise(_hang_smaller(_hang_larger(stars)), "edges")


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _hang_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    hung = edges.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return hung.unionByName(least.select("a", F.col("low").alias("b"))).distinct()
