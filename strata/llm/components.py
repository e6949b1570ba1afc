"""Connected components of a distributed graph (alternating large and small stars)."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from strata.llm.storage import discard, materialise


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node of its neighbourhood."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    kept = down.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return kept.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame, first: str, second: str) -> DataFrame:
    """One row (node, component) per node that has an edge to another one.

    ``component`` is the smallest node reachable.  Self-loops, repeated edges
    and NULL ends are ignored; an empty graph gives no rows.  The work per
    pass is proportional to the edges, and the number of passes grows with the
    logarithm of the longest path.
    """
    edges = materialise(edges.select(F.col(first).alias("a"), F.col(second).alias("b")).where("a <> b"), "edges")
    seen = None
    while True:
        before, edges = edges, materialise(_small_star(_large_star(edges)), "components")
        discard(before)
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b"), F.col("b")).distinct())
        seen = state
