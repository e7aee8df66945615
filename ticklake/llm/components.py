"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ticklake.session import reliable_checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it can reach) for every node of the edges (``a``, ``b``).

    Alternates two steps that hang each node's neighbours below the smallest
    one, first those above the node and then those below, until every component
    is a star. Each step groups edges by node with partial aggregation, so a
    node with very many neighbours is no burden to one task, and the number of
    steps grows with the logarithm of the longest chain.
    """
    def hang(pairs: DataFrame, upward: bool) -> DataFrame:
        both = pairs.select(F.col("a").alias("u"), F.col("b").alias("v"))
        if upward:
            both = both.union(pairs.select("b", "a"))
        else:
            both = both.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        hung = both.join(lowest, "u")
        if upward:
            return hung.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        return hung.select(F.col("v").alias("a"), F.col("m").alias("b")).union(
            lowest.select("u", "m")).where("a <> b").distinct()

    now, before = reliable_checkpoint(edges.select("a", "b").where("a <> b").distinct()), None
    while True:
        now = reliable_checkpoint(hang(hang(now, upward=True), upward=False))
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).head()
        if state == before:
            break
        before = state
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b").distinct())
