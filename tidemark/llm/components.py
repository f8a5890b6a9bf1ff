"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node; the root is the smallest node it can reach.

    ``links`` has two columns of one orderable type. Every round links the neighbours of each
    node to its smallest neighbour and writes the new links, about as many as before. The
    number of rounds grows with the logarithm of the longest path. Minima are combined before
    the shuffle, and joins stay splittable, so one very large component is no single task.
    """
    first, second = links.columns
    pairs = links.where(F.col(first) != F.col(second)).select(
        F.greatest(first, second).alias("a"), F.least(first, second).alias("b")
    )
    pairs, before = stored(pairs.distinct(), "links"), None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                pairs.select("b", "b").distinct()
            )
        pairs, before = stored(_small_star(_large_star(pairs)), "links"), state


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the smallest node around it."""
    both = pairs.union(pairs.select("b", "a"))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    lowest = pairs.groupBy("a").agg(F.min("b").alias("low"))
    moved = pairs.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest.select("a", "low")).distinct()
