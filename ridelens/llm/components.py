"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _linked_to_least(edges: DataFrame, upward: bool) -> DataFrame:
    """Relinks the neighbours of each node to the least of them: those above the node, or the node and those below it."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    joined = edges.join(least, "a")
    if upward:
        return joined.where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
    return joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node with an edge, where ``component`` is the least node it is connected to.

    ``edges`` has two columns of one type; direction, repeats, loops and rows with a null do not matter. Alternating
    large-star and small-star steps turn each component into a star around its least node in a number of steps that
    grows with the logarithm of its size. Only a count and a checksum reach the driver; each step ends in a checkpoint,
    so that a lost executor costs one step.
    """
    x, y = edges.columns
    low_high = edges.where(F.col(x) != F.col(y)).select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
    stars, before = low_high.distinct().checkpoint(), None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        stars = _linked_to_least(_linked_to_least(both, upward=True), upward=False).checkpoint()
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
