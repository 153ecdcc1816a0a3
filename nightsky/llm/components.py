"""Connected components of a link table, found with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightsky.plans.workspace import checkpointed


def _attach_smallest(edges: DataFrame, keep_larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node around it: only larger ones, or only smaller ones."""
    if keep_larger:
        sides = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = sides.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    linked = sides.join(least, "a")
    if keep_larger:
        moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b"))
        )
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every node in ``links(a, b)``.

    Alternating star contraction: the links shrink to one star per component in a number of steps that
    grows with the logarithm of the largest component.  A node with very many links is a skewed join key
    with one row on the other side, which adaptive execution splits.  Links of a node to itself are dropped.
    """
    edges = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    state = None
    while True:
        edges = checkpointed(_attach_smallest(_attach_smallest(edges, keep_larger=True), keep_larger=False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = now
