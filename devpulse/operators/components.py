"""Connected components of graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lowest(edges: DataFrame) -> DataFrame:
    """For each u, the least of u and its neighbours v."""
    return edges.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node reachable) for every node of an edge.

    ``edges`` has two columns of one orderable type; direction, repeats and loops do
    not matter.  Large-star and small-star steps alternate: the first hangs every
    larger neighbour of a node on the node's least neighbour, the second does so with
    the node and its smaller neighbours.  Edges never grow in number, and the graph
    becomes one star per component in a number of rounds that grows with the logarithm
    of its size, not with its longest path.  Each round is checkpointed.
    """
    a, b = edges.columns
    stars = (
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull())
        .distinct()
        .checkpoint()
    )
    loops = stars.where(F.col("u") == F.col("v")).select("u", F.col("v").alias("low"))
    stars = stars.where(F.col("u") != F.col("v"))
    before = None
    while True:
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (
            both.join(_lowest(both), "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        )
        lowest = _lowest(large)
        small = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).union(lowest)
        stars = small.where(F.col("u") != F.col("v")).distinct().checkpoint()
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = stars.select(F.col("v").alias("u"), F.col("v").alias("low"))
    return (
        stars.select("u", F.col("v").alias("low")).union(roots).union(loops)
        .groupBy(F.col("u").alias("node")).agg(F.min("low").alias("component"))
    )
