"""Connected groups of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstack.llm.storage import stored


def _least(edges: DataFrame, node: str, other: str) -> DataFrame:
    """The least neighbour of every node; named anew, so that a hub's rows can be split in a join."""
    found = edges.groupBy(node).agg(F.min(other).alias("low"))
    return found.select(F.bitwise_not(node).alias("turned"), "low")


def components(edges: DataFrame) -> DataFrame:
    """The least node that each node reaches.

    Takes edges `a`, `b` (long, either direction, repeats and loops allowed) and
    returns `node` and `root` for every node that is not its group's least one.

    Each step hangs the larger neighbours of every node on its least neighbour,
    then the smaller ones, until every group is a star.  The number of steps
    grows with the logarithm of a group's size, and the loop ends only when no
    edge changes.  Each step is checkpointed, so a lost executor costs one step.
    """
    state = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().transform(stored)
    before = None
    while True:
        size = state.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if size == before or size[0] == 0:
            return state.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = size
        both = state.union(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _least(both, "a", "b")
        large = both.join(least, F.bitwise_not(both["a"]) == least["turned"]).where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        least = _least(large, "a", "b")
        small = large.join(least, F.bitwise_not(large["a"]) == least["turned"])
        state = small.select("a", F.col("low").alias("b")).union(small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct().transform(stored)
