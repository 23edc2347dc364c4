"""Graph algorithms on the zone flow graph, as iterative DataFrame jobs.

Edges are first aggregated from trips (one row per zip pair), so every
iteration works on the small edge table and not on the trips.  Each
iteration joins and aggregates in Spark; lineage is cut with `checkpoint()`
(files under the shared checkpoint folder), and only scalars (a change count
or a rank mass) ever reach the driver.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstack.operators.marts import routes_only


def flow_edges(silver: DataFrame) -> DataFrame:
    """Directed edge weights: silver trips per (pickup zip, dropoff zip), self-loops kept."""
    return (
        routes_only(silver)
        .groupBy(F.col("pickup_zip").alias("src"), F.col("dropoff_zip").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )


def _nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) where component is the smallest node linked to it,
    directly or through others, in either direction.

    Min-label propagation: every node takes the smallest label among itself
    and its neighbours until no label changes (at most the graph's diameter).
    """
    links = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    links = links.checkpoint()
    labels = _nodes(edges).select("node", F.col("node").alias("label")).checkpoint()
    while True:
        offered = (
            links.join(labels, links["src"] == labels["node"])
            .groupBy(links["dst"].alias("node"))
            .agg(F.min("label").alias("offer"))
        )
        updated = labels.join(offered, "node", "left").select(
            "node", F.least("label", F.coalesce("offer", "label")).alias("label"), (F.col("offer") < F.col("label")).alias("moved")
        )
        updated = updated.checkpoint()
        changed = updated.filter(F.col("moved")).count()
        labels = updated.select("node", "label")
        if changed == 0:
            break
    return labels.withColumnRenamed("label", "component")


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10, check_every: int = 5
) -> DataFrame:
    """(node, rank): the PageRank vector (sum 1) of a weighted directed graph.

    r(v) = (1 - d) / N + d * (sum_u r(u) w(u, v) / out(u) + D / N), where D is
    the rank held by nodes without outgoing weight.  Because ranks sum to 1,
    the teleport and dangling terms together equal (1 - d * inflow) / N, one
    scalar per step.  Each step's ranks are checkpointed (the graph is small,
    so this costs little and keeps plans flat); every `check_every` steps the
    L1 change is tested against `tolerance`.
    """
    nodes = _nodes(edges).checkpoint()
    n = nodes.count()
    out = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    share = edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")).checkpoint()
    rank = nodes.select("node", F.lit(1.0 / n).alias("rank")).checkpoint()
    previous = rank
    for i in count(1):
        inflow = (
            share.join(rank, share["src"] == rank["node"])
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("p") * F.col("rank")).alias("inflow"))
        ).checkpoint()
        mass = inflow.agg(F.sum("inflow")).first()[0] or 0.0
        rank = nodes.join(inflow, "node", "left").select(
            "node", (F.lit(damping) * F.coalesce("inflow", F.lit(0.0)) + F.lit((1.0 - damping * mass) / n)).alias("rank")
        ).checkpoint()
        if i % check_every == 0:
            delta = (
                rank.join(previous.withColumnRenamed("rank", "old"), "node")
                .agg(F.sum(F.abs(F.col("rank") - F.col("old"))))
                .first()[0]
            )
            previous = rank
            if delta < tolerance:
                break
    return rank
