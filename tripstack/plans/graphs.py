"""Zone flow graph reports, each `(spark, source_dir)`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.operators import graph
from tripstack.plans.environment import ensure_checkpoint_dir
from tripstack.plans.jobs import silver_from_source


def zip_flow_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    """PageRank (damping 0.85) of zips in the trip flow graph."""
    ensure_checkpoint_dir(spark)
    edges = graph.flow_edges(silver_from_source(spark, source_dir)).checkpoint()
    return graph.pagerank(edges, 0.85).select(F.col("node").cast("int").alias("zip"), "rank")


def zip_flow_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected groups of zips linked by at least one silver trip."""
    ensure_checkpoint_dir(spark)
    edges = graph.flow_edges(silver_from_source(spark, source_dir)).checkpoint()
    comp = graph.connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").cast("int").alias("zip"), F.col("component").cast("int").alias("component_id"), "component_size"
    )
