"""A SparkSession configured for the library's jobs.

Adaptive execution re-plans joins and shuffle sizes from run-time statistics
(small sides become broadcasts, skewed partitions are split, tiny partitions
are merged); streaming state lives in RocksDB so per-key state (dedup ids,
daily totals) does not have to fit in executor memory.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tripstack", master: str | None = None, **conf: str) -> SparkSession:
    """Get or create a session with the library defaults; `conf` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
