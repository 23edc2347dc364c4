"""Layer tables in the Spark catalog, backed by versioned Parquet folders.

A catalog entry is a view over one folder, with the table's comment and
properties.  Replacing a table writes the new rows to a fresh folder and then
exchanges the view in one step, so readers see the old or the new rows, never a
mix, new columns show at once, and a failed write leaves everything as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripstack.plans.environment import Environment
from tripstack.plans.layers import TABLE_COMMENTS
from tripstack.sinks import versions


def table_exists(spark: SparkSession, env: Environment, name: str) -> bool:
    return spark.catalog.tableExists(f"{env.schema}.{name}")


def publish(
    spark: SparkSession, env: Environment, name: str, location: str, layer: str, domain: str, partition_by: Sequence[str] = (), query: str | None = None
) -> None:
    """Point the catalog entry at `location`, creating it if new; `query` selects the rows if not all there belong to the table."""
    comment = TABLE_COMMENTS.get(name, name).replace("'", "''")
    properties = {"quality": layer, "domain": domain, "location": location, "partitioned_by": ",".join(partition_by)}
    listed = ", ".join(f"'{key}' = '{value}'" for key, value in properties.items())
    spark.sql(f"CREATE OR REPLACE VIEW {env.table(name)} COMMENT '{comment}' TBLPROPERTIES ({listed}) AS {query or f'SELECT * FROM parquet.`{location}`'}")


def replace_table(
    spark: SparkSession, env: Environment, name: str, df: DataFrame, layer: str, domain: str, partition_by: Sequence[str] = (),
    at: float | None = None, rows_per_file: int = 0,
) -> str:
    """Write `df` to a new folder, then point the table to it; returns the folder.

    The old folder stays for readers that still use it, until `versions.remove_expired`
    takes it.  `at` is the time of the replacement, by default now.
    """
    location = write_version(env, name, df, partition_by, at, rows_per_file)
    replace_location(spark, env, name, location, layer, domain, partition_by, at)
    return location


def replace_location(
    spark: SparkSession, env: Environment, name: str, location: str, layer: str, domain: str, partition_by: Sequence[str] = (), at: float | None = None
) -> None:
    """Point the table to a folder written before, and let its old one expire."""
    old = table_location(spark, env, name) if table_exists(spark, env, name) else None
    publish(spark, env, name, location, layer, domain, partition_by)
    if old:
        versions.superseded(old, at)


def write_version(env: Environment, name: str, df: DataFrame, partition_by: Sequence[str] = (), at: float | None = None, rows_per_file: int = 0) -> str:
    """Write `df` to a new folder of the table without pointing the table to it."""
    location = env.data_dir(name, f"v_{uuid.uuid4().hex[:12]}")
    versions.written(location, at)
    df.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file).parquet(location, partitionBy=list(partition_by) or None)
    return location


def table_properties(spark: SparkSession, env: Environment, name: str) -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {env.table(name)}").collect()
    return {r.key: r.value for r in rows}


def table_location(spark: SparkSession, env: Environment, name: str) -> str:
    return table_properties(spark, env, name)["location"]
