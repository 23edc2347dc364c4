"""Jobs that run the layer tables end to end, each `(spark, source_dir)`.

Each call works in a fresh environment under the shared storage folder
(`spark.checkpoint.dir`), runs the real streaming hops and table writes, and
returns what was stored, so the result reflects exactly-once delivery and the
stored tables rather than a shortcut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.operators.quality import TRIP_RULES
from tripstack.plans import refresh
from tripstack.plans.environment import Environment
from tripstack.plans.jobs import silver_from_source
from tripstack.schema import TRIP_COLUMNS
from tripstack.sinks.tables import replace_table
from tripstack.streaming import hops
from tripstack.streaming.metrics import METRICS, rule_totals


def _stored(spark: SparkSession, env: Environment, name: str) -> DataFrame:
    return spark.table(f"{env.schema}.{name}")


def bronze_trips_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the trip source into bronze (exactly once) and return the stored rows."""
    env = Environment.scratch(spark)
    env.ensure_schema(spark)
    refresh.run_trip_hops(spark, env, refresh.trip_source(spark, source_dir))
    return _stored(spark, env, hops.BRONZE).select(*TRIP_COLUMNS, "_ingested_at")


def silver_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run bronze and silver incrementally and return the stored silver rows."""
    env = Environment.scratch(spark)
    env.ensure_schema(spark)
    refresh.run_trip_hops(spark, env, refresh.trip_source(spark, source_dir))
    return _stored(spark, env, hops.SILVER).select(*TRIP_COLUMNS, "_ingested_at", "trip_duration_minutes")


def silver_trip_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the trip hops and return the stored quarantine: rows that the drop rules removed, with the rules."""
    env = Environment.scratch(spark)
    env.ensure_schema(spark)
    refresh.run_trip_hops(spark, env, refresh.trip_source(spark, source_dir))
    return _stored(spark, env, hops.QUARANTINE).select(*TRIP_COLUMNS, "failed_rules")


def bronze_vendor_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the bronze vendor table from the lookup and return its rows."""
    env = Environment.scratch(spark)
    env.ensure_schema(spark)
    refresh.refresh_vendors(spark, env, source_dir)
    return _stored(spark, env, refresh.BRONZE_VENDORS)


def silver_vendors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace bronze and silver vendor tables and return the cleaned rows."""
    env = Environment.scratch(spark)
    env.ensure_schema(spark)
    refresh.refresh_vendors(spark, env, source_dir)
    return _stored(spark, env, refresh.SILVER_VENDORS)


def triggered_refresh_all_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One triggered refresh of the dev environment: row counts of the six tables."""
    return refresh.triggered_refresh(spark, Environment.scratch(spark, "dev"), source_dir)


def continuous_refresh_all_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Continuous refresh of the staging environment until all arrived rows are in gold."""
    return refresh.continuous_refresh(spark, Environment.scratch(spark, "staging"), source_dir, "1 second")


def full_refresh_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the prod environment from scratch with new folders and checkpoints."""
    return refresh.full_refresh(spark, Environment.scratch(spark, "prod"), source_dir)


def stream_expectation_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule pass and fail totals summed over the silver stream's micro-batches."""
    env = Environment.scratch(spark)
    env.ensure_schema(spark)
    trips = refresh.run_trip_hops(spark, env, refresh.trip_source(spark, source_dir))
    return rule_totals(spark, trips.stored(spark, METRICS), TRIP_RULES)


def bronze_from_source_or_landing(spark: SparkSession, source_dir: str, landing_folder: str) -> DataFrame:
    """Bronze trips from the source table, or from the CSV landing folder when
    the table cannot be read; returns the stored bronze rows."""
    env = Environment.scratch(spark)
    env.ensure_schema(spark)
    source, origin, store = refresh.source_or_landing(spark, source_dir, landing_folder)
    refresh.run_trip_hops(spark, env, source, origin, store)
    return _stored(spark, env, hops.BRONZE).select(*TRIP_COLUMNS, "_ingested_at")


def expectation_report_of_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule pass and fail counts as stored by the run that writes the silver trips and vendors."""
    env = Environment.scratch(spark)
    env.ensure_schema(spark)
    refresh.run_trip_hops(spark, env, refresh.trip_source(spark, source_dir))
    refresh.refresh_vendors(spark, env, source_dir)
    return refresh.run_expectation_report(spark, env)


def gold_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the stored finance mart and return it, newest day first, then highest revenue."""
    return _stored_gold(spark, source_dir, refresh.GOLD_REVENUE).orderBy(F.col("trip_date").desc_nulls_last(), F.col("total_fare_revenue").desc_nulls_last())


def gold_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the stored operations mart and return it, newest day first."""
    return _stored_gold(spark, source_dir, refresh.GOLD_DAILY).orderBy(F.col("trip_date").desc_nulls_last())


def _stored_gold(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    env = Environment.scratch(spark)
    env.ensure_schema(spark)
    build, domain = next((build, domain) for gold, build, domain in refresh.GOLD if gold == name)
    replace_table(spark, env, name, build(silver_from_source(spark, source_dir)), "gold", domain)
    return _stored(spark, env, name)
