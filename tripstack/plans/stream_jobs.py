"""Streaming jobs run to completion over the current source, each `(spark, source_dir)`.

Each call streams the source tables from `source_dir` with `availableNow`
into a fresh environment, then returns the stored result.  In production the
same `start_*` functions run on a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstack.plans import refresh
from tripstack.plans.environment import Environment
from tripstack.sinks.tables import publish, replace_table
from tripstack.sources import tables
from tripstack.streaming import jobs
from tripstack.streaming.batches import BatchTable

NOW = {"availableNow": True}


def _env(spark: SparkSession) -> Environment:
    env = Environment.scratch(spark)
    env.ensure_schema(spark)
    return env


def stream_dedup_trips(spark: SparkSession, source_dir: str, env: Environment | None = None) -> DataFrame:
    """First delivery of every trip, from the trip source read as a stream.

    Appends to the table `bronze_nyctaxi_trips_dedup` of `env`.  A later run on the
    same environment goes on where the last one ended; without one, a fresh is made.
    """
    env = env or Environment.scratch(spark)
    env.ensure_schema(spark)
    out = BatchTable(env.data_dir("bronze_nyctaxi_trips_dedup"))
    source = tables.stream_table(spark, source_dir, tables.TRIP_RECORDS)
    jobs.start_dedup(source, out, env.checkpoint_dir("bronze_nyctaxi_trips_dedup"), NOW).awaitTermination()
    publish(spark, env, "bronze_nyctaxi_trips_dedup", out.path, "bronze", "trips", ["batch_id"])
    return out.rows(spark)


def stream_apply_trip_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current trips after applying the change feed as micro-batch upserts, stored as the table `current_trips`."""
    env = _env(spark)
    out = BatchTable(env.data_dir("trip_changes_applied"))
    log = tables.stream_table(spark, source_dir, tables.TRIP_CHANGE_LOG)
    jobs.start_change_feed(log, out, env.checkpoint_dir("trip_changes_applied"), NOW).awaitTermination()
    start = tables.read_table(spark, source_dir, tables.TRIP_RECORDS)
    replace_table(spark, env, "current_trips", jobs.current_trips(spark, start, out), "silver", "trips")
    return spark.table(env.table("current_trips"))


def stream_append_only_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change-log rows of purely inserting commits, streamed into bronze."""
    env = _env(spark)
    out = BatchTable(env.data_dir("bronze_trip_changes"))
    log = tables.stream_table(spark, source_dir, tables.TRIP_CHANGE_LOG)
    changing = BatchTable(env.data_dir("changing_commits"))
    jobs.start_append_only(log, out, changing, env.checkpoint_dir("bronze_trip_changes"), NOW).awaitTermination()
    return jobs.append_only_rows(spark, out, changing)


def stream_trips_enriched_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver trip stream labelled with names from the stored vendor lookup."""
    env = _env(spark)
    refresh.refresh_vendors(spark, env, source_dir)
    out = BatchTable(env.data_dir("silver_trips_enriched"))
    silver = jobs.silver_of(tables.stream_table(spark, source_dir, tables.TRIP_RECORDS))
    jobs.start_enrich(silver, f"{env.schema}.{refresh.SILVER_VENDORS}", out, env.checkpoint_dir("silver_trips_enriched"), NOW).awaitTermination()
    return out.rows(spark)


def stream_daily_revenue_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running per-day silver trips and revenue from the trip stream."""
    env = _env(spark)
    out = BatchTable(env.data_dir("daily_revenue_totals"))
    silver = jobs.silver_of(tables.stream_table(spark, source_dir, tables.TRIP_RECORDS))
    jobs.start_daily_totals(silver, out, env.checkpoint_dir("daily_revenue_totals"), NOW).awaitTermination()
    return jobs.daily_totals(spark, out)


def stream_hourly_zip_counts_watermarked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finalised hourly trip counts per pickup zip under a one-day watermark."""
    env = _env(spark)
    path = env.data_dir("hourly_zip_counts")
    silver = jobs.silver_of(tables.stream_table(spark, source_dir, tables.TRIP_RECORDS))
    query = (
        jobs.hourly_zip_counts(silver)
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", env.checkpoint_dir("hourly_zip_counts"))
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(path)


def stream_source_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trip source read as a stream (existing rows, then appends) into a file sink."""
    env = _env(spark)
    path = env.data_dir("trip_source_copy")
    query = (
        tables.stream_table(spark, source_dir, tables.TRIP_RECORDS)
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", env.checkpoint_dir("trip_source_copy"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(path)
