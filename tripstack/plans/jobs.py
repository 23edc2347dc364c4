"""Batch jobs over the source tables, one per report, each `(spark, source_dir)`.

They read the source tables of `source_dir`, derive silver rows in the same
lazy plan (so the drop rules reach the Parquet scan as pushed filters), and
return the result without collecting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.functions import duration_minutes, epoch_seconds, round_half_up, trip_date
from tripstack.operators import quality
from tripstack.plans import layers
from tripstack.plans import sqltext as sql
from tripstack.sources import tables

# Silver rows of the trip source, as SQL over a view named trip_records.
SILVER_TRIPS_SQL = f"""
SELECT *, {sql.duration()} AS trip_duration_minutes
FROM trip_records WHERE {sql.SILVER_FILTER}
"""

# Gold revenue per pickup day and zip, exact sums rounded half away from zero.
GOLD_REVENUE_BY_DAY_ZIP_SQL = f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, pickup_zip, count(*) AS total_trips,
       {sql.rounded_mean("trip_distance")} AS avg_distance_miles,
       {sql.rounded_sum("fare_amount")} AS total_fare_revenue
FROM trip_records WHERE {sql.SILVER_FILTER}
GROUP BY 1, 2
"""

# Gold daily summary: the mean of per-trip rounded durations, rounded again.
GOLD_DAILY_TRIP_SUMMARY_SQL = f"""
WITH s AS (SELECT *, {sql.duration()} AS d FROM trip_records WHERE {sql.SILVER_FILTER})
SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, count(*) AS total_trips,
       {sql.rounded_mean("d")} AS avg_duration_minutes,
       {sql.rounded_sum("fare_amount")} AS total_fare_revenue
FROM s GROUP BY 1
"""

# Pass and fail counts of the four silver rules.
EXPECTATION_REPORT_SQL = """
SELECT 'silver_nyctaxi_trips' AS table_name, 'valid_pickup_dropoff' AS rule, 'warn' AS action,
       count(*) FILTER (WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL) AS passed,
       count(*) FILTER (WHERE NOT (tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL)) AS failed
FROM trip_records
UNION ALL
SELECT 'silver_nyctaxi_trips', 'valid_trip_distance', 'drop',
       count(*) FILTER (WHERE trip_distance > 0), count(*) FILTER (WHERE coalesce(trip_distance > 0, false) = false)
FROM trip_records
UNION ALL
SELECT 'silver_nyctaxi_trips', 'valid_fare_amount', 'drop',
       count(*) FILTER (WHERE fare_amount >= 0), count(*) FILTER (WHERE coalesce(fare_amount >= 0, false) = false)
FROM trip_records
UNION ALL
SELECT 'silver_vendor_lookup', 'valid_vendor_id', 'drop',
       count(*) FILTER (WHERE vendor_id IS NOT NULL), count(*) FILTER (WHERE vendor_id IS NULL)
FROM vendor_master
"""

# Silver vendor rows without the ingestion stamp.
SILVER_VENDORS_SQL = """
SELECT vendor_id, vendor_name, vendor_code, default_payment_type,
       trim(vendor_name, ' ') AS vendor_name_clean, upper(replace(vendor_code, 'ß', 'ss')) AS vendor_code_upper
FROM vendor_master WHERE vendor_id IS NOT NULL
"""


def source_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.read_table(spark, source_dir, tables.TRIP_RECORDS)


def silver_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver trip rows derived from the trip source in one lazy plan."""
    return layers.silver_rows(source_trips(spark, source_dir))


def gold_revenue_by_day_zip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finance mart: per pickup day and zip, trips, mean distance and fare revenue."""
    return layers.gold_revenue(silver_from_source(spark, source_dir))


def gold_daily_trip_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Operations mart: per pickup day, trips, mean duration and fare revenue."""
    return layers.gold_daily_summary(silver_from_source(spark, source_dir))


def expectation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passed and failed counts of every silver rule, one scan per input table."""
    trips = quality.expectation_counts(source_trips(spark, source_dir), quality.TRIP_RULES)
    vendors = quality.expectation_counts(
        tables.read_table(spark, source_dir, tables.VENDOR_MASTER), quality.VENDOR_RULES
    )
    return trips.select(F.lit("silver_nyctaxi_trips").alias("table_name"), "*").unionByName(
        vendors.select(F.lit("silver_vendor_lookup").alias("table_name"), "*")
    )


def silver_trip_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip rows that the silver drop rules remove, with the rules each failed."""
    return quality.failing_any(source_trips(spark, source_dir), quality.TRIP_RULES)


# Whole-second epochs, duration, calendar day and rounding of every trip row.
TRIP_TIME_COLUMNS_SQL = f"""
SELECT trip_id, landed_at, floor(epoch(tpep_pickup_datetime))::BIGINT AS pickup_epoch_seconds,
       floor(epoch(tpep_dropoff_datetime))::BIGINT AS dropoff_epoch_seconds,
       {sql.duration()} AS trip_duration_minutes, CAST(tpep_pickup_datetime AS DATE) AS trip_date,
       CAST(round(CAST(fare_amount AS DECIMAL(38,12)), 2) AS DOUBLE) AS fare_rounded
FROM trip_records
"""


def trip_time_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per trip row: whole-second epochs, rounded duration, pickup day, rounded fare."""
    return source_trips(spark, source_dir).select(
        "trip_id",
        "landed_at",
        epoch_seconds("tpep_pickup_datetime").alias("pickup_epoch_seconds"),
        epoch_seconds("tpep_dropoff_datetime").alias("dropoff_epoch_seconds"),
        duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime").alias("trip_duration_minutes"),
        trip_date("tpep_pickup_datetime").alias("trip_date"),
        round_half_up("fare_amount").alias("fare_rounded"),
    )


# Every trip row with the pass flag of each trip rule (warn rows are kept).
TRIP_RULE_FLAGS_SQL = """
SELECT trip_id, landed_at,
       coalesce(tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL, false) AS valid_pickup_dropoff,
       coalesce(trip_distance > 0, false) AS valid_trip_distance,
       coalesce(fare_amount >= 0, false) AS valid_fare_amount
FROM trip_records
"""


def trip_rule_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every trip row with one pass flag per rule; nothing is dropped."""
    return source_trips(spark, source_dir).select(
        "trip_id", "landed_at", *[r.passed().alias(r.name) for r in quality.TRIP_RULES]
    )


# Trip rows whose pickup and dropoff times are both present.
TRIPS_WITH_BOTH_TIMES_SQL = """
SELECT * FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
"""


def trips_with_both_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip rows passing the not-null predicate of the warn rule."""
    return source_trips(spark, source_dir).filter(quality.TRIP_RULES[0].condition())


def silver_vendor_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned vendor rows (trimmed names, upper-cased codes), without the stamp."""
    vendors = tables.read_table(spark, source_dir, tables.VENDOR_MASTER)
    return layers.silver_vendors(vendors)


def stamped_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every trip row stamped with the batch's processing time."""
    return layers.bronze_trips(source_trips(spark, source_dir))

