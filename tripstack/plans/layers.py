"""The six layer models as DataFrame functions.

bronze trips    every raw trip, stamped with its ingestion time
bronze vendors  the vendor lookup, stamped
silver trips    bronze trips with the trip duration, under the trip rules
silver vendors  bronze vendors with a cleaned name and code, under the id rule
gold revenue    per pickup day and zip: trips, mean distance, fare revenue
gold daily      per pickup day: trips, mean duration, fare revenue

Bronze and silver only add columns, so unknown source columns pass through.
The same functions serve batch and streaming DataFrames.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstack.functions import duration_minutes, trim_spaces, upper_unicode
from tripstack.operators import summaries
from tripstack.operators.quality import TRIP_RULES, VENDOR_RULES, keep_passing

INGESTED_AT = "_ingested_at"

# Table names, layers and domains of the six stored tables.
LAYER_TABLES: tuple[tuple[str, str, str], ...] = (
    ("bronze_nyctaxi_trips", "bronze", "trips"),
    ("bronze_vendor_lookup", "bronze", "vendors"),
    ("silver_nyctaxi_trips", "silver", "trips"),
    ("silver_vendor_lookup", "silver", "vendors"),
    ("gold_integrated_revenue", "gold", "finance"),
    ("gold_daily_trip_summary", "gold", "operations"),
)

TABLE_COMMENTS: dict[str, str] = {
    "bronze_nyctaxi_trips": "Raw taxi trips as delivered by the source, stamped with ingestion time",
    "bronze_vendor_lookup": "Meter vendor lookup as delivered, stamped with ingestion time",
    "silver_nyctaxi_trips": "Cleaned taxi trips with trip duration, under the trip quality rules",
    "silver_vendor_lookup": "Cleaned meter vendor lookup",
    "gold_integrated_revenue": "Trips, mean distance and fare revenue per pickup day and zip",
    "gold_daily_trip_summary": "Trips, mean duration and fare revenue per pickup day",
    "silver_nyctaxi_trips_quarantine": "Trip rows removed by the silver drop rules, with the rules they failed",
}


def ingest_stamp(df: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """Add `_ingested_at`: the query's processing time (one value per batch), or a fixed time."""
    stamp: Column = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(INGESTED_AT, stamp)


def bronze_trips(source: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """Every source row unchanged, stamped; nothing is filtered or cleaned."""
    return ingest_stamp(source, at)


def bronze_vendors(vendors: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    return ingest_stamp(vendors, at)


def with_duration(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "trip_duration_minutes", duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")
    )


def silver_trips(bronze: DataFrame) -> DataFrame:
    """Bronze trips plus `trip_duration_minutes`, keeping rows that pass the drop rules.

    The warn rule (both times present) never removes a row; repeated rows and
    negative durations stay.
    """
    return keep_passing(with_duration(bronze), TRIP_RULES)


def silver_rows(source: DataFrame) -> DataFrame:
    """Silver trips computed straight from the source rows, for batch reports."""
    return silver_trips(source)


def silver_vendors(bronze: DataFrame) -> DataFrame:
    cleaned = bronze.withColumns(
        {
            "vendor_name_clean": trim_spaces("vendor_name"),
            "vendor_code_upper": upper_unicode("vendor_code"),
        }
    )
    return keep_passing(cleaned, VENDOR_RULES)


def gold_revenue(silver: DataFrame) -> DataFrame:
    return summaries.revenue_by_day_zip(silver)


def gold_daily_summary(silver: DataFrame) -> DataFrame:
    return summaries.daily_trip_summary(silver)
