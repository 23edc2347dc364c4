"""Grouped summaries of silver trips: the gold marts and their relatives.

Sums and means are exact (decimal) and rounded half away from zero after
aggregating.  Every grouping keeps null keys as groups of their own.  All
aggregations are hash aggregates with a partial (map-side) step, so a hot key
is combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstack.functions import any_nan, exact, nan_where, round_half_up, rounded_mean, rounded_sum, trip_date


def with_trip_date(df: DataFrame, source: str = "tpep_pickup_datetime") -> DataFrame:
    return df.withColumn("trip_date", trip_date(source))


def _mean(c: str, exact_values: bool):
    return rounded_mean(c) if exact_values else round_half_up(F.avg(c))


def _sum(c: str, exact_values: bool):
    return rounded_sum(c) if exact_values else round_half_up(F.sum(c))


def revenue_by_day_zip(silver: DataFrame, exact_values: bool = True) -> DataFrame:
    """Per pickup day and zip: trips, mean distance, fare revenue; newest day first.

    With `exact_values=False` the mean and sum are plain double arithmetic:
    faster, but a rounded mean that falls on a tie may then differ by 0.01
    between runs or partitionings.
    """
    return (
        with_trip_date(silver)
        .groupBy("trip_date", "pickup_zip")
        .agg(
            F.count(F.lit(1)).alias("total_trips"),
            _mean("trip_distance", exact_values).alias("avg_distance_miles"),
            _sum("fare_amount", exact_values).alias("total_fare_revenue"),
        )
        .orderBy(F.col("trip_date").desc_nulls_last(), F.col("total_fare_revenue").desc_nulls_last())
    )


def daily_trip_summary(silver: DataFrame, exact_values: bool = True) -> DataFrame:
    """Per pickup day: trips, mean of the per-trip rounded duration, fare revenue.

    `exact_values` as for `revenue_by_day_zip`.
    """
    return (
        with_trip_date(silver)
        .groupBy("trip_date")
        .agg(
            F.count(F.lit(1)).alias("total_trips"),
            _mean("trip_duration_minutes", exact_values).alias("avg_duration_minutes"),
            _sum("fare_amount", exact_values).alias("total_fare_revenue"),
        )
        .orderBy(F.col("trip_date").desc_nulls_last())
    )


def revenue_by_keys(silver: DataFrame, keys: list[str], trips: str = "trips") -> DataFrame:
    """Trip count and rounded exact fare revenue per key combination."""
    return silver.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(trips),
        rounded_sum("fare_amount").alias("total_fare_revenue"),
    )


def _pieces(column: str, name: str) -> list[Column]:
    return [
        F.sum(exact(column)).alias(f"{name}_sum"),
        F.count(column).alias(f"{name}_n"),
        any_nan(column).alias(f"{name}_nan"),
    ]


def partial_sums(silver: DataFrame, keys: list[str]) -> DataFrame:
    """Re-aggregatable pieces per key: trips, and exact sums, counts and NaN flags of distance, fare and duration.

    Rolling these up again (by a coarser key, over batches, or after a join to a
    lookup) gives exact results without touching the rows a second time.
    """
    pieces = _pieces("trip_distance", "distance") + _pieces("fare_amount", "fare") + _pieces("trip_duration_minutes", "duration")
    return silver.groupBy(*keys).agg(F.count(F.lit(1)).alias("trips"), *pieces)


def merged_sum(name: str) -> Column:
    """Aggregate over `partial_sums` rows: the rounded sum; NaN if any value was."""
    return nan_where(F.bool_or(f"{name}_nan"), round_half_up(F.sum(f"{name}_sum")))


def merged_mean(name: str) -> Column:
    """Aggregate over `partial_sums` rows: the rounded mean; NaN if any value was."""
    return nan_where(F.bool_or(f"{name}_nan"), round_half_up(F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_n"))))


def merged_revenue(pieces: DataFrame) -> DataFrame:
    """`revenue_by_day_zip` from the pieces of any number of batches."""
    return pieces.groupBy("trip_date", "pickup_zip").agg(
        F.sum("trips").alias("total_trips"), merged_mean("distance").alias("avg_distance_miles"), merged_sum("fare").alias("total_fare_revenue")
    )


def merged_daily_summary(pieces: DataFrame) -> DataFrame:
    """`daily_trip_summary` from the pieces of any number of batches."""
    return pieces.groupBy("trip_date").agg(
        F.sum("trips").alias("total_trips"), merged_mean("duration").alias("avg_duration_minutes"), merged_sum("fare").alias("total_fare_revenue")
    )
