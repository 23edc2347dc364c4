"""Reporting marts over silver trips: breakdowns, rankings, rollups and cubes.

Each mart aggregates first (partial hash aggregation, so hot keys combine
inside tasks), and only then joins, ranks or rolls up the small aggregated
result.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstack.functions import any_nan, exact, nan_where, rounded_mean, rounded_sum, trip_date
from tripstack.operators.summaries import merged_mean, merged_sum, partial_sums, revenue_by_keys

ROUTE = ("pickup_zip", "dropoff_zip")


def with_date(df: DataFrame) -> DataFrame:
    return df.withColumn("trip_date", trip_date("tpep_pickup_datetime"))


def routes_only(silver: DataFrame) -> DataFrame:
    """Rows with a complete (pickup zip, dropoff zip) route."""
    return silver.filter(F.col("pickup_zip").isNotNull() & F.col("dropoff_zip").isNotNull())


def hourly_zip_demand(silver: DataFrame) -> DataFrame:
    """Trips and fare revenue per one-hour tumbling window of pickup time and zip."""
    return (
        silver.groupBy(F.window("tpep_pickup_datetime", "1 hour"), "pickup_zip")
        .agg(F.count(F.lit(1)).alias("trips"), rounded_sum("fare_amount").alias("total_fare_revenue"))
        .select(F.col("window.start").alias("pickup_hour"), "pickup_zip", "trips", "total_fare_revenue")
    )


def weekday_hour_demand(silver: DataFrame) -> DataFrame:
    """Trips and mean fare per weekday (1 = Monday) and hour of day."""
    t = F.col("tpep_pickup_datetime")
    return (
        silver.filter(t.isNotNull())
        .groupBy((F.weekday(t) + 1).alias("day_of_week"), F.hour(t).alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("trips"), rounded_mean("fare_amount").alias("avg_fare"))
    )


def od_flow_daily(silver: DataFrame) -> DataFrame:
    return revenue_by_keys(with_date(silver), ["trip_date", "pickup_zip", "dropoff_zip"])


def top_routes(silver: DataFrame, k: int = 20) -> DataFrame:
    """Busiest routes with rank <= k, ties at the cut included.

    The cut is the k-th largest count, found by a bounded top-k; every route
    at or above it is kept, so ranks (1 + routes with more trips) are exact.
    """
    routes = routes_only(silver).groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("trips"))
    cut = routes.select("trips").orderBy(F.desc("trips")).limit(k).agg(F.min("trips")).scalar()
    kept = routes.filter(F.col("trips") >= cut)
    return kept.withColumn("rank", F.rank().over(Window.orderBy(F.desc("trips"))).cast("int"))


def top_zips_by_revenue_per_day(silver: DataFrame, k: int = 5) -> DataFrame:
    """Per day, the pickup zips ranked <= k by rounded fare revenue, ties included."""
    daily = revenue_by_keys(
        with_date(silver.filter(F.col("tpep_pickup_datetime").isNotNull() & F.col("pickup_zip").isNotNull())),
        ["trip_date", "pickup_zip"],
    )
    w = Window.partitionBy("trip_date").orderBy(F.desc("total_fare_revenue"))
    return (
        daily.withColumn("rank", F.rank().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("trip_date", "pickup_zip", "total_fare_revenue", "rank")
    )


# Payment type codes and the column each count goes to.
PAYMENT_COLUMNS: tuple[tuple[int, str], ...] = ((1, "card"), (2, "cash"), (3, "no_charge"), (4, "dispute"), (5, "unknown"))


def payment_mix_by_day(silver: DataFrame) -> DataFrame:
    """Per day, trip counts by payment type in one column per type, plus 'other'."""
    pt = F.col("payment_type")
    known = [code for code, _ in PAYMENT_COLUMNS]
    counts = [F.count_if(pt == code).alias(name) for code, name in PAYMENT_COLUMNS]
    other = F.count_if(pt.isNull() | ~pt.isin(known)).alias("other")
    return with_date(silver).groupBy("trip_date").agg(*counts, other, F.count(F.lit(1)).alias("total_trips"))


def monthly_revenue_rollup(silver: DataFrame) -> DataFrame:
    """Revenue by month and zip with month subtotals and a grand total.

    Rows are first reduced to (month, zip) pieces, and the rollup expands only
    those, not the trips.
    """
    pieces = (
        silver.withColumn("month", F.trunc(trip_date("tpep_pickup_datetime"), "month"))
        .groupBy("month", "pickup_zip")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(exact("fare_amount")).alias("fare_sum"), any_nan("fare_amount").alias("fare_nan"))
    )
    level = (
        F.when(F.grouping_id() == 0, F.lit("month_zip")).when(F.grouping_id() == 1, F.lit("month")).otherwise(F.lit("all"))
    )
    return pieces.rollup("month", "pickup_zip").agg(
        level.alias("level"),
        F.sum("n").alias("total_trips"),
        merged_sum("fare").alias("total_fare_revenue"),
    ).select("level", "month", "pickup_zip", "total_trips", "total_fare_revenue")


def revenue_cube_vendor_payment(silver: DataFrame) -> DataFrame:
    """Trips and revenue for every grouping set of vendor and payment type."""
    pieces = silver.groupBy("vendor_id", "payment_type").agg(
        F.count(F.lit(1)).alias("n"), F.sum(exact("fare_amount")).alias("fare_sum"), any_nan("fare_amount").alias("fare_nan")
    )
    return pieces.cube("vendor_id", "payment_type").agg(
        (F.grouping("vendor_id") == 0).alias("by_vendor"),
        (F.grouping("payment_type") == 0).alias("by_payment"),
        F.sum("n").alias("total_trips"),
        merged_sum("fare").alias("total_fare_revenue"),
    ).select("by_vendor", "by_payment", "vendor_id", "payment_type", "total_trips", "total_fare_revenue")


def route_travel_times(silver: DataFrame) -> DataFrame:
    """Per route: number of known durations, their rounded mean and exact median."""
    d = F.col("trip_duration_minutes")
    return (
        routes_only(silver)
        .filter(d.isNotNull())
        .groupBy(*ROUTE)
        .agg(
            F.count(d).alias("n"),
            rounded_mean(d).alias("mean_minutes"),
            F.percentile(d, 0.5).alias("median_minutes"),
        )
    )


def vendor_daily_share(silver: DataFrame) -> DataFrame:
    """Each vendor's share of the day's trips and fare revenue (unrounded)."""
    per = (
        with_date(silver)
        .filter(F.col("trip_date").isNotNull())
        .groupBy("trip_date", "vendor_id")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum(exact("fare_amount")).alias("fare"), any_nan("fare_amount").alias("nan"))
    )
    day = Window.partitionBy("trip_date")
    day_fare = F.sum("fare").over(day)
    return per.select(
        "trip_date",
        "vendor_id",
        "trips",
        (F.col("trips") / F.sum("trips").over(day)).alias("trip_share"),
        nan_where(F.bool_or("nan").over(day), F.when(day_fare != 0, F.col("fare").cast("double") / day_fare.cast("double"))).alias("revenue_share"),
    )


def gold_revision_diff(silver: DataFrame, cutoff: _dt.datetime) -> DataFrame:
    """Gold cells (day, zip) whose trips or revenue changed after `cutoff`, in one pass.

    'Before' counts silver rows landed by the cutoff, 'after' all of them.
    """
    early = F.col("landed_at") <= F.lit(cutoff)
    cells = with_date(silver).groupBy("trip_date", "pickup_zip").agg(
        F.count_if(early).alias("trips_before"),
        F.count(F.lit(1)).alias("trips_after"),
        rounded_sum(F.when(early, F.col("fare_amount"))).alias("revenue_before"),
        rounded_sum("fare_amount").alias("revenue_after"),
    )
    changed = (F.col("trips_before") != F.col("trips_after")) | ~F.col("revenue_before").eqNullSafe(F.col("revenue_after"))
    return cells.filter(changed)


def tip_rate_by_zip(silver: DataFrame) -> DataFrame:
    """Tips over fares of card-paid trips with a positive fare and a known tip, per zip."""
    card = silver.filter((F.col("payment_type") == 1) & (F.col("fare_amount") > 0) & F.col("tip_amount").isNotNull())
    return card.groupBy("pickup_zip").agg(
        F.count(F.lit(1)).alias("trips"),
        nan_where(any_nan("tip_amount") | any_nan("fare_amount"), F.try_divide(F.sum(exact("tip_amount")).cast("double"), F.sum(exact("fare_amount")).cast("double"))).alias("tip_rate"),
    )


def revenue_by_borough(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Per day and pickup borough: trips, mean distance, fare revenue.

    Trips are reduced to (day, zip) pieces before the lookup join, so the join
    input is small and a hot zip is already combined.  Unknown zips and zips
    without a borough fall in one null-borough group per day.
    """
    pieces = partial_sums(with_date(silver), ["trip_date", "pickup_zip"])
    lookup = zones.select(F.col("zip").alias("pickup_zip"), "borough")
    joined = pieces.join(lookup, "pickup_zip", "left")
    return joined.groupBy("trip_date", "borough").agg(
        F.sum("trips").alias("total_trips"),
        merged_mean("distance").alias("avg_distance_miles"),
        merged_sum("fare").alias("total_fare_revenue"),
    )
