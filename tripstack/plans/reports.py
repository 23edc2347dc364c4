"""Report jobs over the trip source and lookups, each `(spark, source_dir)`.

Each job reads the source tables, derives silver rows in the same lazy plan
and returns the report DataFrame.  The *_SQL constants state the same
reports in DuckDB SQL over views named after the source tables; the tests
compare both.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.operators import changes, checks, lookups, marts, sketches, timeseries
from tripstack.plans import sqltext as sql
from tripstack.plans.jobs import silver_from_source, source_trips
from tripstack.schema import TRIP_COLUMNS
from tripstack.sources import tables

SILVER_CTE = f"""WITH silver AS (
  SELECT *, {sql.duration()} AS trip_duration_minutes, CAST(tpep_pickup_datetime AS DATE) AS trip_date
  FROM trip_records WHERE {sql.SILVER_FILTER})
"""

# Default moment for the point-in-time reconstruction.
DEFAULT_AS_OF = _dt.datetime(2026, 2, 15)
# Default landing cutoff separating the two refreshes compared by the revision diff.
DEFAULT_CUTOFF = _dt.datetime(2026, 3, 1)


def _vendors(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.read_table(spark, source_dir, tables.VENDOR_MASTER)


def _log(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.read_table(spark, source_dir, tables.TRIP_CHANGE_LOG)


# ---------------------------------------------------------------- lookups

GOLD_REVENUE_BY_VENDOR_SQL = SILVER_CTE + f"""
, names AS (SELECT vendor_id, list_sort(list_distinct(list(trim(vendor_name, ' ')) FILTER (WHERE vendor_name IS NOT NULL))) AS vendor_names
            FROM vendor_master WHERE vendor_id IS NOT NULL GROUP BY 1)
SELECT s.trip_date, s.vendor_id, s.total_trips, s.total_fare_revenue, coalesce(n.vendor_names, []::VARCHAR[]) AS vendor_names
FROM (SELECT trip_date, vendor_id, count(*) AS total_trips, {sql.rounded_sum("fare_amount")} AS total_fare_revenue
      FROM silver GROUP BY 1, 2) s LEFT JOIN names n ON s.vendor_id = n.vendor_id
"""


def gold_revenue_by_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup day and vendor: trips and revenue, labelled with the vendor's names."""
    return lookups.revenue_by_vendor(silver_from_source(spark, source_dir), _vendors(spark, source_dir))


GOLD_REVENUE_BY_BOROUGH_SQL = SILVER_CTE + f"""
SELECT trip_date, z.borough, count(*) AS total_trips, {sql.rounded_mean("trip_distance")} AS avg_distance_miles,
       {sql.rounded_sum("fare_amount")} AS total_fare_revenue
FROM silver LEFT JOIN zip_zones z ON silver.pickup_zip = z.zip GROUP BY 1, 2
"""


def gold_revenue_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup day and borough: trips, mean distance and fare revenue."""
    zones = tables.read_table(spark, source_dir, tables.ZIP_ZONES)
    return marts.revenue_by_borough(silver_from_source(spark, source_dir), zones)


VENDOR_UNMATCHED_TRIPS_SQL = SILVER_CTE + f"""
SELECT vendor_id, count(*) AS trips, {sql.rounded_sum("fare_amount")} AS total_fare_revenue
FROM silver WHERE vendor_id IS NULL OR vendor_id NOT IN (SELECT vendor_id FROM vendor_master WHERE vendor_id IS NOT NULL)
GROUP BY 1
"""


def vendor_unmatched_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver trips per vendor id that the cleaned vendor lookup does not know."""
    return lookups.unmatched_vendors(silver_from_source(spark, source_dir), _vendors(spark, source_dir))


VENDOR_MASTER_CONFLICTS_SQL = """
WITH c AS (SELECT vendor_id, trim(vendor_name, ' ') AS name, upper(replace(vendor_code, 'ß', 'ss')) AS code, default_payment_type
           FROM vendor_master WHERE vendor_id IS NOT NULL)
SELECT vendor_id, count(DISTINCT (name, code, default_payment_type)) AS variants,
       list_sort(list_distinct(list(name) FILTER (WHERE name IS NOT NULL))) AS names
FROM c GROUP BY 1 HAVING count(DISTINCT (name, code, default_payment_type)) >= 2
"""


def vendor_master_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vendor ids that the lookup describes in more than one way."""
    return lookups.vendor_conflicts(_vendors(spark, source_dir))


# ---------------------------------------------------------------- marts

HOURLY_ZIP_DEMAND_SQL = SILVER_CTE + f"""
SELECT date_trunc('hour', tpep_pickup_datetime) AS pickup_hour, pickup_zip, count(*) AS trips,
       {sql.rounded_sum("fare_amount")} AS total_fare_revenue
FROM silver WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2
"""


def hourly_zip_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and revenue per one-hour pickup window and pickup zip."""
    return marts.hourly_zip_demand(silver_from_source(spark, source_dir))


WEEKDAY_HOUR_DEMAND_SQL = SILVER_CTE + f"""
SELECT CAST(isodow(tpep_pickup_datetime) AS INT) AS day_of_week, CAST(hour(tpep_pickup_datetime) AS INT) AS hour_of_day,
       count(*) AS trips, {sql.rounded_mean("fare_amount")} AS avg_fare
FROM silver WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2
"""


def weekday_hour_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly demand profile: trips and mean fare per weekday and hour."""
    return marts.weekday_hour_demand(silver_from_source(spark, source_dir))


OD_FLOW_DAILY_SQL = SILVER_CTE + f"""
SELECT trip_date, pickup_zip, dropoff_zip, count(*) AS trips, {sql.rounded_sum("fare_amount")} AS total_fare_revenue
FROM silver GROUP BY 1, 2, 3
"""


def od_flow_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Origin-destination matrix per pickup day."""
    return marts.od_flow_daily(silver_from_source(spark, source_dir))


TOP_ROUTES_SQL = SILVER_CTE + """
SELECT * FROM (
  SELECT pickup_zip, dropoff_zip, count(*) AS trips, CAST(rank() OVER (ORDER BY count(*) DESC) AS INT) AS rank
  FROM silver WHERE pickup_zip IS NOT NULL AND dropoff_zip IS NOT NULL GROUP BY 1, 2)
WHERE rank <= 20
"""


def top_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty busiest routes, ties at the cut included."""
    return marts.top_routes(silver_from_source(spark, source_dir), 20)


TOP_ZIPS_BY_REVENUE_PER_DAY_SQL = SILVER_CTE + f"""
SELECT * FROM (
  SELECT trip_date, pickup_zip, total_fare_revenue,
         CAST(rank() OVER (PARTITION BY trip_date ORDER BY total_fare_revenue DESC) AS INT) AS rank
  FROM (SELECT trip_date, pickup_zip, {sql.rounded_sum("fare_amount")} AS total_fare_revenue
        FROM silver WHERE tpep_pickup_datetime IS NOT NULL AND pickup_zip IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 5
"""


def top_zips_by_revenue_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup day, the five highest-revenue pickup zips, ties included."""
    return marts.top_zips_by_revenue_per_day(silver_from_source(spark, source_dir), 5)


PAYMENT_MIX_BY_DAY_SQL = SILVER_CTE + """
SELECT trip_date, count(*) FILTER (WHERE payment_type = 1) AS card, count(*) FILTER (WHERE payment_type = 2) AS cash,
       count(*) FILTER (WHERE payment_type = 3) AS no_charge, count(*) FILTER (WHERE payment_type = 4) AS dispute,
       count(*) FILTER (WHERE payment_type = 5) AS unknown,
       count(*) FILTER (WHERE payment_type IS NULL OR payment_type NOT IN (1, 2, 3, 4, 5)) AS other, count(*) AS total_trips
FROM silver GROUP BY 1
"""


def payment_mix_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup day, trip counts by payment type, one column per type."""
    return marts.payment_mix_by_day(silver_from_source(spark, source_dir))


MONTHLY_REVENUE_ROLLUP_SQL = SILVER_CTE + f"""
SELECT CASE grouping(m, pickup_zip) WHEN 0 THEN 'month_zip' WHEN 1 THEN 'month' ELSE 'all' END AS level,
       m AS month, pickup_zip, count(*) AS total_trips, {sql.rounded_sum("fare_amount")} AS total_fare_revenue
FROM (SELECT *, CAST(date_trunc('month', trip_date) AS DATE) AS m FROM silver)
GROUP BY ROLLUP (m, pickup_zip)
"""


def monthly_revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by month and pickup zip, with month subtotals and a grand total."""
    return marts.monthly_revenue_rollup(silver_from_source(spark, source_dir))


REVENUE_CUBE_VENDOR_PAYMENT_SQL = SILVER_CTE + f"""
SELECT grouping(vendor_id) = 0 AS by_vendor, grouping(payment_type) = 0 AS by_payment, vendor_id, payment_type,
       count(*) AS total_trips, {sql.rounded_sum("fare_amount")} AS total_fare_revenue
FROM silver GROUP BY CUBE (vendor_id, payment_type)
"""


def revenue_cube_vendor_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and revenue for every grouping set of vendor and payment type."""
    return marts.revenue_cube_vendor_payment(silver_from_source(spark, source_dir))


ROUTE_TRAVEL_TIMES_SQL = SILVER_CTE + f"""
SELECT pickup_zip, dropoff_zip, count(trip_duration_minutes) AS n, {sql.rounded_mean("trip_duration_minutes")} AS mean_minutes,
       quantile_cont(trip_duration_minutes, 0.5) AS median_minutes
FROM silver WHERE pickup_zip IS NOT NULL AND dropoff_zip IS NOT NULL AND trip_duration_minutes IS NOT NULL
GROUP BY 1, 2
"""


def route_travel_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per route: trip count, mean and median duration."""
    return marts.route_travel_times(silver_from_source(spark, source_dir))


VENDOR_DAILY_SHARE_SQL = SILVER_CTE + """
SELECT trip_date, vendor_id, trips, trips / sum(trips) OVER (PARTITION BY trip_date) AS trip_share,
       CASE WHEN sum(fare) OVER (PARTITION BY trip_date) <> 0
            THEN CAST(fare AS DOUBLE) / CAST(sum(fare) OVER (PARTITION BY trip_date) AS DOUBLE) END AS revenue_share
FROM (SELECT trip_date, vendor_id, count(*) AS trips, sum(CAST(fare_amount AS DECIMAL(38,12))) AS fare
      FROM silver WHERE trip_date IS NOT NULL GROUP BY 1, 2)
"""


def vendor_daily_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each vendor's share of the day's silver trips and fare revenue."""
    return marts.vendor_daily_share(silver_from_source(spark, source_dir))


GOLD_REVISION_DIFF_SQL = SILVER_CTE + f"""
SELECT * FROM (
  SELECT trip_date, pickup_zip, count(*) FILTER (WHERE landed_at <= TIMESTAMP '2026-03-01 00:00:00') AS trips_before,
         count(*) AS trips_after,
         CAST(round(sum(CAST(fare_amount AS DECIMAL(38,12))) FILTER (WHERE landed_at <= TIMESTAMP '2026-03-01 00:00:00'), 2) AS DOUBLE) AS revenue_before,
         {sql.rounded_sum("fare_amount")} AS revenue_after
  FROM silver GROUP BY 1, 2)
WHERE trips_before <> trips_after OR revenue_before IS DISTINCT FROM revenue_after
"""


def gold_revision_diff(spark: SparkSession, source_dir: str, cutoff: _dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Gold revenue cells changed by rows landed after `cutoff`, before and after."""
    return marts.gold_revision_diff(silver_from_source(spark, source_dir), cutoff)


TIP_RATE_BY_ZIP_SQL = SILVER_CTE + """
SELECT pickup_zip, count(*) AS trips,
       CAST(sum(CAST(tip_amount AS DECIMAL(38,12))) AS DOUBLE) / CAST(sum(CAST(fare_amount AS DECIMAL(38,12))) AS DOUBLE) AS tip_rate
FROM silver WHERE payment_type = 1 AND fare_amount > 0 AND tip_amount IS NOT NULL GROUP BY 1
"""


def tip_rate_by_zip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tip rate of card-paid silver trips per pickup zip."""
    return marts.tip_rate_by_zip(silver_from_source(spark, source_dir))


# ---------------------------------------------------------------- time series

ROLLING_7DAY_REVENUE_SQL = SILVER_CTE + """
, d AS (SELECT trip_date, count(*) AS n, sum(CAST(fare_amount AS DECIMAL(38,12))) AS fare FROM silver
        WHERE trip_date IS NOT NULL GROUP BY 1)
SELECT a.trip_date, CAST(round(a.fare, 2) AS DOUBLE) AS day_revenue, CAST(round(sum(b.fare), 2) AS DOUBLE) AS revenue_7d,
       sum(b.n) AS trips_7d
FROM d a JOIN d b ON b.trip_date BETWEEN a.trip_date - INTERVAL 6 DAY AND a.trip_date
GROUP BY a.trip_date, a.fare
"""


def rolling_7day_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup day: its revenue and the trailing seven-day revenue and trips."""
    return timeseries.rolling_revenue(silver_from_source(spark, source_dir), 7)


REVENUE_DAY_OVER_DAY_SQL = SILVER_CTE + """
, d AS (SELECT pickup_zip, trip_date, round(sum(CAST(fare_amount AS DECIMAL(38,12))), 2) AS rev FROM silver
        WHERE trip_date IS NOT NULL AND pickup_zip IS NOT NULL GROUP BY 1, 2)
SELECT a.pickup_zip, a.trip_date, CAST(a.rev AS DOUBLE) AS revenue, CAST(b.rev AS DOUBLE) AS prev_revenue,
       CAST(round(a.rev - b.rev, 2) AS DOUBLE) AS change
FROM d a LEFT JOIN d b ON a.pickup_zip = b.pickup_zip AND b.trip_date = a.trip_date - INTERVAL 1 DAY
"""


def revenue_day_over_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per zip and day: revenue and its change from the zip's previous day."""
    return timeseries.revenue_day_over_day(silver_from_source(spark, source_dir))


def daily_revenue_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days whose revenue is more than three deviations from the previous 28 days."""
    return timeseries.daily_revenue_anomalies(silver_from_source(spark, source_dir), 28, 3.0)


DAILY_SUMMARY_CALENDAR_SQL = SILVER_CTE + f"""
, s AS (SELECT trip_date, count(*) AS total_trips, {sql.rounded_mean("trip_duration_minutes")} AS avg_duration_minutes,
               {sql.rounded_sum("fare_amount")} AS total_fare_revenue FROM silver GROUP BY 1)
SELECT CAST(c.d AS DATE) AS trip_date, coalesce(s.total_trips, 0) AS total_trips, s.avg_duration_minutes,
       coalesce(s.total_fare_revenue, 0.0) AS total_fare_revenue
FROM (SELECT unnest(generate_series(min(trip_date), max(trip_date), INTERVAL 1 DAY)) AS d FROM s) c
LEFT JOIN s ON s.trip_date = CAST(c.d AS DATE)
UNION ALL SELECT * FROM s WHERE trip_date IS NULL
"""


def daily_summary_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily operations summary with a row for every calendar day in range."""
    return timeseries.daily_summary_calendar(silver_from_source(spark, source_dir))


def zip_activity_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup zip, runs of pickups separated by at most fifteen minutes."""
    return timeseries.activity_sessions(silver_from_source(spark, source_dir), 15)


FARE_PER_MILE_OUTLIERS_SQL = SILVER_CTE + """
, f AS (SELECT trip_id, landed_at, pickup_zip, fare_amount / trip_distance AS fpm FROM silver WHERE pickup_zip IS NOT NULL)
, z AS (SELECT pickup_zip, avg(fpm) AS zip_mean, stddev_pop(fpm) AS zip_std FROM f GROUP BY 1)
SELECT f.trip_id, f.landed_at, f.pickup_zip, f.fpm AS fare_per_mile, z.zip_mean, z.zip_std
FROM f JOIN z USING (pickup_zip) WHERE z.zip_std > 0 AND abs(f.fpm - z.zip_mean) > 3 * z.zip_std
"""


def fare_per_mile_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver trips whose fare per mile is more than three deviations from their zip's mean."""
    silver = silver_from_source(spark, source_dir).filter(F.col("pickup_zip").isNotNull())
    fpm = silver.select("trip_id", "landed_at", "pickup_zip", (F.col("fare_amount") / F.col("trip_distance")).alias("fare_per_mile"))
    stats = fpm.groupBy("pickup_zip").agg(F.avg("fare_per_mile").alias("zip_mean"), F.stddev_pop("fare_per_mile").alias("zip_std"))
    return (
        fpm.join(stats, "pickup_zip")
        .filter((F.col("zip_std") > 0) & (F.abs(F.col("fare_per_mile") - F.col("zip_mean")) > 3 * F.col("zip_std")))
        .select("trip_id", "landed_at", "pickup_zip", "fare_per_mile", "zip_mean", "zip_std")
    )


# ---------------------------------------------------------------- sketches

DURATION_PERCENTILES_EXACT_SQL = SILVER_CTE + """
SELECT trip_date, count(trip_duration_minutes) AS n, quantile_cont(trip_duration_minutes, 0.5) AS p50,
       quantile_cont(trip_duration_minutes, 0.9) AS p90
FROM silver GROUP BY 1
"""


def duration_percentiles_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup day, exact median and 90th percentile of trip durations."""
    return sketches.duration_percentiles(silver_from_source(spark, source_dir))


def duration_percentiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup day, sketch-based median and 90th percentile (rank error <= 1%)."""
    return sketches.duration_percentiles(silver_from_source(spark, source_dir), accuracy=10_000)


def approx_distinct_routes_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup day, an estimate of the number of distinct routes."""
    return sketches.approx_distinct_routes(silver_from_source(spark, source_dir), 0.01)


def heavy_hitter_pickup_zips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickup zips holding at least five percent of silver trips."""
    return sketches.heavy_hitters(silver_from_source(spark, source_dir), "pickup_zip", 0.05)


def stratified_trip_sample(spark: SparkSession, source_dir: str, seed: int = 7) -> DataFrame:
    """A reproducible one-percent sample of silver trips, equal in every pickup day."""
    silver = silver_from_source(spark, source_dir).select(*TRIP_COLUMNS)
    return sketches.bernoulli_sample(silver, 0.01, seed)


# ---------------------------------------------------------------- checks on raw rows

AMOUNT_CONSISTENCY_CHECK_SQL = """
SELECT trip_id, landed_at, total_amount, CASE WHEN total_amount IS NOT NULL THEN CAST(s AS DOUBLE) END AS component_sum,
       CASE WHEN s IS NULL OR total_amount IS NULL THEN 'incomplete' ELSE 'mismatch' END AS status
FROM (SELECT *, CAST(fare_amount AS DECIMAL(38,12)) + CAST(extra AS DECIMAL(38,12)) + CAST(mta_tax AS DECIMAL(38,12))
                + CAST(tip_amount AS DECIMAL(38,12)) + CAST(tolls_amount AS DECIMAL(38,12))
                + CAST(improvement_surcharge AS DECIMAL(38,12)) + coalesce(CAST(congestion_surcharge AS DECIMAL(38,12)), 0) AS s
      FROM trip_records)
WHERE total_amount IS NULL OR s IS NULL OR abs(CAST(total_amount AS DECIMAL(38,12)) - s) > 0.005
"""


def amount_consistency_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip rows whose total differs from the sum of its fare components, or lacks one."""
    return checks.amount_consistency(source_trips(spark, source_dir))


SPEED_ANOMALIES_SQL = SILVER_CTE + """
SELECT trip_id, landed_at, trip_distance, trip_duration_minutes, r AS reasons FROM (
  SELECT *, list_filter([CASE WHEN trip_duration_minutes <= 0 THEN 'non_positive_duration' END,
                         CASE WHEN trip_duration_minutes > 0 AND CAST(trip_distance AS DECIMAL(38,12)) * 60
                                   > CAST(trip_duration_minutes AS DECIMAL(38,12)) * 100 THEN 'too_fast' END,
                         CASE WHEN trip_distance > 500 THEN 'too_far' END], lambda x: x IS NOT NULL) AS r
  FROM silver WHERE trip_duration_minutes IS NOT NULL)
WHERE len(r) > 0
"""


def speed_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver trips with an implausible duration, speed or distance."""
    return checks.speed_anomalies(silver_from_source(spark, source_dir))


EXPECTATION_REPORT_BY_DAY_SQL = """
WITH d AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date,
                  count(*) AS rows,
                  count(*) FILTER (WHERE NOT coalesce(tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL, false)) AS f1,
                  count(*) FILTER (WHERE NOT coalesce(trip_distance > 0, false)) AS f2,
                  count(*) FILTER (WHERE NOT coalesce(fare_amount >= 0, false)) AS f3
           FROM trip_records GROUP BY 1)
SELECT trip_date, 'valid_pickup_dropoff' AS rule, rows, f1 AS failed FROM d
UNION ALL SELECT trip_date, 'valid_trip_distance', rows, f2 FROM d
UNION ALL SELECT trip_date, 'valid_fare_amount', rows, f3 FROM d
"""


def expectation_report_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup day and trip rule: rows checked and rows failing."""
    return checks.expectation_counts_by_day(source_trips(spark, source_dir))


LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(landed_at AS DATE) AS landed_date, count(*) AS rows,
       count(*) FILTER (WHERE lag > 24) AS late_rows, max(lag) AS max_lag_hours
FROM (SELECT *, date_diff('microsecond', coalesce(tpep_dropoff_datetime, tpep_pickup_datetime), landed_at) / 3600000000.0 AS lag
      FROM trip_records)
GROUP BY 1
"""


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing day: rows, rows landing more than a day after the trip, largest lag."""
    return checks.late_arrivals(source_trips(spark, source_dir), 24.0)


DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT trip_id, count(*) AS copies,
       count(DISTINCT (vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, rate_code_id,
                       store_and_fwd_flag, pickup_zip, dropoff_zip, payment_type, fare_amount, extra, mta_tax, tip_amount,
                       tolls_amount, improvement_surcharge, total_amount, congestion_surcharge)) AS versions,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM trip_records GROUP BY 1 HAVING count(*) >= 2
"""


def duplicate_delivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips delivered more than once, with copies and differing versions."""
    return checks.duplicate_deliveries(source_trips(spark, source_dir))


REFUND_DISPUTE_MONITOR_SQL = """
SELECT * FROM (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, vendor_id,
         count(*) FILTER (WHERE fare_amount < 0) AS refund_rows,
         CAST(round(sum(CAST(fare_amount AS DECIMAL(38,12))) FILTER (WHERE fare_amount < 0), 2) AS DOUBLE) AS refund_amount,
         count(*) FILTER (WHERE payment_type = 4) AS dispute_rows
  FROM trip_records GROUP BY 1, 2)
WHERE refund_rows + dispute_rows > 0
"""


def refund_dispute_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup day and vendor: refunded fares and disputed payments in the raw source."""
    return checks.refund_disputes(source_trips(spark, source_dir))


def source_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected versus found columns and types of the trip source."""
    return checks.schema_check(spark, source_trips(spark, source_dir).schema)


# ---------------------------------------------------------------- change data

TRIP_DEDUP_LATEST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY landed_at DESC) AS rn FROM trip_records)
WHERE rn = 1
"""


def trip_dedup_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per trip: its most recently delivered version."""
    src = source_trips(spark, source_dir)
    return changes.latest_per_key(src, "trip_id", "landed_at").select(*src.columns)


_VALUES = ", ".join(
    ["vendor_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance", "pickup_zip",
     "dropoff_zip", "payment_type", "fare_amount", "tip_amount", "total_amount"]
)


def _apply_changes_sql(where_trips: str, where_log: str) -> str:
    return f"""
WITH start AS (SELECT trip_id, {_VALUES}, NULL::BIGINT AS last_commit_id, 'start' AS change_type FROM (
                 SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY landed_at DESC) AS rn
                 FROM trip_records WHERE {where_trips}) WHERE rn = 1),
     last AS (SELECT trip_id, {_VALUES}, commit_id AS last_commit_id, change_type FROM (
                 SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY commit_id DESC) AS rn
                 FROM trip_change_log WHERE {where_log}) WHERE rn = 1),
     merged AS (SELECT * FROM last UNION ALL SELECT * FROM start WHERE trip_id NOT IN (SELECT trip_id FROM last))
SELECT trip_id, {_VALUES}, last_commit_id FROM merged WHERE change_type <> 'delete'
"""


APPLY_TRIP_CHANGES_SQL = _apply_changes_sql("true", "true")
POINT_IN_TIME_TRIPS_SQL = _apply_changes_sql(
    "landed_at <= TIMESTAMP '2026-02-15 00:00:00'", "commit_ts <= TIMESTAMP '2026-02-15 00:00:00'"
)


def apply_trip_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state of every trip after applying the change log to the latest rows."""
    return changes.apply_changes(source_trips(spark, source_dir), _log(spark, source_dir))


def point_in_time_trips(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """State of every trip as it stood at `as_of`."""
    return changes.apply_changes(source_trips(spark, source_dir), _log(spark, source_dir), as_of)


TRIP_VERSION_HISTORY_SQL = f"""
SELECT trip_id, commit_id, change_type, {_VALUES}, commit_ts AS valid_from,
       lead(commit_ts) OVER (PARTITION BY trip_id ORDER BY commit_id) AS valid_to,
       lead(commit_ts) OVER (PARTITION BY trip_id ORDER BY commit_id) IS NULL AND change_type <> 'delete' AS is_current
FROM (SELECT DISTINCT * FROM trip_change_log)
"""


def trip_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every trip's versions from the change log with validity intervals."""
    return changes.version_history(_log(spark, source_dir))


CHANGE_COMMIT_SUMMARY_SQL = """
SELECT commit_id, min(commit_ts) AS commit_ts, count(*) AS rows_delivered,
       count(DISTINCT trip_id) FILTER (WHERE change_type = 'insert') AS inserts,
       count(DISTINCT trip_id) FILTER (WHERE change_type = 'update') AS updates,
       count(DISTINCT trip_id) FILTER (WHERE change_type = 'delete') AS deletes,
       count(*) FILTER (WHERE change_type IN ('update', 'delete')) = 0 AS append_only
FROM trip_change_log GROUP BY 1
"""


def change_commit_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per change-log commit: time, rows, inserts, updates, deletes, append-only flag."""
    return changes.commit_summary(_log(spark, source_dir))


APPEND_ONLY_COMMITS_SQL = """
SELECT * FROM trip_change_log c
WHERE NOT EXISTS (SELECT 1 FROM trip_change_log x WHERE x.commit_id = c.commit_id AND x.change_type <> 'insert')
"""


def append_only_commits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of change-log commits that only insert; other commits skipped whole."""
    return changes.append_only_commits(_log(spark, source_dir))
