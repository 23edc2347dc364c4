"""Reports that watch how complete, late and consistent the stored trips are, each `(spark, source_dir)`.

The *_SQL constants state the same reports in DuckDB SQL; the tests compare both.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstack.functions import any_nan, exact, nan_where, round_half_up, rounded_sum, trim_spaces, trip_date, upper_unicode
from tripstack.operators import changes
from tripstack.operators.lookups import with_vendor_in_force
from tripstack.operators.quality import TRIP_RULES, drop_rules, keep_passing
from tripstack.plans import sqltext as sql
from tripstack.plans.jobs import silver_from_source, source_trips
from tripstack.schema import TRIP_COLUMNS
from tripstack.sources import tables

PAYMENT_TYPES = {"CREDIT CARD": 1, "CASH": 2, "NO CHARGE": 3, "DISPUTE": 4, "UNKNOWN": 5}

_SILVER = f"silver AS (SELECT *, CAST(tpep_pickup_datetime AS DATE) AS trip_date FROM trip_records WHERE {sql.SILVER_FILTER})"

VENDOR_PAYMENT_DEFAULT_DRIFT_SQL = f"""
WITH {_SILVER}, named AS (
  SELECT vendor_id, CASE upper(trim(default_payment_type, ' ')) WHEN 'CREDIT CARD' THEN 1 WHEN 'CASH' THEN 2 WHEN 'NO CHARGE' THEN 3
    WHEN 'DISPUTE' THEN 4 WHEN 'UNKNOWN' THEN 5 END AS kind FROM vendor_master WHERE vendor_id IS NOT NULL),
defaults AS (SELECT vendor_id, list_sort(list(DISTINCT kind)) AS kinds FROM named WHERE kind IS NOT NULL GROUP BY 1)
SELECT vendor_id, kinds, count(*), count(*) FILTER (WHERE NOT list_contains(kinds, payment_type)),
       count(*) FILTER (WHERE NOT list_contains(kinds, payment_type)) / count(*)
FROM silver JOIN defaults USING (vendor_id) WHERE payment_type IS NOT NULL GROUP BY 1, 2
"""


def vendor_payment_default_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vendor: the share of its silver trips paid in another way than the lookup's default."""
    kinds = F.create_map(*[F.lit(x) for pair in PAYMENT_TYPES.items() for x in pair])
    lookup = tables.read_table(spark, source_dir, tables.VENDOR_MASTER).where("vendor_id is not null")
    named = lookup.select("vendor_id", kinds[upper_unicode(trim_spaces("default_payment_type"))].alias("kind")).where("kind is not null")
    defaults = named.groupBy("vendor_id").agg(F.sort_array(F.collect_set("kind")).alias("default_payment_types"))
    paid = silver_from_source(spark, source_dir).where("payment_type is not null").groupBy("vendor_id", "payment_type").agg(F.count(F.lit(1)).alias("n"))
    differs = ~F.array_contains("default_payment_types", F.col("payment_type"))
    counted = paid.join(defaults, "vendor_id").groupBy("vendor_id", "default_payment_types").agg(
        F.sum("n").alias("trips"), F.sum(F.when(differs, F.col("n")).otherwise(0)).alias("differing_trips")
    )
    return counted.withColumn("drift_share", F.col("differing_trips") / F.col("trips"))


SILVER_TRIP_QUARANTINE_BY_DAY_SQL = f"""
SELECT CAST(tpep_pickup_datetime AS DATE), 'valid_trip_distance', count(*) FILTER (WHERE NOT coalesce(trip_distance > 0, false)),
       CAST(round(sum({sql.dec('fare_amount')}) FILTER (WHERE NOT coalesce(trip_distance > 0, false)), 2) AS DOUBLE) FROM trip_records GROUP BY 1
UNION ALL
SELECT CAST(tpep_pickup_datetime AS DATE), 'valid_fare_amount', count(*) FILTER (WHERE NOT coalesce(fare_amount >= 0, false)),
       CAST(round(sum({sql.dec('fare_amount')}) FILTER (WHERE NOT coalesce(fare_amount >= 0, false)), 2) AS DOUBLE) FROM trip_records GROUP BY 1
"""


def silver_trip_quarantine_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup day and drop rule: the rows that fail it and their fare."""
    rules = drop_rules(TRIP_RULES)
    dated = source_trips(spark, source_dir).withColumn("trip_date", trip_date("tpep_pickup_datetime"))
    wide = dated.groupBy("trip_date").agg(
        *[F.count_if(~r.passed()).alias(f"{r.name}_rows") for r in rules],
        *[rounded_sum(F.when(~r.passed(), F.col("fare_amount"))).alias(f"{r.name}_fare") for r in rules],
    )
    rows = [F.struct(F.lit(r.name).alias("rule"), F.col(f"{r.name}_rows").alias("quarantined_rows"), F.col(f"{r.name}_fare").alias("total_fare")) for r in rules]
    return wide.select("trip_date", F.inline(F.array(*rows)))


TRIP_VENDOR_AS_OF_PICKUP_SQL = f"""
WITH {_SILVER}, numbered AS (SELECT row_number() OVER () AS n, * FROM silver)
SELECT trip_id, landed_at, s.vendor_id, tpep_pickup_datetime, version_id, trim(vendor_name, ' ')
FROM numbered s LEFT JOIN vendor_history h ON h.vendor_id = s.vendor_id AND valid_from <= tpep_pickup_datetime
  AND (valid_to IS NULL OR tpep_pickup_datetime < valid_to)
QUALIFY row_number() OVER (PARTITION BY n ORDER BY valid_from DESC, version_id DESC) = 1
"""


def trip_vendor_as_of_pickup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every silver trip with the vendor name in force at its pickup."""
    trips = silver_from_source(spark, source_dir).select("trip_id", "landed_at", "vendor_id", "tpep_pickup_datetime")
    joined = with_vendor_in_force(trips, tables.read_table(spark, source_dir, tables.VENDOR_HISTORY))
    return joined.select(*trips.columns, F.col("held.version_id").alias("version_id"), F.col("held.name").alias("vendor_name_clean"))


REVENUE_COMPLETENESS_BY_DAY_SQL = f"""
WITH {_SILVER}, landed AS (
  SELECT trip_date, CAST(landed_at AS DATE) - trip_date AS days_after, count(*) AS n, sum({sql.dec('fare_amount')}) AS fare
  FROM silver WHERE trip_date IS NOT NULL GROUP BY 1, 2)
SELECT trip_date, days_after, sum(n) OVER w, CAST(round(sum(fare) OVER w, 2) AS DOUBLE),
       CAST(sum(fare) OVER w AS DOUBLE) / nullif(CAST(sum(fare) OVER (PARTITION BY trip_date) AS DOUBLE), 0)
FROM landed WINDOW w AS (PARTITION BY trip_date ORDER BY days_after)
"""


def revenue_completeness_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup day and days until landing: the trips and revenue known by then."""
    silver = silver_from_source(spark, source_dir).withColumn("trip_date", trip_date("tpep_pickup_datetime")).where("trip_date is not null")
    landed = silver.groupBy("trip_date", F.datediff(trip_date("landed_at"), "trip_date").alias("days_after")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(exact("fare_amount")).alias("fare"), any_nan("fare_amount").alias("nan")
    )
    so_far = Window.partitionBy("trip_date").orderBy("days_after")
    fare, total = F.sum("fare").over(so_far), F.sum("fare").over(Window.partitionBy("trip_date")).cast("double")
    return landed.select(
        "trip_date", "days_after", F.sum("n").over(so_far).alias("trips_so_far"), nan_where(F.bool_or("nan").over(so_far), round_half_up(fare)).alias("revenue_so_far"),
        nan_where(F.bool_or("nan").over(Window.partitionBy("trip_date")), F.when(total != 0, fare.cast("double") / total)).alias("revenue_share"),
    )


SKIPPED_COMMIT_IMPACT_BY_DAY_SQL = f"""
WITH loaded AS (SELECT * FROM trip_change_log WHERE commit_id NOT IN (SELECT commit_id FROM trip_change_log WHERE change_type <> 'insert')),
latest AS (SELECT * FROM trip_change_log WHERE trip_id IN (SELECT trip_id FROM trip_change_log WHERE change_type = 'insert')
           QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY commit_id DESC) = 1),
sides AS (SELECT 1 AS loaded, tpep_pickup_datetime, trip_distance, fare_amount FROM loaded
          UNION ALL SELECT 0, tpep_pickup_datetime, trip_distance, fare_amount FROM latest WHERE change_type <> 'delete')
SELECT CAST(tpep_pickup_datetime AS DATE), count(*) FILTER (WHERE loaded = 1), count(*) FILTER (WHERE loaded = 0),
       CAST(round(sum({sql.dec('fare_amount')}) FILTER (WHERE loaded = 1), 2) AS DOUBLE), CAST(round(sum({sql.dec('fare_amount')}) FILTER (WHERE loaded = 0), 2) AS DOUBLE)
FROM sides WHERE {sql.SILVER_FILTER} GROUP BY 1
"""


def skipped_commit_impact_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup day: trips and revenue as loaded from append-only commits, and as they stand now."""
    log = tables.read_table(spark, source_dir, tables.TRIP_CHANGE_LOG).select("commit_id", "change_type", "trip_id", "tpep_pickup_datetime", "trip_distance", "fare_amount")
    values = F.struct("change_type", "tpep_pickup_datetime", "trip_distance", "fare_amount")
    latest = log.groupBy("trip_id").agg(F.max_by(values, "commit_id").alias("v"), F.bool_or(F.col("change_type") == "insert").alias("inserted"))
    current = latest.where("inserted and v.change_type <> 'delete'").select("v.*")
    columns = ["tpep_pickup_datetime", "trip_distance", "fare_amount"]
    sides = changes.append_only_commits(log).select(*columns, F.lit(True).alias("loaded")).union(current.select(*columns, F.lit(False)))
    kept = keep_passing(sides.withColumn("tpep_dropoff_datetime", F.col("tpep_pickup_datetime")), TRIP_RULES)
    fare = F.col("fare_amount")
    return kept.groupBy(trip_date("tpep_pickup_datetime").alias("trip_date")).agg(
        F.count_if("loaded").alias("loaded_trips"), F.count_if(~F.col("loaded")).alias("current_trips"),
        rounded_sum(F.when(F.col("loaded"), fare)).alias("loaded_revenue"), rounded_sum(F.when(~F.col("loaded"), fare)).alias("current_revenue"),
    )


PEAK_TRIPS_UNDER_WAY_SQL = f"""
WITH {_SILVER}, trips AS (SELECT tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b FROM silver WHERE b > a),
days AS (SELECT unnest(generate_series(date_trunc('day', min(a)), date_trunc('day', max(b)), INTERVAL 1 DAY)) AS t FROM trips),
steps AS (SELECT t, sum(d) AS d FROM (SELECT a AS t, 1 AS d FROM trips UNION ALL SELECT b, -1 FROM trips UNION ALL SELECT t, 0 FROM days) GROUP BY 1),
levels AS (SELECT t, sum(d) OVER (ORDER BY t) AS n FROM steps)
SELECT CAST(t AS DATE), CAST(max(n) AS BIGINT), arg_min(t, (-n, t)) FROM levels GROUP BY 1 HAVING max(n) > 0
"""


def peak_trips_under_way(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per calendar day: the most trips under way at one moment, and when that was first so.

    Starts and ends are counted per moment, then summed within each hour on top of
    the number under way when the hour began, so no task holds more than an hour.
    """
    trips = silver_from_source(spark, source_dir).where("tpep_dropoff_datetime > tpep_pickup_datetime").select(F.col("tpep_pickup_datetime").alias("a"), F.col("tpep_dropoff_datetime").alias("b"))
    steps = trips.select(F.inline(F.array(F.struct(F.col("a").alias("t"), F.lit(1).alias("d")), F.struct(F.col("b").alias("t"), F.lit(-1).alias("d")))))
    days = trips.agg(F.min(trip_date("a")).alias("low"), F.max(trip_date("b")).alias("high")).where("low is not null")
    midnights = days.select(F.explode(F.sequence("low", "high")).alias("day")).select(F.col("day").cast("timestamp_ntz").alias("t"), F.lit(0).alias("d"))
    moments = steps.union(midnights).groupBy("t").agg(F.sum("d").alias("d")).withColumn("hour", F.date_trunc("hour", "t"))
    hours = moments.groupBy("hour").agg(F.sum("d").alias("change"))
    before = hours.select("hour", (F.sum("change").over(Window.orderBy("hour")) - F.col("change")).alias("before"))
    level = F.col("before") + F.sum("d").over(Window.partitionBy("hour").orderBy("t"))
    levels = moments.join(before, "hour").select("t", level.alias("n"))
    peaks = levels.groupBy(trip_date("t").alias("service_date")).agg(F.max("n").alias("peak_trips"), F.min_by("t", F.struct(-F.col("n"), "t")).alias("peak_at"))
    return peaks.where("peak_trips > 0")


SOURCE_COLUMN_PROFILE_BY_DAY_SQL = " UNION ALL ".join(
    f"SELECT CAST(landed_at AS DATE), '{c}', count(*), count(*) - count({c}), count(DISTINCT {c}) FROM trip_records GROUP BY 1"
    for c in TRIP_COLUMNS if c != "landed_at"
)


def source_column_profile_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing day and source column: rows, nulls and distinct values, to spot a field that was emptied or froze.

    Equal values are counted together before they are shuffled, so a frozen or empty
    column costs little.  Each column is read and counted by itself, so a task never
    holds the values of more than one.
    """
    trips = source_trips(spark, source_dir)
    return reduce(DataFrame.union, [_column_profile(trips, c) for c in trips.columns if c != "landed_at"])


def _column_profile(trips: DataFrame, column: str) -> DataFrame:
    # Days are numbers until the end: results grouped by the same column would be joined up in one task, with the memory of all.
    values = trips.groupBy(F.unix_date(trip_date("landed_at")).alias("day"), F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    days = values.groupBy("day").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_rows"), F.count("value").alias("distinct_values")
    )
    return days.select(F.date_from_unix_date("day").alias("landed_date"), F.lit(column).alias("column_name"), "rows", "null_rows", "distinct_values")


ZIP_CAB_BALANCE_BY_HOUR_SQL = f"""
WITH {_SILVER}, moves AS (
  SELECT date_trunc('hour', tpep_pickup_datetime) AS hour, pickup_zip AS zip, 1 AS departed, 0 AS arrived FROM silver
  UNION ALL SELECT date_trunc('hour', tpep_dropoff_datetime), dropoff_zip, 0, 1 FROM silver),
hours AS (SELECT hour, zip, sum(departed) AS d, sum(arrived) AS a FROM moves WHERE hour IS NOT NULL AND zip IS NOT NULL GROUP BY 1, 2)
SELECT hour, zip, CAST(d AS BIGINT), CAST(a AS BIGINT), CAST(sum(a - d) OVER (PARTITION BY zip, CAST(hour AS DATE) ORDER BY hour) AS BIGINT) FROM hours
"""


def zip_cab_balance_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per clock hour and zip: trips that left and arrived, and how many more cabs came than went since midnight."""
    sides = [("tpep_pickup_datetime", "pickup_zip", 0), ("tpep_dropoff_datetime", "dropoff_zip", 1)]
    moves = F.inline(F.array(*[
        F.struct(F.date_trunc("hour", at).cast("timestamp_ntz").alias("hour"), F.col(place).alias("zip"), F.lit(arrived).alias("arrived")) for at, place, arrived in sides
    ]))
    hours = silver_from_source(spark, source_dir).select(moves).where("hour is not null and zip is not null").groupBy("hour", "zip").agg(
        F.count_if(F.col("arrived") == 0).alias("departures"), F.count_if(F.col("arrived") == 1).alias("arrivals")
    )
    since_midnight = Window.partitionBy("zip", trip_date("hour")).orderBy("hour")
    return hours.withColumn("day_balance", F.sum(F.col("arrivals") - F.col("departures")).over(since_midnight))
