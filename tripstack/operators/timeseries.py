"""Calendar and time-series reports: rolling sums, day-over-day changes,
anomaly scores, gap-free calendars and activity sessions.

Trailing windows over days are computed by letting each day contribute to
the days that follow it (explode of a short date sequence, then a grouped
sum), so no step puts the whole calendar into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstack.functions import any_nan, exact, nan_where, round_half_up, rounded_mean, rounded_sum, trip_date
from tripstack.plans.environment import ensure_checkpoint_dir

MICROS_PER_MINUTE = 60_000_000


def small_table(df: DataFrame) -> DataFrame:
    """Materialise a small aggregate that a plan uses several times.

    Each use would otherwise re-run the scan and aggregation over the trips
    (differently pruned uses do not share an exchange).  The aggregate (one
    row per day, or per zip, day and hour) is written once with `checkpoint()` to the shared
    checkpoint folder, which also cuts its lineage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def daily_pieces(silver: DataFrame) -> DataFrame:
    """Per non-null pickup day: trips, the exact fare sum, and whether any fare is NaN."""
    return (
        silver.withColumn("trip_date", trip_date("tpep_pickup_datetime"))
        .filter(F.col("trip_date").isNotNull())
        .groupBy("trip_date")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum(exact("fare_amount")).alias("fare"), any_nan("fare_amount").alias("nan"))
    )


def rolling_revenue(silver: DataFrame, days: int = 7) -> DataFrame:
    """Per day: its revenue, and revenue and trips over the `days` days ending on it.

    One pass: each day contributes to itself (offset 0) and the following
    days; a grouped sum per target day gives the trailing totals, and the
    offset-0 part gives the day's own revenue, so no join or second scan.
    """
    daily = daily_pieces(silver)
    spread = daily.select(
        F.posexplode(F.sequence("trip_date", F.date_add("trip_date", days - 1))).alias("offset", "target"), "trips", "fare", "nan"
    )
    own = F.col("offset") == 0
    return (
        spread.groupBy("target")
        .agg(
            F.max(own.cast("int")).alias("occurs"),
            F.sum(F.when(own, F.col("fare"))).alias("day_fare"),
            F.bool_or(own & F.col("nan")).alias("day_nan"),
            F.sum("fare").alias("fare_w"),
            F.bool_or("nan").alias("nan_w"),
            F.sum("trips").alias("trips_w"),
        )
        .filter(F.col("occurs") == 1)
        .select(
            F.col("target").alias("trip_date"),
            nan_where("day_nan", round_half_up("day_fare")).alias("day_revenue"),
            nan_where("nan_w", round_half_up("fare_w")).alias(f"revenue_{days}d"),
            F.col("trips_w").alias(f"trips_{days}d"),
        )
    )


def revenue_day_over_day(silver: DataFrame) -> DataFrame:
    """Per zip and day: revenue and its change from the same zip's previous day.

    One pass: each (zip, day) revenue is emitted for its own day and, as the
    previous day's revenue, for the next day; one grouping pairs them, so the
    trips are scanned and aggregated once.
    """
    cur = (
        silver.withColumn("trip_date", trip_date("tpep_pickup_datetime"))
        .filter(F.col("trip_date").isNotNull() & F.col("pickup_zip").isNotNull())
        .groupBy("pickup_zip", "trip_date")
        .agg(F.struct(F.round(F.sum(exact("fare_amount")), 2).alias("sum"), any_nan("fare_amount").alias("nan")).alias("rev"))
    )
    none = F.lit(None).cast(cur.schema["rev"].dataType)
    both = cur.select(
        "pickup_zip",
        F.inline(
            F.array(
                F.struct(F.col("trip_date").alias("day"), F.col("rev").alias("rev"), none.alias("prev_rev")),
                F.struct(F.date_add("trip_date", 1).alias("day"), none.alias("rev"), F.col("rev").alias("prev_rev")),
            )
        ),
    )
    paired = both.groupBy("pickup_zip", "day").agg(F.max("rev").alias("rev"), F.max("prev_rev").alias("prev_rev")).filter(F.col("rev.sum").isNotNull() | F.col("rev.nan"))
    return paired.select(
        "pickup_zip",
        F.col("day").alias("trip_date"),
        nan_where("rev.nan", F.col("rev.sum").cast("double")).alias("revenue"),
        nan_where("prev_rev.nan", F.col("prev_rev.sum").cast("double")).alias("prev_revenue"),
        F.when(F.col("prev_rev").isNotNull(), nan_where(F.col("rev.nan") | F.col("prev_rev.nan"), round_half_up(F.col("rev.sum") - F.col("prev_rev.sum")))).alias("change"),
    )


def daily_revenue_anomalies(silver: DataFrame, days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose revenue lies more than `threshold` population standard
    deviations from the `days` preceding calendar days (missing days count 0).

    A day is scored once `days` full days precede it since the first day.
    The deviation is taken in two passes (mean first) for accuracy.
    """
    daily = small_table(daily_pieces(silver).select("trip_date", F.col("fare").cast("double").alias("revenue")))
    first = daily.agg(F.min("trip_date")).scalar()
    contrib = daily.select(
        F.explode(F.sequence(F.date_add("trip_date", 1), F.date_add("trip_date", days))).alias("target"),
        F.col("revenue").alias("x"),
    )
    mean = contrib.groupBy("target").agg((F.sum("x") / F.lit(float(days))).alias("trailing_mean"), F.count(F.lit(1)).alias("k"), (F.max("x") == F.min("x")).alias("equal"))
    dev = (
        contrib.join(mean, "target")
        .groupBy("target", "trailing_mean", "k", "equal")
        .agg(F.sum((F.col("x") - F.col("trailing_mean")) ** 2).alias("ss"))
    )
    # Equal values deviate by nothing, which rounding in the mean would hide.
    level = F.col("equal") & (F.col("k") == days)
    var = F.when(level, 0.0).otherwise((F.col("ss") + (F.lit(days) - F.col("k")) * F.col("trailing_mean") ** 2) / F.lit(float(days)))
    stats = dev.select(F.col("target").alias("trip_date"), "trailing_mean", F.sqrt(var).alias("trailing_std"))
    scored = (
        daily.filter(F.datediff("trip_date", first) >= days)
        .join(stats, "trip_date", "left")
        .withColumns(
            {
                "trailing_mean": F.coalesce("trailing_mean", F.lit(0.0)),
                "trailing_std": F.coalesce("trailing_std", F.lit(0.0)),
            }
        )
    )
    z = F.when(F.col("trailing_std") != 0, (F.col("revenue") - F.col("trailing_mean")) / F.col("trailing_std"))
    return scored.withColumn("z_score", z).withColumn(
        "flagged", F.coalesce(F.abs("z_score") > F.lit(threshold), F.lit(False))
    ).select("trip_date", "revenue", "trailing_mean", "trailing_std", "z_score", "flagged")


def daily_summary_calendar(silver: DataFrame) -> DataFrame:
    """The daily operations summary on every calendar day between the first and
    last trip day (zeros on empty days), plus the null-date row if any."""
    dated = silver.withColumn("trip_date", trip_date("tpep_pickup_datetime"))
    summary = small_table(
        dated.groupBy("trip_date").agg(
            F.count(F.lit(1)).alias("total_trips"),
            rounded_mean("trip_duration_minutes").alias("avg_duration_minutes"),
            rounded_sum("fare_amount").alias("total_fare_revenue"),
        )
    )
    calendar = (
        summary.filter(F.col("trip_date").isNotNull())
        .agg(F.min("trip_date").alias("lo"), F.max("trip_date").alias("hi"))
        .filter(F.col("lo").isNotNull())
        .select(F.explode(F.sequence("lo", "hi")).alias("trip_date"))
    )
    filled = calendar.join(summary, "trip_date", "left").select(
        "trip_date",
        F.coalesce("total_trips", F.lit(0)).cast("bigint").alias("total_trips"),
        "avg_duration_minutes",
        F.coalesce("total_fare_revenue", F.lit(0.0)).alias("total_fare_revenue"),
    )
    return filled.unionByName(summary.filter(F.col("trip_date").isNull()))


def activity_sessions(
    silver: DataFrame, gap_minutes: int = 15, key: str = "pickup_zip", time: str = "tpep_pickup_datetime"
) -> DataFrame:
    """Runs of events per key separated by gaps of at most `gap_minutes`.

    Two levels keep a hot key from landing in one task: sessions are first
    cut inside (key, hour) buckets, then chained across buckets per key,
    where only the much smaller per-bucket sessions are ordered.
    """
    gap = F.lit(gap_minutes * MICROS_PER_MINUTE)
    points = (
        silver.filter(F.col(time).isNotNull() & F.col(key).isNotNull())
        .groupBy(key, time)
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("bucket", F.floor(F.unix_timestamp(F.col(time)) / 3600))
    )
    w1 = Window.partitionBy(key, "bucket").orderBy(time)
    prev = F.lag(time).over(w1)
    starts = F.when(prev.isNull() | (F.timestamp_diff("MICROSECOND", prev, F.col(time)) > gap), 1).otherwise(0)
    local = (
        points.withColumn("new", starts)
        .withColumn("local_id", F.sum("new").over(w1.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(key, "bucket", "local_id")
        .agg(F.min(time).alias("s"), F.max(time).alias("e"), F.sum("n").alias("n"))
    )
    w2 = Window.partitionBy(key).orderBy("s")
    prev_end = F.lag("e").over(w2)
    chain = F.when(prev_end.isNull() | (F.timestamp_diff("MICROSECOND", prev_end, F.col("s")) > gap), 1).otherwise(0)
    return (
        local.withColumn("new", chain)
        .withColumn("session", F.sum("new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(key, "session")
        .agg(F.min("s").alias("session_start"), F.max("e").alias("session_end"), F.sum("n").cast("bigint").alias("trips"))
        .drop("session")
    )
