"""A NaN fare shows in every sum that holds it; a missing landing time does not lose a trip."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tripstack.operators import changes, marts, timeseries
from tripstack.plans import jobs

DAY = dt.date(2026, 2, 10)


@pytest.fixture(scope="module")
def silver(spark, odd):
    """Silver trips of which one, picked up on a known day, has a NaN fare."""
    rows = jobs.silver_from_source(spark, odd).where("fare_amount > 0").withColumn("landed_at", F.col("landed_at"))
    picked = rows.where((F.to_date("tpep_pickup_datetime") == F.lit(DAY)) & F.col("pickup_zip").isNotNull()).limit(1)
    broken = picked.withColumn("fare_amount", F.lit(float("nan"))).withColumn("payment_type", F.lit(1)).withColumn("tip_amount", F.lit(1.0))
    return rows.union(broken).checkpoint()


def nan_rows(frame, column):
    rows = frame.collect()
    found = [r for r in rows if r[column] is not None and math.isnan(r[column])]
    assert 0 < len(found) < len(rows)
    return found


def test_sums_with_a_nan_fare_are_nan(silver):
    assert {r.level for r in nan_rows(marts.monthly_revenue_rollup(silver), "total_fare_revenue")} == {"month_zip", "month", "all"}
    assert len(nan_rows(marts.revenue_cube_vendor_payment(silver), "total_fare_revenue")) == 4
    assert {r.trip_date for r in nan_rows(marts.vendor_daily_share(silver), "revenue_share")} == {DAY}
    assert len(nan_rows(marts.tip_rate_by_zip(silver), "tip_rate")) == 1
    rolling = timeseries.rolling_revenue(silver)
    assert [r.trip_date for r in nan_rows(rolling, "day_revenue")] == [DAY]
    assert {r.trip_date for r in nan_rows(rolling, "revenue_7d")} <= {DAY + dt.timedelta(days=i) for i in range(7)}
    daily = timeseries.revenue_day_over_day(silver)
    assert [r.trip_date for r in nan_rows(daily, "revenue")] == [DAY]


def test_latest_and_earliest_rows_without_a_time(spark):
    rows = spark.createDataFrame([(1, None, "a"), (2, None, "b"), (2, 5, "c"), (2, 7, "d")], "trip_id long, landed_at int, v string")
    assert sorted(r.v for r in changes.latest_per_key(rows, "trip_id", "landed_at").collect()) == ["a", "d"]
    assert sorted(r.v for r in changes.earliest_per_key(rows, "trip_id", "landed_at").collect()) == ["a", "c"]
