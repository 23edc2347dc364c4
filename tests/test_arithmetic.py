"""Sums, means and deviations on values where plain arithmetic goes wrong."""

import datetime as dt

from tripstack.operators import checks, marts, summaries, timeseries

TRIPS = "tpep_pickup_datetime timestamp_ntz, pickup_zip int, trip_distance double, trip_duration_minutes double, fare_amount double"
DAY = dt.datetime(2026, 1, 1, 12)


def test_component_sum_keeps_all_digits(spark):
    parts = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge"]
    row = [1, DAY, 9.0, 1.23456789, *[0.0] * 6]
    frame = spark.createDataFrame([row], "trip_id long, landed_at timestamp_ntz, total_amount double, " + ", ".join(f"{p} double" for p in parts))
    assert checks.amount_consistency(frame).first().component_sum == 1.23456789


def test_equal_days_have_no_deviation(spark):
    rows = [(DAY + dt.timedelta(days=i), 1, 1.0, 1.0, 100.1 if i < 28 else 100.2) for i in range(29)]
    last = timeseries.daily_revenue_anomalies(spark.createDataFrame(rows, TRIPS)).collect()[-1]
    assert (last.trailing_std, last.z_score, last.flagged) == (0.0, None, False)


def test_nan_reaches_means_and_sums_alike(spark):
    rows = [(DAY, 1, 2.0, 1.0, 1.005), (DAY, 1, float("nan"), 1.0, 1.0), (DAY, 2, 3.0, 1.0, 1.005)]
    trips = spark.createDataFrame(rows, TRIPS)
    by_zip = {r.pickup_zip: (str(r.avg_distance_miles), r.total_fare_revenue) for r in summaries.revenue_by_day_zip(trips).collect()}
    assert by_zip == {1: ("nan", 2.01), 2: ("3.0", 1.01)}
    zones = spark.createDataFrame([(1, "A"), (2, "B")], "zip int, borough string")
    by_borough = {r.borough: (str(r.avg_distance_miles), r.total_fare_revenue) for r in marts.revenue_by_borough(trips, zones).collect()}
    assert by_borough == {"A": ("nan", 2.01), "B": ("3.0", 1.01)}
