"""Hand-computed trips pinning the silver rules, durations, rounding and gold groups."""

import datetime as dt

import pytest

from tripstack.operators.quality import TRIP_RULES, expectation_counts
from tripstack.plans import layers

D = dt.datetime


def _t(h, m, s=0, us=0, day=1):
    return D(2024, 1, day, h, m, s, us)


EDGE = [
    (1, _t(10, 0), _t(10, 15, 30), 2.0, 10.0, 10001),
    (2, _t(10, 0), _t(10, 15, 30), 2.0, 10.0, 10001),
    (3, _t(11, 0), _t(11, 10), 0.0, 5.0, 10001),
    (4, _t(11, 0), _t(11, 10), 1.0, 0.0, 10002),
    (5, _t(11, 0), _t(11, 10), -1.0, -0.01, 10001),
    (6, _t(11, 0), _t(11, 10), None, 5.0, 10001),
    (7, None, _t(12, 0), 3.0, 7.0, 10001),
    (8, _t(12, 0), None, 3.0, 8.0, None),
    (9, _t(13, 0), _t(12, 58), 1.01, 4.0, 10002),
    (10, _t(14, 0, 0, 900000), _t(14, 0, 1, 100000), 0.5, 3.0, 10001),
    (11, _t(23, 50), _t(0, 10, day=2), 5.5, 20.0, 10001),
]
SCHEMA = "trip_id bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, trip_distance double, fare_amount double, pickup_zip int"


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(EDGE, SCHEMA)


def test_silver_keeps_and_drops(edge):
    silver = {r.trip_id: r.trip_duration_minutes for r in layers.silver_trips(edge).collect()}
    assert sorted(silver) == [1, 2, 4, 7, 8, 9, 10, 11]
    assert silver[1] == 15.5 and silver[4] == 10.0 and silver[7] is None and silver[8] is None
    assert silver[9] == -2.0 and silver[10] == 0.02 and silver[11] == 20.0


def test_rule_counts(edge):
    got = {r.rule: (r.passed, r.failed) for r in expectation_counts(edge, TRIP_RULES).collect()}
    assert got == {"valid_pickup_dropoff": (9, 2), "valid_trip_distance": (8, 3), "valid_fare_amount": (10, 1)}


def test_gold_daily(edge):
    rows = [tuple(r) for r in layers.gold_daily_summary(layers.silver_trips(edge)).collect()]
    assert rows == [(dt.date(2024, 1, 1), 7, 9.84, 55.0), (None, 1, None, 7.0)]


def test_gold_revenue(edge):
    rows = [tuple(r) for r in layers.gold_revenue(layers.silver_trips(edge)).collect()]
    assert rows == [
        (dt.date(2024, 1, 1), 10001, 4, 2.5, 43.0),
        (dt.date(2024, 1, 1), None, 1, 3.0, 8.0),
        (dt.date(2024, 1, 1), 10002, 2, 1.01, 4.0),
        (None, 10001, 1, 3.0, 7.0),
    ]


def test_vendor_cleaning(spark):
    # Made-up vendor rows for the test: padding, tab, no-break space, ß and dotless ı.
    rows = [(1, "  Acme Cabs ", "ab\u00df", "Cash"), (2, "\tTab Co\u00a0 ", "\u0131nc", None), (None, "Nobody", "x", None), (3, "   ", None, None)]
    df = spark.createDataFrame(rows, "vendor_id bigint, vendor_name string, vendor_code string, default_payment_type string")
    got = {r.vendor_id: (r.vendor_name_clean, r.vendor_code_upper) for r in layers.silver_vendors(layers.bronze_vendors(df)).collect()}
    assert got == {1: ("Acme Cabs", "ABSS"), 2: ("\tTab Co\u00a0", "INC"), 3: ("", None)}


def test_double_arithmetic_option(edge):
    from tripstack.operators import summaries

    silver = layers.silver_trips(edge)
    exact = {r.trip_date: r.total_trips for r in summaries.daily_trip_summary(silver).collect()}
    fast = {r.trip_date: r.total_trips for r in summaries.daily_trip_summary(silver, exact_values=False).collect()}
    assert exact == fast
    # The mean 1.005 sits on a rounding tie; in double arithmetic it may land on either side.
    means = {r.pickup_zip: r.avg_distance_miles for r in summaries.revenue_by_day_zip(silver, exact_values=False).collect() if r.trip_date}
    assert means[10002] in (1.0, 1.01)
