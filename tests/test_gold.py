from tests.oracle import assert_same_rows, duck, rows_of
from tripstack.plans import jobs


def test_gold_revenue_matches_sql(spark, sf001):
    df = jobs.gold_revenue_by_day_zip(spark, sf001)
    assert df.columns == ["trip_date", "pickup_zip", "total_trips", "avg_distance_miles", "total_fare_revenue"]
    assert_same_rows(rows_of(df), duck(sf001, jobs.GOLD_REVENUE_BY_DAY_ZIP_SQL))


def test_gold_daily_matches_sql(spark, sf001):
    df = jobs.gold_daily_trip_summary(spark, sf001)
    assert_same_rows(rows_of(df), duck(sf001, jobs.GOLD_DAILY_TRIP_SUMMARY_SQL))


def test_gold_order_newest_day_first(spark, sf001):
    rows = jobs.gold_revenue_by_day_zip(spark, sf001).collect()
    dates = [r.trip_date for r in rows]
    non_null = [d for d in dates if d is not None]
    assert non_null == sorted(non_null, reverse=True)
    assert all(d is None for d in dates[len(non_null):])
    for a, b in zip(rows, rows[1:]):
        if a.trip_date == b.trip_date:
            assert a.total_fare_revenue >= b.total_fare_revenue


def test_expectation_report_matches_sql(spark, sf001):
    df = jobs.expectation_report(spark, sf001)
    assert_same_rows(rows_of(df), duck(sf001, jobs.EXPECTATION_REPORT_SQL))
