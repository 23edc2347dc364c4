"""Physical plans: drop rules reach the scan, only needed columns are read,
and no report runs Python per row."""

from __future__ import annotations

import inspect
import re

import pytest

from tripstack.plans import jobs, monitoring, reports


def _plan(df) -> str:
    """The formatted physical plan, as `df.explain("formatted")` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_silver_rules_are_pushed_to_the_scan(spark, sf0001):
    plan = _plan(jobs.gold_revenue_by_day_zip(spark, sf0001))
    assert "GreaterThan(trip_distance,0.0)" in plan
    assert "GreaterThanOrEqual(fare_amount,0.0)" in plan


def test_gold_scan_reads_four_columns(spark, sf0001):
    plan = _plan(jobs.gold_revenue_by_day_zip(spark, sf0001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == sorted(
        ["tpep_pickup_datetime", "trip_distance", "pickup_zip", "fare_amount"]
    )


def test_partial_aggregation_before_shuffle(spark, sf0001):
    plan = _plan(jobs.gold_daily_trip_summary(spark, sf0001))
    assert "partial_count" in plan and "partial_sum" in plan


def test_column_profile_counts_each_column_by_itself(spark, tmp_path):
    rows = [(1, 0.0, "a", True), (2, -0.0, "A", True), (3, float("nan"), "", True), (3, float("nan"), None, True), (None, None, "a", False)]
    spark.createDataFrame(rows, "trip_id bigint, fare_amount double, flag string, early boolean").selectExpr(
        "trip_id", "fare_amount", "flag", "cast(null as int) zip", "if(early, timestamp_ntz'2026-01-01 23:59:59.999999', timestamp_ntz'2026-01-02 00:00:00') landed_at"
    ).write.parquet(f"{tmp_path}/trip_records.parquet")
    profile = monitoring.source_column_profile_by_day(spark, str(tmp_path))
    assert {(r.landed_date.day, *r[1:]) for r in profile.collect()} == {
        (1, "trip_id", 4, 0, 3), (1, "fare_amount", 4, 0, 2), (1, "flag", 4, 1, 3), (1, "zip", 4, 4, 0),
        (2, "trip_id", 1, 1, 0), (2, "fare_amount", 1, 1, 0), (2, "flag", 1, 0, 1), (2, "zip", 1, 1, 0),
    }
    read = re.findall(r"ReadSchema: struct<([^>]*)>", _plan(profile))
    assert len(read) == 4 and all(schema.count(":") == 2 for schema in read)


REPORTS = [
    (name, fn)
    for mod in (jobs, reports)
    for name, fn in inspect.getmembers(mod, inspect.isfunction)
    if fn.__module__ == mod.__name__ and not name.startswith("_") and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
]


@pytest.mark.parametrize("name", [n for n, _ in REPORTS])
def test_no_python_in_report_plans(spark, sf0001, name):
    fn = dict(REPORTS)[name]
    plan = _plan(fn(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
