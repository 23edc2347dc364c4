"""Each report equals its reference SQL, on regular and on odd (dirty) tables."""

import pytest

from tests.oracle import assert_same_rows, duck, rows_of
from tripstack.plans import jobs, monitoring, reports, trip_facts

CASES = {
    "gold_revenue_by_day_zip": (jobs.gold_revenue_by_day_zip, jobs.GOLD_REVENUE_BY_DAY_ZIP_SQL),
    "gold_daily_trip_summary": (jobs.gold_daily_trip_summary, jobs.GOLD_DAILY_TRIP_SUMMARY_SQL),
    "expectation_report": (jobs.expectation_report, jobs.EXPECTATION_REPORT_SQL),
    "gold_revenue_by_vendor": (reports.gold_revenue_by_vendor, reports.GOLD_REVENUE_BY_VENDOR_SQL),
    "gold_revenue_by_borough": (reports.gold_revenue_by_borough, reports.GOLD_REVENUE_BY_BOROUGH_SQL),
    "vendor_unmatched_trips": (reports.vendor_unmatched_trips, reports.VENDOR_UNMATCHED_TRIPS_SQL),
    "vendor_master_conflicts": (reports.vendor_master_conflicts, reports.VENDOR_MASTER_CONFLICTS_SQL),
    "hourly_zip_demand": (reports.hourly_zip_demand, reports.HOURLY_ZIP_DEMAND_SQL),
    "weekday_hour_demand": (reports.weekday_hour_demand, reports.WEEKDAY_HOUR_DEMAND_SQL),
    "od_flow_daily": (reports.od_flow_daily, reports.OD_FLOW_DAILY_SQL),
    "top_routes": (reports.top_routes, reports.TOP_ROUTES_SQL),
    "top_zips_by_revenue_per_day": (reports.top_zips_by_revenue_per_day, reports.TOP_ZIPS_BY_REVENUE_PER_DAY_SQL),
    "payment_mix_by_day": (reports.payment_mix_by_day, reports.PAYMENT_MIX_BY_DAY_SQL),
    "monthly_revenue_rollup": (reports.monthly_revenue_rollup, reports.MONTHLY_REVENUE_ROLLUP_SQL),
    "revenue_cube_vendor_payment": (reports.revenue_cube_vendor_payment, reports.REVENUE_CUBE_VENDOR_PAYMENT_SQL),
    "route_travel_times": (reports.route_travel_times, reports.ROUTE_TRAVEL_TIMES_SQL),
    "vendor_daily_share": (reports.vendor_daily_share, reports.VENDOR_DAILY_SHARE_SQL),
    "gold_revision_diff": (reports.gold_revision_diff, reports.GOLD_REVISION_DIFF_SQL),
    "tip_rate_by_zip": (reports.tip_rate_by_zip, reports.TIP_RATE_BY_ZIP_SQL),
    "rolling_7day_revenue": (reports.rolling_7day_revenue, reports.ROLLING_7DAY_REVENUE_SQL),
    "revenue_day_over_day": (reports.revenue_day_over_day, reports.REVENUE_DAY_OVER_DAY_SQL),
    "daily_summary_calendar": (reports.daily_summary_calendar, reports.DAILY_SUMMARY_CALENDAR_SQL),
    "fare_per_mile_outliers": (reports.fare_per_mile_outliers, reports.FARE_PER_MILE_OUTLIERS_SQL),
    "duration_percentiles_exact": (reports.duration_percentiles_exact, reports.DURATION_PERCENTILES_EXACT_SQL),
    "amount_consistency_check": (reports.amount_consistency_check, reports.AMOUNT_CONSISTENCY_CHECK_SQL),
    "speed_anomalies": (reports.speed_anomalies, reports.SPEED_ANOMALIES_SQL),
    "expectation_report_by_day": (reports.expectation_report_by_day, reports.EXPECTATION_REPORT_BY_DAY_SQL),
    "late_arrival_report": (reports.late_arrival_report, reports.LATE_ARRIVAL_REPORT_SQL),
    "duplicate_delivery_report": (reports.duplicate_delivery_report, reports.DUPLICATE_DELIVERY_REPORT_SQL),
    "refund_dispute_monitor": (reports.refund_dispute_monitor, reports.REFUND_DISPUTE_MONITOR_SQL),
    "apply_trip_changes": (reports.apply_trip_changes, reports.APPLY_TRIP_CHANGES_SQL),
    "point_in_time_trips": (reports.point_in_time_trips, reports.POINT_IN_TIME_TRIPS_SQL),
    "trip_version_history": (reports.trip_version_history, reports.TRIP_VERSION_HISTORY_SQL),
    "change_commit_summary": (reports.change_commit_summary, reports.CHANGE_COMMIT_SUMMARY_SQL),
    "append_only_commits": (reports.append_only_commits, reports.APPEND_ONLY_COMMITS_SQL),
    "vendor_payment_default_drift": (monitoring.vendor_payment_default_drift, monitoring.VENDOR_PAYMENT_DEFAULT_DRIFT_SQL),
    "silver_trip_quarantine_by_day": (monitoring.silver_trip_quarantine_by_day, monitoring.SILVER_TRIP_QUARANTINE_BY_DAY_SQL),
    "trip_vendor_as_of_pickup": (monitoring.trip_vendor_as_of_pickup, monitoring.TRIP_VENDOR_AS_OF_PICKUP_SQL),
    "revenue_completeness_by_day": (monitoring.revenue_completeness_by_day, monitoring.REVENUE_COMPLETENESS_BY_DAY_SQL),
    "skipped_commit_impact_by_day": (monitoring.skipped_commit_impact_by_day, monitoring.SKIPPED_COMMIT_IMPACT_BY_DAY_SQL),
    "peak_trips_under_way": (monitoring.peak_trips_under_way, monitoring.PEAK_TRIPS_UNDER_WAY_SQL),
    "source_column_profile_by_day": (monitoring.source_column_profile_by_day, monitoring.SOURCE_COLUMN_PROFILE_BY_DAY_SQL),
    "zip_cab_balance_by_hour": (monitoring.zip_cab_balance_by_hour, monitoring.ZIP_CAB_BALANCE_BY_HOUR_SQL),
    "gold_trip_facts": (trip_facts.gold_trip_facts, trip_facts.GOLD_TRIP_FACTS_SQL),
    "silver_trip_rows": (jobs.silver_from_source, jobs.SILVER_TRIPS_SQL),
    "trip_time_columns": (jobs.trip_time_columns, jobs.TRIP_TIME_COLUMNS_SQL),
    "trip_rule_flags": (jobs.trip_rule_flags, jobs.TRIP_RULE_FLAGS_SQL),
    "trips_with_both_times": (jobs.trips_with_both_times, jobs.TRIPS_WITH_BOTH_TIMES_SQL),
    "silver_vendor_rows": (jobs.silver_vendor_rows, jobs.SILVER_VENDORS_SQL),
}

@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_sql(spark, request, folder, name):
    source_dir = request.getfixturevalue(folder)
    job, text = CASES[name]
    assert_same_rows(rows_of(job(spark, source_dir)), duck(source_dir, text))
