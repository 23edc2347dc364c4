"""Invariants: gold totals equal the silver count, partitioning does not change
results, late rows revise their own day, and the command line runs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tripstack.__main__ import main
from tripstack.plans import jobs, layers, refresh
from tripstack.plans.environment import Environment
from tripstack.sources import tables


def test_gold_totals_sum_to_silver(spark, odd):
    n = jobs.silver_from_source(spark, odd).count()
    assert jobs.gold_revenue_by_day_zip(spark, odd).agg(F.sum("total_trips")).first()[0] == n
    assert jobs.gold_daily_trip_summary(spark, odd).agg(F.sum("total_trips")).first()[0] == n


def test_results_do_not_depend_on_partitioning(spark, odd):
    source = jobs.source_trips(spark, odd)
    a = layers.gold_revenue(layers.silver_trips(source))
    b = layers.gold_revenue(layers.silver_trips(source.repartition(13, "trip_id")))
    c = layers.gold_daily_summary(layers.silver_trips(source.repartition(7)))
    d = layers.gold_daily_summary(layers.silver_trips(source.coalesce(1)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert c.exceptAll(d).count() == 0 and d.exceptAll(c).count() == 0


def test_late_rows_revise_their_day(spark, odd, scratch_dir):
    rows = spark.read.parquet(os.path.join(odd, "trip_records.parquet"))
    folder = os.path.join(scratch_dir, "trip_records.parquet")
    env = Environment.scratch(spark)
    cutoff = F.lit("2026-03-01").cast("timestamp_ntz")
    first, late = rows.filter(F.col("landed_at") <= cutoff), rows.filter(F.col("landed_at") > cutoff)
    # The second delivery must touch days that the first already had.
    old_days = first.select(F.to_date("tpep_pickup_datetime").alias("d")).distinct()
    assert late.select(F.to_date("tpep_pickup_datetime").alias("d")).join(old_days, "d").count() > 0
    for i, part in enumerate([first, late]):
        part.coalesce(1).write.parquet(os.path.join(folder, f"part={i}"))
        refresh.incremental_refresh(spark, env, tables.stream_table(spark, scratch_dir, tables.TRIP_RECORDS))
    spark.catalog.refreshTable(f"{env.schema}.{refresh.GOLD_REVENUE}")
    got = spark.table(f"{env.schema}.{refresh.GOLD_REVENUE}").select(
        "trip_date", "pickup_zip", "total_trips", "avg_distance_miles", "total_fare_revenue"
    )
    want = jobs.gold_revenue_by_day_zip(spark, odd)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_command_line_report(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "top_routes")
    main(["report", "top_routes", "--source", sf0001, "--out", out])
    from tripstack.plans import reports

    written = spark.read.parquet(out)
    expected = reports.top_routes(spark, sf0001)
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0
