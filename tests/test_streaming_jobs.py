"""Streaming jobs: running totals, enrichment, watermarked counts and CSV ingest."""

from __future__ import annotations

import datetime as dt
import os


from tripstack.plans import jobs, layer_jobs, reports, stream_jobs
from tripstack.plans.environment import Environment
from tripstack.streaming import jobs as sjobs
from tripstack.streaming.batches import BatchTable

NOW = {"availableNow": True}


def test_daily_totals_equal_batch(spark, odd):
    got = {r.trip_date: (r.total_trips, r.total_fare_revenue) for r in stream_jobs.stream_daily_revenue_totals(spark, odd).collect()}
    want = {r.trip_date: (r.total_trips, r.total_fare_revenue) for r in jobs.gold_daily_trip_summary(spark, odd).collect()}
    assert got == want


def test_enriched_equals_batch_labels(spark, odd):
    got = stream_jobs.stream_trips_enriched_vendor(spark, odd)
    silver = jobs.silver_from_source(spark, odd)
    assert got.count() == silver.count()
    labels = {r.vendor_id: r.vendor_names for r in reports.gold_revenue_by_vendor(spark, odd).select("vendor_id", "vendor_names").distinct().collect()}
    for r in got.select("vendor_id", "vendor_names").distinct().collect():
        assert r.vendor_names == labels[r.vendor_id]


def test_watermark_finalises_and_drops_late_rows(spark, scratch_dir):
    # Made-up pickups: an early hour, a much later hour, then a row far behind the watermark.
    schema = "trip_id bigint, tpep_pickup_datetime timestamp_ntz, pickup_zip int, trip_distance double, fare_amount double, tpep_dropoff_datetime timestamp_ntz"
    base = dt.datetime(2026, 1, 1, 8, 0)
    batches = [
        [(1, base, 10001, 1.0, 5.0, base), (2, base + dt.timedelta(minutes=10), 10001, 1.0, 5.0, base)],
        [(3, base + dt.timedelta(days=3), 10001, 1.0, 5.0, base)],
        [(4, base + dt.timedelta(minutes=20), 10001, 1.0, 5.0, base), (5, base + dt.timedelta(days=5), 10001, 1.0, 5.0, base)],
    ]
    folder = os.path.join(scratch_dir, "in")
    env = Environment.scratch(spark)
    out = env.data_dir("hourly")
    stream_schema = spark.createDataFrame([], schema).schema
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"b{i}"))
        stream = spark.readStream.schema(stream_schema).option("recursiveFileLookup", True).parquet(folder)
        q = (
            sjobs.hourly_zip_counts(stream)
            .writeStream.format("parquet")
            .option("path", out)
            .option("checkpointLocation", env.checkpoint_dir("hourly"))
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
    rows = {r.pickup_hour: r.trips for r in spark.read.parquet(out).collect()}
    assert rows[dt.datetime(2026, 1, 1, 8, 0)] == 2
    assert dt.datetime(2026, 1, 4, 8, 0) in rows


def test_landing_stream_reads_each_file_once(spark, scratch_dir):
    # Made-up landing files for the test: one well-formed line and one malformed line.
    header = "trip_id,VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RatecodeID,store_and_fwd_flag,pickup_zip,dropoff_zip,payment_type,fare_amount,extra,mta_tax,tip_amount,tolls_amount,improvement_surcharge,total_amount"
    good = "7,2,2026-01-02 10:00:00,2026-01-02 10:20:00,1,2.5,1,N,07030,10001,1,12.5,0.0,0.5,2.0,0.0,1.0,16.0"
    bad = "8,2,01/02/2026 10:00:00 AM,2026-01-02 10:20:00,1,2.5,1,N,07030,10001,1,12.5,0.0,0.5,2.0,0.0,1.0,16.0"
    folder = os.path.join(scratch_dir, "landing", "yellow")
    os.makedirs(folder)
    env = Environment.scratch(spark)
    accepted, rejected = BatchTable(env.data_dir("acc")), BatchTable(env.data_dir("rej"))
    for i in range(2):
        with open(os.path.join(folder, f"f{i}.csv"), "w", newline="") as fh:
            fh.write("\r\n".join([header, good, bad, ""]))
        sjobs.start_landing_ingest(spark, os.path.join(scratch_dir, "landing"), accepted, rejected, env.checkpoint_dir("csv"), NOW).awaitTermination()
    rows = accepted.rows(spark).collect()
    assert len(rows) == 2
    assert {r.file_name for r in rows} == {"yellow/f0.csv", "yellow/f1.csv"}
    assert rows[0].pickup_zip == 7030 and rows[0].congestion_surcharge is None
    rej = rejected.rows(spark).collect()
    assert len(rej) == 2 and {r.reason for r in rej} == {"bad_value:tpep_pickup_datetime"}


def test_source_fallback_reads_landing_when_table_missing(spark, scratch_dir):
    # Made-up landing file for the test.
    header = "trip_id,VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RatecodeID,store_and_fwd_flag,pickup_zip,dropoff_zip,payment_type,fare_amount,extra,mta_tax,tip_amount,tolls_amount,improvement_surcharge,total_amount,congestion_surcharge"
    line = "9,1,2026-01-03T09:00:00.250000,2026-01-03 09:30:00,2,3.0,1,Y,10001,10002,2,15.0,0.0,0.5,0.0,0.0,1.0,19.0,2.5"
    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write(header + "\n" + line + "\n")
    got = layer_jobs.bronze_from_source_or_landing(spark, os.path.join(scratch_dir, "no-source"), folder).collect()
    assert len(got) == 1
    r = got[0]
    assert r.vendor_id == 1 and r.rate_code_id == 1 and r.landed_at is None and r._ingested_at is not None
    assert r.tpep_pickup_datetime == dt.datetime(2026, 1, 3, 9, 0, 0, 250000)


def test_catalog_table_source_and_fallback(spark, sf0001, scratch_dir):
    from tripstack.plans import refresh

    path = os.path.join(scratch_dir, "src")
    spark.read.parquet(os.path.join(sf0001, "trip_records.parquet")).write.parquet(path)
    spark.sql(f"CREATE TABLE trip_source_{os.path.basename(scratch_dir).replace('-', '_')} USING parquet LOCATION '{path}'")
    name = f"trip_source_{os.path.basename(scratch_dir).replace('-', '_')}"
    stream, version, _ = refresh.source_or_landing(spark, sf0001, scratch_dir, table_name=name)
    assert version == "table" and stream.isStreaming
    stream, version, _ = refresh.source_or_landing(spark, sf0001, scratch_dir, table_name="no_such_trip_table")
    assert version == "landing" and stream.isStreaming
