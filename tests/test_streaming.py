"""Streaming hops, replay-safe batch outputs, atomic replace and compaction."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tripstack.operators import changes
from tripstack.plans import jobs, refresh, reports, stream_jobs
from tripstack.plans.environment import Environment
from tripstack.schema import TRIP_COLUMNS
from tripstack.sinks import compaction
from tripstack.sinks.tables import replace_table, table_location, table_properties
from tripstack.sources import tables
from tripstack.streaming import hops
from tripstack.streaming import jobs as sjobs
from tripstack.streaming.batches import BatchTable

NOW = {"availableNow": True}


def _deliver(spark, src, inbox, parts):
    """Write trip_records into `inbox` as separate delivery files, one per predicate."""
    folder = os.path.join(inbox, "trip_records.parquet")
    rows = spark.read.parquet(os.path.join(src, "trip_records.parquet"))
    for i, cond in enumerate(parts):
        rows.filter(cond).coalesce(1).write.parquet(os.path.join(folder, f"part={i}"))
        yield


def _multiset_equal(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def env(spark):
    e = Environment.scratch(spark)
    e.ensure_schema(spark)
    return e


def test_bronze_and_silver_incremental_equal_batch(spark, odd, env, scratch_dir):
    cut = F.col("landed_at") <= F.lit("2026-02-01").cast("timestamp_ntz")
    deliveries = _deliver(spark, odd, scratch_dir, [cut, ~cut])
    for _ in deliveries:
        source = tables.stream_table(spark, scratch_dir, tables.TRIP_RECORDS)
        refresh.run_trip_hops(spark, env, source)
    # A rerun with nothing new adds nothing.
    refresh.run_trip_hops(spark, env, tables.stream_table(spark, scratch_dir, tables.TRIP_RECORDS))
    bronze = spark.table(f"{env.schema}.{hops.BRONZE}").select(*TRIP_COLUMNS)
    assert _multiset_equal(bronze, jobs.source_trips(spark, odd).select(*TRIP_COLUMNS))
    silver = spark.table(f"{env.schema}.{hops.SILVER}").select(*TRIP_COLUMNS, "trip_duration_minutes")
    assert _multiset_equal(silver, jobs.silver_from_source(spark, odd).select(*TRIP_COLUMNS, "trip_duration_minutes"))
    quarantine = spark.table(f"{env.schema}.{hops.QUARANTINE}")
    assert quarantine.count() + silver.count() == bronze.count()
    stamps = spark.table(f"{env.schema}.{hops.BRONZE}").select("_ingested_at").distinct().count()
    assert stamps == 2


def test_rule_metrics_total_over_batches(spark, odd, env, scratch_dir):
    cut = F.col("landed_at") <= F.lit("2026-02-01").cast("timestamp_ntz")
    for _ in _deliver(spark, odd, scratch_dir, [cut, ~cut]):
        refresh.run_trip_hops(spark, env, tables.stream_table(spark, scratch_dir, tables.TRIP_RECORDS))
    from tripstack.operators.quality import TRIP_RULES
    from tripstack.streaming.metrics import rule_totals

    counts = hops.TripTables.in_use(spark, env).stored(spark, hops.METRICS)
    got = {r.rule: (r.passed, r.failed) for r in rule_totals(spark, counts, TRIP_RULES).collect()}
    want = {r.rule: (r.passed, r.failed) for r in jobs.expectation_report(spark, odd).filter("table_name = 'silver_nyctaxi_trips'").collect()}
    assert got == want


def test_stream_dedup_keeps_first_delivery_across_batches(spark, odd, scratch_dir):
    e = Environment.scratch(spark)
    cut = F.col("landed_at") <= F.lit("2026-02-01").cast("timestamp_ntz")
    out = BatchTable(e.data_dir("dedup"))
    for _ in _deliver(spark, odd, scratch_dir, [cut, ~cut]):
        src = tables.stream_table(spark, scratch_dir, tables.TRIP_RECORDS)
        sjobs.start_dedup(src, out, e.checkpoint_dir("dedup"), NOW).awaitTermination()
    got = out.rows(spark)
    source = jobs.source_trips(spark, odd)
    assert got.count() == source.select("trip_id").distinct().count() == got.select("trip_id").distinct().count()
    first = source.groupBy("trip_id").agg(F.min("landed_at").alias("landed_at"))
    assert got.select("trip_id", "landed_at").exceptAll(first).count() == 0


def test_dedup_job_resumes_on_its_environment(spark, odd, scratch_dir):
    e = Environment.scratch(spark)
    cut = F.col("landed_at") <= F.lit("2026-02-01").cast("timestamp_ntz")
    for _ in _deliver(spark, odd, scratch_dir, [cut, ~cut]):
        stream_jobs.stream_dedup_trips(spark, scratch_dir, e)
    stored = spark.table(e.table("bronze_nyctaxi_trips_dedup"))
    assert stored.select("batch_id").distinct().count() == 2
    assert stored.count() == stored.select("trip_id").distinct().count() == jobs.source_trips(spark, odd).select("trip_id").distinct().count()


def test_stream_changes_equal_batch_apply(spark, odd, scratch_dir):
    e = Environment.scratch(spark)
    folder = os.path.join(scratch_dir, "trip_change_log.parquet")
    log = spark.read.parquet(os.path.join(odd, "trip_change_log.parquet"))
    out = BatchTable(e.data_dir("changes"))
    bounds = [int(r[0]) for r in log.agg(F.percentile("commit_id", 0.5)).collect()]
    parts = [F.col("commit_id") <= bounds[0], F.col("commit_id") > bounds[0]]
    for i, cond in enumerate(parts):
        log.filter(cond).coalesce(1).write.parquet(os.path.join(folder, f"part={i}"))
        stream = tables.stream_table(spark, scratch_dir, tables.TRIP_CHANGE_LOG)
        sjobs.start_change_feed(stream, out, e.checkpoint_dir("changes"), NOW).awaitTermination()
    start = spark.read.parquet(os.path.join(odd, "trip_records.parquet"))
    got = sjobs.current_trips(spark, start, out)
    want = reports.apply_trip_changes(spark, odd)
    key = ["trip_id", "last_commit_id"]
    assert _multiset_equal(got.select(*key), want.select(*key))
    assert got.count() == got.select("trip_id").distinct().count()


def test_replace_table_is_atomic(spark, env, sf0001):
    rows = spark.read.parquet(os.path.join(sf0001, "vendor_master.parquet"))
    replace_table(spark, env, "bronze_vendor_lookup", rows, "bronze", "vendors")
    failing = rows.withColumn("vendor_name", F.raise_error(F.lit("simulated failure")).cast("string"))
    with pytest.raises(Exception):
        replace_table(spark, env, "bronze_vendor_lookup", failing, "bronze", "vendors")
    kept = spark.table(f"{env.schema}.bronze_vendor_lookup")
    assert _multiset_equal(kept, rows)
    assert table_properties(spark, env, "bronze_vendor_lookup")["quality"] == "bronze"


def test_compaction_keeps_rows_and_properties(spark, env, sf0001):
    rows = spark.read.parquet(os.path.join(sf0001, "trip_records.parquet"))
    replace_table(spark, env, "bronze_nyctaxi_trips", rows.repartition(16), "bronze", "trips")
    before, *_ = compaction.data_file_stats(spark, table_location(spark, env, "bronze_nyctaxi_trips"))
    compaction.compact_table(spark, env, "bronze_nyctaxi_trips", target_bytes=64 * 1024)
    after, *_ = compaction.data_file_stats(spark, table_location(spark, env, "bronze_nyctaxi_trips"))
    assert after < before
    assert _multiset_equal(spark.table(f"{env.schema}.bronze_nyctaxi_trips"), rows)
    props = table_properties(spark, env, "bronze_nyctaxi_trips")
    assert props["quality"] == "bronze" and props["domain"] == "trips"


def test_triggered_then_full_refresh(spark, sf0001):
    e = Environment.scratch(spark, "dev")
    first = {r.table_name: r.row_count for r in refresh.triggered_refresh(spark, e, sf0001).collect()}
    again = {r.table_name: r.row_count for r in refresh.triggered_refresh(spark, e, sf0001).collect()}
    assert first == again
    assert first["gold_integrated_revenue"] == jobs.gold_revenue_by_day_zip(spark, sf0001).count()
    rebuilt = {r.table_name: r.row_count for r in refresh.full_refresh(spark, e, sf0001).collect()}
    assert rebuilt == first
    assert table_properties(spark, e, "silver_nyctaxi_trips")["quality"] == "silver"


def test_environments_do_not_share(spark):
    a, b = Environment.create(spark, "dev"), Environment.create(spark, "prod")
    assert a.schema != b.schema and a.root != b.root
    assert a.checkpoint_dir("x") != b.checkpoint_dir("x")
    with pytest.raises(ValueError):
        Environment.create(spark, "qa")


def test_latest_per_key_is_max_by(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 3, "b"), (2, 2, "c")], "k int, t int, v string")
    got = sorted(tuple(r) for r in changes.latest_per_key(df, "k", "t").collect())
    assert got == [(1, 3, "b"), (2, 2, "c")]


def test_run_expectation_report_equals_source_counts(spark, odd):
    e = Environment.scratch(spark, "dev")
    refresh.triggered_refresh(spark, e, odd)
    got = {(r.table_name, r.rule): (r.action, r.passed, r.failed) for r in refresh.run_expectation_report(spark, e).collect()}
    want = {(r.table_name, r.rule): (r.action, r.passed, r.failed) for r in jobs.expectation_report(spark, odd).collect()}
    assert got == want


def test_compaction_keeps_partitions(spark, env, sf0001):
    silver = jobs.silver_from_source(spark, sf0001).withColumn("trip_date", F.to_date("tpep_pickup_datetime"))
    replace_table(spark, env, "silver_nyctaxi_trips", silver.repartition(12), "silver", "trips", partition_by=["trip_date"])
    before, *_ = compaction.data_file_stats(spark, table_location(spark, env, "silver_nyctaxi_trips"))
    compaction.compact_table(spark, env, "silver_nyctaxi_trips")
    after, *_ = compaction.data_file_stats(spark, table_location(spark, env, "silver_nyctaxi_trips"))
    assert after < before
    stored = spark.table(f"{env.schema}.silver_nyctaxi_trips")
    assert _multiset_equal(stored.select(*silver.columns), silver)
    assert "/trip_date=" in stored.inputFiles()[0]


def test_compaction_merges_files_just_below_the_target(spark, env, sf0001):
    rows = spark.read.parquet(os.path.join(sf0001, "vendor_master.parquet"))
    replace_table(spark, env, "bronze_vendor_lookup", rows.repartition(3), "bronze", "vendors")
    files, size, _ = compaction.data_file_stats(spark, table_location(spark, env, "bronze_vendor_lookup"))
    compaction.compact_table(spark, env, "bronze_vendor_lookup", target_bytes=int(size / 3 / 0.9))
    assert files == 3 and compaction.data_file_stats(spark, table_location(spark, env, "bronze_vendor_lookup"))[0] == 2


def test_a_replaced_table_shows_new_columns(spark, env):
    replace_table(spark, env, "bronze_vendor_lookup", spark.range(2), "bronze", "vendors")
    replace_table(spark, env, "bronze_vendor_lookup", spark.range(3).withColumn("extra", F.lit(1)), "bronze", "vendors")
    assert spark.table(f"{env.schema}.bronze_vendor_lookup").columns == ["id", "extra"]


def _assert_layers_equal_batch(spark, env, source_dir):
    """All stored tables hold what one batch computation over the source gives."""
    silver = jobs.silver_from_source(spark, source_dir)
    expected = {
        hops.BRONZE: jobs.source_trips(spark, source_dir).select(*TRIP_COLUMNS),
        hops.SILVER: silver.select(*TRIP_COLUMNS, "trip_duration_minutes"),
        refresh.GOLD_REVENUE: jobs.gold_revenue_by_day_zip(spark, source_dir),
        refresh.GOLD_DAILY: jobs.gold_daily_trip_summary(spark, source_dir),
        refresh.SILVER_VENDORS: jobs.silver_vendor_rows(spark, source_dir),
    }
    for name, want in expected.items():
        assert _multiset_equal(spark.table(f"{env.schema}.{name}").select(*want.columns), want), name
    counts = {(r.table_name, r.rule): (r.passed, r.failed) for r in refresh.run_expectation_report(spark, env).collect()}
    assert counts == {(r.table_name, r.rule): (r.passed, r.failed) for r in jobs.expectation_report(spark, source_dir).collect()}


def test_refresh_modes_follow_each_other(spark, sf0001, scratch_dir):
    env = Environment.scratch(spark)
    big, small = os.path.join(scratch_dir, "big"), os.path.join(scratch_dir, "small")
    rows = spark.read.parquet(os.path.join(sf0001, "trip_records.parquet"))
    vendors = spark.read.parquet(os.path.join(sf0001, "vendor_master.parquet"))
    for folder in (big, small):
        vendors.write.parquet(os.path.join(folder, "vendor_master.parquet"))
    part = F.pmod(F.xxhash64("trip_id", "landed_at"), F.lit(8))

    def deliver(folder, number):
        rows.where(part == number).coalesce(1).write.parquet(os.path.join(folder, "trip_records.parquet", f"part={number}"))

    steps = [
        (big, refresh.triggered_refresh), (big, refresh.continuous_refresh), (big, refresh.triggered_refresh),
        (small, refresh.full_refresh), (small, refresh.triggered_refresh), (small, None), (small, refresh.triggered_refresh), (small, refresh.continuous_refresh),
    ]
    for number, (folder, step) in enumerate(steps):
        if step is None:
            for name in (hops.BRONZE, hops.SILVER, refresh.GOLD_REVENUE):
                compaction.compact_table(spark, env, name)
        else:
            deliver(folder, number)
            step(spark, env, folder)
        _assert_layers_equal_batch(spark, env, folder)


def test_refresh_falls_back_to_the_landing_folder(spark, sf0001, scratch_dir):
    env = Environment.scratch(spark)
    source, folder = os.path.join(scratch_dir, "source"), os.path.join(scratch_dir, "landing")
    spark.read.parquet(os.path.join(sf0001, "vendor_master.parquet")).write.parquet(os.path.join(source, "vendor_master.parquet"))
    with open(os.path.join(source, "trip_records.parquet"), "w") as broken:  # deliberately not a Parquet file
        broken.write("not parquet")
    os.makedirs(folder)
    lines = spark.read.parquet(os.path.join(sf0001, "trip_csv_lines.parquet")).where("line_no <= 40").orderBy("file_name", "line_no").collect()
    for name in {r.file_name for r in lines}:
        with open(os.path.join(folder, os.path.basename(name)), "w", newline="") as out:
            out.writelines(r.line + "\n" for r in lines if r.file_name == name)
    counts = {r.table_name: r.row_count for r in refresh.triggered_refresh(spark, env, source, landing_folder=folder).collect()}
    assert counts[hops.BRONZE] > 0 and counts[refresh.GOLD_REVENUE] > 0
