"""The streamed layer tables: parts, catching up, retraction, compaction and expiry."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tripstack.operators import changes
from tripstack.plans import jobs, layers, refresh
from tripstack.plans.environment import Environment
from tripstack.schema import TRIP_COLUMNS
from tripstack.sinks import compaction, versions
from tripstack.sinks.tables import replace_table, table_location
from tripstack.sources import landing, tables
from tripstack.streaming import hops
from tripstack.streaming.hops import TripTables

NOW = {"availableNow": True}


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def env(spark):
    made = Environment.scratch(spark)
    made.ensure_schema(spark)
    return made


def deliver(rows, folder):
    rows.coalesce(1).write.mode("append").parquet(os.path.join(folder, "trip_records.parquet"))


def trips_of(spark, source):
    return spark.read.parquet(os.path.join(source, "trip_records.parquet"))


def files_by_day(spark, trips, table):
    """The data files of every pickup day, by their paths."""
    parts = trips.derived.current(spark)[table].values()
    rows = trips.derived.read(spark, parts).select("trip_date", F.col("_metadata.file_path").alias("path")).distinct()
    found = {}
    for r in rows.collect():
        found.setdefault(r.trip_date, set()).add(r.path)
    return found


def test_only_touched_days_are_stored_anew(spark, odd, env, scratch_dir):
    rows = trips_of(spark, odd)
    day = F.to_date("tpep_pickup_datetime")
    last = rows.agg(F.max(day)).first()[0]
    deliver(rows.where(~day.eqNullSafe(F.lit(last))), scratch_dir)
    refresh.incremental_refresh(spark, env, tables.stream_table(spark, scratch_dir, tables.TRIP_RECORDS))
    trips = TripTables.in_use(spark, env)
    before = {t: files_by_day(spark, trips, t) for t in (hops.SILVER, refresh.GOLD_REVENUE, refresh.GOLD_DAILY)}
    deliver(rows.where(day == F.lit(last)), scratch_dir)
    deliver(rows.where(day.isNull()).limit(3), scratch_dir)
    refresh.incremental_refresh(spark, env, tables.stream_table(spark, scratch_dir, tables.TRIP_RECORDS))
    for table, known in before.items():
        after = files_by_day(spark, trips, table)
        assert last in after and last not in known
        assert all(after[d] == known[d] for d in known if d is not None), table
    want = jobs.gold_revenue_by_day_zip(spark, scratch_dir)
    assert same_rows(spark.table(env.table(refresh.GOLD_REVENUE)).select(*want.columns), want)


def test_silver_catches_up_with_bronze(spark, odd, env, scratch_dir):
    rows = trips_of(spark, odd)
    trips = TripTables(env, origin="source")
    trips.use(spark)
    for number in range(4):
        deliver(rows.where(F.pmod("trip_id", F.lit(4)) == number), scratch_dir)
        hops.start_bronze(tables.stream_table(spark, scratch_dir, tables.TRIP_RECORDS), trips, NOW).awaitTermination()
        if number == 0:
            hops.start_silver(spark, trips, NOW).awaitTermination()
    assert len(trips.bronze.current(spark)[hops.BRONZE]) == 4 and len(trips.derived.current(spark)[hops.SILVER]) == 1
    hops.start_silver(spark, trips, NOW).awaitTermination()
    want = jobs.silver_from_source(spark, odd).select(*TRIP_COLUMNS, "trip_duration_minutes")
    assert same_rows(trips.stored(spark, hops.SILVER).select(*want.columns), want)
    hops.derive(spark, trips, ["source-1", "source-1"])  # as after a crash: the step runs again
    assert same_rows(trips.stored(spark, hops.SILVER).select(*want.columns), want)
    hops.store_once(spark, trips, rows, "source-2")  # and so does a bronze batch
    assert trips.stored(spark, hops.BRONZE).count() == rows.count()


@pytest.mark.parametrize("runs", [1, 3])
def test_changing_commits_leave_all_layers(spark, odd, env, scratch_dir, runs):
    log = spark.read.parquet(os.path.join(odd, "trip_change_log.parquet"))
    late = F.pmod(F.xxhash64("commit_id", "trip_id", "change_type"), F.lit(runs))  # commits are spread over the runs
    folder, name = os.path.join(scratch_dir, "feed"), env.table("trip_changes")
    # The inserts of commits come before their updates and deletes.
    order = [log.where((late == i) & ((F.col("change_type") == "insert") | F.lit(runs == 1))) for i in range(runs)]
    order += [log.where("change_type <> 'insert'")] if runs > 1 else []
    loaded = []
    for rows in order:
        rows.coalesce(1).write.mode("append").parquet(folder)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{folder}'")
        refresh.refresh_from_change_feed(spark, env, odd, name)
        loaded.append(spark.table(env.table(hops.BRONZE)).count())
    bronze = changes.append_only_commits(log)
    silver = layers.silver_trips(bronze)
    assert runs == 1 or loaded[-1] < loaded[-2]
    assert same_rows(spark.table(env.table(hops.BRONZE)).select(*log.columns), bronze)
    assert same_rows(spark.table(env.table(hops.SILVER)).select(*silver.columns), silver)
    for table, build in ((refresh.GOLD_DAILY, layers.gold_daily_summary), (refresh.GOLD_REVENUE, layers.gold_revenue)):
        want = build(silver)
        assert same_rows(spark.table(env.table(table)).select(*want.columns), want)


def test_small_batches_become_one_file(spark, odd, env, scratch_dir):
    rows = trips_of(spark, odd)
    read = lambda: tables.stream_table(spark, scratch_dir, tables.TRIP_RECORDS)
    for number in range(2):
        deliver(rows.where(F.pmod("trip_id", F.lit(3)) == number), scratch_dir)
        refresh.run_trip_hops(spark, env, read())
    files = lambda: len(spark.table(env.table(hops.BRONZE)).inputFiles())
    assert files() == 2
    compaction.compact_table(spark, env, hops.BRONZE)
    assert files() == 1
    deliver(rows.where(F.pmod("trip_id", F.lit(3)) == 2), scratch_dir)
    refresh.run_trip_hops(spark, env, read())
    assert same_rows(spark.table(env.table(hops.BRONZE)).select(*TRIP_COLUMNS), rows.select(*TRIP_COLUMNS))
    want = jobs.silver_from_source(spark, odd).select(*TRIP_COLUMNS, "trip_duration_minutes")
    assert same_rows(spark.table(env.table(hops.SILVER)).select(*want.columns), want)


def test_compaction_leaves_large_batches_alone(spark, odd, env, scratch_dir):
    rows = trips_of(spark, odd)
    for number, part in enumerate([rows, rows.limit(5), rows.limit(7)]):
        deliver(part, scratch_dir)
        refresh.run_trip_hops(spark, env, tables.stream_table(spark, scratch_dir, tables.TRIP_RECORDS))
    trips = TripTables.in_use(spark, env)
    before = trips.bronze.current(spark)[hops.BRONZE]
    compaction.compact_trips(spark, env, target_bytes=40_000)
    after = trips.bronze.current(spark)[hops.BRONZE]
    assert len(after) == 2 and after["source-0"] == before["source-0"]


def test_a_source_without_rows_gives_empty_tables(spark, odd, env, scratch_dir):
    deliver(trips_of(spark, odd).limit(0), scratch_dir)
    spark.read.parquet(os.path.join(odd, "vendor_master.parquet")).write.parquet(os.path.join(scratch_dir, "vendor_master.parquet"))
    counts = {r.table_name: r.row_count for r in refresh.triggered_refresh(spark, env, scratch_dir).collect()}
    assert [counts[t] for t in (hops.BRONZE, hops.SILVER, refresh.GOLD_REVENUE, refresh.GOLD_DAILY)] == [0, 0, 0, 0]
    deliver(trips_of(spark, odd), scratch_dir)
    refresh.triggered_refresh(spark, env, scratch_dir)
    want = jobs.gold_daily_trip_summary(spark, odd)
    assert same_rows(spark.table(env.table(refresh.GOLD_DAILY)).select(*want.columns), want)


def test_replaced_folders_expire_after_the_grace_period(spark, env):
    places = []
    for number in range(3):
        replace_table(spark, env, "current_trips", spark.range(number), "silver", "trips", at=1000.0 * number)
        places.append(table_location(spark, env, "current_trips"))
    assert versions.remove_expired(spark, grace_seconds=500, now=1400) == []
    assert versions.remove_expired(spark, grace_seconds=500, now=2000) == places[:1]
    assert [os.path.exists(p) for p in places] == [False, True, True]
    assert spark.table(env.table("current_trips")).count() == 2
    assert versions.remove_expired(spark, grace_seconds=0, now=1e9) == places[1:2]


def test_streams_take_batches_by_size(spark, odd, scratch_dir):
    trips_of(spark, odd).repartition(12).write.parquet(os.path.join(scratch_dir, "trip_records.parquet"))
    folder = os.path.join(scratch_dir, "trip_records.parquet")
    size = sum(os.path.getsize(os.path.join(folder, f)) for f in os.listdir(folder) if f.endswith(".parquet"))
    rows = []
    source = tables.stream_table(spark, scratch_dir, tables.TRIP_RECORDS, batch_bytes=size // 4)
    query = source.writeStream.foreachBatch(lambda batch, number: rows.append(batch.count()))
    query.option("checkpointLocation", os.path.join(scratch_dir, "progress")).trigger(**NOW).start().awaitTermination()
    assert sum(rows) == trips_of(spark, odd).count() and 4 <= len(rows) <= 6


def test_lines_of_split_files_are_numbered(spark, scratch_dir):
    texts = {"a.csv": ["h,é"] + [f"{i},{'x' * (i % 90)}" for i in range(3000)], "sub/b.csv": ["h\r", "", "1\r", "", "last"], "c.csv": ["only"]}
    os.makedirs(os.path.join(scratch_dir, "sub"))
    for name, lines in texts.items():
        with open(os.path.join(scratch_dir, name), "w", newline="") as out:
            out.write("\n".join(lines) + ("\n" if name != "c.csv" else ""))
    known = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        found = landing.lines_from_folder(spark, scratch_dir)
        assert landing.raw_lines(spark, scratch_dir).select("file_name", "block").distinct().count() > 20
        rows = {(r.file_name, r.line_no): (r.line, r.header) for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", known)
    assert rows == {(name, i + 1): (line, lines[0].rstrip("\r")) for name, lines in texts.items() for i, line in enumerate(lines)}


def test_inferred_columns_must_agree(spark, scratch_dir):
    for name, header in (("a.csv", "x,y,z"), ("b.csv", "x,y")):
        with open(os.path.join(scratch_dir, name), "w") as out:
            out.write(f"{header}\n" + ",".join("1" * header.count("x,")) + "1\n")
    assert landing.read_csv_inferred(spark, scratch_dir).count() == 2
    with open(os.path.join(scratch_dir, "c.csv"), "w") as out:
        out.write("x,z\n1,2\n")
    with pytest.raises(ValueError, match="x,z"):
        landing.read_csv_inferred(spark, scratch_dir)
