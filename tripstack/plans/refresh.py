"""Refresh modes for one environment: triggered, continuous and full rebuild.

triggered   every pending source row into bronze, from there into silver, then the
            vendor branch, then the gold rows of all days that changed; then stop.
continuous  the same hops, each on a processing-time trigger of its own; every silver
            step also renews the gold rows of the pickup days it touched.
full        everything rebuilt into new folders with new progress, and the catalog
            switched over only when all tables are complete.

All modes use the tables that the environment has recorded, so they can follow
each other in any order.  Gold is never a watermarked stream: late trips always
revise their own day.
"""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tripstack.operators.checks import require_schema
from tripstack.operators.quality import VENDOR_RULES
from tripstack.plans import layers
from tripstack.plans.environment import Environment
from tripstack.sinks import versions
from tripstack.sinks.parts import together
from tripstack.sinks.tables import replace_location, write_version
from tripstack.sources import landing, tables
from tripstack.streaming import change_feed, hops
from tripstack.streaming.hops import TripTables
from tripstack.streaming.metrics import rule_counts, summed_counts

log = logging.getLogger(__name__)

AVAILABLE_NOW = {"availableNow": True}
GOLD_REVENUE = hops.GOLD_REVENUE
GOLD_DAILY = hops.GOLD_DAILY
GOLD = ((GOLD_REVENUE, layers.gold_revenue, "finance"), (GOLD_DAILY, layers.gold_daily_summary, "operations"))
BRONZE_VENDORS = "bronze_vendor_lookup"
SILVER_VENDORS = "silver_vendor_lookup"
VENDOR_METRICS = "vendor_rule_metrics"


def trip_source(spark: SparkSession, source_dir: str, table_name: str | None = None) -> DataFrame:
    """The trip source as a stream, after checking its schema: a catalog table, or the one under `source_dir`."""
    if table_name:
        source = tables.stream_catalog_table(spark, table_name)
        require_schema(source.schema)
        return source
    require_schema(tables.read_table(spark, source_dir, tables.TRIP_RECORDS).schema)
    return tables.stream_table(spark, source_dir, tables.TRIP_RECORDS)


def store_landing(spark: SparkSession, trips: TripTables, lines: DataFrame, name: str) -> list:
    """Store the accepted rows of a batch of landing lines in bronze (`landed_at` null)."""
    parsed = landing.parse_lines(landing.numbered_lines(lines))
    return hops.store_batch(spark, trips, landing.as_trip_rows(landing.accepted_rows(parsed)), name)


def source_or_landing(
    spark: SparkSession, source_dir: str, landing_folder: str | None = None, table_name: str | None = None
) -> tuple[DataFrame, str, Callable]:
    """The trip source stream, or the CSV landing folder if the source is missing or unreadable.

    Also returns the name under which the stream keeps its progress, and the function
    that stores its batches in bronze.  A readable
    source with a wrong schema is an error, and so is a failure once the stream runs.
    """
    try:
        return trip_source(spark, source_dir, table_name), "table" if table_name else "source", hops.store_batch
    except (PySparkException, Py4JJavaError) as err:  # a damaged file surfaces as a plain Java error
        if landing_folder is None:
            raise
        log.warning("bronze trips: trip source unreadable (%s); reading the CSV landing folder", str(err).partition("\n")[0])
        return landing.raw_lines(spark, landing_folder, stream=True), "landing", store_landing


def trip_tables(spark: SparkSession, env: Environment, origin: str) -> TripTables | None:
    """The environment's trip tables, if they come from the source `origin` or from none yet; else they must be rebuilt."""
    known = TripTables.in_use(spark, env)
    if known.origin is None:
        known = replace(known, origin=origin)
        known.use(spark)
    log.info("bronze trips: stored from %s, now read from %s", known.origin, origin)
    return known if known.origin == origin else None


def load_pending(spark: SparkSession, trips: TripTables, source: DataFrame, store: Callable = hops.store_batch) -> None:
    """Take all pending source rows into bronze, then all pending bronze parts into silver."""
    hops.start_bronze(source, trips, AVAILABLE_NOW, store).awaitTermination()
    if hops.BRONZE not in trips.bronze.current(spark):  # a source without rows still gives tables with columns
        empty = spark.createDataFrame([], source.schema)
        hops.store_once(spark, trips, empty, "empty", store)
    hops.start_silver(spark, trips, AVAILABLE_NOW).awaitTermination()


def run_trip_hops(spark: SparkSession, env: Environment, source: DataFrame, origin: str = "source", store: Callable = hops.store_batch) -> TripTables:
    """Take all pending source rows through bronze and silver."""
    trips = replace(TripTables.in_use(spark, env), origin=origin)
    trips.use(spark)
    load_pending(spark, trips, source, store)
    trips.publish(spark)
    return trips


def write_vendors(spark: SparkSession, env: Environment, source_dir: str) -> dict[str, str]:
    """Write bronze vendors from the lookup, then silver vendors and their rule counts from stored bronze; returns the folders."""
    bronze = write_version(env, BRONZE_VENDORS, layers.bronze_vendors(tables.read_table(spark, source_dir, tables.VENDOR_MASTER)))
    stored = spark.read.parquet(bronze)
    return {
        BRONZE_VENDORS: bronze,
        SILVER_VENDORS: write_version(env, SILVER_VENDORS, layers.silver_vendors(stored)),
        VENDOR_METRICS: write_version(env, VENDOR_METRICS, rule_counts(stored, VENDOR_RULES, SILVER_VENDORS)),
    }


def refresh_vendors(spark: SparkSession, env: Environment, source_dir: str) -> None:
    """Replace both vendor tables and the counts of their rule."""
    _use_vendors(spark, env, write_vendors(spark, env, source_dir))


def _use_vendors(spark: SparkSession, env: Environment, folders: dict[str, str]) -> None:
    for name, folder in folders.items():
        replace_location(spark, env, name, folder, "bronze" if name == BRONZE_VENDORS else "silver", "vendors")


def run_expectation_report(spark: SparkSession, env: Environment) -> DataFrame:
    """(table_name, rule, action, passed, failed) as counted when the stored rows were written."""
    return summed_counts(TripTables.in_use(spark, env).stored(spark, hops.METRICS).union(spark.table(env.table(VENDOR_METRICS))))


def layer_counts(spark: SparkSession, env: Environment) -> DataFrame:
    """Six rows: table name, layer, domain and stored row count."""
    counts = together(*[spark.table(env.table(name)).count for name, _, _ in layers.LAYER_TABLES])
    rows = [(*table, count) for table, count in zip(layers.LAYER_TABLES, counts)]
    return spark.createDataFrame(rows, "table_name string, quality string, domain string, row_count bigint")


def triggered_refresh(
    spark: SparkSession, env: Environment, source_dir: str, landing_folder: str | None = None, table_name: str | None = None
) -> DataFrame:
    """Process all pending source rows through every layer, then stop."""
    env.ensure_schema(spark)
    source, origin, store = source_or_landing(spark, source_dir, landing_folder, table_name)
    trips = trip_tables(spark, env, origin)
    if trips is None:
        return full_refresh(spark, env, source_dir, landing_folder, table_name)
    return _refresh(spark, env, trips, source, store, source_dir)


def _refresh(spark: SparkSession, env: Environment, trips: TripTables, source: DataFrame, store: Callable, source_dir: str) -> DataFrame:
    together(partial(load_pending, spark, trips, source, store), partial(refresh_vendors, spark, env, source_dir))
    hops.refresh_gold(spark, trips)
    trips.publish(spark)
    return layer_counts(spark, env)


def refresh_from_change_feed(spark: SparkSession, env: Environment, source_dir: str, feed: str) -> DataFrame:
    """Process the pending commits of a table whose rows change, given by the name of its change feed, through every layer.

    Only commits that purely insert count.  A commit may be spread over any number of
    runs: as soon as one of its rows updates or deletes, all of it leaves every layer.
    Vendors come from `source_dir`.
    """
    env.ensure_schema(spark)
    trips = trip_tables(spark, env, "changes")
    if trips is None:  # the trips came from another source until now
        TripTables.in_use(spark, env).retire(spark)
        trips = TripTables.new(env, "changes")
        trips.use(spark)
    return _refresh(spark, env, trips, tables.stream_catalog_table(spark, feed), change_feed.store_appending, source_dir)


def incremental_refresh(spark: SparkSession, env: Environment, source: DataFrame) -> None:
    """Take pending source rows through bronze and silver, renewing gold only for the days they touch."""
    env.ensure_schema(spark)
    trips = run_trip_hops(spark, env, source)
    hops.refresh_gold(spark, trips)
    trips.publish(spark)


def _vendor_state(spark: SparkSession, source_dir: str):
    """What tells a changed vendor lookup from the one read before: its files and their times."""
    files = tables.read_table(spark, source_dir, tables.VENDOR_MASTER).select("_metadata.file_path", "_metadata.file_modification_time")
    return sorted(map(tuple, files.distinct().collect()))


def continuous_refresh(
    spark: SparkSession,
    env: Environment,
    source_dir: str,
    interval: str = "2 seconds",
    run_seconds: float | None = None,
    landing_folder: str | None = None,
    table_name: str | None = None,
    grace_seconds: float = versions.GRACE_SECONDS,
) -> DataFrame:
    """Keep all tables current while source rows arrive.

    With `run_seconds=None` the job stops once every arrived row has gone through
    all layers; otherwise it runs that long.  A failed batch ends it with its error.
    The vendor tables follow their lookup whenever it has changed.  Folders that this
    job wrote and then replaced are removed after `grace_seconds`.
    """
    env.ensure_schema(spark)
    source, origin, store = source_or_landing(spark, source_dir, landing_folder, table_name)
    trips = trip_tables(spark, env, origin)
    if trips is None:
        full_refresh(spark, env, source_dir, landing_folder, table_name)
        trips = TripTables.in_use(spark, env)
    seen = {"vendors": _vendor_state(spark, source_dir)}
    refresh_vendors(spark, env, source_dir)

    def then(session: SparkSession) -> None:
        if (now := _vendor_state(session, source_dir)) != seen["vendors"]:
            refresh_vendors(session, env, source_dir)
            seen["vendors"] = now
        hops.refresh_gold(session, trips)
        trips.publish(session)
        versions.remove_expired(session, grace_seconds)

    trigger = {"processingTime": interval}
    queries = [hops.start_bronze(source, trips, trigger, store), hops.start_silver(spark, trips, trigger, then)]
    end = math.inf if run_seconds is None else time.monotonic() + run_seconds
    try:
        if run_seconds is None:
            for query in queries:
                query.processAllAvailable()
        else:
            while (left := end - time.monotonic()) > 0 and not any(q.awaitTermination(min(left, 1)) for q in queries):
                pass
    finally:
        for query in queries:
            query.stop()
    if hops.BRONZE not in trips.bronze.current(spark):
        load_pending(spark, trips, source, store)
    hops.refresh_gold(spark, trips)
    trips.publish(spark)
    return layer_counts(spark, env)


def full_refresh(
    spark: SparkSession, env: Environment, source_dir: str, landing_folder: str | None = None, table_name: str | None = None
) -> DataFrame:
    """Rebuild all tables from scratch into new folders with new progress.

    Nothing is switched until every table is complete, so readers keep the old
    tables meanwhile.  Later refreshes of any mode go on from the new ones.
    """
    env.ensure_schema(spark)
    source, origin, store = source_or_landing(spark, source_dir, landing_folder, table_name)
    old, trips = TripTables.in_use(spark, env), TripTables.new(env, origin)
    load_pending(spark, trips, source, store)
    hops.refresh_gold(spark, trips)
    vendors = write_vendors(spark, env, source_dir)
    trips.use(spark)
    trips.publish(spark)
    _use_vendors(spark, env, vendors)
    old.retire(spark)
    return layer_counts(spark, env)
