"""Rewrite a stored table into fewer, larger files without changing its rows."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tripstack.plans.environment import Environment
from tripstack.sinks.parts import Part
from tripstack.sinks.tables import replace_table, table_location, table_properties
from tripstack.streaming import hops
from tripstack.streaming.hops import TripTables

DEFAULT_TARGET_BYTES = 128 * 1024 * 1024


def data_file_stats(spark: SparkSession, location: str, target_bytes: int = DEFAULT_TARGET_BYTES) -> tuple[int, int, int]:
    """Parquet data files under a folder, their bytes, and how many are below the target, from metadata only."""
    row = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", True)
        .load(location)
        .agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0)), F.count_if(F.col("length") < target_bytes))
        .first()
    )
    return int(row[0]), int(row[1]), int(row[2])


def compact_table(spark: SparkSession, env: Environment, name: str, target_bytes: int = DEFAULT_TARGET_BYTES) -> None:
    """Rewrite table `name` into fewer files of about the target size and point the table to them.

    Tables with more than one file below the target always get fewer files.  The
    rows, the comment and the properties stay; the old folder is left for readers
    still using it.  Partitions stay partitions, and a large one is split over
    several tasks.  The trip tables that a stream appends to are compacted by
    `compact_trips`; the gold tables that follow from them keep their file per day,
    so that a day can be replaced by itself.
    """
    old = table_location(spark, env, name)
    if old.startswith(f"{TripTables.in_use(spark, env).root}/"):
        if name not in hops.GOLD_BUILDS:
            compact_trips(spark, env, target_bytes)
        return
    files, size, small = data_file_stats(spark, old, target_bytes)
    if small <= 1:
        return
    wanted = max(1, min(math.ceil(size / target_bytes), files - 1))
    props = table_properties(spark, env, name)
    parts = [x for x in props.get("partitioned_by", "").split(",") if x]
    rows = spark.read.parquet(old)
    if parts:
        per_file = max(1, int(target_bytes * rows.count() / max(size, 1)))
        rows = rows.hint("rebalance", *parts)
    else:
        per_file, rows = 0, rows.repartition(wanted)
    replace_table(spark, env, name, rows, props.get("quality", ""), props.get("domain", ""), parts, rows_per_file=per_file)


def _part_sizes(spark: SparkSession, trips: TripTables, held: dict[str, Part], target_bytes: int) -> list[tuple[Part, int, int, int]]:
    """Per bronze part: its bytes, files and files below the target, from file listings only."""
    folder = F.regexp_extract("path", "/(part=[^/]+)/[^/]+$", 1).alias("folder")
    found = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .load([trips.bronze.path(p) for p in held.values()])
        .groupBy(folder)
        .agg(F.sum("length"), F.count(F.lit(1)), F.count_if(F.col("length") < target_bytes))
    )
    sizes = {r[0]: tuple(r)[1:] for r in found.collect()}
    return [(p, *sizes.get(p.folder, (0, 0, 0))) for p in held.values()]


def compact_trips(spark: SparkSession, env: Environment, target_bytes: int = DEFAULT_TARGET_BYTES) -> None:
    """Merge the small batches of the streamed trip tables.

    Batches that consist mostly of small files are joined into one, ordered by pickup
    time; batches of large files stay as they are.  Only if that leaves more than one
    small file to spare, the smallest other batches with small files join in, so the
    number of files always falls.  Silver follows from the new bronze part, day by day.
    The streams keep their progress.  Run it while none of them is running.
    """
    trips = TripTables.in_use(spark, env)
    before = trips.bronze.current(spark)
    sizes = sorted(_part_sizes(spark, trips, before[hops.BRONZE], target_bytes), key=lambda x: x[1])
    chosen = [x for x in sizes if x[3] and x[1] < x[2] * target_bytes / 2]
    for other in sizes:
        if sum(x[3] for x in chosen) > 1:
            break
        if other[3] and other not in chosen:
            chosen.append(other)
    if sum(x[3] for x in chosen) <= 1:
        return
    total, files = sum(x[1] for x in chosen), sum(x[2] for x in chosen)
    wanted = max(1, min(math.ceil(total / target_bytes), files - 1))
    rows = trips.bronze.read(spark, [x[0] for x in chosen])
    rows = rows.repartitionByRange(wanted, "tpep_pickup_datetime").sortWithinPartitions("tpep_pickup_datetime")
    merged = trips.bronze.write(rows, hops.BRONZE, f"compact-{uuid.uuid4().hex[:6]}")
    trips.bronze.commit(spark, [merged, *[Part(hops.BRONZE, x[0].name, None) for x in chosen]], before)
    hops.start_silver(spark, trips, {"availableNow": True}).awaitTermination()
    hops.refresh_gold(spark, trips)
    trips.publish(spark)
