"""Change data: latest versions, upserts from a change log, version history
and commit summaries.

A change log has one row per (commit, trip) change; a higher commit id is
later; re-delivered rows are exact copies.  Latest-version logic is written
as `max_by` aggregates rather than ranking windows, so every copy of a hot
key is combined map-side before the shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstack.schema import CHANGE_VALUE_COLUMNS


def latest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per key: the row with the greatest `order`, nulls least (ties: any one)."""
    others = [c for c in df.columns if c != key]
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*others), F.struct(order)).alias("row"))
        .select(key, *[F.col(f"row.{c}").alias(c) for c in others])
    )


def earliest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per key: the row with the smallest `order`, nulls last (ties: any one)."""
    others = [c for c in df.columns if c != key]
    return (
        df.groupBy(key)
        .agg(F.min_by(F.struct(*others), F.struct(F.col(order).isNull(), order)).alias("row"))
        .select(key, *[F.col(f"row.{c}").alias(c) for c in others])
    )


def apply_changes(trips: DataFrame, log: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """Current state of every trip: the latest delivered row, then the last change.

    Start rows and changes go through one aggregation keyed by trip id.  A
    change always beats a start row; among changes the greatest commit id
    wins; among start rows the latest landing.  A winning 'delete' removes the
    trip.  With `as_of`, only rows landed and changes committed by then count.
    """
    values = list(CHANGE_VALUE_COLUMNS)
    if as_of is not None:
        trips = trips.filter(F.col("landed_at") <= F.lit(as_of))
        log = log.filter(F.col("commit_ts") <= F.lit(as_of))
    start = trips.select(
        "trip_id",
        F.struct(F.lit(0).alias("src"), F.col("landed_at").alias("landed"), F.lit(None).cast("bigint").alias("commit")).alias("ord"),
        F.struct(*values, F.lit(None).cast("string").alias("change_type"), F.lit(None).cast("bigint").alias("last_commit_id")).alias("v"),
    )
    changes = log.select(
        "trip_id",
        F.struct(F.lit(1).alias("src"), F.lit(None).cast("timestamp_ntz").alias("landed"), F.col("commit_id").alias("commit")).alias("ord"),
        F.struct(*values, "change_type", F.col("commit_id").alias("last_commit_id")).alias("v"),
    )
    latest = start.unionByName(changes).groupBy("trip_id").agg(F.max_by("v", "ord").alias("v"))
    return latest.filter(~F.col("v.change_type").eqNullSafe(F.lit("delete"))).select(
        "trip_id", *[F.col(f"v.{c}").alias(c) for c in values], F.col("v.last_commit_id").alias("last_commit_id")
    )


def version_history(log: DataFrame) -> DataFrame:
    """Every (trip, commit) change with its validity interval; exact copies count once.

    valid_to is the next change's commit time; the last non-delete change is current.
    """
    values = list(CHANGE_VALUE_COLUMNS)
    distinct = log.repartition("trip_id").dropDuplicates(["trip_id", "commit_id"])
    w = Window.partitionBy("trip_id").orderBy("commit_id")
    nxt = F.lead("commit_ts").over(w)
    return distinct.select(
        "trip_id",
        "commit_id",
        "change_type",
        *values,
        F.col("commit_ts").alias("valid_from"),
        nxt.alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull() & (F.col("change_type") != "delete"))


def commit_summary(log: DataFrame) -> DataFrame:
    """Per commit: time, rows delivered, distinct trips inserted, updated and
    deleted, and whether it only appends."""
    per_trip = log.groupBy("commit_id", "change_type", "trip_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("commit_ts").alias("commit_ts")
    )
    kind = F.col("change_type")
    return (
        per_trip.groupBy("commit_id")
        .agg(
            F.min("commit_ts").alias("commit_ts"),
            F.sum("n").alias("rows_delivered"),
            F.count_if(kind == "insert").alias("inserts"),
            F.count_if(kind == "update").alias("updates"),
            F.count_if(kind == "delete").alias("deletes"),
        )
        .withColumn("append_only", (F.col("updates") == 0) & (F.col("deletes") == 0))
    )


def append_only_commits(log: DataFrame) -> DataFrame:
    """Rows of commits whose every row is an insert; other commits are skipped whole."""
    changing = log.filter(F.col("change_type") != "insert").select("commit_id").distinct()
    return log.join(changing, "commit_id", "left_anti").select(*log.columns)
