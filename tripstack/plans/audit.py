"""Audit of an environment's stored tables against what its sources say they should hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.plans import layers, refresh
from tripstack.plans.environment import Environment
from tripstack.sources import tables
from tripstack.streaming import hops


def expected_layers(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The six layer tables computed in one go from the whole sources."""
    bronze = layers.bronze_trips(tables.read_table(spark, source_dir, tables.TRIP_RECORDS))
    vendors = layers.bronze_vendors(tables.read_table(spark, source_dir, tables.VENDOR_MASTER))
    silver = layers.silver_trips(bronze)
    return {
        hops.BRONZE: bronze,
        refresh.BRONZE_VENDORS: vendors,
        hops.SILVER: silver,
        refresh.SILVER_VENDORS: layers.silver_vendors(vendors),
    } | {name: build(silver) for name, build, _ in refresh.GOLD}


def _row_key(columns: list[str]) -> Column:
    """128 bits that equal rows share.  Hashes pass over nulls, so their places are hashed too."""
    values = [*columns, *[F.col(c).isNull() for c in columns]]
    return F.struct(F.xxhash64(F.lit(1), *values).alias("h1"), F.xxhash64(F.lit(2), *values).alias("h2"))


def compare_rows(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """One row: the rows of each side, and how many are missing from or extra in `stored`.

    Rows are compared as multisets on the columns of `expected`, nulls equal to nulls.
    Only a key and two counts per distinct row are shuffled, after a partial sum.
    """
    key = _row_key(expected.columns)
    sides = stored.select(key.alias("key"), F.lit(1).alias("s"), F.lit(0).alias("e")).union(expected.select(key.alias("key"), F.lit(0), F.lit(1)))
    counts = sides.groupBy("key").agg(F.sum("s").alias("s"), F.sum("e").alias("e"))
    total = lambda of, name: F.coalesce(F.sum(of), F.lit(0)).cast("long").alias(name)
    return counts.agg(
        total(F.col("s"), "stored_rows"),
        total(F.col("e"), "expected_rows"),
        total(F.greatest(F.col("e") - F.col("s"), F.lit(0)), "missing_rows"),
        total(F.greatest(F.col("s") - F.col("e"), F.lit(0)), "extra_rows"),
    )


def audit_layers(spark: SparkSession, env: Environment, source_dir: str) -> DataFrame:
    """Per layer table: stored and expected rows, and how many are missing or extra.

    Finds refreshes that lost, repeated or left out rows.  The ingestion time is not
    compared; a summary row whose values changed is both missing and extra.  The
    stored tables are only read.
    """
    found = []
    for name, expected in expected_layers(spark, source_dir).items():
        result = compare_rows(spark.table(env.table(name)), expected.drop(layers.INGESTED_AT))
        found.append(result.select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.union, found)
