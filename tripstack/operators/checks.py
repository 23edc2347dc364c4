"""Row-level and delivery checks on raw and silver trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstack.functions import exact, hours_between, trip_date
from tripstack.functions.numeric import EXACT_TYPE
from tripstack.operators.quality import TRIP_RULES, counts_to_rows, rule_count_columns
from tripstack.schema import TRIP_SOURCE_COLUMNS

# Fare components that must all be present to check a total.
REQUIRED_COMPONENTS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge")
# Components taken as 0 when missing.
OPTIONAL_COMPONENTS = ("congestion_surcharge",)


def amount_consistency(source: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Rows whose total is missing a part ('incomplete') or differs from the
    exact sum of its components by more than `tolerance` ('mismatch')."""
    incomplete = F.col("total_amount").isNull()
    for c in REQUIRED_COMPONENTS:
        incomplete = incomplete | F.col(c).isNull()
    parts = [exact(c) for c in REQUIRED_COMPONENTS] + [F.coalesce(exact(c), F.lit(0).cast(EXACT_TYPE)) for c in OPTIONAL_COMPONENTS]
    total = parts[0]
    for p in parts[1:]:
        total = (total + p).cast(EXACT_TYPE)  # an addition would drop a digit of scale
    checked = source.select(
        "trip_id",
        "landed_at",
        "total_amount",
        F.when(~incomplete, total).alias("component_sum"),
        incomplete.alias("incomplete"),
    )
    off = F.abs(exact("total_amount") - F.col("component_sum")) > F.lit(tolerance).cast(EXACT_TYPE)
    status = F.when(F.col("incomplete"), F.lit("incomplete")).when(off, F.lit("mismatch"))
    return (
        checked.withColumn("status", status)
        .filter(F.col("status").isNotNull())
        .select("trip_id", "landed_at", "total_amount", F.col("component_sum").cast("double").alias("component_sum"), "status")
    )


def speed_anomalies(silver: DataFrame, max_mph: float = 100.0, max_miles: float = 500.0) -> DataFrame:
    """Silver rows with a non-positive duration, an implied speed above
    `max_mph` or a distance above `max_miles`; reasons listed in that order."""
    d = F.col("trip_duration_minutes")
    dist = F.col("trip_distance")
    reasons = F.array(
        F.when(d <= 0, F.lit("non_positive_duration")),
        F.when((d > 0) & (exact(dist) * 60 > exact(d) * F.lit(max_mph)), F.lit("too_fast")),
        F.when(dist > max_miles, F.lit("too_far")),
    )
    return (
        silver.filter(d.isNotNull())
        .select("trip_id", "landed_at", "trip_distance", "trip_duration_minutes", F.filter(reasons, lambda r: r.isNotNull()).alias("reasons"))
        .filter(F.size("reasons") > 0)
    )


def expectation_counts_by_day(source: DataFrame) -> DataFrame:
    """Per pickup day and trip rule: rows checked and rows failing."""
    counts = (
        source.withColumn("trip_date", trip_date("tpep_pickup_datetime"))
        .groupBy("trip_date")
        .agg(F.count(F.lit(1)).alias("rows"), *rule_count_columns(TRIP_RULES))
    )
    return counts_to_rows(counts.withColumn("n", F.col("rows")), TRIP_RULES, total="rows").select(
        "trip_date", "rule", F.col("n").alias("rows"), "failed"
    )


def late_arrivals(source: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per landing day: rows, rows landing more than `late_hours` after the
    trip ended, and the largest lag in hours."""
    end = F.coalesce("tpep_dropoff_datetime", "tpep_pickup_datetime")
    lag = hours_between(end, "landed_at")
    return (
        source.select(F.to_date("landed_at").alias("landed_date"), lag.alias("lag"))
        .groupBy("landed_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("lag") > late_hours).alias("late_rows"),
            F.max("lag").alias("max_lag_hours"),
        )
    )


def duplicate_deliveries(source: DataFrame) -> DataFrame:
    """Trips delivered more than once: copies, distinct versions (ignoring
    landed_at, nulls equal) and first and last landing times."""
    version = F.struct(*[c for c in source.columns if c not in ("trip_id", "landed_at")])
    return (
        source.groupBy("trip_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(version).alias("versions"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .filter(F.col("copies") >= 2)
    )


def refund_disputes(source: DataFrame) -> DataFrame:
    """Per pickup day and vendor: refunded fares (negative) and disputed payments."""
    refund = F.col("fare_amount") < 0
    return (
        source.withColumn("trip_date", trip_date("tpep_pickup_datetime"))
        .groupBy("trip_date", "vendor_id")
        .agg(
            F.count_if(refund).alias("refund_rows"),
            F.round(F.sum(F.when(refund, exact("fare_amount"))), 2).cast("double").alias("refund_amount"),
            F.count_if(F.col("payment_type") == 4).alias("dispute_rows"),
        )
        .filter(F.col("refund_rows") + F.col("dispute_rows") > 0)
    )


def _type_name(dt: T.DataType) -> str:
    return dt.simpleString()


def schema_check(spark: SparkSession, found: T.StructType, expected=TRIP_SOURCE_COLUMNS) -> DataFrame:
    """Compare a source schema with the expected columns and types.

    One row per column in either list (case-sensitive): 'ok', 'missing',
    'unexpected' or 'type_mismatch'.  A `timestamp` column is accepted where
    `timestamp_ntz` is expected.  Only the schema is inspected, not the rows.
    """
    have = {f.name: _type_name(f.dataType) for f in found.fields}
    rows = []
    for name, kind in expected:
        got = have.get(name)
        if got is None:
            status = "missing"
        elif got == kind or (kind == "timestamp_ntz" and got == "timestamp"):
            status = "ok"
        else:
            status = "type_mismatch"
        rows.append((name, kind, got, status))
    names = {n for n, _ in expected}
    rows += [(f.name, None, have[f.name], "unexpected") for f in found.fields if f.name not in names]
    schema = "column_name string, expected_type string, found_type string, status string"
    return spark.createDataFrame(rows, schema)


class SchemaError(ValueError):
    """The source lacks an expected column or has one of the wrong type."""


def require_schema(found: T.StructType, expected=TRIP_SOURCE_COLUMNS) -> None:
    """Raise SchemaError before any write when a column is missing or mistyped."""
    have = {f.name: _type_name(f.dataType) for f in found.fields}
    bad = []
    for name, kind in expected:
        got = have.get(name)
        if got is None:
            bad.append(f"{name}: missing")
        elif not (got == kind or (kind == "timestamp_ntz" and got == "timestamp")):
            bad.append(f"{name}: {got}, expected {kind}")
    if bad:
        raise SchemaError("source schema check failed: " + "; ".join(bad))
