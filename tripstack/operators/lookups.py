"""Joins of trips to the vendor lookup, and checks of the lookup itself.

The lookup is first reduced to one row per vendor id, so repeated or
conflicting vendor rows can never multiply trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstack.functions import rounded_sum, trim_spaces, trip_date, upper_unicode


def vendor_names(vendors: DataFrame) -> DataFrame:
    """One row per non-null vendor id: its distinct trimmed names, sorted by code point."""
    return (
        vendors.filter(F.col("vendor_id").isNotNull())
        .groupBy("vendor_id")
        .agg(F.array_sort(F.collect_set(trim_spaces("vendor_name"))).alias("vendor_names"))
    )


def label_vendors(df: DataFrame, vendors: DataFrame) -> DataFrame:
    """Add `vendor_names` (empty when the id is null or unknown)."""
    names = vendor_names(vendors)
    return df.join(names, "vendor_id", "left").withColumn(
        "vendor_names", F.coalesce("vendor_names", F.array().cast("array<string>"))
    )


def revenue_by_vendor(silver: DataFrame, vendors: DataFrame) -> DataFrame:
    """Per pickup day and vendor: trips and revenue, labelled with vendor names."""
    per = (
        silver.withColumn("trip_date", trip_date("tpep_pickup_datetime"))
        .groupBy("trip_date", "vendor_id")
        .agg(F.count(F.lit(1)).alias("total_trips"), rounded_sum("fare_amount").alias("total_fare_revenue"))
    )
    return label_vendors(per, vendors).select("trip_date", "vendor_id", "total_trips", "total_fare_revenue", "vendor_names")


def enrich_trips(trips: DataFrame, vendors: DataFrame) -> DataFrame:
    """Trip rows with the names of their vendor; works on a stream of trips."""
    return label_vendors(
        trips.select("trip_id", "landed_at", "vendor_id", "tpep_pickup_datetime", "fare_amount"), vendors
    ).select("trip_id", "landed_at", "vendor_id", "tpep_pickup_datetime", "fare_amount", "vendor_names")


def unmatched_vendors(silver: DataFrame, vendors: DataFrame) -> DataFrame:
    """Per vendor id of silver trips that no cleaned vendor row carries: trips and revenue."""
    per = silver.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("trips"), rounded_sum("fare_amount").alias("total_fare_revenue")
    )
    known = vendors.filter(F.col("vendor_id").isNotNull()).select("vendor_id").distinct()
    return per.join(known, "vendor_id", "left_anti")


def vendor_conflicts(vendors: DataFrame) -> DataFrame:
    """Vendor ids with two or more distinct cleaned (name, code, payment type) variants."""
    cleaned = vendors.filter(F.col("vendor_id").isNotNull()).select(
        "vendor_id",
        trim_spaces("vendor_name").alias("name"),
        upper_unicode("vendor_code").alias("code"),
        "default_payment_type",
    )
    return (
        cleaned.groupBy("vendor_id")
        .agg(
            F.count_distinct(F.struct("name", "code", "default_payment_type")).alias("variants"),
            F.array_sort(F.collect_set("name")).alias("names"),
        )
        .filter(F.col("variants") >= 2)
    )


def with_vendor_in_force(trips: DataFrame, history: DataFrame) -> DataFrame:
    """Add `held`, the vendor's version (`version_id`, `name`) in force at each trip's pickup, or null.

    A vendor's versions are gathered in one row, latest first, so the join never
    multiplies trips; each trip takes the first version that was in force.
    """
    version = F.struct("valid_from", "version_id", "valid_to", trim_spaces("vendor_name").alias("name"))
    versions = history.where("vendor_id is not null").groupBy("vendor_id").agg(F.sort_array(F.collect_list(version), asc=False).alias("versions"))
    at = F.col("tpep_pickup_datetime")
    held = F.get(F.filter("versions", lambda v: (v["valid_from"] <= at) & (v["valid_to"].isNull() | (at < v["valid_to"]))), F.lit(0))
    return trips.join(versions, "vendor_id", "left").withColumn("held", held).drop("versions")
