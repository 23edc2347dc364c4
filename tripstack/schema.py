"""Column lists and types of the trip tables the library works on."""

from __future__ import annotations

from pyspark.sql import types as T

# The trip source table's columns and Spark types, in source order.
TRIP_SOURCE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("trip_id", "bigint"),
    ("vendor_id", "bigint"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "int"),
    ("trip_distance", "double"),
    ("rate_code_id", "int"),
    ("store_and_fwd_flag", "string"),
    ("pickup_zip", "int"),
    ("dropoff_zip", "int"),
    ("payment_type", "int"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
    ("landed_at", "timestamp_ntz"),
)
TRIP_COLUMNS: tuple[str, ...] = tuple(name for name, _ in TRIP_SOURCE_COLUMNS)

# Value columns that the change log shares with the trip source.
CHANGE_VALUE_COLUMNS: tuple[str, ...] = (
    "vendor_id",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "pickup_zip",
    "dropoff_zip",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "total_amount",
)
CHANGE_LOG_COLUMNS: tuple[str, ...] = (
    "commit_id",
    "commit_ts",
    "change_type",
    "trip_id",
) + CHANGE_VALUE_COLUMNS

_SOURCE_TYPES = dict(TRIP_SOURCE_COLUMNS)
CHANGE_LOG_TYPES: tuple[tuple[str, str], ...] = (
    ("commit_id", "bigint"),
    ("commit_ts", "timestamp_ntz"),
    ("change_type", "string"),
    ("trip_id", "bigint"),
) + tuple((c, _SOURCE_TYPES[c]) for c in CHANGE_VALUE_COLUMNS)

# Header names of the landing CSV files, in their usual order.
CSV_HEADER_COLUMNS: tuple[str, ...] = (
    "trip_id",
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "pickup_zip",
    "dropoff_zip",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
)

# Types of the CSV columns once parsed; the CSV names two columns differently.
CSV_COLUMN_TYPES: dict[str, str] = {
    **{name: kind for name, kind in TRIP_SOURCE_COLUMNS},
    "VendorID": "bigint",
    "RatecodeID": "int",
}

# CSV header name -> trip source name, where they differ.
CSV_TO_SOURCE_NAMES: dict[str, str] = {"VendorID": "vendor_id", "RatecodeID": "rate_code_id"}

VENDOR_COLUMNS: tuple[str, ...] = ("vendor_id", "vendor_name", "vendor_code", "default_payment_type")


# SQL type names used above and their Spark types.
SPARK_TYPES: dict[str, T.DataType] = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "timestamp": T.TimestampType(),
}


def struct_type(columns) -> T.StructType:
    """A nullable StructType from (name, SQL type) pairs."""
    return T.StructType([T.StructField(n, SPARK_TYPES[t], True) for n, t in columns])


TRIP_SOURCE_SCHEMA = struct_type(TRIP_SOURCE_COLUMNS)
