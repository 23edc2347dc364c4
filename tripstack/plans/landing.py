"""Jobs over the CSV landing folder, given as numbered lines."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tripstack.plans.environment import Environment
from tripstack.sinks.tables import replace_table
from tripstack.sources import landing, tables


def landing_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landing folder as `(file_name, line_no, line)` rows, from the lines table."""
    return tables.read_table(spark, source_dir, tables.TRIP_CSV_LINES).select("file_name", "line_no", "line")


def parsed_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.parse_lines(landing.with_headers(landing_lines(spark, source_dir)))


CSV_TRIPS = "bronze_csv_trips"
CSV_QUARANTINE = "bronze_csv_quarantine"


def load_landing_lines(spark: SparkSession, env: Environment, lines: DataFrame) -> DataFrame:
    """Parse landing lines once and replace two tables: accepted trip rows, and
    rejected lines with their text and reason.  Returns the stored accepted rows.

    The parse is persisted for the two writes and released afterwards;
    accepted + rejected + skipped lines account for every line.
    """
    env.ensure_schema(spark)
    parsed = landing.parse_lines(landing.with_headers(lines)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        replace_table(spark, env, CSV_TRIPS, landing.accepted_rows(parsed), "bronze", "trips")
        replace_table(spark, env, CSV_QUARANTINE, landing.quarantined_rows(parsed), "bronze", "trips")
    finally:
        parsed.unpersist()
    return spark.table(f"{env.schema}.{CSV_TRIPS}")


def csv_schema_enforced_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Well-formed landing lines as typed trip rows, with their file and line
    number; malformed lines go to the quarantine table."""
    return load_landing_lines(spark, Environment.scratch(spark), landing_lines(spark, source_dir))


def csv_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Malformed landing lines with their text and the reason they were rejected."""
    return landing.quarantined_rows(parsed_landing(spark, source_dir))


def csv_header_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing file: header columns missing or unexpected, CRLF style, data lines."""
    return landing.header_drift(landing_lines(spark, source_dir))
