"""The gold table for analysts: every current trip once, labelled with its zones and vendor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.operators import changes
from tripstack.operators.lookups import with_vendor_in_force
from tripstack.plans import layers, reports
from tripstack.plans import sqltext as sql
from tripstack.plans.environment import Environment
from tripstack.sinks.tables import replace_table
from tripstack.sources import tables

GOLD_TRIP_FACTS = "gold_trip_facts"

FACT_COLUMNS = (
    "trip_id", "vendor_id", "vendor_name_clean", "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_duration_minutes", "trip_distance",
    "pickup_zip", "pickup_zone", "pickup_borough", "dropoff_zip", "dropoff_zone", "dropoff_borough",
    "payment_type", "fare_amount", "tip_amount", "total_amount",
)

GOLD_TRIP_FACTS_SQL = f"""
WITH applied AS ({reports.APPLY_TRIP_CHANGES_SQL}), silver AS (SELECT * FROM applied WHERE {sql.SILVER_FILTER})
SELECT t.trip_id, t.vendor_id, trim(h.vendor_name, ' '), tpep_pickup_datetime, tpep_dropoff_datetime, {sql.duration()}, trip_distance,
       pickup_zip, p.zone_name, p.borough, dropoff_zip, d.zone_name, d.borough, payment_type, fare_amount, tip_amount, total_amount
FROM silver t LEFT JOIN zip_zones p ON p.zip = pickup_zip LEFT JOIN zip_zones d ON d.zip = dropoff_zip
LEFT JOIN vendor_history h ON h.vendor_id = t.vendor_id AND valid_from <= tpep_pickup_datetime AND (valid_to IS NULL OR tpep_pickup_datetime < valid_to)
QUALIFY row_number() OVER (PARTITION BY t.trip_id ORDER BY valid_from DESC NULLS LAST, version_id DESC) = 1
"""


def labelled_trips(trips: DataFrame, zones: DataFrame, history: DataFrame) -> DataFrame:
    """Silver trips with the zone and borough of both ends and the vendor name in force; none is dropped or repeated.

    A missing or unlisted zip or vendor leaves its labels null.
    """
    for end in ("pickup", "dropoff"):
        named = zones.select(F.col("zip").alias(f"{end}_zip"), F.col("zone_name").alias(f"{end}_zone"), F.col("borough").alias(f"{end}_borough"))
        trips = trips.join(named, f"{end}_zip", "left")
    return with_vendor_in_force(trips, history).withColumn("vendor_name_clean", F.col("held.name")).select(*FACT_COLUMNS)


def publish_trip_facts(spark: SparkSession, env: Environment, source_dir: str) -> DataFrame:
    """Replace the stored table by the trips as they are now, and return it; if that fails, the old rows stay."""
    current = changes.apply_changes(*[tables.read_table(spark, source_dir, x) for x in (tables.TRIP_RECORDS, tables.TRIP_CHANGE_LOG)])
    lookups = [tables.read_table(spark, source_dir, x) for x in (tables.ZIP_ZONES, tables.VENDOR_HISTORY)]
    replace_table(spark, env, GOLD_TRIP_FACTS, labelled_trips(layers.silver_trips(current), *lookups), "gold", "analysis")
    return spark.table(env.table(GOLD_TRIP_FACTS))


def gold_trip_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the table in a fresh environment and return its rows."""
    env = Environment.scratch(spark)
    env.ensure_schema(spark)
    return publish_trip_facts(spark, env, source_dir)
