"""Model reports over silver trips, each `(spark, source_dir)`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.operators import models
from tripstack.plans.environment import Environment
from tripstack.plans.jobs import silver_from_source
from tripstack.sinks.tables import replace_table
from tripstack.sources import tables

FARE_MODEL = "fare_model"


def fare_regression_model(spark: SparkSession, source_dir: str, env: Environment | None = None) -> DataFrame:
    """OLS fare model coefficients and r2, stored as the table `fare_model` of `env` (a fresh one if not given)."""
    env = env or Environment.scratch(spark)
    env.ensure_schema(spark)
    terms = models.fare_model_terms(spark, models.fit_fare_model(silver_from_source(spark, source_dir)))
    replace_table(spark, env, FARE_MODEL, terms, "gold", "revenue")
    return spark.table(env.table(FARE_MODEL))


def predicted_fares(spark: SparkSession, env: Environment, silver: DataFrame) -> DataFrame:
    """Silver trips with the fare that the environment's stored model expects."""
    return models.score_fares(spark.table(env.table(FARE_MODEL)), silver)


def tip_propensity_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the tip classifier on card-paid silver trips and score every silver trip.

    Training uses a reproducible 80% of the labelled trips (by trip id hash);
    the other 20% are held out.  Each scored row says whether it was labelled
    (`tipped` not null) and whether it was held out.
    """
    zones = tables.read_table(spark, source_dir, tables.ZIP_ZONES)
    rows = models.tip_rows(silver_from_source(spark, source_dir), zones)
    rows = rows.withColumn("held_out", F.pmod(F.xxhash64("trip_id"), F.lit(5)) == 0)
    training = rows.filter(F.col("tipped").isNotNull() & ~F.col("held_out"))
    fitted = models.tip_model().fit(training.withColumn("hour", F.when(F.col("hour") < 0, F.lit(24.0)).otherwise(F.col("hour"))))
    return models.score_tips(fitted, rows)


def zip_hour_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next-day hourly trip forecast per pickup zip from the silver history."""
    return models.demand_forecast(silver_from_source(spark, source_dir))
