"""Models trained on silver trips with Spark ML, fitted by distributed passes.

fare model      ordinary least squares: fare ~ distance + duration (normal
                equations, no regularisation or scaling), saved for scoring
tip propensity  logistic regression on card-paid trips: tipped ~ pickup
                borough, hour of day, distance, fare
demand forecast next-day hourly trips per pickup zip from a seasonal profile
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.operators.timeseries import small_table

FARE_FEATURES = ("trip_distance", "trip_duration_minutes")


def fare_training_rows(silver: DataFrame) -> DataFrame:
    return silver.filter(F.col("trip_duration_minutes").isNotNull()).select("fare_amount", *FARE_FEATURES)


def fit_fare_model(silver: DataFrame) -> LinearRegressionModel:
    """OLS fit of fare on distance and duration over every training row."""
    rows = VectorAssembler(inputCols=list(FARE_FEATURES), outputCol="features").transform(fare_training_rows(silver))
    lr = LinearRegression(
        featuresCol="features", labelCol="fare_amount", solver="normal", regParam=0.0, standardization=False, fitIntercept=True
    )
    return lr.fit(rows)


def fare_model_terms(spark: SparkSession, model: LinearRegressionModel) -> DataFrame:
    """(term, coefficient) rows: intercept, one per feature, and the training r2."""
    coefs = model.coefficients.toArray().tolist()
    rows = [("intercept", float(model.intercept))]
    rows += [(name, float(c)) for name, c in zip(FARE_FEATURES, coefs)]
    rows.append(("r2", float(model.summary.r2)))
    return spark.createDataFrame(rows, "term string, coefficient double")


def score_fares(terms: DataFrame, silver: DataFrame) -> DataFrame:
    """Add `predicted_fare` by the model's stored terms; null where a feature is null."""
    weights = {r["term"]: r["coefficient"] for r in terms.collect()}
    predicted = F.lit(weights["intercept"])
    for name in FARE_FEATURES:
        predicted += F.col(name) * weights[name]
    return silver.withColumn("predicted_fare", predicted)


def tip_rows(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Silver trips with their pickup borough and hour, labelled where the label
    is known: `tipped` is set for card-paid trips with a tip amount, else null."""
    lookup = zones.select(F.col("zip").alias("pickup_zip"), "borough")
    labelled = (F.col("payment_type") == 1) & F.col("tip_amount").isNotNull()
    return silver.join(lookup, "pickup_zip", "left").select(
        "trip_id",
        "landed_at",
        "pickup_zip",
        F.coalesce("borough", F.lit("unknown")).alias("borough"),
        F.coalesce(F.hour("tpep_pickup_datetime"), F.lit(-1)).cast("double").alias("hour"),
        "trip_distance",
        "fare_amount",
        F.when(labelled, (F.col("tip_amount") > 0).cast("double")).alias("tipped"),
    )


def tip_model() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="borough", outputCol="borough_ix", handleInvalid="keep"),
            OneHotEncoder(inputCols=["borough_ix", "hour"], outputCols=["borough_vec", "hour_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=["borough_vec", "hour_vec", "trip_distance", "fare_amount"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="tipped", maxIter=50, regParam=1e-4),
        ]
    )


def score_tips(model, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows.withColumn("hour", F.when(F.col("hour") < 0, F.lit(24.0)).otherwise(F.col("hour"))))
    extra = [c for c in ("held_out",) if c in rows.columns]
    return scored.select(
        "trip_id",
        "landed_at",
        "pickup_zip",
        F.col("tipped").cast("boolean").alias("tipped"),
        vector_to_array("probability")[1].alias("tip_probability"),
        F.col("prediction").cast("boolean").alias("predicted_tip"),
        *extra,
    )


def hourly_counts(silver: DataFrame) -> DataFrame:
    """Trips per pickup zip, calendar day and hour of day."""
    t = F.col("tpep_pickup_datetime")
    return (
        silver.filter(t.isNotNull() & F.col("pickup_zip").isNotNull())
        .groupBy("pickup_zip", F.to_date(t).alias("day"), F.hour(t).alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def demand_forecast(silver: DataFrame, weeks: int = 4) -> DataFrame:
    """Expected trips per pickup zip and hour for the day after the last pickup day.

    The forecast averages two seasonal views of the history: the same
    weekday and hour over the last `weeks` weeks, and the same hour over the
    last seven days; hours without trips count as zero.  The value is an
    expected count (a mean), so squared error is the loss it targets.
    """
    counts = small_table(hourly_counts(silver))
    last = counts.agg(F.max("day")).scalar()
    target = F.date_add(last, 1)
    recent = counts.filter(F.col("day") > F.date_sub(last, 7 * weeks))
    same_weekday = (
        recent.filter(F.dayofweek("day") == F.dayofweek(target))
        .groupBy("pickup_zip", "hour")
        .agg((F.sum("trips") / F.lit(float(weeks))).alias("weekday_mean"))
    )
    last_week = (
        recent.filter(F.col("day") > F.date_sub(last, 7))
        .groupBy("pickup_zip", "hour")
        .agg((F.sum("trips") / F.lit(7.0)).alias("week_mean"))
    )
    both = same_weekday.join(last_week, ["pickup_zip", "hour"], "full")
    return both.select(
        "pickup_zip",
        (F.to_timestamp_ntz(target.cast("string")) + F.make_dt_interval(hours=F.col("hour"))).alias("forecast_hour"),
        (0.5 * F.coalesce("weekday_mean", F.lit(0.0)) + 0.5 * F.coalesce("week_mean", F.lit(0.0))).alias("expected_trips"),
    )
