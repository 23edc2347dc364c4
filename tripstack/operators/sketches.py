"""Percentiles, approximate counts, heavy hitters and reproducible sampling.

All of them are aggregate functions with a partial step (sketches or value
counts merge across tasks), so a hot group never has to sit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstack.operators.marts import routes_only, with_date

DURATION = "trip_duration_minutes"


def duration_percentiles(silver: DataFrame, accuracy: int | None = None) -> DataFrame:
    """Per pickup day: number of known durations, and their median and 90th percentile.

    Without `accuracy`, percentiles are exact, linearly interpolated at
    p x (n - 1).  With it, a mergeable quantile sketch returns observed values
    whose rank is within n / accuracy of the target.
    """
    d = F.col(DURATION)
    if accuracy is None:
        p = F.percentile(d, F.array(F.lit(0.5), F.lit(0.9)))
    else:
        p = F.percentile_approx(d, F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return (
        with_date(silver)
        .groupBy("trip_date")
        .agg(F.count(d).alias("n"), p.alias("p"))
        .select("trip_date", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"))
    )


def approx_distinct_routes(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per pickup day, a HyperLogLog++ estimate of distinct routes (relative sd `rsd`)."""
    return (
        with_date(routes_only(silver))
        .groupBy("trip_date")
        .agg(F.approx_count_distinct(F.struct("pickup_zip", "dropoff_zip"), rsd).alias("routes"))
    )


def heavy_hitters(df: DataFrame, key: str, share: float = 0.05) -> DataFrame:
    """Keys holding at least `share` of the rows with a non-null key.

    One scan: per-key counts are combined map-side, and the total comes from
    the small per-key result, so the counts reported are exact.
    """
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("est_trips"))
    total = counts.agg(F.sum("est_trips")).scalar()
    return counts.filter(F.col("est_trips") >= F.lit(share) * total)


def bernoulli_sample(df: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Keep each row independently with probability `fraction`.

    The draw is a 64-bit hash of the seed and the row's values, so it depends
    on nothing else (not on partitioning or order) and reruns agree.  Equal
    probability in every stratum makes it a stratified sample of any key.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    unit = h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))
    return df.filter(unit < F.lit(fraction))
