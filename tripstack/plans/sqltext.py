"""SQL fragments (DuckDB dialect) that state exact rounding rules.

Reference SQL for the reports uses them to state the library's numeric rules
independently of Spark: values are taken as decimals of their shortest form,
sums are exact, and means are rounded half away from zero with integer
arithmetic, so no floating-point tie can go the wrong way.
"""

from __future__ import annotations


def dec(x: str) -> str:
    return f"CAST({x} AS DECIMAL(38,12))"


def rounded_sum(x: str) -> str:
    """Exact sum of x rounded to cents, as a double."""
    return f"CAST(round(sum({dec(x)}), 2) AS DOUBLE)"


def rounded_mean(x: str) -> str:
    """Exact mean of the non-null x rounded to cents, halves away from zero, as a double."""
    units = f"CAST(sum({dec(x)}) * 1000000000000 AS HUGEINT)"
    n = f"CAST(count({x}) AS HUGEINT) * 1000000000000"
    return (
        f"CASE WHEN count({x}) = 0 THEN NULL ELSE "
        f"CAST(sign({units}) * ((2 * abs({units}) * 100 + {n}) // (2 * {n})) AS DOUBLE) / 100 END"
    )


def duration(pickup: str = "tpep_pickup_datetime", dropoff: str = "tpep_dropoff_datetime") -> str:
    """Minutes between whole epoch seconds, rounded to 2 decimals."""
    return f"round((floor(epoch({dropoff}))::BIGINT - floor(epoch({pickup}))::BIGINT) / 60, 2)"


SILVER_FILTER = "trip_distance > 0 AND fare_amount >= 0"
