"""Exact money and distance arithmetic.

Doubles are summed as decimals so that a sum or mean does not depend on row
order or partitioning.  A double converts to the decimal of its shortest
written form (1.005 stays 1.005), and rounding is half away from zero on that
value, which is what a person reading the number expects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Decimal type used for exact sums: 26 integer digits, 12 fractional digits.
EXACT_TYPE = T.DecimalType(38, 12)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c: str | Column) -> Column:
    """The column as an exact decimal of the double's shortest written form."""
    return _col(c).cast(EXACT_TYPE)


def to_double(c: str | Column) -> Column:
    return _col(c).cast("double")


def round_half_up(c: str | Column, places: int = 2) -> Column:
    """Round to `places` decimals, halves away from zero, returned as double.

    Spark rounds a double through its shortest decimal form and a decimal
    exactly, both with HALF_UP, so 1.005 becomes 1.01.
    """
    return F.round(_col(c), places).cast("double")


def exact_sum(c: str | Column) -> Column:
    """Aggregate: exact decimal sum of the non-null values (null if none)."""
    return F.sum(exact(c))


def exact_mean(c: str | Column) -> Column:
    """Aggregate: mean of the non-null values from an exact decimal sum."""
    return F.avg(exact(c))


def nan_where(flag: str | Column, result: Column) -> Column:
    """NaN where the flag is true: a decimal has no NaN, so a sum is kept beside a flag that tells whether any value was."""
    return F.when(_col(flag), F.lit(float("nan"))).otherwise(result)


def any_nan(c: str | Column) -> Column:
    """Aggregate: whether any value is NaN."""
    return F.bool_or(F.isnan(_col(c)))


def rounded_sum(c: str | Column) -> Column:
    """Aggregate: exact sum rounded half away from zero; NaN if any value is."""
    return nan_where(any_nan(c), round_half_up(exact_sum(c)))


def rounded_mean(c: str | Column) -> Column:
    """Aggregate: exact mean rounded half away from zero; NaN if any value is."""
    return nan_where(any_nan(c), round_half_up(exact_mean(c)))
