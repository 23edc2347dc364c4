"""Column expressions: time arithmetic, exact decimal rounding and text cleaning.

Every helper returns a pyspark Column built from built-in functions, so it stays
inside whole-stage code generation.
"""

from tripstack.functions.numeric import any_nan, exact, exact_mean, exact_sum, nan_where, round_half_up, rounded_mean, rounded_sum, to_double
from tripstack.functions.text import trim_spaces, upper_unicode
from tripstack.functions.time import duration_minutes, epoch_seconds, hours_between, trip_date

__all__ = [
    "any_nan",
    "duration_minutes",
    "epoch_seconds",
    "exact",
    "exact_mean",
    "exact_sum",
    "hours_between",
    "nan_where",
    "round_half_up",
    "rounded_mean",
    "rounded_sum",
    "to_double",
    "trim_spaces",
    "trip_date",
    "upper_unicode",
]
