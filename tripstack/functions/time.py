"""Time helpers for wall-clock trip timestamps.

Trip times are `timestamp_ntz`: wall-clock values without a zone.  Spark's
`unix_timestamp` and `to_date` treat them without any zone shift, so durations
and calendar days are those written on the meter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(c: str | Column) -> Column:
    """Whole seconds since the epoch; the fraction of a second is dropped."""
    return F.unix_timestamp(_col(c))


def duration_minutes(start: str | Column, end: str | Column) -> Column:
    """Minutes between two timestamps, each cut to whole seconds first.

    Rounded to 2 decimals, halves away from zero; may be negative; null when
    either time is null.  A whole number of seconds divided by 60 never falls
    on a rounding tie, so the double quotient rounds exactly.
    """
    seconds = epoch_seconds(end) - epoch_seconds(start)
    return F.round(seconds / F.lit(60.0), 2).cast("double")


def trip_date(c: str | Column = "tpep_pickup_datetime") -> Column:
    """Calendar day of a timestamp as written (no zone shift for timestamp_ntz)."""
    return F.to_date(_col(c))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Exact hours from start to end, to the microsecond, as a double."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(3_600_000_000.0)
