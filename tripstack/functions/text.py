"""Text cleaning for lookup tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: str | Column) -> Column:
    """Strip leading and trailing U+0020 spaces only.

    Tabs, no-break spaces and inner runs of spaces stay; an all-space value
    becomes the empty string; null stays null.
    """
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(" "))


def upper_unicode(c: str | Column) -> Column:
    """Upper-case by locale-independent full Unicode rules ('ß' -> 'SS', 'ı' -> 'I')."""
    return F.upper(F.col(c) if isinstance(c, str) else c)
