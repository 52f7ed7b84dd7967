"""Numeric conversions used when loading and shaping rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.functions.columns import as_column


def quantize(c, scale: int = 5, rounding: str = "half_up") -> Column:
    """Fit a number to ``scale`` decimal places, as a column of that scale stores it.

    ``half_up`` rounds half away from zero; ``down`` truncates toward zero.
    """
    col = as_column(c)
    target = T.DecimalType(18, scale)
    if rounding == "half_up":
        return F.round(col.cast(T.DecimalType(38, 18)), scale).cast(target)
    if rounding == "down":
        factor = F.lit(10**scale).cast(T.DecimalType(38, 0))
        scaled = (col.cast(T.DecimalType(38, 18)) * factor).cast("long")
        return (scaled.cast(T.DecimalType(38, 0)) / factor).cast(target)
    raise ValueError(f"unknown rounding {rounding!r}")


def truncate_whole(c) -> Column:
    """Truncate a number toward zero to whole units (a scale-0 numeric)."""
    return as_column(c).cast("long")


def decimal_text(c) -> Column:
    """A decimal(18,5) as plain text with exactly five decimals, e.g. '-0.50000'."""
    return as_column(c).cast(T.DecimalType(18, 5)).cast("string")
