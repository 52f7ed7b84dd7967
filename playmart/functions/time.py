"""Time expressions over epoch milliseconds and zoneless timestamps.

All of them are built-in column expressions, so they stay inside whole-stage
code generation. None goes through the session time zone: epoch milliseconds
become ``TIMESTAMP_NTZ`` by adding milliseconds to the zoneless epoch, and
calendar parts of a zoneless timestamp are zone free.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.functions.columns import as_column

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def epoch_ms_to_timestamp(ms) -> Column:
    """Epoch milliseconds to a zoneless timestamp, keeping the milliseconds."""
    return F.timestamp_add("MILLISECOND", as_column(ms), F.expr(EPOCH_NTZ))


def utc_date(ms) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.to_date(epoch_ms_to_timestamp(ms))


def utc_hour_start(ms) -> Column:
    """Start of the UTC clock hour of epoch milliseconds, zoneless."""
    c = as_column(ms)
    return epoch_ms_to_timestamp(c - F.pmod(c, F.lit(MS_PER_HOUR)))


def extract_hour(ts) -> Column:
    return F.hour(as_column(ts))


def extract_day(ts) -> Column:
    return F.dayofmonth(as_column(ts))


def extract_week(ts) -> Column:
    """ISO-8601 week number, 1-53."""
    return F.weekofyear(as_column(ts))


def extract_month(ts) -> Column:
    return F.month(as_column(ts))


def extract_year(ts) -> Column:
    """Calendar year (not the ISO week-year)."""
    return F.year(as_column(ts))


def extract_weekday(ts) -> Column:
    """Day of week with Sunday = 0 through Saturday = 6."""
    return F.dayofweek(as_column(ts)) - 1


def iso_week_start(date) -> Column:
    """Monday of the ISO week holding a date."""
    d = as_column(date)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))


def calendar_parts(ts_col: str = "start_time") -> list[Column]:
    """The time dimension's columns for a zoneless timestamp column."""
    ts = F.col(ts_col)
    return [
        ts.alias("start_time"),
        extract_hour(ts).alias("hour"),
        extract_day(ts).alias("day"),
        extract_week(ts).alias("week"),
        extract_month(ts).alias("month"),
        extract_year(ts).alias("year"),
        extract_weekday(ts).alias("weekday"),
    ]
