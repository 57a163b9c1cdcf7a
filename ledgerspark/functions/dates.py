"""Calendar expressions shared by the analytics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def weekday0(d: Column) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(d)


def is_weekend(d: Column) -> Column:
    return F.weekday(d) >= 5


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def in_utc(c: Column | str) -> Column:
    """An instant as UTC wall-clock time, whatever the session's time zone."""
    return F.to_utc_timestamp(c, F.current_timezone())
