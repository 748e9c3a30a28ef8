"""Time arithmetic on naive timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (naive timestamps)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down."""
    return F.floor(micros_between(start, end) / F.lit(86_400_000_000)).cast("int")


def hours_between(start: Column, end: Column) -> Column:
    """Fractional hours from ``start`` to ``end``."""
    return micros_between(start, end) / F.lit(3_600_000_000.0)


def month_start(ts: Column) -> Column:
    """First day of the calendar month of ``ts``, as a date."""
    return F.trunc(F.to_date(ts), "month")
