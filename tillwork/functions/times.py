"""Arithmetic on timezone-naive timestamps.

POS terminals record local time without a time zone. Spark's ``date_trunc``, ``timestampdiff`` and
``unix_micros`` interpret these values in the session time zone, which shifts them around daylight saving
transitions. The functions here are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_micros(timestamp_col: str) -> Column:
    """Convert a timestamp to microseconds since 1970-01-01, with no time zone adjustment."""
    return F.expr(
        f"CAST(CAST(`{timestamp_col}` - {_EPOCH} AS DECIMAL(18,6)) * {MICROS_PER_SECOND} AS BIGINT)"
    )


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timezone-naive timestamp. Inverse of ``to_micros``."""
    return F.expr(_EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * micros


def floor_divide(micros: Column, unit: int) -> Column:
    """Divide ``micros`` by ``unit`` and round down, using integer arithmetic."""
    return F.call_function("div", micros - F.pmod(micros, F.lit(unit)), F.lit(unit))


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the number of seconds from ``start_col`` to ``end_col``, rounded down."""
    return floor_divide(to_micros(end_col) - to_micros(start_col), MICROS_PER_SECOND)


def truncate_to_day(timestamp_col: str) -> Column:
    """Return the calendar date. Comparisons with a date are pushed down to the Parquet scan as range filters."""
    return F.col(timestamp_col).cast("date")


def truncate_to_month(timestamp_col: str) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(truncate_to_day(timestamp_col), "month")


def iso_weekday(timestamp_col: str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(truncate_to_day(timestamp_col)) + 1
