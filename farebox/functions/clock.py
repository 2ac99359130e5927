"""Date and time arithmetic on wall-clock (``timestamp_ntz``) timestamps.

Spark's ``unix_timestamp``, ``date_trunc`` and ``date_format`` convert these values through the session time
zone, which shifts timestamps that fall in a daylight-saving gap. The functions here avoid that conversion.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MILLI = 1_000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

# Just below the limit of 64-bit epoch microseconds, with headroom so that a window's end does not overflow.
MAX_EPOCH_MILLIS = 9 * 10**15


def wall_clock(moment: date | str) -> Column:
    """Build a ``timestamp_ntz`` literal from a date, a naive datetime or an ISO string."""
    return F.lit(str(moment)).cast("timestamp_ntz")


def in_period(time: str, start: date | str, end: date | str) -> Column:
    """Build the filter ``start <= time < end`` in a form that supports Parquet predicate pushdown."""
    return (F.col(time) >= wall_clock(start)) & (F.col(time) < wall_clock(end))


def day_bounds(day: date) -> tuple[date, date]:
    """Return the half-open date range of a day, for use with ``in_period``."""
    return day, day + timedelta(days=1)


def month_bounds(month: str) -> tuple[date, date]:
    """Return the half-open date range of a ``yyyy-MM`` month, for use with ``in_period``."""
    start = date.fromisoformat(f"{month}-01")
    return start, (start + timedelta(days=31)).replace(day=1)


def year_bounds(year: int) -> tuple[date, date]:
    """Return the half-open date range of a year, for use with ``in_period``."""
    return date(year, 1, 1), date(year + 1, 1, 1)


def truncate_to_day(time: str) -> Column:
    """Truncate a timestamp column to its date."""
    return F.col(time).cast("date")


def truncate_to_week(time: str) -> Column:
    """Truncate a timestamp column to the Monday of its week, as a date."""
    return F.trunc(truncate_to_day(time), "week")


def truncate_to_month(time: str) -> Column:
    """Truncate a timestamp column to the first day of its month, as a date."""
    return F.trunc(truncate_to_day(time), "month")


def extract_year(year_month_col: str) -> Column:
    """Extract the year from a ``yyyy-MM`` column."""
    return F.substring(year_month_col, 1, 4).try_cast("int")


def extract_month(year_month_col: str) -> Column:
    """Extract the month from a ``yyyy-MM`` column."""
    return F.substring(year_month_col, 6, 2).try_cast("int")


def epoch_micros(time: Column) -> Column:
    """Convert a timestamp to microseconds since the epoch."""
    return F.call_function(
        "div", time - wall_clock("1970-01-01"), F.expr("INTERVAL '0.000001' SECOND")
    )


def epoch_millis(time: Column) -> Column:
    """Convert a timestamp to milliseconds since the epoch, rounding down."""
    return _epoch_units(time, MICROS_PER_MILLI)


def epoch_hours(time: Column) -> Column:
    """Convert a timestamp to hours since the epoch, rounding down."""
    return _epoch_units(time, MICROS_PER_HOUR)


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or to null if out of range."""
    timestamp = wall_clock("1970-01-01") + F.expr("INTERVAL '0.001' SECOND") * millis
    return F.when(millis.between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS), timestamp)


def minutes_between(start: Column, end: Column) -> Column:
    """Count the minute boundaries crossed from ``start`` to ``end``: 00:00:59 to 00:01:01 counts as one minute."""
    return _epoch_units(end, MICROS_PER_MINUTE) - _epoch_units(start, MICROS_PER_MINUTE)


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from ``start`` to ``end``, after truncating both to whole seconds."""
    return (
        _epoch_units(end, MICROS_PER_SECOND) - _epoch_units(start, MICROS_PER_SECOND)
    ) / 3600


def _epoch_units(time: Column, unit_micros: int) -> Column:
    micros = epoch_micros(time)
    unit = F.lit(unit_micros)
    return F.call_function("div", micros - F.pmod(micros, unit), unit)
