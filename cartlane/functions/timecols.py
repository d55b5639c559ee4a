"""Time expressions pinned to UTC.

Every bucket is computed from epoch microseconds with integer arithmetic, so
results do not depend on the session time zone of whoever runs the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _floor_to(micros: Column, unit: int) -> Column:
    return micros - F.pmod(micros, F.lit(unit))


def utc_hour(ts: Column) -> Column:
    """Hour of day (0-23) of `ts` in UTC, NULL for a NULL time."""
    micros = F.unix_micros(ts)
    return (F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_hour_start(ts: Column) -> Column:
    """`ts` truncated to the start of its UTC hour."""
    return F.timestamp_micros(_floor_to(F.unix_micros(ts), MICROS_PER_HOUR))


def hours_since_epoch(ts: Column) -> Column:
    """Whole hours since 1970-01-01 00:00 UTC: a calendar-hour number for partitioning."""
    return (_floor_to(F.unix_micros(ts), MICROS_PER_HOUR) / F.lit(MICROS_PER_HOUR)).cast("bigint")


def utc_date(ts: Column) -> Column:
    """Calendar date of `ts` in UTC."""
    days = (_floor_to(F.unix_micros(ts), MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def whole_seconds(ts: Column) -> Column:
    """Epoch seconds of `ts`, cut down to a whole second."""
    return F.unix_seconds(ts)


def span_minutes(start: Column, end: Column, digits: int = 1) -> Column:
    """(end - start) in minutes, each end cut to whole seconds, rounded half up.

    The division runs on decimals so that ties such as 0.05 round up exactly.
    """
    seconds = (whole_seconds(end) - whole_seconds(start)).cast("decimal(20,0)")
    return F.round(seconds / F.lit(60).cast("decimal(2,0)"), digits).cast("double")


def exact_span_minutes(start: Column, end: Column) -> Column:
    """Unrounded (end - start) in minutes over whole seconds, as a decimal."""
    seconds = (whole_seconds(end) - whole_seconds(start)).cast("decimal(20,0)")
    return seconds / F.lit(60).cast("decimal(2,0)")


def micros_between(start: Column, end: Column) -> Column:
    """(end - start) in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def minutes_between_micros(start: Column, end: Column, digits: int = 1) -> Column:
    """(end - start) in minutes to the microsecond, rounded half up."""
    micros = micros_between(start, end).cast("decimal(24,0)")
    return F.round(micros / F.lit(MICROS_PER_MINUTE).cast("decimal(10,0)"), digits).cast("double")
