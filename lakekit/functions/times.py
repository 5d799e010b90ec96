"""Helpers for timezone-naive UTC timestamps, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(timestamp: datetime | None) -> Column:
    """Return `timestamp` as a timestamp_ntz literal."""
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact microseconds from `start` to `end`, negative if `end` is earlier."""
    interval = end.cast("timestamp_ntz") - start.cast("timestamp_ntz")
    return F.call_function("div", interval, F.lit(MICROSECOND))


def epoch_micros(timestamp: Column) -> Column:
    """Return the microseconds since the Unix epoch."""
    return micros_between(time_literal(EPOCH), timestamp)


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to timestamp_ntz in UTC."""
    return time_literal(EPOCH) + F.lit(MICROSECOND) * F.unix_micros(timestamp)


def minutes_between(start: Column, end: Column) -> Column:
    """Return the signed, fractional minutes from `start` to `end`."""
    return micros_between(start, end) / 60_000_000


def start_of_hour(timestamp: Column) -> Column:
    """Truncate `timestamp` to the hour."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp))


def year_month(date_col: Column) -> Column:
    """Format a date as `yyyy-MM`."""
    return F.date_format(date_col, "yyyy-MM")
