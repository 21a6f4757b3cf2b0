"""Timestamp arithmetic. Periods are UTC and epoch-aligned, regardless of the session time zone."""

import time

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    explode,
    floor,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_millis,
    unix_seconds,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def current_time_micros() -> int:
    """Return the current system time in microseconds since the Unix epoch."""
    return time.time_ns() // 1_000


def period_index(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the period of length ``seconds`` that contains the timestamp."""
    return floor(unix_seconds(timestamp) / seconds)


def explode_nearby_periods(
    timestamp: Column | str, seconds: int, before: int = 0, after: int = 0
) -> Column:
    """Explode the period indices from ``before`` seconds before to ``after`` seconds after a timestamp."""
    first, last = (
        period_index(add_seconds(timestamp, offset), seconds)
        for offset in (-before, after)
    )
    return explode(sequence(first, last))


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Truncate the timestamp to the start of its period of length ``seconds``."""
    return timestamp_seconds(period_index(timestamp, seconds) * seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add an exact number of seconds to the timestamp, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in whole milliseconds, rounded towards negative infinity."""
    return unix_millis(timestamp_micros(unix_micros(end) - unix_micros(start)))
