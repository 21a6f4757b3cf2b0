"""Partitioning schemes for versioned tables."""

from dataclasses import dataclass

from pyspark.sql import Column

from vitalstream.functions.time import DAY, period_index, utc_date


@dataclass(frozen=True)
class Partitioning:
    """Hive-style ``<name>=<value>`` partitioning on a non-null date, integer or simple string.

    If ``value`` buckets the ``time`` column into periods of length ``seconds``, files are sorted by
    that column, so a scan over a short time range skips nearly all the data.
    """

    name: str
    value: Column
    time: str | None = None
    seconds: int = DAY


def partition_by_day(time_column: str) -> Partitioning:
    """Partition by the UTC date of a timestamp column."""
    return Partitioning("day", utc_date(time_column), time_column)


def partition_by_period(time_column: str, seconds: int) -> Partitioning:
    """Partition by fixed-length periods. Shorter periods make each compaction smaller."""
    return Partitioning(
        f"period_of_{seconds}s",
        period_index(time_column, seconds),
        time_column,
        seconds,
    )
