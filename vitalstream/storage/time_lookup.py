"""Prune reads of a versioned table to the time ranges around a batch's timestamps."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_micros

from vitalstream.functions.time import (
    MICROS_PER_SECOND,
    MINUTE,
    explode_nearby_periods,
    utc_date,
)
from vitalstream.storage.versioned_table import TIME_MICROS, VersionedTable

# Maximum number of time ranges in a scan predicate. Beyond this, the closest ranges are merged.
MAX_RANGES = 32


def read_time_window(
    table: VersionedTable,
    rows: DataFrame,
    time_column: str,
    keys: DataFrame,
    **margins: int
) -> DataFrame:
    """Read stored rows matching ``keys`` in the minutes covered by ``time_column`` in ``rows``.

    The result may be a superset. ``before`` and ``after`` extend the window, in seconds. The time
    ranges are pushed down to Parquet, so the cost depends on them rather than on the table size.
    """
    if not table.partitions():
        return table.read()
    partitioning = table.partitioning
    bucket_seconds = math.gcd(partitioning.seconds, MINUTE)
    buckets = (
        rows.select(
            explode_nearby_periods(time_column, bucket_seconds, **margins).alias(
                "step_no"
            )
        )
        .distinct()
        .withColumn(
            partitioning.time, timestamp_seconds(col("step_no") * bucket_seconds)
        )
        .select("step_no", partitioning.value.cast("string").alias("partition"))
        .filter(col("partition").isin(table.partitions()))
        .collect()
    )
    bucket_micros = bucket_seconds * MICROS_PER_SECOND
    ranges = _covering_ranges(sorted(row.step_no for row in buckets))
    filters = (
        col(TIME_MICROS).between(low * bucket_micros, (high + 1) * bucket_micros)
        for low, high in ranges
    )
    return table.read(
        {row.partition for row in buckets}, keys, reduce(or_, filters, lit(False))
    )


def filter_new_keys_in_window(
    table: VersionedTable, rows: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return rows whose key is not in the table. Assumes rows with equal keys share a timestamp."""
    existing_df = read_time_window(
        table, rows, table.partitioning.time, rows.select(*key_columns)
    )
    return rows.join(existing_df, list(key_columns), "left_anti")


def read_since(
    table: VersionedTable, rows: DataFrame, timestamp: Column, key_column: str
) -> DataFrame:
    """Read a day-partitioned table for the keys in ``rows``, from their earliest ``timestamp`` on.

    Rows with a null timestamp in the scanned partitions are included.
    """
    if not table.partitions():
        return table.read()
    min_day, min_micros = rows.agg(
        utc_date(F.min(timestamp)).cast("string"), unix_micros(F.min(timestamp))
    ).first()
    days = [day for day in table.partitions() if min_day is not None and day >= min_day]
    return table.read(days, rows.select(key_column), col(TIME_MICROS) >= min_micros)


def _covering_ranges(values: Sequence[int]) -> list[tuple[int, int]]:
    """Cover sorted values with at most ``MAX_RANGES`` inclusive ranges, split at the widest gaps."""
    gaps = [
        (high - low, low, high)
        for low, high in zip(values, values[1:])
        if high > low + 1
    ]
    gap_bounds = [
        bound
        for _, *bounds in sorted(gaps, reverse=True)[: MAX_RANGES - 1]
        for bound in bounds
    ]
    bounds = sorted([*values[:1], *gap_bounds, *values[-1:]])
    return list(zip(bounds[::2], bounds[1::2]))
