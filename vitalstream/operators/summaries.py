"""Aggregations shared by several jobs. Each reduces rows map-side before the shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, explode, lit, max_by, struct

from vitalstream.functions.literals import typed_literal
from vitalstream.functions.numbers import find_partition_point
from vitalstream.operators.barriers import flatten

# Order records by event time, breaking ties by arrival order.
TIME_ORDER = ("produced_at", "record_id")


def latest_per_key(
    df: DataFrame,
    key_col: str,
    order: Sequence[str] = TIME_ORDER,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row per key, with the ``sums`` columns summed over all of the key's rows.

    The result can be unioned with new rows and re-aggregated for incremental updates.
    """
    value_cols = [
        column for column in df.columns if column != key_col and column not in sums
    ]
    latest = max_by(struct(*value_cols), struct(*order)).alias("_latest")
    aggregated = df.groupBy(key_col).agg(
        latest, *(F.sum(column).alias(column) for column in sums)
    )
    return aggregated.select(key_col, "_latest.*", *sums).selectExpr(*df.columns)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so a full group is never shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def count_above_thresholds(
    df: DataFrame,
    value: Column,
    thresholds: Sequence[float],
    conditions: Mapping[str, Column],
    distinct_col: Column | None = None,
) -> DataFrame:
    """For each ``threshold``, count the rows whose non-null value is strictly above it.

    ``conditions`` maps output column names to predicates to count. If ``distinct_col`` is given,
    ``items`` counts its distinct non-null values. Rows are pre-aggregated by level, the number of
    thresholds they exceed, to avoid duplicating them for each threshold.
    """
    sorted_thresholds = sorted(map(float, thresholds))
    level = find_partition_point(
        sorted_thresholds, lambda threshold: threshold < col("_value")
    )
    group_cols = (
        ["level"] if distinct_col is None else ["level", distinct_col.alias("item")]
    )
    count_exprs = (
        count_if(condition).alias(name) for name, condition in conditions.items()
    )
    with_value = flatten(df, struct(value.alias("_value")))
    level_counts = (
        with_value.withColumn("level", level).groupBy(*group_cols).agg(*count_exprs)
    )
    if distinct_col is not None:
        # Each item has at most one row per level here; count it only at its highest level.
        item_max_level = F.max("level").over(Window.partitionBy("item"))
        should_count = col("item").isNotNull() & (col("level") == item_max_level)
        level_counts = level_counts.withColumn("items", should_count.cast("int")).drop(
            "item"
        )

    sums = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in level_counts.columns[1:]
    ]
    threshold_array = typed_literal(sorted_thresholds, "ARRAY<DOUBLE>")
    sentinel_row = df.sparkSession.range(1, numPartitions=1).selectExpr(
        f"{len(sorted_thresholds)} AS level"
    )
    return (
        level_counts.groupBy("level")
        .agg(*sums)
        .unionByName(sentinel_row, allowMissingColumns=True)
        .withColumn("threshold", explode(F.slice(threshold_array, 1, col("level"))))
        .groupBy("threshold")
        .agg(*sums)
    )
