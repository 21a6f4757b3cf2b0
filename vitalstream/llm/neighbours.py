"""Add columns from the document with the next smaller id, using a single shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    inline,
    lag,
    lit,
    percentile_approx,
    struct,
    when,
)

from vitalstream.functions.literals import typed_literal
from vitalstream.functions.numbers import find_partition_point
from vitalstream.llm.columns import with_doc_key

# Number of id ranges per shuffle partition, and the cap on the total number of ranges.
RANGES_PER_PARTITION = 8
MAX_RANGES = 100_000


def with_next_document(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Add ``next_<column>`` from the next (``doc_id``, ``text``) row by descending id.

    The order wraps around, so a single row is paired with itself. Null ids come first, and rows
    with the same id are ordered by text hash. ``transform`` runs after the shuffle, so the columns
    it adds are not shuffled.

    An unpartitioned window would run in a single task. Instead, ids are range-partitioned by
    quantile, and the rows with the highest id in each range are replicated to the range above.
    """
    keyed_df = with_doc_key(docs)
    upper_bounds = _range_upper_bounds(keyed_df)
    primary = struct(col("home").alias("range"), lit(False).alias("lent"))
    replica = struct(
        ((col("home") + 1) % len(upper_bounds)).alias("range"), lit(True).alias("lent")
    )
    is_boundary = typed_literal(upper_bounds, "ARRAY<BIGINT>")[col("home")] == col(
        "rank"
    )
    sort_keys = [desc("lent"), "rank", "tag"]
    partitioned_df = (
        keyed_df.withColumn(
            "home",
            find_partition_point(upper_bounds, lambda bound: bound < col("rank")),
        )
        .select(
            "*",
            inline(
                when(is_boundary, array(primary, replica)).otherwise(array(primary))
            ),
        )
        .repartition("range")
        .sortWithinPartitions("range", *sort_keys)
    )
    range_window = Window.partitionBy("range").orderBy(*sort_keys)
    next_columns = {f"next_{name}": lag(name).over(range_window) for name in columns}
    paired_df = transform(partitioned_df).withColumns(next_columns).filter("NOT lent")
    return paired_df.drop("rank", "tag", "home", "range", "lent")


def _range_upper_bounds(keyed_df: DataFrame) -> list[int]:
    """Return existing ids at approximate quantiles, plus the maximum id, in ascending order."""
    n_partitions = int(keyed_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_ranges = min(RANGES_PER_PARTITION * n_partitions, MAX_RANGES)
    probabilities = typed_literal(
        [i / n_ranges for i in range(1, n_ranges)], "ARRAY<DOUBLE>"
    )
    quantiles_expr = percentile_approx("rank", probabilities, 4 * n_ranges)
    quantiles, max_rank = keyed_df.agg(quantiles_expr, F.max("rank")).first()
    return sorted({*quantiles, max_rank}) if quantiles else [0]
