"""Replay a historical table to an incremental job in batches, simulating its original arrival."""

import math
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx

ROW_GROUP_BYTES = 2 << 20


def increment_upper_bounds(
    df: DataFrame, id_column: str, num_increments: int
) -> list[int]:
    """Return ascending, inclusive ID bounds that split the rows into roughly equal increments.

    The last bound is the maximum ID. Fewer bounds than requested are returned only if there are
    too few distinct IDs.
    """
    min_id, max_id = df.agg(F.min(id_column), F.max(id_column)).first()
    if max_id is None:
        return []
    # Quantiles use doubles, which lose precision on large IDs, so use offsets from the minimum.
    offset = (col(id_column).cast("decimal(20, 0)") - min_id).cast("double")
    percentiles = [i / num_increments for i in range(1, num_increments + 1)]
    (offsets,) = df.agg(percentile_approx(offset, percentiles)).first()
    return sorted(
        {min(min_id + int(offset), max_id) for offset in offsets[:-1]} | {max_id}
    )


def filter_id_range(
    df: DataFrame, id_column: str, lower: int | None, upper: int
) -> DataFrame:
    """Filter to IDs in ``(lower, upper]``. The predicate is pushed down to the scan."""
    df = df.filter(col(id_column) <= upper)
    return df if lower is None else df.filter(col(id_column) > lower)


def split_into_increments(
    df: DataFrame, id_column: str, num_increments: int
) -> list[DataFrame]:
    """Split the rows into increments of roughly equal size, in ID order."""
    bounds = increment_upper_bounds(df, id_column, num_increments)
    return [
        filter_id_range(df, id_column, low, high)
        for low, high in pairwise([None, *bounds])
    ]


def write_increment(df: DataFrame, path: str) -> None:
    """Append rows to a stream's source directory. The stream must not be running.

    An increment comes from few files. Small row groups let all cores read it without a shuffle.
    """
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path, mode="append")


def write_backlog(df: DataFrame, path: str, num_batches: int) -> int:
    """Write the rows as a backlog of files and return the number of files per micro-batch.

    Each batch gets one file per core, so the replay uses the whole cluster.
    """
    spark = df.sparkSession
    rows_per_file = math.ceil(
        df.count() / (num_batches * spark.sparkContext.defaultParallelism)
    )
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return math.ceil(
        len(spark.read.schema(df.schema).parquet(path).inputFiles()) / num_batches
    )
