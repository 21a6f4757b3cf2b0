"""Convert small, bounded datasets between Python objects and DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def column_names(schema: str) -> list[str]:
    """Return the top-level column names of a DDL schema string."""
    return StructType.fromDDL(schema).names


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Embed a few rows, such as model weights, in the query plan so tasks need no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(table, struct_type).coalesce(1)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame whose joins and unions the optimizer can eliminate."""
    return spark.createDataFrame([], schema).limit(0)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a table that does not grow with traffic, raising if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit:,} {description}, but found more")
    return rows
