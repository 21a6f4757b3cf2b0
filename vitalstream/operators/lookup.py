"""Per-category lookup tables, inlined into the query plan when small enough."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, try_element_at

from vitalstream.frames import create_local_df
from vitalstream.functions.literals import typed_literal
from vitalstream.schema import CATEGORIES, Field
from vitalstream.storage.staging import create_scratch_folder, write_table

# Spark scans map literals linearly, so a join is faster for larger tables.
MAX_INLINE_ENTRIES = 256


def snapshot(df: DataFrame) -> DataFrame:
    """Materialize a snapshot of a DataFrame of any size for the lifetime of the application."""
    spark = df.sparkSession
    rows = df.limit(MAX_INLINE_ENTRIES + 1).collect()
    if len(rows) <= MAX_INLINE_ENTRIES:
        return create_local_df(spark, rows, df.schema.toDDL())
    return write_table(df, f"{create_scratch_folder(spark)}/entries")


class CategoryLookup:
    """A table of ``(feature, key, value)`` with at most one row for each feature and key.

    A small table is collected once and inlined as map literals to avoid a shuffle. A larger one
    stays distributed and is joined, so it should come from a `snapshot`.
    """

    def __init__(self, entries_df: DataFrame):
        self._entries = entries_df.toDF("feature", "key", "value")
        rows = self._entries.limit(MAX_INLINE_ENTRIES + 1).collect()
        self._maps = (
            self._as_literals(rows) if len(rows) <= MAX_INLINE_ENTRIES else None
        )

    def apply(
        self,
        df: DataFrame,
        key: Callable[[Field], Column],
        target: Callable[[Field], str],
    ) -> DataFrame:
        """Set each category's ``target`` column to the value for its ``key``; null if unmatched."""
        if self._maps is not None:
            return df.withColumns(
                {target(f): try_element_at(self._maps[f], key(f)) for f in CATEGORIES}
            )
        for field in CATEGORIES:
            lookup_df = self._entries.filter(col("feature") == field.key)
            lookup_df = lookup_df.selectExpr("key AS _key", "value AS _value")
            df = df.join(lookup_df, key(field) == col("_key"), "left")
            df = df.withColumn(target(field), col("_value")).drop("_key", "_value")
        return df

    def _as_literals(self, entries: list[Row]) -> dict[Field, Column]:
        map_type = f"MAP<STRING, {dict(self._entries.dtypes)['value']}>"
        maps = {}
        for field in CATEGORIES:
            values = {
                entry.key: entry.value
                for entry in entries
                if entry.feature == field.key
            }
            maps[field] = typed_literal(values, map_type)
        return maps
