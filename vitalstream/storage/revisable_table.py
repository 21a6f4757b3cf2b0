"""A table that supports row-level retractions and updates without rewriting other rows."""

from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from vitalstream.storage.partitioning import Partitioning
from vitalstream.storage.versioned_table import VersionedTable


class RetractableTable(VersionedTable):
    """Stores an insert with a ``balance`` of 1, and its retraction as a copy with a balance of -1.

    The pair cancels out on read and is physically removed once both parts are compacted.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partitioning: Partitioning
    ):
        super().__init__(
            spark,
            path,
            f"{schema}, balance BIGINT",
            partitioning,
            combine=_consolidate_changes,
        )

    def read(
        self,
        partitions: Iterable[str] | None = None,
        keys: DataFrame | None = None,
        times: Column | None = None,
    ) -> DataFrame:
        return super().read(partitions, keys, times).drop("balance")

    def revise(
        self,
        old_df: DataFrame,
        new_df: DataFrame,
        position: int,
        properties: dict[str, Any] | None = None,
    ) -> None:
        """Retract ``old_df`` and insert ``new_df``. Rows present in both are not written."""
        changes = new_df.withColumn("balance", lit(1)).unionByName(
            old_df.withColumn("balance", lit(-1))
        )
        self.replace((), _consolidate_changes(changes), position, properties)


def _consolidate_changes(changes: DataFrame) -> DataFrame:
    data_cols = [column for column in changes.columns if column != "balance"]
    return (
        changes.groupBy(*data_cols)
        .agg(F.sum("balance").alias("balance"))
        .filter("balance <> 0")
    )
