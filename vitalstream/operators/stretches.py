"""Sessionize device activity using an inactivity gap."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from vitalstream.functions.time import period_index, add_seconds
from vitalstream.operators.ordered import Ordered, running_max, running_sum


@dataclass(frozen=True)
class Sessionizer:
    """Merges a device's intervals (``started_at`` to ``ended_at``) at most ``gap_seconds`` apart.

    An interval is a single record or an existing session, so stored sessions can be merged with
    new records. ``measures`` maps each remaining column to an aggregate function that can be
    applied incrementally, such as sum or max.
    """

    gap_seconds: int
    measures: Mapping[str, Callable[[str], Column]]

    def condense(self, intervals: DataFrame) -> DataFrame:
        """Pre-aggregate intervals that start in the same time bucket of ``gap_seconds``.

        This is a plain aggregation that yields one row per device and bucket regardless of volume.
        """
        return self._group(intervals, period_index("started_at", self.gap_seconds))

    def merge(self, intervals: DataFrame) -> DataFrame:
        """Merge intervals into sessions."""
        continues_session = col("started_at") <= add_seconds("_reach", self.gap_seconds)
        sessionized = (
            Ordered.of(self.condense(intervals), ["device_id"], ["started_at"])
            .before(_reach=running_max(col("ended_at")))
            .with_columns(_opens=when(continues_session, 0).otherwise(1))
            .before(_opened=running_sum(col("_opens")))
        )
        return self._group(sessionized.rows, col("_opened") + col("_opens"))

    def _group(self, intervals: DataFrame, group_key: Column) -> DataFrame:
        aggregates = {"started_at": F.min, "ended_at": F.max, **self.measures}
        grouped = intervals.groupBy("device_id", group_key.alias("_group"))
        merged = grouped.agg(
            *(agg_func(name).alias(name) for name, agg_func in aggregates.items())
        )
        return merged.drop("_group")
