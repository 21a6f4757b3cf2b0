"""Daily per-device aggregates, updated incrementally from new log records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from vitalstream.functions.time import utc_date
from vitalstream.plans.detector import Detector
from vitalstream.sources.replay import filter_id_range, increment_upper_bounds
from vitalstream.sources.tables import HEARTBEAT_RECORDS
from vitalstream.storage.partitioning import Partitioning
from vitalstream.storage.staging import create_scratch_folder
from vitalstream.storage.versioned_table import VersionedTable
from vitalstream.streaming.runner import StreamJob

# Sums are stored as exact integers, so the result doesn't depend on batch boundaries.
SCHEMA = (
    "device_id STRING, reading_date DATE, readings BIGINT, alerts BIGINT, bp_sum BIGINT, "
    "hr_sum BIGINT, bp_squares DECIMAL(38, 0), max_score DOUBLE, first_alert_at TIMESTAMP"
)


class DailySummary(StreamJob):
    """Maintain one row per device and day, partitioned by day. Late records update their event date.

    Populate an output either by streaming or with `load`, not both. `load` requires globally
    increasing record IDs, but IDs from a Kafka topic only increase within each partition.
    """

    def __init__(self, spark: SparkSession, output: str, detector: Detector):
        super().__init__(spark, output)
        partitioning = Partitioning("day", col("reading_date"))
        self.table = VersionedTable(
            spark,
            f"{output}/daily_summary",
            SCHEMA,
            partitioning,
            combine=_aggregate_summaries,
        )
        self._detector = detector

    def load(self, records: DataFrame, max_id: int) -> None:
        """Read and merge only the records above the high-water mark, up to ``max_id``."""
        self.feed(
            filter_id_range(records, "record_id", self.table.position, max_id), max_id
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        scored = self._detector.score(records).withColumn(
            "reading_date", utc_date("produced_at")
        )
        return scored.selectExpr(
            "device_id",
            "reading_date",
            "1 AS readings",
            "prediction AS alerts",
            "resting_bp AS bp_sum",
            "max_hr AS hr_sum",
            "CAST(CAST(resting_bp AS BIGINT) * resting_bp AS DECIMAL(38, 0)) AS bp_squares",
            "score AS max_score",
            "IF(prediction = 1, produced_at, NULL) AS first_alert_at",
        )

    def add_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.merge(_aggregate_summaries(batch), batch_id)

    def read(self) -> DataFrame:
        variance_numerator = (
            "readings * bp_squares - CAST(bp_sum AS DECIMAL(19, 0)) * bp_sum"
        )
        return self.table.read().selectExpr(
            "device_id",
            "reading_date",
            "readings",
            "alerts",
            "bp_sum / readings AS mean_bp",
            "hr_sum / readings AS mean_hr",
            f"sqrt(try_divide(CAST({variance_numerator} AS DOUBLE) / readings, readings - 1)) AS stddev_bp",
            "max_score",
            "first_alert_at",
        )


def _aggregate_summaries(summaries: DataFrame) -> DataFrame:
    sum_columns = ("readings", "alerts", "bp_sum", "hr_sum", "bp_squares")
    return summaries.groupBy("device_id", "reading_date").agg(
        *(F.sum(name).alias(name) for name in sum_columns),
        F.max("max_score").alias("max_score"),
        F.min("first_alert_at").alias("first_alert_at"),
    )


def device_daily_summary_merge(
    spark: SparkSession, data_dir: str, output: str | None = None, increments: int = 3
) -> DataFrame:
    """Load the log incrementally and return the summary, skipping records already in ``output``."""
    records = HEARTBEAT_RECORDS.read(spark, data_dir)
    summary = DailySummary(
        spark, output or create_scratch_folder(spark), Detector.stored(spark, data_dir)
    )
    for max_id in increment_upper_bounds(records, "record_id", increments):
        summary.load(records, max_id)
    return summary.read()
