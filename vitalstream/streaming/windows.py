"""Rolling one-minute vitals and alert counts for each device, for a live ward display."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from vitalstream.functions.time import period_start
from vitalstream.plans.detector import Detector
from vitalstream.sources.tables import HEARTBEAT_RECORDS
from vitalstream.storage.partitioning import partition_by_day
from vitalstream.storage.staging import create_scratch_folder
from vitalstream.storage.versioned_table import VersionedTable
from vitalstream.streaming.runner import StreamJob

WINDOW_SECONDS = 60
SLIDE_SECONDS = 20

SCHEMA = (
    "device_id STRING, window_start TIMESTAMP, readings BIGINT, alerts BIGINT, bp_sum BIGINT, "
    "peak_hr INT, peak_oldpeak DOUBLE"
)


def _aggregate_window_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("device_id", "window_start").agg(
        *(F.sum(name).alias(name) for name in ("readings", "alerts", "bp_sum")),
        *(F.max(name).alias(name) for name in ("peak_hr", "peak_oldpeak")),
    )


class SlidingWindowJob(StreamJob):
    """Merges each batch into the stored windows. Windows never close, so late records count too.

    Readings are pre-aggregated per slide interval, so only the partial aggregates are replicated
    to the overlapping windows.
    """

    def __init__(self, spark: SparkSession, output: str, detector: Detector):
        super().__init__(spark, output)
        self._detector = detector
        self._table = VersionedTable(
            spark,
            f"{output}/windows",
            SCHEMA,
            partition_by_day("window_start"),
            combine=_aggregate_window_totals,
        )

    def prepare(self, rows: DataFrame) -> DataFrame:
        return self._detector.score(rows).select(
            "device_id",
            period_start("produced_at", SLIDE_SECONDS).alias("window_start"),
            lit(1).alias("readings"),
            col("prediction").alias("alerts"),
            col("resting_bp").alias("bp_sum"),
            col("max_hr").alias("peak_hr"),
            col("oldpeak").cast("double").alias("peak_oldpeak"),
        )

    def add_batch(self, batch: DataFrame, batch_id: int) -> None:
        window = F.window(
            "window_start", f"{WINDOW_SECONDS} seconds", f"{SLIDE_SECONDS} seconds"
        )
        window_totals = _aggregate_window_totals(
            _aggregate_window_totals(batch).withColumn("window_start", window["start"])
        )
        self._table.merge(window_totals, batch_id)

    def read(self) -> DataFrame:
        return self._table.read().selectExpr(
            "device_id",
            "window_start",
            "readings",
            "alerts",
            "bp_sum / readings AS mean_bp",
            "peak_hr",
            "peak_oldpeak",
        )


def vitals_sliding_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into one-minute windows that slide every 20 seconds and return all windows."""
    job = SlidingWindowJob(
        spark, create_scratch_folder(spark), Detector.stored(spark, data_dir)
    )
    return job.catch_up(HEARTBEAT_RECORDS.stream(spark, data_dir))
