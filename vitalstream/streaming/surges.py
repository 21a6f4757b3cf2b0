"""Track the hourly share of alerting devices. A surge suggests a bad release or a common cause."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, timestamp_seconds

from vitalstream.functions.time import (
    HOUR,
    period_start,
    explode_nearby_periods,
    add_seconds,
)
from vitalstream.plans.detector import Detector
from vitalstream.sources.tables import HEARTBEAT_RECORDS
from vitalstream.storage.partitioning import partition_by_day
from vitalstream.storage.staging import cached, create_scratch_folder
from vitalstream.storage.time_lookup import filter_new_keys_in_window
from vitalstream.storage.versioned_table import VersionedTable
from vitalstream.streaming.runner import StreamJob

BASELINE_HOURS = 24
SURGE_FACTOR = Decimal("1.5")
MIN_DEVICES_ALERTED = 3

SEEN_SCHEMA = "hour_start TIMESTAMP, device_id STRING, as_alerted BOOLEAN"
COUNT_SCHEMA = "hour_start TIMESTAMP, devices BIGINT, devices_alerted BIGINT"


def flag_surges(hourly_counts: DataFrame) -> DataFrame:
    """Compare each hour's share of alerting devices with its trailing 24-hour baseline."""
    following_hours = explode_nearby_periods(
        add_seconds("hour_start", HOUR), HOUR, after=(BASELINE_HOURS - 1) * HOUR
    )
    baselines = (
        hourly_counts.withColumn("later", following_hours)
        .groupBy(timestamp_seconds(col("later") * HOUR).alias("hour_start"))
        .agg(
            F.sum("devices").alias("usual"),
            F.sum("devices_alerted").alias("usual_alerted"),
        )
    )
    # Cross-multiply as decimals so that a share exactly at the threshold is not flagged.
    exceeds_threshold = (
        f"devices_alerted * 1.0 * usual > {SURGE_FACTOR} * usual_alerted * devices"
    )
    return hourly_counts.join(baselines, "hour_start", "left").selectExpr(
        "hour_start",
        "devices",
        "devices_alerted",
        "usual_alerted / usual AS baseline_share",
        f"devices_alerted >= {MIN_DEVICES_ALERTED} AND ({exceeds_threshold}) <=> true AS is_surge",
    )


class FleetSurgeJob(StreamJob):
    """Maintains exact hourly distinct counts of scored devices and alerting devices.

    Each batch is deduplicated against a second table of the devices already counted in each
    hour, so a late record updates its hour without double counting.
    """

    def __init__(self, spark: SparkSession, output: str, detector: Detector):
        super().__init__(spark, output)
        self._detector = detector
        partitioning = partition_by_day("hour_start")
        self._counted = VersionedTable(
            spark, f"{output}/counted_devices", SEEN_SCHEMA, partitioning
        )
        self._hours = VersionedTable(
            spark, f"{output}/hours", COUNT_SCHEMA, combine=_sum_hourly_counts
        )

    def prepare(self, rows: DataFrame) -> DataFrame:
        """Emit one row per scored reading, plus an ``as_alerted`` row if it raised an alert."""
        as_alerted_sql = "explode(IF(prediction = 1, array(false, true), array(false))) AS as_alerted"
        hour_start = period_start("produced_at", HOUR).alias("hour_start")
        return self._detector.score(rows).select(
            hour_start, "device_id", expr(as_alerted_sql)
        )

    def add_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch.distinct()) as batch_keys:
            new_keys = filter_new_keys_in_window(
                self._counted, batch_keys, batch_keys.columns
            )
            increments = new_keys.groupBy("hour_start").agg(
                count_if(~col("as_alerted")).alias("devices"),
                count_if("as_alerted").alias("devices_alerted"),
            )
            # Write the counts first: a replay can't recompute them once the keys are stored.
            self._hours.merge(increments, batch_id)
            self._counted.merge(new_keys, batch_id)

    def read(self) -> DataFrame:
        return flag_surges(self._hours.read())


def _sum_hourly_counts(counts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("devices", "devices_alerted"))
    return counts.groupBy("hour_start").agg(*sums)


def fleet_alert_surges_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into hourly device counts and return them with their surge flags."""
    job = FleetSurgeJob(
        spark, create_scratch_folder(spark), Detector.stored(spark, data_dir)
    )
    return job.catch_up(HEARTBEAT_RECORDS.stream(spark, data_dir))
