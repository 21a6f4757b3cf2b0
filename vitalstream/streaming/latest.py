"""Maintain the latest vitals and the latest alert for each device."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from vitalstream.frames import column_names
from vitalstream.operators.readings import drop_incomplete, parse_readings
from vitalstream.operators.summaries import latest_per_key
from vitalstream.plans.detector import Detector
from vitalstream.schema import ALERT, VITALS, ddl_of
from vitalstream.sources.tables import HEARTBEAT_RECORDS
from vitalstream.storage.staging import create_scratch_folder
from vitalstream.storage.versioned_table import VersionedTable
from vitalstream.streaming.runner import StreamJob

READING_SCHEMA = (
    f"device_id STRING, record_id BIGINT, produced_at TIMESTAMP, {ddl_of(VITALS)}"
)
LATEST_ALERT_SCHEMA = f"record_id BIGINT, produced_at TIMESTAMP, {ddl_of(ALERT, widen=True)}, alerts BIGINT"


def latest_reading(readings: DataFrame) -> DataFrame:
    """Return each device's latest reading by event time."""
    return latest_per_key(readings, "device_id")


def latest_alert(alerts: DataFrame) -> DataFrame:
    """Return each device's latest alert by event time, with the ``alerts`` column summed."""
    return latest_per_key(alerts, "device_id", sums=["alerts"])


class LatestReadingsJob(StreamJob):
    """Upserts each device's latest complete reading. A late record never overwrites a newer one."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._table = VersionedTable(
            spark, f"{output}/latest_readings", READING_SCHEMA, combine=latest_reading
        )

    def prepare(self, rows: DataFrame) -> DataFrame:
        return drop_incomplete(parse_readings(rows)).select(
            column_names(READING_SCHEMA)
        )

    def add_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._table.merge(latest_reading(batch), batch_id)

    def read(self) -> DataFrame:
        return self._table.read()


class LatestAlertsJob(StreamJob):
    """Upserts each device's latest alert.

    Normal readings don't clear it, and late-arriving alerts only increment the count.
    """

    def __init__(self, spark: SparkSession, output: str, detector: Detector):
        super().__init__(spark, output)
        self._detector = detector
        self._table = VersionedTable(
            spark, f"{output}/latest_alerts", LATEST_ALERT_SCHEMA, combine=latest_alert
        )

    def prepare(self, rows: DataFrame) -> DataFrame:
        return self._detector.detect(rows).drop("alert_id").withColumn("alerts", lit(1))

    def add_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._table.merge(latest_alert(batch), batch_id)

    def read(self) -> DataFrame:
        return self._table.read()


def latest_reading_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into a table of each device's latest vitals, and return the table."""
    job = LatestReadingsJob(spark, create_scratch_folder(spark))
    return job.catch_up(HEARTBEAT_RECORDS.stream(spark, data_dir))


def latest_alert_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into a table of each device's latest alert, and return the table."""
    job = LatestAlertsJob(
        spark, create_scratch_folder(spark), Detector.stored(spark, data_dir)
    )
    return job.catch_up(HEARTBEAT_RECORDS.stream(spark, data_dir))
