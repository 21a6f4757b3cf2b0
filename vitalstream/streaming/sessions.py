"""Sessionize device records into the periods when a wearer was actually being monitored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream.functions.time import add_seconds
from vitalstream.operators.stretches import Sessionizer
from vitalstream.plans.detector import Detector
from vitalstream.sources.tables import HEARTBEAT_RECORDS
from vitalstream.storage.partitioning import partition_by_day
from vitalstream.storage.revisable_table import RetractableTable
from vitalstream.storage.staging import cached, create_scratch_folder
from vitalstream.storage.time_lookup import read_since
from vitalstream.streaming.runner import StreamJob

SESSION_GAP_SECONDS = 30

SCHEMA = (
    "device_id STRING, started_at TIMESTAMP, ended_at TIMESTAMP, records BIGINT, scored BIGINT, "
    "alerts BIGINT"
)

_SESSIONIZER = Sessionizer(
    SESSION_GAP_SECONDS, {"records": F.sum, "scored": F.sum, "alerts": F.sum}
)


class DeviceSessionJob(StreamJob):
    """Maintains one row per session. Every record with a device id counts, even if unscorable.

    A record can only extend or merge sessions of its device that end no earlier than one session
    gap before it. Only those sessions are read, and only the ones that change are written.
    """

    def __init__(self, spark: SparkSession, output: str, detector: Detector):
        super().__init__(spark, output)
        self._detector = detector
        self._table = RetractableTable(
            spark, f"{output}/sessions", SCHEMA, partition_by_day("ended_at")
        )

    def prepare(self, rows: DataFrame) -> DataFrame:
        assessed = self._detector.assess(rows).filter("device_id IS NOT NULL")
        return assessed.selectExpr(
            "device_id",
            "produced_at AS started_at",
            "produced_at AS ended_at",
            "1 AS records",
            "IF(prediction IS NULL, 0, 1) AS scored",
            "coalesce(prediction, 0) AS alerts",
        )

    def add_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self._table.has_reached(batch_id):
            return
        with cached(_SESSIONIZER.condense(batch)) as batch_sessions:
            lookback_start = add_seconds("started_at", -SESSION_GAP_SECONDS)
            existing = read_since(
                self._table, batch_sessions, lookback_start, "device_id"
            )
            self._table.revise(
                existing,
                _SESSIONIZER.merge(existing.unionByName(batch_sessions)),
                batch_id,
            )

    def read(self) -> DataFrame:
        return self._table.read()


def device_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the streamed log with a 30-second inactivity gap and return all sessions."""
    job = DeviceSessionJob(
        spark, create_scratch_folder(spark), Detector.stored(spark, data_dir)
    )
    return job.catch_up(HEARTBEAT_RECORDS.stream(spark, data_dir))
