"""Rate-limit pushes to one per device per minute, rather than one per positive reading."""

from pyspark.sql import DataFrame, SparkSession

from vitalstream.operators.cooldown import apply_cooldown
from vitalstream.operators.summaries import latest_per_key
from vitalstream.plans.detector import ALERT_SCHEMA, Detector
from vitalstream.sources.tables import HEARTBEAT_RECORDS
from vitalstream.storage.batch_log import BatchLog
from vitalstream.storage.staging import create_scratch_folder, stage
from vitalstream.storage.versioned_table import VersionedTable
from vitalstream.streaming.runner import StreamJob

COOLDOWN_SECONDS = 60

STATE_SCHEMA = "record_id BIGINT, device_id STRING, produced_at TIMESTAMP"
DECISION_SCHEMA = f"{STATE_SCHEMA}, is_sent BOOLEAN, held_by BIGINT"


def _latest_sent_per_device(sent: DataFrame) -> DataFrame:
    return latest_per_key(sent, "device_id")


class Cooldown(StreamJob):
    """Appends a final send-or-suppress decision for each alert to ``decisions``.

    Alerts that pass the cooldown are appended to ``to_send``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        detector: Detector,
        seconds: int = COOLDOWN_SECONDS,
    ):
        super().__init__(spark, output)
        self.decisions = BatchLog(spark, f"{output}/decisions", DECISION_SCHEMA)
        self.to_send = BatchLog(spark, f"{output}/to_send", ALERT_SCHEMA)
        self._state = VersionedTable(
            spark, f"{output}/last_sent", STATE_SCHEMA, combine=_latest_sent_per_device
        )
        self._detector = detector
        self._seconds = seconds

    def prepare(self, df: DataFrame) -> DataFrame:
        return self._detector.detect(df)

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._state.has_reached(batch_id):
            return
        alerts = stage(batch_df)
        last_sent = self._state.read(keys=alerts.select("device_id"))
        self.decisions.append(
            apply_cooldown(alerts, last_sent, self._seconds), batch_id
        )

        sent = (
            self.decisions.read(batch_id).filter("is_sent").select(*last_sent.columns)
        )
        self.to_send.append(alerts.join(sent, "record_id", "left_semi"), batch_id)
        # Commit the state last, because a replay of this batch needs the previous state.
        self._state.merge(_latest_sent_per_device(sent), batch_id)

    def read(self) -> DataFrame:
        return self.decisions.read()


def alert_cooldown_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log's alerts through the cooldown and return the decision for each alert."""
    job = Cooldown(
        spark, create_scratch_folder(spark), Detector.stored(spark, data_dir)
    )
    return job.catch_up(HEARTBEAT_RECORDS.stream(spark, data_dir))
