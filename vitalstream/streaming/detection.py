"""Streaming detection: score every reading in the log and alert on each positive prediction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, when

from vitalstream.delivery.alerts import Outbox, build_alert_messages
from vitalstream.frames import column_names
from vitalstream.operators.alerts import alert_field_sql, alert_id, is_alert
from vitalstream.plans.detector import ALERT_SCHEMA, REJECT_SCHEMA, Detector
from vitalstream.schema import ALERT, VITALS, ddl_of
from vitalstream.sources.tables import HEARTBEAT_RECORDS
from vitalstream.storage.batch_log import BatchLog
from vitalstream.storage.files import Location
from vitalstream.storage.staging import create_scratch_folder
from vitalstream.streaming.runner import BatchHandler, StreamJob

OUTCOME_SCHEMA = (
    "record_id BIGINT, produced_at TIMESTAMP, log_partition INT, log_offset BIGINT, "
    f"alert_id STRING, {ddl_of(ALERT, widen=True)}, score DOUBLE, record_value BINARY, "
    "reason STRING, bad_fields STRING, run_no INT, outcome STRING"
)


class DetectionJob(StreamJob):
    """Writes each batch's alerts and rejected records, then passes the alerts to a sender.

    Both are written in a single pass to the ``alert`` and ``rejected`` partitions of the
    ``outcomes`` table. With ``keep_normal``, the scores of all other readings are written to
    ``normal``, so that every record is accounted for. Each row has a ``run_no``, which increments
    when a new job instance on the same output processes its first batch.

    ``sender(messages, batch_id)`` receives one row with a JSON ``body`` per alert. The default
    sender writes them to the ``outbox`` folder, which the notifier job can read.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        detector: Detector,
        sender: BatchHandler | None = None,
        keep_normal: bool = False,
    ):
        super().__init__(spark, output)
        self.outcomes = BatchLog(spark, f"{output}/outcomes", OUTCOME_SCHEMA, "outcome")
        self._detector = detector
        self._sender = sender or Outbox(spark, f"{output}/outbox")
        self._keep_normal = keep_normal
        self._run_no: int | None = None

    def prepare(self, rows: DataFrame) -> DataFrame:
        assessed = self._detector.assess(rows)
        if not self._keep_normal:
            assessed = assessed.filter("NOT prediction <=> 0")
        source_columns = (
            "record_id",
            "produced_at",
            "log_partition",
            "log_offset",
            "device_id",
        )
        result_columns = ("alert_id", "score", "prediction", "reason", "bad_fields")
        return assessed.withColumn("alert_id", when(is_alert(), alert_id())).selectExpr(
            *source_columns,
            *result_columns,
            *(
                f"IF(prediction = 1, {alert_field_sql(f)}, NULL) AS {f.column}"
                for f in VITALS
            ),
            "IF(prediction IS NULL, record_value, NULL) AS record_value",
            "decode(prediction, 1, 'alert', 0, 'normal', 'rejected') AS outcome",
        )

    def add_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._run_no = self._run_no or self._register_run(batch_id)
        self.outcomes.append(batch.withColumn("run_no", lit(self._run_no)), batch_id)
        alerts = self.outcomes.read(batch_id).filter("outcome = 'alert'")
        self._sender(build_alert_messages(alerts), batch_id)

    def read(self) -> DataFrame:
        return (
            self.outcomes.read()
            .filter("outcome = 'alert'")
            .select(column_names(ALERT_SCHEMA))
        )

    def quarantined(self) -> DataFrame:
        rejected = self.outcomes.read().filter("outcome = 'rejected'")
        return rejected.select(column_names(REJECT_SCHEMA))

    def _register_run(self, batch_id: int) -> int:
        runs_dir = Location(self.spark, self.output) / "runs"
        run_no = len(runs_dir.names()) + 1
        (runs_dir / f"{run_no}.txt").create_text(f"first batch: {batch_id}\n")
        return run_no


def detect_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log through the deployed detector, and return the stored alerts."""
    job = DetectionJob(
        spark, create_scratch_folder(spark), Detector.stored(spark, data_dir)
    )
    return job.catch_up(HEARTBEAT_RECORDS.stream(spark, data_dir)).drop(
        "alert_id", "produced_at"
    )
