"""Escalate when three of a device's last five readings are positive, ignoring isolated spikes."""

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lead, lit, when

from vitalstream.operators.alerts import is_alert
from vitalstream.operators.ordered import Ordered, running_max, running_sum
from vitalstream.operators.summaries import top_n_per_group
from vitalstream.plans.detector import Detector
from vitalstream.sources.tables import HEARTBEAT_RECORDS
from vitalstream.storage.batch_log import BatchLog
from vitalstream.storage.staging import cached, create_scratch_folder, stage
from vitalstream.storage.versioned_table import VersionedTable
from vitalstream.streaming.runner import StreamJob

WINDOW_READINGS = 5
MIN_ALERTS_IN_WINDOW = 3

STATE_SCHEMA = "device_id STRING, batch_no BIGINT, record_id BIGINT, prediction INT, escalation_no BIGINT"
ESCALATION_SCHEMA = (
    "record_id BIGINT, device_id STRING, produced_at TIMESTAMP, first_alert_id BIGINT, "
    "escalation_no BIGINT"
)

_ARRIVAL_ORDER = ("batch_no", "record_id")


def mark_escalations(scored: DataFrame, recent: DataFrame) -> DataFrame:
    """Union ``recent`` and new readings, and set ``escalates`` where alerts become sustained.

    A reading is sustained if it and the previous four, in arrival order, include at least three
    alerts. It escalates if the previous reading wasn't sustained. ``escalation_no`` is the running
    count of escalations per device, including the current row and continuing from ``recent``.
    """
    history = recent.withColumnRenamed("escalation_no", "known_no")
    marked = (
        Ordered.of(
            history.unionByName(scored, allowMissingColumns=True),
            ["device_id"],
            _ARRIVAL_ORDER,
        )
        .looking_back(WINDOW_READINGS, _mark_onsets)
        .before(
            onsets=running_sum(col("escalates").cast("int")),
            earlier=running_max(col("known_no")),
        )
    )
    return marked.rows.selectExpr(
        "* EXCEPT (known_no, onsets, earlier)",
        "coalesce(known_no, nvl(earlier, 0) + onsets + CAST(escalates AS INT)) AS escalation_no",
    )


def _mark_onsets(readings: DataFrame, in_order: WindowSpec) -> DataFrame:
    current_window = in_order.rowsBetween(1 - WINDOW_READINGS, 0)
    previous_window = in_order.rowsBetween(-WINDOW_READINGS, -1)
    is_sustained, was_sustained = (
        count_if(is_alert()).over(window) >= MIN_ALERTS_IN_WINDOW
        for window in (current_window, previous_window)
    )
    return readings.withColumns(
        {
            "escalates": col("known_no").isNull() & is_sustained & ~was_sustained,
            "first_alert_id": F.min(when(is_alert(), col("record_id"))).over(
                current_window
            ),
            "may_be_recent": lead("record_id", WINDOW_READINGS).over(in_order).isNull(),
        }
    )


def _keep_recent_readings(readings: DataFrame) -> DataFrame:
    newest_first = [desc(column) for column in _ARRIVAL_ORDER]
    return top_n_per_group(
        readings, ["device_id"], newest_first, WINDOW_READINGS, "place"
    )


class EscalationJob(StreamJob):
    """Appends escalations to ``escalations``, keeping each device's last five readings as state."""

    def __init__(self, spark: SparkSession, output: str, detector: Detector):
        super().__init__(spark, output)
        self.escalations = BatchLog(spark, f"{output}/escalations", ESCALATION_SCHEMA)
        self._state = VersionedTable(
            spark, f"{output}/recent", STATE_SCHEMA, combine=_keep_recent_readings
        )
        self._detector = detector

    def prepare(self, rows: DataFrame) -> DataFrame:
        scored = self._detector.score(rows)
        return scored.select("record_id", "device_id", "produced_at", "prediction")

    def add_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self._state.has_reached(batch_id):
            return
        with cached(batch.withColumn("batch_no", lit(batch_id))) as readings:
            marked = mark_escalations(
                readings, self._state.read(keys=readings.select("device_id"))
            )
        marked = stage(
            marked.filter(f"batch_no = {batch_id} AND (escalates OR may_be_recent)")
        )
        self.escalations.append(marked.filter("escalates"), batch_id)
        # Update the state last, because replaying the batch requires the previous state.
        self._state.merge(_keep_recent_readings(marked), batch_id)

    def read(self) -> DataFrame:
        return self.escalations.read()


def sustained_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log, and return the readings at which a device's alerts became sustained."""
    job = EscalationJob(
        spark, create_scratch_folder(spark), Detector.stored(spark, data_dir)
    )
    return job.catch_up(HEARTBEAT_RECORDS.stream(spark, data_dir))
