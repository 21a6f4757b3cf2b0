"""Detect devices that go silent right after an alert, when the wearer may have collapsed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    struct,
    timestamp_micros,
    to_date,
    unix_micros,
)

from vitalstream.functions.time import millis_between, add_seconds, utc_date
from vitalstream.operators.alerts import is_alert
from vitalstream.operators.ordered import Ordered, nearest_non_null
from vitalstream.operators.stretches import Sessionizer
from vitalstream.plans.detector import Detector
from vitalstream.sources.tables import HEARTBEAT_RECORDS
from vitalstream.storage.partitioning import Partitioning
from vitalstream.storage.revisable_table import RetractableTable
from vitalstream.storage.staging import cached, create_scratch_folder
from vitalstream.storage.time_lookup import read_since
from vitalstream.streaming.runner import StreamJob

SILENCE_SECONDS = 60

# Sentinel partition for silences that haven't ended; it sorts after every real date.
OPEN_END_DATE = "9999-12-31"

SESSION_SCHEMA = (
    "device_id STRING, started_at TIMESTAMP, ended_at TIMESTAMP, "
    "last_record STRUCT<produced_at: TIMESTAMP, record_id: BIGINT, is_alert: BOOLEAN>, "
    "resumed_at TIMESTAMP"
)
SILENCE_SCHEMA = (
    "record_id BIGINT, device_id STRING, produced_at TIMESTAMP, resumed_at TIMESTAMP, "
    "silence_ms BIGINT"
)

_SESSIONIZER = Sessionizer(SILENCE_SECONDS, {"last_record": F.max})


class SilenceDetectionJob(StreamJob):
    """Maintains one row per alert after which the device sent nothing for over a minute.

    A silence is reported once the maximum event time across all records passes that threshold.
    It is closed when the device resumes, and retracted if a late record fills the gap.

    The job stores each device's activity sessions instead of raw records. They are partitioned by
    the next session's start date, because a record can't change a session whose silence ended
    before it. A batch reads only its own devices' sessions and writes only what changes.
    """

    def __init__(self, spark: SparkSession, output: str, detector: Detector):
        super().__init__(spark, output)
        self._detector = detector
        resume_day = coalesce(utc_date("resumed_at"), to_date(lit(OPEN_END_DATE)))
        partitioning = Partitioning("day", resume_day, "resumed_at")
        self._stretches = RetractableTable(
            spark, f"{output}/activity", SESSION_SCHEMA, partitioning
        )
        self._findings = RetractableTable(
            spark, f"{output}/silences", SILENCE_SCHEMA, partitioning
        )

    def prepare(self, rows: DataFrame) -> DataFrame:
        return self._detector.assess(rows).select(
            "device_id",
            col("produced_at").alias("started_at"),
            col("produced_at").alias("ended_at"),
            struct("produced_at", "record_id", is_alert().alias("is_alert")).alias(
                "last_record"
            ),
        )

    def add_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self._stretches.has_reached(batch_id):
            return
        with cached(_SESSIONIZER.condense(batch)) as batch_sessions:
            device_sessions = batch_sessions.filter("device_id IS NOT NULL")
            existing = read_since(
                self._stretches, device_sessions, col("started_at"), "device_id"
            )
            merged = _SESSIONIZER.merge(
                existing.drop("resumed_at").unionByName(device_sessions)
            )
            (batch_max_micros,) = batch_sessions.agg(
                unix_micros(F.max("ended_at"))
            ).first()
        ordered = Ordered.of(merged, ["device_id"], ["started_at"])
        updated = ordered.after(resumed_at=nearest_non_null(col("started_at"))).rows
        self._update_findings(existing, updated, batch_max_micros, batch_id)
        # Write the sessions last, because a replay of the batch needs their previous state.
        self._stretches.revise(existing, updated, batch_id)

    def read(self) -> DataFrame:
        return self._findings.read()

    def _update_findings(
        self,
        existing: DataFrame,
        updated: DataFrame,
        batch_max_micros: int | None,
        batch_id: int,
    ) -> None:
        """Report open silences that passed the threshold, and revise those of changed sessions."""
        prev_max_micros = self._findings.properties.get("clock")
        max_micros = max(
            (
                micros
                for micros in (prev_max_micros, batch_max_micros)
                if micros is not None
            ),
            default=None,
        )
        prev_max_time, max_time = (
            timestamp_micros(lit(micros).cast("bigint"))
            for micros in (prev_max_micros, max_micros)
        )
        is_unreported = col("ended_at") >= add_seconds(prev_max_time, -SILENCE_SECONDS)
        unreported = self._stretches.read([OPEN_END_DATE]).filter(is_unreported)
        new_silences = _find_silences(unreported.unionByName(updated), max_time)
        self._findings.revise(
            _find_silences(existing, max_time),
            new_silences,
            batch_id,
            {"clock": max_micros},
        )


def _find_silences(sessions: DataFrame, max_event_time: Column) -> DataFrame:
    exceeds_threshold = col("resumed_at").isNotNull() | (
        add_seconds("ended_at", SILENCE_SECONDS) < max_event_time
    )
    return sessions.filter(col("last_record.is_alert") & exceeds_threshold).select(
        "last_record.record_id",
        "device_id",
        "last_record.produced_at",
        "resumed_at",
        millis_between("ended_at", "resumed_at").alias("silence_ms"),
    )


def silence_after_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return the alerts that were followed by over a minute of silence."""
    job = SilenceDetectionJob(
        spark, create_scratch_folder(spark), Detector.stored(spark, data_dir)
    )
    return job.catch_up(HEARTBEAT_RECORDS.stream(spark, data_dir))
