"""Derive the notifications displayed on phones from the push messages they receive."""

from pyspark.sql import DataFrame, SparkSession

from vitalstream.frames import column_names
from vitalstream.functions.time import DAY
from vitalstream.operators.push import apply_notification_defaults
from vitalstream.sources.tables import PHONE_MESSAGES
from vitalstream.storage.partitioning import partition_by_period
from vitalstream.storage.staging import create_scratch_folder
from vitalstream.storage.time_lookup import filter_new_keys_in_window
from vitalstream.storage.versioned_table import VersionedTable
from vitalstream.streaming.runner import StreamJob

SCHEMA = (
    "push_id BIGINT, device_id STRING, received_at TIMESTAMP, title STRING, body STRING"
)


class PhoneNotificationJob(StreamJob):
    """Deduplicates and appends non-silent messages, regardless of how late they are logged.

    Duplicates are identical rows, so the lookup only scans the minute a message was received in.
    """

    def __init__(self, spark: SparkSession, output: str, period_seconds: int = DAY):
        super().__init__(spark, output)
        partitioning = partition_by_period("received_at", period_seconds)
        self._shown = VersionedTable(
            spark, f"{output}/notifications", SCHEMA, partitioning
        )

    def prepare(self, rows: DataFrame) -> DataFrame:
        return apply_notification_defaults(rows).select(column_names(SCHEMA))

    def add_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._shown.merge(
            filter_new_keys_in_window(self._shown, batch, ["push_id"]).distinct(),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._shown.read()


def phone_notifications_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the phone message logs, and return the displayed notifications."""
    job = PhoneNotificationJob(spark, create_scratch_folder(spark))
    return job.catch_up(PHONE_MESSAGES.stream(spark, data_dir))
