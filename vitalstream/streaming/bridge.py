"""Bridge job that forwards device messages from the broker's topic to the durable log."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from vitalstream.functions.text import try_decode_utf8
from vitalstream.operators.relay import (
    DEVICE_TOPIC,
    LOG_TOPIC,
    filter_topic,
    to_log_records,
)
from vitalstream.sources.tables import DEVICE_MESSAGES, HEARTBEAT_RECORDS
from vitalstream.storage.batch_log import BatchLog
from vitalstream.storage.staging import create_scratch_folder
from vitalstream.streaming.runner import StreamJob

RECEIPT_SCHEMA = (
    "message_id BIGINT, received_at TIMESTAMP, payload BINARY, outcome STRING"
)
ERROR_SCHEMA = "message_id BIGINT, error STRING"


class LogTarget(Protocol):
    """A sink for log records: a `BatchLog` or a `KafkaTopic`."""

    def append(self, records: DataFrame, batch_id: int) -> None: ...


class Bridge(StreamJob):
    """Forwards one topic's payloads to the log unchanged and writes a receipt for each message.

    The log is written to ``<output>/log`` unless a ``target`` is given. A receipt's outcome is
    ``forwarded``, or ``quarantined`` for invalid UTF-8, in which case it also stores the payload.
    If a write to the log fails, the batch's messages are recorded in ``errors`` and the job stops,
    so that a restart retries them without data loss.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        target: LogTarget | None = None,
        device_topic: str = DEVICE_TOPIC,
        log_topic: str = LOG_TOPIC,
        device_partitions: int | None = None,
    ):
        super().__init__(spark, output)
        self.log = BatchLog(spark, f"{output}/log", HEARTBEAT_RECORDS.schema)
        self.receipts = BatchLog(spark, f"{output}/receipts", RECEIPT_SCHEMA, "outcome")
        self.errors = BatchLog(spark, f"{output}/errors", ERROR_SCHEMA)
        self._target = target or self.log
        self._device_topic = device_topic
        self._log_topic = log_topic
        self._device_partitions = device_partitions

    def prepare(self, df: DataFrame) -> DataFrame:
        is_text = try_decode_utf8("payload").isNotNull().alias("is_text")
        topic_messages = filter_topic(df, self._device_topic)
        return topic_messages.select("message_id", "received_at", "payload", is_text)

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.receipts.has(batch_id):
            return
        self._forward(batch_df.filter("is_text"), batch_id)
        receipts = batch_df.selectExpr(
            "message_id",
            "received_at",
            "IF(is_text, NULL, payload) AS payload",
            "IF(is_text, 'forwarded', 'quarantined') AS outcome",
        )
        self.receipts.append(receipts, batch_id)

    def read(self) -> DataFrame:
        return self.log.read()

    def quarantined(self) -> DataFrame:
        return self.receipts.read().filter("outcome = 'quarantined'").drop("outcome")

    def _forward(self, messages: DataFrame, batch_id: int) -> None:
        records = to_log_records(messages, self._log_topic, self._device_partitions)
        try:
            self._target.append(records, batch_id)
        except Exception as error:
            error_summary = f"{type(error).__name__}: {error}".splitlines()[0]
            self.errors.append(
                messages.withColumn("error", lit(error_summary)), batch_id
            )
            raise


def bridge_relay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the captured device messages and return the log records, decoded as strings."""
    log_df = Bridge(spark, create_scratch_folder(spark)).catch_up(
        DEVICE_MESSAGES.stream(spark, data_dir)
    )
    return log_df.selectExpr(
        "record_id AS message_id",
        "topic",
        "CAST(record_key AS STRING) AS record_key",
        "CAST(record_value AS STRING) AS record_value",
    )
