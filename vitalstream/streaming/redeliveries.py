"""Deduplicate broker redeliveries, keeping separate device messages with identical readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by

from vitalstream.frames import column_names
from vitalstream.functions.text import fingerprint
from vitalstream.functions.time import DAY, period_index, add_seconds
from vitalstream.operators.relay import DEVICE_TOPIC, filter_topic
from vitalstream.sources.tables import DEVICE_MESSAGES
from vitalstream.storage.batch_log import BatchLog
from vitalstream.storage.partitioning import partition_by_period
from vitalstream.storage.staging import create_scratch_folder, stage
from vitalstream.storage.time_lookup import read_time_window
from vitalstream.storage.versioned_table import VersionedTable
from vitalstream.streaming.runner import StreamJob

# Senders reuse packet numbers, so only a duplicate within this window counts as a redelivery.
DEDUP_WINDOW_SECONDS = 60

FINGERPRINT_SCHEMA = (
    "message_id BIGINT, received_at TIMESTAMP, packet_no INT, digest BINARY"
)


def get_first_delivery_ids(fingerprints: DataFrame) -> DataFrame:
    """Return the IDs of messages with no earlier duplicate within one minute.

    Duplicates share a packet number and payload digest. Messages are grouped into one-minute
    buckets. Only the first duplicate in a bucket can be a first delivery, and it is checked against
    the two adjacent buckets, so each message is compared at most twice.
    """
    bucket_keys = ["packet_no", "digest", "period"]
    bucketed = fingerprints.withColumn(
        "period", period_index("received_at", DEDUP_WINDOW_SECONDS)
    )
    first_per_bucket = bucketed.groupBy(*bucket_keys).agg(
        F.min("message_id").alias("message_id"),
        min_by("received_at", "message_id").alias("received_at"),
    )
    adjacent = (
        bucketed.groupBy(*bucket_keys, col("received_at").alias("other_at"))
        .agg(F.min("message_id").alias("other_id"))
        .withColumn("period", expr("explode(array(period - 1, period + 1))"))
        .withColumnsRenamed({column: f"other_{column}" for column in bucket_keys})
    )
    is_within_window = col("other_at").between(
        add_seconds("received_at", -DEDUP_WINDOW_SECONDS),
        add_seconds("received_at", DEDUP_WINDOW_SECONDS),
    )
    join_conditions = [col(column) == col(f"other_{column}") for column in bucket_keys]
    join_conditions += [col("other_id") < col("message_id"), is_within_window]
    return first_per_bucket.join(adjacent, join_conditions, "left_anti").select(
        "message_id"
    )


class RedeliveryFilterJob(StreamJob):
    """Drops redeliveries and appends the remaining messages to ``messages`` unchanged.

    Messages without a packet number are sent at most once, so they are always kept. For the rest,
    digests are stored in a time-partitioned table to detect redeliveries across batches and runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        device_topic: str = DEVICE_TOPIC,
        period_seconds: int = DAY,
    ):
        super().__init__(spark, output)
        self.messages = BatchLog(spark, f"{output}/messages", DEVICE_MESSAGES.schema)
        partitioning = partition_by_period("received_at", period_seconds)
        self._sightings = VersionedTable(
            spark, f"{output}/sightings", FINGERPRINT_SCHEMA, partitioning
        )
        self._device_topic = device_topic

    def prepare(self, rows: DataFrame) -> DataFrame:
        return filter_topic(rows, self._device_topic)

    def add_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self._sightings.has_reached(batch_id):
            return
        with_digest = batch.filter("packet_no IS NOT NULL").withColumn(
            "digest", fingerprint("payload")
        )
        fingerprints = stage(with_digest.select(column_names(FINGERPRINT_SCHEMA)))
        bounds = {"before": DEDUP_WINDOW_SECONDS, "after": DEDUP_WINDOW_SECONDS}
        lookup_keys = fingerprints.select("packet_no", "digest")
        history = read_time_window(
            self._sightings, fingerprints, "received_at", lookup_keys, **bounds
        )
        first_ids = get_first_delivery_ids(history.unionByName(fingerprints))

        # When there are few redeliveries, Spark broadcasts them and avoids shuffling the payloads.
        redelivered_ids = stage(
            fingerprints.select("message_id").join(first_ids, "message_id", "left_anti")
        )
        self.messages.append(
            batch.join(redelivered_ids, "message_id", "left_anti"), batch_id
        )
        self._sightings.merge(fingerprints, batch_id)

    def read(self) -> DataFrame:
        return self.messages.read()


def drop_redeliveries_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the captured device messages, and return them with redeliveries removed."""
    job = RedeliveryFilterJob(spark, create_scratch_folder(spark))
    deduplicated = job.catch_up(DEVICE_MESSAGES.stream(spark, data_dir))
    return deduplicated.selectExpr(
        "message_id", "received_at", "packet_no", "length(payload) AS payload_bytes"
    )
