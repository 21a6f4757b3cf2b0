"""Convert device broker messages to log records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from vitalstream.functions.text import try_decode_utf8
from vitalstream.operators.readings import parse_readings
from vitalstream.schema import DEVICE

# The topic devices publish to, the topic the detector consumes, and the default record key.
DEVICE_TOPIC = "watch/heartbeat"
LOG_TOPIC = "heartbeat"
CONSTANT_KEY = "device_id"

# Kafka's timestamp type for producer-assigned timestamps.
_CREATE_TIME = 0


def filter_topic(messages: DataFrame, topic: str = DEVICE_TOPIC) -> DataFrame:
    """Filter messages by exact topic match; wildcards are not supported."""
    return messages.filter(col("topic") == topic)


def filter_forwardable(messages: DataFrame, topic: str = DEVICE_TOPIC) -> DataFrame:
    """Return the messages the bridge forwards: any valid UTF-8 payload on ``topic``."""
    return filter_topic(messages, topic).filter(try_decode_utf8("payload").isNotNull())


def to_log_records(
    messages: DataFrame, topic: str = LOG_TOPIC, device_partitions: int | None = None
) -> DataFrame:
    """Convert each message to a log record with the same payload and the message ID as its offset.

    By default all records have a constant key and so share one partition. With
    ``device_partitions``, they are keyed by device ID and hashed into that many partitions;
    records without a device ID get a null key and are distributed evenly.
    """
    key, partition = lit(CONSTANT_KEY), lit(0)
    if device_partitions is not None:
        if device_partitions < 1:
            raise ValueError("A log needs at least one partition")
        messages = parse_readings(messages, [DEVICE], "payload")
        key = col("device_id")
        partition_hash = when(key.isNull(), xxhash64("message_id")).otherwise(
            xxhash64(key)
        )
        partition = pmod(partition_hash, lit(device_partitions)).cast("int")
    return messages.select(
        col("message_id").alias("record_id"),
        key.cast("binary").alias("record_key"),
        col("payload").alias("record_value"),
        lit(topic).alias("topic"),
        partition.alias("log_partition"),
        col("message_id").alias("log_offset"),
        col("received_at").alias("produced_at"),
        lit(_CREATE_TIME).alias("timestamp_type"),
    )
