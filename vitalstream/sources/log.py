"""Streaming source for the readings log, backed by Parquet or Kafka."""

from pyspark.sql import DataFrame, SparkSession

from vitalstream.sources.kafka import KafkaTopic
from vitalstream.sources.tables import HEARTBEAT_RECORDS


def read_records(
    spark: SparkSession, address: str, max_intake: int | None = None
) -> DataFrame:
    """Stream log records from a Parquet path or ``kafka://`` topic, starting at the earliest.

    ``max_intake`` limits the micro-batch size, in files for a path and in records for a topic.
    """
    topic = KafkaTopic.parse(address)
    if topic:
        return topic.stream(spark, max_intake)
    return HEARTBEAT_RECORDS.stream_from(spark, address, max_intake)
