"""Kafka source and sink for the log. Requires ``spark-sql-kafka-0-10`` on the classpath."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

SCHEME = "kafka://"

# A record ID encodes both offset and partition, so IDs increase with offsets within a partition.
MAX_PARTITIONS = 65_536


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster, addressed as ``kafka://host:port[,host:port]/topic``."""

    servers: str
    topic: str

    @classmethod
    def parse(cls, address: str) -> "KafkaTopic | None":
        """Parse a ``kafka://`` address, or return None if the address is a file path."""
        if not address.startswith(SCHEME):
            return None
        servers, _, topic = address.removeprefix(SCHEME).partition("/")
        if not servers or not topic:
            raise ValueError(f"Expected {SCHEME}host:port/topic, but got {address}")
        return cls(servers, topic)

    def reader_options(
        self, min_partitions: int, max_records: int | None = None
    ) -> dict[str, str]:
        """Build options to read from the earliest offset and split large partitions across tasks."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "minPartitions": str(min_partitions),
        }
        if max_records:
            options["maxOffsetsPerTrigger"] = str(max_records)
        return options

    def stream(self, spark: SparkSession, max_records: int | None = None) -> DataFrame:
        """Stream log records from the topic, with at most ``max_records`` per micro-batch."""
        options = self.reader_options(
            spark.sparkContext.defaultParallelism, max_records
        )
        return from_kafka_columns(
            spark.readStream.format("kafka").options(**options).load()
        )

    def append(self, records: DataFrame, batch_id: int) -> None:
        """Write a batch of log records. Delivery is at-least-once: replays are not deduplicated."""
        writer = to_kafka_columns(records).write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.topic
        ).save()


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Map Spark's Kafka source columns to the log record schema."""
    return df.select(
        (col("offset") * MAX_PARTITIONS + col("partition")).alias("record_id"),
        col("key").alias("record_key"),
        col("value").alias("record_value"),
        "topic",
        col("partition").alias("log_partition"),
        col("offset").alias("log_offset"),
        col("timestamp").alias("produced_at"),
        col("timestampType").alias("timestamp_type"),
    )


def to_kafka_columns(records: DataFrame) -> DataFrame:
    """Map log records to the columns expected by Spark's Kafka sink."""
    return records.selectExpr("record_key AS key", "record_value AS value", "topic")
