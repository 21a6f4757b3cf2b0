"""Parquet source tables. Schemas are declared, never inferred."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vitalstream.schema import VITALS, ddl_of
from vitalstream.storage.batch_log import ARCHIVE_DIR, BatchLog
from vitalstream.storage.files import Location


@dataclass(frozen=True)
class Table:
    """A source table definition: its default name in a data directory and its schema."""

    name: str
    schema: str

    def path_in(self, data_dir: str) -> str:
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this table from a data directory."""
        return self.read_from(spark, self.path_in(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this table from a data directory as a stream."""
        return self.stream_from(spark, self.path_in(data_dir))

    def read_from(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a Parquet file or directory with this schema, including any archived batches."""
        if _has_archive(Location(spark, path)):
            return BatchLog(spark, path, self.schema).read()
        return spark.read.schema(self.schema).parquet(path)

    def stream_from(
        self, spark: SparkSession, path: str, max_files_per_trigger: int | None = None
    ) -> DataFrame:
        """Stream Parquet files with this schema as they arrive, oldest first."""
        # Declaring batch_id lets the stream read another job's output, even if it starts empty.
        reader = spark.readStream.schema(f"{self.schema}, batch_id BIGINT")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        source = Location(spark, path)
        if _has_archive(source):
            raise ValueError(
                f"A stream would miss batches of {path}, as another archives them"
            )
        if source.is_file():
            # The file source requires a directory or a glob, so match the single file with a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        return reader.parquet(path).drop("batch_id")


def _has_archive(source: Location) -> bool:
    return not source.is_file() and (source / ARCHIVE_DIR).exists()


HEARTBEAT_RECORDS = Table(
    "heartbeat_records",
    "record_id BIGINT, record_key BINARY, record_value BINARY, topic STRING, log_partition INT, "
    "log_offset BIGINT, produced_at TIMESTAMP, timestamp_type INT",
)
DEVICE_MESSAGES = Table(
    "device_messages",
    "message_id BIGINT, received_at TIMESTAMP, topic STRING, qos INT, packet_no INT, "
    "payload BINARY",
)
ALERT_REQUESTS = Table(
    "alert_requests", "request_id BIGINT, received_at TIMESTAMP, request_body STRING"
)
PHONE_MESSAGES = Table(
    "phone_messages",
    "push_id BIGINT, device_id STRING, sent_at TIMESTAMP, received_at TIMESTAMP, "
    "notification STRUCT<title: STRING, body: STRING>",
)
TOKEN_CHANGES = Table(
    "token_changes",
    "change_id BIGINT, changed_at TIMESTAMP, old_token STRING, new_token STRING",
)
CLINIC_EXAMS = Table(
    "clinic_exams",
    "exam_id BIGINT, patient_id BIGINT, examined_at TIMESTAMP, clinic STRING, device_id STRING, "
    f"{ddl_of(VITALS)}, heart_disease INT",
)
CATEGORY_CODES = Table("category_codes", "feature STRING, category STRING, code INT")
LINEAR_MODELS = Table(
    "linear_models",
    "model_name STRING, rollout_at TIMESTAMP, intercept DOUBLE, "
    + ", ".join(f"w_{field.column} DOUBLE" for field in VITALS),
)
FOREST_NODES = Table(
    "forest_nodes",
    "node_id BIGINT, root_id BIGINT, feature STRING, threshold DOUBLE, left_id BIGINT, "
    "right_id BIGINT, positive_share DOUBLE",
)
SERVICE_OUTAGES = Table(
    "service_outages",
    "outage_id BIGINT, service_name STRING, started_at TIMESTAMP, ended_at TIMESTAMP",
)
