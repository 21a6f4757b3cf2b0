"""Archive the log to Parquet so that batch jobs can read records past the topic's retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vitalstream.functions.time import utc_date
from vitalstream.sources.log import read_records
from vitalstream.sources.tables import HEARTBEAT_RECORDS
from vitalstream.storage.staging import create_scratch_folder
from vitalstream.streaming.runner import AVAILABLE_NOW, start_parquet_sink

# A trigger interval of several minutes avoids writing many small files.
ARCHIVE_TRIGGER = "5 minutes"


def start_archive(
    records: DataFrame, output: str, checkpoint: str, trigger: str = ARCHIVE_TRIGGER
) -> StreamingQuery:
    """Append log records, unchanged and exactly once, to a table partitioned by ``log_date``."""
    with_log_date = records.withColumn("log_date", utc_date("produced_at"))
    return start_parquet_sink(
        with_log_date, output, checkpoint, trigger, partition_by=["log_date"]
    )


def archive_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into an archive and return each record's date, partition, offset and size."""
    scratch_dir = create_scratch_folder(spark)
    records = read_records(spark, HEARTBEAT_RECORDS.path_in(data_dir))
    query = start_archive(
        records, f"{scratch_dir}/log", f"{scratch_dir}/checkpoint", AVAILABLE_NOW
    )
    query.awaitTermination()
    reader = spark.read.schema(f"{HEARTBEAT_RECORDS.schema}, log_date DATE")
    return reader.parquet(f"{scratch_dir}/log").selectExpr(
        "record_id",
        "log_date",
        "log_partition",
        "log_offset",
        "length(record_value) AS value_bytes",
    )
