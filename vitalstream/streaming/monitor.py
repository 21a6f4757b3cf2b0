"""The monitor job: output the vitals of every record in the log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vitalstream.plans.monitor import monitor
from vitalstream.schema import VITALS, ddl_of
from vitalstream.sources.tables import HEARTBEAT_RECORDS
from vitalstream.storage.staging import create_scratch_folder
from vitalstream.streaming.runner import (
    AVAILABLE_NOW,
    AS_FAST_AS_POSSIBLE,
    start_console_sink,
    start_parquet_sink,
)


def start_monitor(
    records: DataFrame,
    checkpoint: str,
    output: str | None = None,
    trigger: str = AS_FAST_AS_POSSIBLE,
) -> StreamingQuery:
    """Stream every record's vitals to the console, or to a Parquet table at ``output`` if given."""
    if output is None:
        return start_console_sink(monitor(records), checkpoint, trigger)
    return start_parquet_sink(monitor(records), output, checkpoint, trigger)


def monitor_readings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log through the monitor, and return the rows it wrote."""
    scratch_dir = create_scratch_folder(spark)
    records = HEARTBEAT_RECORDS.stream(spark, data_dir)
    query = start_monitor(
        records, f"{scratch_dir}/checkpoint", f"{scratch_dir}/vitals", AVAILABLE_NOW
    )
    query.awaitTermination()
    return spark.read.schema(f"record_id BIGINT, {ddl_of(VITALS)}").parquet(
        f"{scratch_dir}/vitals"
    )
