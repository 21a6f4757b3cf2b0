"""Convert captured device messages into a log keyed and partitioned by device."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from vitalstream.operators.ordered import Ordered, running_sum
from vitalstream.operators.relay import filter_forwardable, to_log_records
from vitalstream.sources.tables import DEVICE_MESSAGES
from vitalstream.storage.staging import create_scratch_folder, write_table

LOG_PARTITIONS = 8


def build_keyed_log(messages: DataFrame, partitions: int = LOG_PARTITIONS) -> DataFrame:
    """Build log records partitioned by device, with contiguous offsets in arrival order."""
    records = to_log_records(
        filter_forwardable(messages), device_partitions=partitions
    ).drop("log_offset")
    ordered = Ordered.of(records, ["log_partition"], ["record_id"])
    return ordered.before(log_offset=running_sum(lit(1))).rows


def relay_keyed_by_device(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    partitions: int = LOG_PARTITIONS,
) -> DataFrame:
    """Write captured messages as a partitioned log and return it with string keys and values."""
    records = build_keyed_log(DEVICE_MESSAGES.read(spark, data_dir), partitions)
    log = write_table(
        records, f"{output or create_scratch_folder(spark)}/log", "log_partition"
    )
    return log.selectExpr(
        "record_id AS message_id",
        "CAST(record_key AS STRING) AS record_key",
        "CAST(record_value AS STRING) AS record_value",
        "log_partition",
        "log_offset",
    )
