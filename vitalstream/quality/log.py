"""Data quality checks for the log: lost messages, missing offsets, hot keys and late records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, expr, lit, unix_micros, when

from vitalstream.functions.text import fingerprint
from vitalstream.functions.time import MICROS_PER_SECOND, millis_between, add_seconds
from vitalstream.operators.alerts import is_alert
from vitalstream.operators.as_of import AsOfSide, join_next
from vitalstream.operators.ordered import Ordered, running_max
from vitalstream.operators.relay import CONSTANT_KEY, filter_forwardable
from vitalstream.operators.summaries import count_above_thresholds
from vitalstream.plans.detector import read_assessed_log
from vitalstream.sources.tables import DEVICE_MESSAGES, HEARTBEAT_RECORDS

# A message counts as lost if it is not in the log this long after reaching the broker.
MAX_BRIDGE_DELAY_SECONDS = 30

LATENESS_THRESHOLDS_SECONDS = (0, 1, 10, 60, 600, 3_600, 86_400)


def reconcile(
    messages: DataFrame, records: DataFrame, max_delay: int = MAX_BRIDGE_DELAY_SECONDS
) -> DataFrame:
    """Match each forwardable message to the next record with its payload within ``max_delay`` seconds.

    Senders repeat payloads thousands of times, so this uses an as-of join instead of an equi-join.
    """
    sent = filter_forwardable(messages).select(
        "message_id", "received_at", fingerprint("payload").alias("digest")
    )
    logged = records.filter("record_value IS NOT NULL").select(
        "record_id", "produced_at", fingerprint("record_value").alias("digest")
    )
    joined = join_next(
        AsOfSide(sent, "digest", "received_at", "message_id"),
        AsOfSide(logged, "digest", "produced_at", "record_id"),
        "record",
    )
    within_max_delay = col("record.produced_at") <= add_seconds(
        "received_at", max_delay
    )
    return joined.withColumn("record", when(within_max_delay, col("record"))).select(
        "message_id",
        "record.record_id",
        millis_between("received_at", "record.produced_at").alias("delay_ms"),
        col("record").isNull().alias("is_lost"),
    )


def bridge_loss_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the bridge lost each captured message, and its delay if it was forwarded."""
    return reconcile(
        DEVICE_MESSAGES.read(spark, data_dir), HEARTBEAT_RECORDS.read(spark, data_dir)
    )


def audit_offsets(records: DataFrame) -> DataFrame:
    """Return each partition's offset range, missing offset count and gap count.

    To avoid a sort, offsets and their successors (offset + 1) are packed into 64-bit bitmaps. An
    offset that is absent from the successor bitmap starts a contiguous range.
    """
    exploded = records.selectExpr(
        "log_partition", "log_offset", "explode(array(0, 1)) AS step"
    )
    bitmask = "shiftleft(1L, CAST((log_offset + step) & 63 AS INT))"
    bitmaps = exploded.groupBy(
        "log_partition", expr("shiftright(log_offset + step, 6)")
    ).agg(
        expr("count_if(step = 0) AS records"),
        expr("min(log_offset) AS first_offset"),
        expr("max(log_offset) AS last_offset"),
        expr(f"bit_or(IF(step = 0, {bitmask}, 0)) AS offsets"),
        expr(f"bit_or(IF(step = 1, {bitmask}, 0)) AS successors"),
    )
    expected_count = F.max("last_offset") - F.min("first_offset") + 1
    return bitmaps.groupBy("log_partition").agg(
        expr("sum(records) AS records"),
        expr("min(first_offset) AS first_offset"),
        expr("max(last_offset) AS last_offset"),
        (expected_count - F.sum(bit_count("offsets"))).alias("missing_offsets"),
        expr("sum(bit_count(offsets & ~successors)) - 1 AS gaps"),
    )


def audit_keys(records: DataFrame) -> DataFrame:
    """Summarize the distribution of record keys in each partition."""
    key_counts = records.groupBy("log_partition", "record_key").count()
    return key_counts.groupBy("log_partition").agg(
        expr("count(record_key) AS distinct_keys"),
        expr("max(IF(record_key IS NULL, 0, count)) AS top_key_records"),
        expr(
            f"sum(IF(record_key = binary('{CONSTANT_KEY}'), count, 0)) AS constant_key_records"
        ),
    )


def log_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's missing offsets and its skew from hot or constant keys."""
    records = HEARTBEAT_RECORDS.read(spark, data_dir)
    return audit_offsets(records).join(audit_keys(records), "log_partition")


def profile_lateness(
    assessed: DataFrame, thresholds: Sequence[int] = LATENESS_THRESHOLDS_SECONDS
) -> DataFrame:
    """Count the records and alerts whose lateness exceeds each threshold.

    Lateness is how far a record's timestamp lags the maximum seen earlier in its partition.
    """
    order_cols = ["log_offset", "record_id"]
    alerted_device = when(is_alert(), col("device_id")).alias("alerted_device")
    records = assessed.select(
        "log_partition", *order_cols, "produced_at", alerted_device
    )
    ordered = Ordered.of(records, ["log_partition"], order_cols)
    with_latest = ordered.before(latest=running_max(col("produced_at")))
    lateness = (unix_micros("latest") - unix_micros("produced_at")) / MICROS_PER_SECOND
    conditions = {
        "late_records": lit(True),
        "late_alerts": col("alerted_device").isNotNull(),
    }
    late = with_latest.rows.filter("latest > produced_at")
    return count_above_thresholds(
        late, lateness, thresholds, conditions, col("alerted_device")
    ).selectExpr(
        "CAST(threshold AS INT) AS allowance_seconds",
        *conditions,
        "items AS devices_affected",
    )


def late_record_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the log each lateness threshold, such as a watermark delay, would drop."""
    return profile_lateness(read_assessed_log(spark, data_dir))
