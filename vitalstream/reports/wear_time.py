"""Daily wear time per device. A day without alerts is only meaningful if the device was worn."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    sequence,
    timestamp_seconds,
)

from vitalstream.functions.time import (
    DAY,
    millis_between,
    period_index,
    add_seconds,
    utc_date,
)
from vitalstream.operators.readings import parse_readings
from vitalstream.operators.stretches import Sessionizer
from vitalstream.schema import DEVICE
from vitalstream.sources.tables import HEARTBEAT_RECORDS
from vitalstream.streaming.sessions import SESSION_GAP_SECONDS


def sum_daily_wear_time(sessions: DataFrame) -> DataFrame:
    """Aggregate session count and duration per device and day, splitting sessions at midnight."""
    day_indexes = sequence(
        period_index("started_at", DAY), period_index("ended_at", DAY)
    )
    day_start = timestamp_seconds(col("day_no") * DAY)
    duration_ms = millis_between(
        greatest("started_at", day_start),
        least("ended_at", add_seconds(day_start, DAY)),
    )
    return (
        sessions.withColumn("day_no", explode(day_indexes))
        .groupBy("device_id", utc_date(day_start).alias("reading_date"))
        .agg(
            count("*").alias("sessions"),
            F.sum(duration_ms).alias("worn_ms"),
            F.max(duration_ms).alias("longest_ms"),
        )
    )


def daily_wear_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each device's daily wear sessions and monitored time from the retained log."""
    records = parse_readings(HEARTBEAT_RECORDS.read(spark, data_dir), [DEVICE])
    intervals = records.filter("device_id IS NOT NULL").selectExpr(
        "device_id", "produced_at AS started_at", "produced_at AS ended_at"
    )
    return sum_daily_wear_time(
        Sessionizer(SESSION_GAP_SECONDS, measures={}).merge(intervals)
    )
