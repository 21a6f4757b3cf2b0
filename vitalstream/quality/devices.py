"""Detect device anomalies: stuck sensors, shared tokens and high-volume senders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from vitalstream.operators.features import feature_struct
from vitalstream.operators.ordered import Ordered, nearest_non_null
from vitalstream.operators.readings import drop_incomplete, parse_readings
from vitalstream.operators.summaries import TIME_ORDER
from vitalstream.plans.detector import read_scored_log
from vitalstream.schema import DEVICE
from vitalstream.sources.tables import HEARTBEAT_RECORDS
from vitalstream.storage.staging import stage

MIN_STUCK_READINGS = 10
MIN_PROFILE_READINGS = 10
HEAVY_SENDER_SHARE = 0.01


def find_stuck_runs(
    scored: DataFrame, min_readings: int = MIN_STUCK_READINGS
) -> DataFrame:
    """Find each device's runs of consecutive readings (at least two) with identical features."""
    readings = scored.select(
        "device_id", *TIME_ORDER, "prediction", feature_struct().alias("features")
    )
    with_run_start = (
        Ordered.of(readings, ["device_id"], TIME_ORDER)
        .before(previous=nearest_non_null(col("features")))
        .with_columns(repeats=col("features").eqNullSafe(col("previous")))
        .before(first=nearest_non_null(when(~col("repeats"), struct(*TIME_ORDER))))
    )
    # Most readings differ from the previous one, so filter to repeats before the next shuffle.
    return (
        with_run_start.rows.filter("repeats")
        .groupBy(
            col("first.record_id").alias("first_record_id"),
            "device_id",
            col("first.produced_at").alias("started_at"),
        )
        .agg(
            F.max("produced_at").alias("ended_at"),
            (count("*") + 1).alias("readings"),
            F.max("prediction").alias("prediction"),
        )
        .filter(col("readings") >= min_readings)
    )


def stuck_device_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runs of ten or more identical readings (stuck sensors or leftover test senders)."""
    return find_stuck_runs(read_scored_log(spark, data_dir))


def find_shared_tokens(
    readings: DataFrame, min_readings: int = MIN_PROFILE_READINGS
) -> DataFrame:
    """Find tokens with multiple profiles, i.e. (age, sex) pairs that recur in complete readings."""
    profile_counts = (
        drop_incomplete(readings).groupBy("device_id", "age", "sex").count()
    )
    return (
        profile_counts.groupBy("device_id")
        .agg(
            count_if(col("count") >= min_readings).alias("profiles"),
            F.min(struct((-col("count")).alias("rank"), "age", "sex", "count")).alias(
                "main"
            ),
            F.sum("count").alias("readings"),
        )
        .filter("profiles >= 2")
        .selectExpr(
            "device_id",
            "profiles",
            "main.age AS main_age",
            "main.sex AS main_sex",
            "readings",
            "readings - main.count AS other_readings",
        )
    )


def shared_token_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report push tokens shared by several wearers, whose alerts may reach the wrong person."""
    return find_shared_tokens(parse_readings(HEARTBEAT_RECORDS.read(spark, data_dir)))


def find_heavy_senders(
    readings: DataFrame, share_threshold: float = HEAVY_SENDER_SHARE
) -> DataFrame:
    """Find devices that account for more than ``share_threshold`` of all records with a device ID.

    Map-side partial aggregation reduces the heaviest senders the most, so exact counts cost little
    more than an approximate sketch and have no estimation error.
    """
    with_device_id = readings.filter("device_id IS NOT NULL")
    counts = stage(
        with_device_id.groupBy("device_id").agg(count("*").alias("estimated_records"))
    )
    total = counts.agg(F.sum("estimated_records")).first()[0] or 0
    heavy_senders = counts.filter(col("estimated_records") > share_threshold * total)
    return heavy_senders.withColumn("total_records", lit(total).cast("bigint"))


def heavy_senders_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tokens that send over 1% of the log records that have a device ID."""
    return find_heavy_senders(
        parse_readings(HEARTBEAT_RECORDS.read(spark, data_dir), [DEVICE])
    )
