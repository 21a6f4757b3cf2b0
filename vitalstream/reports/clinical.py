"""Reports for clinicians: alerts compared with diagnoses, and samples of readings for review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, min_by, when, xxhash64

from vitalstream.functions.time import DAY, millis_between, utc_date
from vitalstream.operators.alerts import is_alert
from vitalstream.operators.as_of import AsOfSide, with_lookback_aggregates
from vitalstream.operators.summaries import TIME_ORDER, top_n_per_group
from vitalstream.plans.detector import read_scored_log
from vitalstream.sources.tables import CLINIC_EXAMS
from vitalstream.storage.staging import stage

LOOKBACK_SECONDS = 7 * DAY
SAMPLE_DEVICES = 20


def compare_with_diagnoses(
    exams: DataFrame, scored: DataFrame, lookback_seconds: int = LOOKBACK_SECONDS
) -> DataFrame:
    """Count a device's readings and alerts before each diagnosed exam, and classify the outcome."""
    diagnosed = (
        exams.filter(
            "device_id IS NOT NULL AND examined_at IS NOT NULL AND heart_disease IN (0, 1)"
        )
        .select("exam_id", "device_id", "examined_at", "heart_disease")
        .distinct()
    )
    exam_stats = with_lookback_aggregates(
        AsOfSide(diagnosed, "device_id", "examined_at", "exam_id"),
        AsOfSide(scored, "device_id", *TIME_ORDER),
        lookback_seconds,
        sums={"readings": lit(1), "alerts": col("prediction")},
        first_times={"first_alert_at": is_alert()},
    )
    has_disease = col("heart_disease") == 1
    verdict = (
        when(col("readings") == 0, "unmonitored")
        .when(col("alerts") > 0, when(has_disease, "caught").otherwise("false_alarm"))
        .otherwise(when(has_disease, "missed").otherwise("quiet"))
    )
    lead_ms = millis_between("first_alert_at", "examined_at")
    return exam_stats.select(
        "exam_id",
        "readings",
        "alerts",
        lead_ms.alias("lead_ms"),
        verdict.alias("verdict"),
    )


def alerts_before_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each wearer's diagnosis with their device's readings and alerts in the prior week."""
    return compare_with_diagnoses(
        CLINIC_EXAMS.read(spark, data_dir), read_scored_log(spark, data_dir)
    )


def draw_stratified_sample(
    scored: DataFrame, devices: int = SAMPLE_DEVICES, seed: int = 0
) -> DataFrame:
    """Sample devices stratified by day and prediction, with one reading per sampled device.

    Sampling is based on ID hashes, so it is independent of row order, and a device's selection
    probability is independent of its record count.
    """
    stratum_cols = ["reading_date", "prediction"]
    record_hash = xxhash64(lit(seed), "record_id")
    candidates = stage(
        scored.withColumn("reading_date", utc_date("produced_at"))
        .groupBy(*stratum_cols, "device_id")
        .agg(min_by("record_id", record_hash).alias("record_id"))
    )
    sizes = candidates.groupBy(*stratum_cols).agg(count("*").alias("stratum_devices"))
    hash_order = [xxhash64(lit(seed), *stratum_cols, "device_id"), "device_id"]
    sampled = top_n_per_group(
        candidates, stratum_cols, hash_order, devices, "draw_no"
    ).join(sizes, stratum_cols)
    return sampled.select(
        *stratum_cols, "draw_no", "stratum_devices", "record_id", "device_id"
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample 20 alerts and 20 normal readings a day, at most one of each per device."""
    return draw_stratified_sample(read_scored_log(spark, data_dir))
