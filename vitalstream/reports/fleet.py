"""Fleet-wide metrics: alert rates, top alerting devices, active devices and vitals percentiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from vitalstream.functions.time import utc_date
from vitalstream.operators.alerts import is_alert
from vitalstream.operators.features import feature_sql
from vitalstream.operators.readings import parse_readings
from vitalstream.operators.summaries import top_n_per_group
from vitalstream.plans.detector import read_scorable_log, read_scored_log
from vitalstream.schema import CHOLESTEROL, DEVICE, MAX_HR, OLDPEAK, RESTING_BP
from vitalstream.sources.tables import HEARTBEAT_RECORDS
from vitalstream.storage.staging import create_scratch_folder, stage, write_table

SUBTOTAL_LABEL = "(all)"
TOP_DEVICES = 10
ROLLING_DAYS = 3

# 2^14 registers give a sketch of at most 16 KB with a standard error of 0.8%.
SKETCH_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
VITAL_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
MEASURED_VITALS = (RESTING_BP, CHOLESTEROL, MAX_HR, OLDPEAK)


def _count_readings_and_alerts(scored: DataFrame, *group_cols: str) -> DataFrame:
    counts = count("*").alias("readings"), count_if(is_alert()).alias("alerts")
    return scored.groupBy(*group_cols, "device_id").agg(*counts)


def cohort_rates(scored: DataFrame) -> DataFrame:
    """Compute alert rates for every combination and subtotal of age band, sex and chest pain type."""
    age = col("age")
    age_band = (
        when(age < 40, "under_40").when(age < 55, "40_54").when(age < 70, "55_69")
    )
    with_age_band = scored.withColumn("age_band", age_band.otherwise("70_plus"))
    cohort_cols = ("age_band", "sex", "chest_pain_type")
    # Pre-aggregate by device, because the cube expands each input row into eight.
    device_counts = _count_readings_and_alerts(with_age_band, *cohort_cols)
    return (
        device_counts.cube(*cohort_cols)
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("alerts").alias("alerts"),
            (F.sum("alerts") / F.sum("readings")).alias("alert_rate"),
            count_distinct("device_id").alias("devices"),
            expr("count(DISTINCT IF(alerts > 0, device_id, NULL))").alias(
                "devices_alerted"
            ),
        )
        .fillna(SUBTOTAL_LABEL, subset=list(cohort_cols))
    )


def alert_rates_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the log's alert rates by age band, sex and chest pain type, with all subtotals."""
    return cohort_rates(read_scored_log(spark, data_dir))


def rank_alerting_devices(scored: DataFrame, top_n: int = TOP_DEVICES) -> DataFrame:
    """Return each day's top devices by alert count, breaking ties by ascending ``device_id``."""
    with_date = scored.withColumn("alert_date", utc_date("produced_at"))
    device_counts = stage(
        _count_readings_and_alerts(with_date, "alert_date").filter("alerts > 0")
    )
    daily_totals = device_counts.groupBy("alert_date").agg(
        F.sum("alerts").alias("day_alerts")
    )
    ranked = top_n_per_group(
        device_counts, ["alert_date"], [desc("alerts"), "device_id"], top_n, "place"
    )
    return ranked.join(daily_totals, "alert_date").selectExpr(
        "alert_date",
        "place",
        "device_id",
        "alerts",
        "readings",
        "alerts / day_alerts AS share_of_day",
    )


def top_alerting_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten devices with the most alerts each day, for follow-up."""
    return rank_alerting_devices(read_scored_log(spark, data_dir))


def sketch_devices_daily(readings: DataFrame) -> DataFrame:
    """Count each day's records with a device ID and build a HyperLogLog sketch of those IDs."""
    # Hash the ID first: sketches ignore empty strings, but an empty string is a valid token.
    sketch = hll_sketch_agg(xxhash64("device_id"), SKETCH_PRECISION)
    return (
        readings.filter("device_id IS NOT NULL")
        .groupBy(utc_date("produced_at").alias("reading_date"))
        .agg(count("*").alias("records"), sketch.alias("sketch"))
    )


def estimate_active_devices(sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling three-day active devices using only the daily sketches."""
    exploded = sketches.withColumn(
        "age", explode(sequence(lit(0), lit(ROLLING_DAYS - 1)))
    )
    is_same_day = col("age") == 0
    return (
        exploded.groupBy(date_add("reading_date", "age").alias("reading_date"))
        .agg(
            F.sum(when(is_same_day, col("records"))).alias("records"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias(
                "devices_day"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("devices_3_days"),
        )
        .filter("records IS NOT NULL")
    )


def active_devices_approx(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily device sketches and use them to estimate daily and rolling device counts."""
    readings = parse_readings(HEARTBEAT_RECORDS.read(spark, data_dir), [DEVICE])
    path = f"{output or create_scratch_folder(spark)}/device_sketches"
    return estimate_active_devices(write_table(sketch_devices_daily(readings), path))


def daily_quantiles(scorable: DataFrame) -> DataFrame:
    """Estimate daily percentiles of each measured vital. Every result is an observed value."""
    probabilities = list(VITAL_QUANTILES.values())
    estimates = (
        percentile_approx(
            expr(feature_sql(field)), probabilities, QUANTILE_ACCURACY
        ).alias(field.key)
        for field in MEASURED_VITALS
    )
    by_day = scorable.groupBy(utc_date("produced_at").alias("reading_date"))
    daily_stats = by_day.agg(count("*").alias("readings"), *estimates)
    quantile_exprs = (
        f"quantiles[{index}] AS {name}" for index, name in enumerate(VITAL_QUANTILES)
    )
    by_feature = daily_stats.unpivot(
        ["reading_date", "readings"], None, "feature", "quantiles"
    )
    return by_feature.selectExpr("reading_date", "feature", "readings", *quantile_exprs)


def vitals_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fleet-wide daily percentiles of each measured vital to show its typical range."""
    return daily_quantiles(read_scorable_log(spark, data_dir))
