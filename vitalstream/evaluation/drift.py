"""Measure feature drift between live readings and the training exams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, greatest, lit, log

from vitalstream.functions.numbers import floor_as_double
from vitalstream.functions.time import utc_date
from vitalstream.models.vocabulary import Vocabulary
from vitalstream.operators.features import explode_features, feature_sql
from vitalstream.plans.detector import Detector, encode_log, is_scorable
from vitalstream.schema import (
    AGE,
    CHOLESTEROL,
    MAX_HR,
    MEASURES,
    OLDPEAK,
    RESTING_BP,
    VITALS,
)
from vitalstream.sources.tables import CLINIC_EXAMS, HEARTBEAT_RECORDS
from vitalstream.storage.staging import stage
from vitalstream.training.exams import usable_exams

# Flags and category codes default to a bin width of 1.
BIN_WIDTHS = {AGE: 10, RESTING_BP: 10, CHOLESTEROL: 25, MAX_HR: 10, OLDPEAK: 0.5}

# Additive smoothing for bin counts, to avoid log(0) on empty bins.
SMOOTHING = 0.5


def find_out_of_range(scored_df: DataFrame, exams_df: DataFrame) -> DataFrame:
    """Return one row per reading and measure whose value is outside the usable exams' range."""
    ranges_df = (
        exams_df.select(explode_features(MEASURES))
        .groupBy("feature")
        .agg(F.min("value").alias("exam_min"), F.max("value").alias("exam_max"))
    )
    return (
        scored_df.select("record_id", "prediction", explode_features(MEASURES))
        .join(
            broadcast(ranges_df), "feature"
        )  # Safe to broadcast: six rows, one per measure.
        .filter("value NOT BETWEEN exam_min AND exam_max")
        .withColumnRenamed("value", "observed")
        .select(
            "record_id", "feature", "observed", "exam_min", "exam_max", "prediction"
        )
    )


def readings_outside_training_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scored vitals outside the training range, where predictions are unreliable."""
    detector = Detector.stored(spark, data_dir)
    exams_df = usable_exams(CLINIC_EXAMS.read(spark, data_dir), detector.vocabulary)
    return find_out_of_range(
        detector.score(HEARTBEAT_RECORDS.read(spark, data_dir)), exams_df
    )


def compute_population_stability(
    scorable_df: DataFrame, exams_df: DataFrame
) -> DataFrame:
    """Compute the population stability index (PSI) per day and feature against the usable exams.

    For smoothed bin counts a and b with totals A and B, PSI is the sum over bins of
    (a/A - b/B) ln(a/b). The ln(B/A) term cancels out, so a single aggregation is enough.
    """
    dated_df = scorable_df.withColumn("reading_date", utc_date("produced_at"))
    live_hist_df = stage(_histogram(dated_df, "readings", "reading_date"))
    date_features_df = live_hist_df.select("reading_date", "feature").distinct()
    bins_df = (
        live_hist_df.unionByName(
            date_features_df.join(_histogram(exams_df, "exams"), "feature"),
            allowMissingColumns=True,
        )
        .fillna(0, subset=["readings", "exams"])
        .groupBy("reading_date", "feature", "bin")
        .agg(F.sum("readings").alias("readings"), F.sum("exams").alias("exams"))
    )
    a = col("readings") + SMOOTHING
    b = col("exams") + SMOOTHING
    psi = F.sum(a * log(a / b)) / F.sum(a) - F.sum(b * log(a / b)) / F.sum(b)
    return (
        bins_df.groupBy("reading_date", "feature")
        .agg(
            F.sum("readings").alias("readings"),
            count("*").alias("bins"),
            greatest(psi, lit(0.0)).alias("psi"),
            F.sum("exams").alias("exams"),
        )
        .filter("exams > 0")
        .drop("exams")
    )


def _histogram(encoded_df: DataFrame, count_col: str, *group_cols: str) -> DataFrame:
    stack_args = ", ".join(
        f"'{f.key}', {feature_sql(f)} / {BIN_WIDTHS.get(f, 1)}D" for f in VITALS
    )
    unpivoted_df = encoded_df.selectExpr(
        *group_cols, f"stack({len(VITALS)}, {stack_args}) AS (feature, scaled)"
    )
    grouped = unpivoted_df.groupBy(
        *group_cols, "feature", floor_as_double(col("scaled")).alias("bin")
    )
    return grouped.agg(count("*").alias(count_col))


def feature_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily drift of each feature in the heartbeat log relative to the exams."""
    vocabulary = Vocabulary.in_use(spark, data_dir)
    scorable_df = encode_log(
        HEARTBEAT_RECORDS.read(spark, data_dir), vocabulary
    ).filter(is_scorable())
    exams_df = usable_exams(CLINIC_EXAMS.read(spark, data_dir), vocabulary)
    return compute_population_stability(scorable_df, exams_df)
