"""Monotonic calibration of model scores to disease probabilities, used to add a risk to alerts."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, xxhash64

from vitalstream.functions.numbers import floor_as_double
from vitalstream.models.store import save_model
from vitalstream.operators.alerts import filter_alerts
from vitalstream.operators.as_of import join_previous, unkeyed_side
from vitalstream.plans.detector import Detector, read_scored_log
from vitalstream.sources.tables import CLINIC_EXAMS
from vitalstream.storage.staging import create_scratch_folder, stage, write_table
from vitalstream.training.exams import usable_exams

SCORE_BIN_WIDTH = 0.125


def fit_calibration(
    scored_exams: DataFrame, bin_width: float = SCORE_BIN_WIDTH
) -> DataFrame:
    """Bin exams by score and estimate each bin's ``risk`` with weighted isotonic regression."""
    score_from = (floor_as_double(col("score") / bin_width) * bin_width).alias(
        "score_from"
    )
    bins = stage(
        scored_exams.groupBy(score_from).agg(
            count("*").alias("exams"), F.sum("heart_disease").alias("positives")
        )
    )
    positive_rates = bins.withColumn("share", col("positives") / col("exams"))
    if bins.isEmpty():
        return positive_rates.withColumnRenamed("share", "risk")
    regression = IsotonicRegression(
        featuresCol="score_from",
        labelCol="share",
        weightCol="exams",
        predictionCol="risk",
    )
    return regression.fit(positive_rates).transform(bins)


def with_risk(scored: DataFrame, calibration: DataFrame) -> DataFrame:
    """Add the ``risk`` of the last bin starting at or below each score, or else the first bin's."""
    breakpoints = calibration.groupBy("risk").agg(
        F.min("score_from").alias("score_from")
    )
    steps = unkeyed_side(
        breakpoints.withColumn("step_id", xxhash64("risk")), "score_from", "step_id"
    )
    joined = join_previous(unkeyed_side(scored, "score", "record_id"), steps, "step")
    (min_risk,) = calibration.agg(F.min("risk")).first()
    return joined.select(
        *scored.columns, coalesce("step.risk", lit(min_risk)).alias("risk")
    )


def calibrate_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Calibrate the deployed model on all usable exams and save it with its calibration table."""
    output = output or create_scratch_folder(spark)
    deployed = Detector.stored(spark, data_dir)
    exams = usable_exams(CLINIC_EXAMS.read(spark, data_dir), deployed.vocabulary)
    save_model(spark, f"{output}/model", deployed.vocabulary, deployed.scorer)
    return write_table(
        fit_calibration(deployed.scorer.score(exams)), f"{output}/calibration"
    )


def alerts_with_risk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each alert in the log with its calibrated disease probability, for triage."""
    alerts = filter_alerts(read_scored_log(spark, data_dir))
    alert_scores = alerts.select("record_id", "device_id", "produced_at", "score")
    return with_risk(alert_scores, calibrate_scores(spark, data_dir, output))
