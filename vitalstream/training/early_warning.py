"""Forecast from a device's recent history whether an alert will soon follow a normal reading."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    greatest,
    lag,
    least,
    lit,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

from vitalstream.functions.time import DAY, millis_between, period_index, add_seconds
from vitalstream.operators.alerts import is_alert
from vitalstream.operators.as_of import AsOfSide, join_next
from vitalstream.operators.ordered import Ordered
from vitalstream.operators.summaries import TIME_ORDER
from vitalstream.plans.detector import read_scored_log
from vitalstream.storage.staging import create_scratch_folder, stage
from vitalstream.training.exams import has_both_classes

HORIZON_SECONDS = 10
HISTORY_READINGS = 5

# Clip scores: impossible vitals produce outliers in the millions, which would dominate the fit.
SCORE_LIMIT = 8.0

# Earlier readings count as history only if the last of them is at most this old.
MAX_HISTORY_AGE_MS = 60_000

FEATURE_COLUMNS = [
    "level",
    "closeness",
    "rise",
    "below_peak",
    "recent_alerts",
    "has_history",
]


def build_examples(scored: DataFrame) -> DataFrame:
    """Build features from each reading and its device's history, plus the ``alert_follows`` label.

    The label is 1 if the device raises an alert strictly after the reading and within ten seconds.
    """
    clipped_score = greatest(least("score", lit(SCORE_LIMIT)), lit(-SCORE_LIMIT))
    readings = scored.select(
        "device_id", *TIME_ORDER, "prediction", clipped_score.alias("level")
    )
    in_order = Ordered.of(readings, ["device_id"], TIME_ORDER)
    features = in_order.looking_back(HISTORY_READINGS, _with_features).rows
    # Offset by one microsecond to exclude alerts with the same timestamp as the reading.
    horizon_start = timestamp_micros(unix_micros("produced_at") + 1)
    alerts = in_order.rows.filter(is_alert()).select("device_id", *TIME_ORDER)
    joined = join_next(
        AsOfSide(
            features.withColumn("since", horizon_start),
            "device_id",
            "since",
            "record_id",
        ),
        AsOfSide(alerts, "device_id", *TIME_ORDER),
        "alert",
    )
    label = (
        col("alert.produced_at") <= add_seconds("produced_at", HORIZON_SECONDS)
    ).eqNullSafe(True)
    return joined.select(
        "device_id",
        *TIME_ORDER,
        "prediction",
        *FEATURE_COLUMNS,
        label.cast("int").alias("alert_follows"),
    )


def _with_features(readings: DataFrame, in_order: WindowSpec) -> DataFrame:
    history_window = in_order.rowsBetween(-HISTORY_READINGS, -1)
    gap_ms = millis_between(lag("produced_at").over(in_order), "produced_at")
    history_features = {
        "rise": col("level") - avg("level").over(history_window),
        "below_peak": F.max("level").over(history_window) - col("level"),
        "recent_alerts": avg("prediction").over(history_window),
        "has_history": lit(1.0),
    }
    features = {
        name: when(gap_ms <= MAX_HISTORY_AGE_MS, value).otherwise(0.0)
        for name, value in history_features.items()
    }
    return readings.withColumns(
        {**features, "closeness": exp(2 * least("level", lit(0.0)))}
    )


def split_by_time(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split normal readings into training and test sets, testing on the last two calendar days.

    The training set ends one horizon before the test period to prevent label leakage.
    """
    (last_day,) = examples.agg(F.max(period_index("produced_at", DAY))).first()
    test_start = timestamp_seconds(lit(((last_day or 0) - 1) * DAY))
    normal = examples.filter("prediction = 0")
    training = normal.filter(
        col("produced_at") < add_seconds(test_start, -HORIZON_SECONDS)
    )
    return training, normal.filter(col("produced_at") >= test_start)


def fit_forecaster(training: DataFrame) -> PipelineModel:
    """Fit a logistic regression that predicts ``alert_follows``."""
    stages = [
        VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features"),
        LogisticRegression(
            labelCol="alert_follows", predictionCol="", regParam=0.001, tol=1e-4
        ),
    ]
    return Pipeline(stages=stages).fit(training)


def early_warning_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a forecaster on older readings, and predict risk for newer normal readings."""
    training, test = split_by_time(
        stage(build_examples(read_scored_log(spark, data_dir)))
    )
    risk = lit(0.5)
    if has_both_classes(training, "alert_follows"):
        model = fit_forecaster(training)
        model.save(f"{output or create_scratch_folder(spark)}/forecaster")
        test = model.transform(test)
        risk = vector_to_array("probability")[1]
    return test.select("record_id", "device_id", "alert_follows", risk.alias("risk"))
