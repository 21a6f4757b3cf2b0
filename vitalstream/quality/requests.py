"""Alert requests that indicate a faulty detector: duplicates and prediction mismatches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from vitalstream.functions.text import fingerprint
from vitalstream.functions.time import DAY, millis_between, add_seconds
from vitalstream.operators.alerts import filter_valid_alerts
from vitalstream.operators.features import has_known_labels
from vitalstream.operators.ordered import Ordered, nearest_non_null
from vitalstream.operators.readings import serialize_json
from vitalstream.plans.detector import Detector
from vitalstream.schema import ALERT
from vitalstream.sources.tables import ALERT_REQUESTS


def find_duplicate_requests(alerts: DataFrame, within_seconds: int = DAY) -> DataFrame:
    """Find valid requests that repeat all 13 values within ``within_seconds``, ignoring formatting."""
    order_cols = ["received_at", "request_id"]
    # Adding zero normalizes -0.0 to 0.0; the two are equal but serialize differently.
    requests = alerts.withColumn("oldpeak", col("oldpeak") + 0.0).select(
        *order_cols, "device_id", fingerprint(serialize_json(ALERT)).alias("content")
    )
    lagged = Ordered.of(requests, ["content"], order_cols).before(
        previous=nearest_non_null(struct(*order_cols))
    )
    is_duplicate = col("received_at") <= add_seconds(
        "previous.received_at", within_seconds
    )
    return lagged.rows.filter(is_duplicate).select(
        "request_id",
        col("previous.request_id").alias("previous_request_id"),
        "device_id",
        millis_between("previous.received_at", "received_at").alias("gap_ms"),
    )


def repeated_alert_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report alert requests duplicated within 24 hours, e.g. when a detector replays a batch."""
    return find_duplicate_requests(
        filter_valid_alerts(ALERT_REQUESTS.read(spark, data_dir))
    )


def find_prediction_mismatches(alerts: DataFrame, detector: Detector) -> DataFrame:
    """Find valid requests with known codes whose posted prediction differs from the detector's."""
    posted = alerts.withColumnRenamed("prediction", "posted_prediction")
    encoded = detector.vocabulary.encode(detector.vocabulary.decode(posted))
    scored = detector.scorer.score(encoded.filter(has_known_labels()))
    mismatches = scored.filter("prediction <> posted_prediction")
    return mismatches.select(
        "request_id", "received_at", "device_id", "posted_prediction", "score"
    )


def contradicted_alert_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report alert requests that the deployed model disagrees with, e.g. from a stale detector."""
    alerts = filter_valid_alerts(ALERT_REQUESTS.read(spark, data_dir))
    return find_prediction_mismatches(alerts, Detector.stored(spark, data_dir))
