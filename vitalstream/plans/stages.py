"""Intermediate output of each streaming pipeline step, computed from the retained tables.

Compare these views to find the step at which a record was changed or dropped.
"""

from pyspark.sql import DataFrame, SparkSession

from vitalstream.models.vocabulary import Vocabulary
from vitalstream.operators.features import feature_struct
from vitalstream.operators.readings import (
    decode_value,
    drop_incomplete,
    normalize_categories,
    parse_readings,
    serialize_json,
)
from vitalstream.operators.relay import filter_topic
from vitalstream.plans.detector import detected_alerts, read_scorable_log
from vitalstream.plans.notifier import notify
from vitalstream.schema import ALERT, CATEGORIES, READING, columns_of
from vitalstream.sources.tables import (
    ALERT_REQUESTS,
    DEVICE_MESSAGES,
    HEARTBEAT_RECORDS,
)


def subscribed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return captured messages on the device topic with their text (null for invalid UTF-8)."""
    messages = filter_topic(DEVICE_MESSAGES.read(spark, data_dir))
    return decode_value(messages, "payload").select("message_id", "received_at", "text")


def decoded_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log record's size in bytes and its text (null for invalid UTF-8)."""
    decoded = decode_value(HEARTBEAT_RECORDS.read(spark, data_dir))
    return decoded.selectExpr(
        "record_id", "length(record_value) AS value_bytes", "text"
    )


def parsed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log record's twelve parsed fields and its ``readable`` flag."""
    parsed = parse_readings(HEARTBEAT_RECORDS.read(spark, data_dir))
    return parsed.select("record_id", "readable", *columns_of(READING))


def complete_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings with no null or NaN in any field, including the device token."""
    return drop_incomplete(parsed_readings(spark, data_dir)).drop("readable")


def normalized_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete readings with aliases replaced by canonical labels."""
    return normalize_categories(complete_readings(spark, data_dir))


def encoded_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete reading's category labels and their codes (null for unknown labels)."""
    encoded = Vocabulary.in_use(spark, data_dir).encode(
        complete_readings(spark, data_dir)
    )
    category_cols = (
        column
        for field in CATEGORIES
        for column in (field.column, field.feature_column)
    )
    return encoded.select("record_id", *category_cols)


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eleven numeric feature columns for each scorable reading."""
    features = read_scorable_log(spark, data_dir).withColumn(
        "features", feature_struct()
    )
    return features.select("record_id", "features.*")


def alert_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON request body that the detector posts for each alert in the log."""
    return detected_alerts(spark, data_dir).select(
        "record_id", serialize_json(ALERT).alias("body")
    )


def push_data_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the data map of each valid request's push message into one row per entry."""
    messages = notify(ALERT_REQUESTS.read(spark, data_dir))
    return messages.selectExpr("request_id", "explode(data) AS (json_key, text)")
