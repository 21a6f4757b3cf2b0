"""Batch jobs that process the alert requests posted to the notifier."""

from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from vitalstream.models.vocabulary import Vocabulary
from vitalstream.operators.alerts import filter_valid_alerts, validate_alerts
from vitalstream.operators.push import flatten_push_data
from vitalstream.plans.notifier import process_requests, messages_among
from vitalstream.schema import CATEGORIES, columns_of
from vitalstream.sources.tables import ALERT_REQUESTS
from vitalstream.storage.staging import create_scratch_folder, write_table


def write_push_messages(requests: DataFrame, path: str) -> DataFrame:
    """Write push messages and quarantined requests in one pass, and return the messages."""
    return messages_among(
        write_table(process_requests(requests), path, partition_by="outcome")
    )


def notify_push_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the notifier over all alert requests, and return the push messages it wrote."""
    requests = ALERT_REQUESTS.read(spark, data_dir)
    messages = write_push_messages(
        requests, f"{output or create_scratch_folder(spark)}/outcomes"
    )
    return flatten_push_data(messages.drop("received_at", "alert_id"))


def validate_alert_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result, invalid fields and HTTP status for each alert request."""
    status = when(col("is_valid"), HTTPStatus.OK.value).otherwise(
        HTTPStatus.UNPROCESSABLE_ENTITY.value
    )
    validated = validate_alerts(ALERT_REQUESTS.read(spark, data_dir))
    return validated.select(
        "request_id", "is_valid", "bad_fields", status.alias("status_code")
    )


def decode_alert_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each valid alert request's category codes to labels and count the unknown codes."""
    alerts = filter_valid_alerts(ALERT_REQUESTS.read(spark, data_dir))
    label_columns = columns_of(CATEGORIES)
    null_count_sql = " + ".join(
        f"CAST({column} IS NULL AS INT)" for column in label_columns
    )
    decoded = Vocabulary.in_use(spark, data_dir).decode(alerts)
    return decoded.selectExpr(
        "request_id", "device_id", *label_columns, f"{null_count_sql} AS undecoded"
    )
