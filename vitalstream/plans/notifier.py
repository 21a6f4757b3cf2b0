"""The notifier: validate posted alerts and turn the valid ones into push messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from vitalstream.operators.alerts import filter_valid_alerts, validate_alerts
from vitalstream.operators.push import PUSH_SCHEMA, build_push_messages

RESPONSE_SCHEMA = (
    f"request_id BIGINT, received_at TIMESTAMP, alert_id STRING, {PUSH_SCHEMA}, "
    "request_body STRING, bad_fields STRING, outcome STRING"
)

_REQUEST_COLUMNS = ("request_id", "received_at")
_MESSAGE_COLUMNS = ("token", "title", "body", "data")
_QUARANTINE_COLUMNS = ("request_body", "bad_fields")


def notify(requests: DataFrame) -> DataFrame:
    """Build a push message per valid request. Only types are checked, so prediction 0 is valid."""
    return build_push_messages(
        filter_valid_alerts(_with_alert_id(requests)),
        keep=[*_REQUEST_COLUMNS, "alert_id"],
    )


def process_requests(requests: DataFrame) -> DataFrame:
    """Map each request to a push ``message`` or a ``quarantined`` row with body and bad fields."""
    validated = validate_alerts(_with_alert_id(requests))
    responses = build_push_messages(
        validated,
        keep=[*_REQUEST_COLUMNS, "alert_id", *_QUARANTINE_COLUMNS, "is_valid"],
    )
    return responses.selectExpr(
        *_REQUEST_COLUMNS,
        "alert_id",
        *(f"IF(is_valid, {column}, NULL) AS {column}" for column in _MESSAGE_COLUMNS),
        *(
            f"IF(is_valid, NULL, {column}) AS {column}"
            for column in _QUARANTINE_COLUMNS
        ),
        "IF(is_valid, 'message', 'quarantined') AS outcome",
    )


def _with_alert_id(requests: DataFrame) -> DataFrame:
    """Derive ``alert_id`` from the request ID if absent. Detector requests already include it."""
    if "alert_id" in requests.columns:
        return requests
    return requests.withColumn("alert_id", concat(lit("request-"), "request_id"))


def messages_among(answers: DataFrame) -> DataFrame:
    """Select the push messages from the output of `process_requests`."""
    return answers.filter("outcome = 'message'").select(
        *_REQUEST_COLUMNS, "alert_id", *_MESSAGE_COLUMNS
    )


def select_quarantined(answers: DataFrame) -> DataFrame:
    """Select the invalid requests from the output of `process_requests`."""
    return answers.filter("outcome = 'quarantined'").select(
        *_REQUEST_COLUMNS, *_QUARANTINE_COLUMNS
    )
