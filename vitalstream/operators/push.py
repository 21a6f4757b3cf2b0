"""Build push messages and apply the defaults that a phone uses to display them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from vitalstream.schema import ALERT

# Title and body of every alert push notification.
PUSH_TITLE = "Heart rate alert"
PUSH_BODY = "Emergency!!!"

# Defaults that a phone displays when the title or body is missing.
FALLBACK_TITLE = "Heart Attack Alert"
FALLBACK_BODY = "Immediate medical attention required!"

PUSH_SCHEMA = "token STRING, title STRING, body STRING, data MAP<STRING, STRING>"


def stringify_payload() -> Column:
    """Build a string map of the 13 alert fields by JSON key; push data accepts only strings."""
    entries = (f"'{field.key}', CAST({field.column} AS STRING)" for field in ALERT)
    return expr(f"map({', '.join(entries)})")


def build_push_messages(
    alerts: DataFrame,
    keep: Sequence[str] = (),
    title: str = PUSH_TITLE,
    body: str = PUSH_BODY,
) -> DataFrame:
    """Build one push message per alert, addressed to the device that sent the reading."""
    return alerts.select(
        *keep,
        col("device_id").alias("token"),
        lit(title).alias("title"),
        lit(body).alias("body"),
        stringify_payload().alias("data"),
    )


def flatten_push_data(messages: DataFrame) -> DataFrame:
    """Flatten the ``data`` map into one ``data_``-prefixed column per alert field."""
    entries = (f"data['{field.key}'] AS data_{field.column}" for field in ALERT)
    return messages.selectExpr("*", *entries).drop("data")


def apply_notification_defaults(messages: DataFrame) -> DataFrame:
    """Drop silent messages and add the displayed ``title`` and ``body``, with defaults for nulls."""
    return messages.filter(col("notification").isNotNull()).withColumns(
        {
            "title": coalesce("notification.title", lit(FALLBACK_TITLE)),
            "body": coalesce("notification.body", lit(FALLBACK_BODY)),
        }
    )
