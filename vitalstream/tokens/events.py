"""Convert token changes into per-token issue and retirement events."""

from pyspark.sql import DataFrame

from vitalstream.operators.as_of import AsOfSide, join_previous

EVENT_SCHEMA = "token STRING, changed_at TIMESTAMP, change_id BIGINT, is_issued BOOLEAN, replaced_by STRING"

# Changes are applied in this order, regardless of arrival order.
CHANGE_ORDER = ("changed_at", "change_id")


def build_token_events(changes: DataFrame) -> DataFrame:
    """Deduplicate the changes and return one event for each token a change references.

    A change issues its new token and retires its old one. The old token's ``replaced_by`` is the
    new token, or null for a withdrawal. A change from a token to itself only issues it.
    """
    events_sql = """inline(array(
        struct(new_token AS token, true AS is_issued, CAST(NULL AS STRING) AS replaced_by),
        struct(nullif(old_token, new_token) AS token, false AS is_issued, new_token AS replaced_by)
    ))"""
    events = changes.distinct().selectExpr(*CHANGE_ORDER, events_sql)
    return events.filter("token IS NOT NULL")


def with_latest_event(left: AsOfSide, events: DataFrame) -> DataFrame:
    """Add ``event``, the latest event for each row's token at or before the row's timestamp.

    The token is active at that time if such an event exists and is an issue event.
    """
    return join_previous(left, AsOfSide(events, "token", *CHANGE_ORDER), "event")
