"""Follow up on failed deliveries by finding alerts to resend and push tokens to retire."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from vitalstream.delivery.alerts import dry_run_receipts
from vitalstream.delivery.clients import UNAVAILABLE, UNREGISTERED
from vitalstream.delivery.outages import NOTIFIER, get_outage_boundaries
from vitalstream.functions.time import millis_between
from vitalstream.operators.as_of import join_next, unkeyed_side
from vitalstream.operators.summaries import TIME_ORDER
from vitalstream.sources.tables import SERVICE_OUTAGES, TOKEN_CHANGES
from vitalstream.streaming.push_delivery import run_delivery_dry_run
from vitalstream.tokens.events import CHANGE_ORDER, build_token_events
from vitalstream.tokens.families import build_token_families


def plan_resends(receipts: DataFrame, outages: DataFrame) -> DataFrame:
    """Return the alerts to resend once the notifier recovers. ``resend_at`` is null until it does.

    A phone only displays its latest alert, so only the latest failed alert per device and outage
    is resent. ``stale_ms`` is the alert's age at ``resend_at``.
    """
    boundaries = get_outage_boundaries(outages.filter(col("service_name") == NOTIFIER))
    unavailable_receipts = receipts.filter(col("error_code") == UNAVAILABLE)
    last_attempts = unavailable_receipts.select("device_id", *TIME_ORDER, "called_at")
    failed_alerts = (
        join_next(
            unkeyed_side(last_attempts, "called_at", "record_id"),
            unkeyed_side(boundaries.filter("open_outages = 0"), "edge_at", "edge_no"),
            "recovery",
        )
        .groupBy("device_id", col("recovery.edge_at").alias("resend_at"))
        .agg(
            F.max(struct(*TIME_ORDER)).alias("newest"), count("*").alias("alerts_lost")
        )
    )
    return failed_alerts.select(
        "newest.record_id",
        "device_id",
        "resend_at",
        millis_between("newest.produced_at", "resend_at").alias("stale_ms"),
        "alerts_lost",
    )


def alerts_to_resend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest undelivered alert for each device and notifier outage."""
    return plan_resends(
        dry_run_receipts(spark, data_dir), SERVICE_OUTAGES.read(spark, data_dir)
    )


def find_dead_tokens(delivery_log: DataFrame, token_changes: DataFrame) -> DataFrame:
    """Return tokens whose last push, ignoring outages, the gateway rejected as unregistered.

    Tokens issued after that push and still active are excluded, since the push only preceded
    their registration. ``successor`` is the same phone's current token, if it differs.
    """
    is_unregistered = col("error_code").eqNullSafe(UNREGISTERED)
    last_push = F.max(
        struct("received_at", "request_id", is_unregistered.alias("is_refused"))
    )
    last_event = F.max(struct(*CHANGE_ORDER, "is_issued")).alias("event")
    return (
        delivery_log.filter(col("ok") | is_unregistered)
        .groupBy("token")
        .agg(
            count_if(is_unregistered).alias("refused"),
            count_if("ok").alias("delivered"),
            last_push.alias("push"),
        )
        .filter("push.is_refused")
        .join(
            build_token_events(token_changes).groupBy("token").agg(last_event),
            "token",
            "left",
        )
        .filter("(event.is_issued AND event.changed_at > push.received_at) IS NOT TRUE")
        .join(build_token_families(token_changes), "token", "left")
        .selectExpr(
            "token", "refused", "delivered", "nullif(current_token, token) AS successor"
        )
    )


def dead_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens that should no longer receive pushes, with their replacements."""
    delivery_log = run_delivery_dry_run(spark, data_dir)
    return find_dead_tokens(delivery_log, TOKEN_CHANGES.read(spark, data_dir))
