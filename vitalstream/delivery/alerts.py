"""Deliver alerts from the detector to the notifier through an outbox table or by posting them."""

import dataclasses
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from vitalstream.delivery.clients import ClientFactory
from vitalstream.delivery.outages import NOTIFIER
from vitalstream.delivery.sending import MESSAGE_SCHEMA, SendPolicy, deliver
from vitalstream.delivery.stand_in import make_stub_client_factory
from vitalstream.frames import column_names
from vitalstream.functions.time import current_time_micros
from vitalstream.operators.readings import serialize_json
from vitalstream.plans.detector import detected_alerts
from vitalstream.schema import ALERT
from vitalstream.sources.replay import split_into_increments
from vitalstream.sources.tables import ALERT_REQUESTS, SERVICE_OUTAGES
from vitalstream.storage.batch_log import BatchLog
from vitalstream.storage.staging import create_scratch_folder, stage, staging_scope
from vitalstream.storage.versioned_table import VersionedTable

# An alert is posted immediately, with retries 30 seconds and five minutes after its reading.
POST_POLICY = SendPolicy(delays=(0, 30, 300), turn_seconds=0.5)
DRY_RUN_POLICY = dataclasses.replace(POST_POLICY, dry_run=True)

ALERTS_PER_WAVE = 50_000

RECEIPT_SCHEMA = (
    "record_id BIGINT, alert_id STRING, device_id STRING, produced_at TIMESTAMP, attempts INT, "
    "ok BOOLEAN, delivered_at TIMESTAMP, error_code STRING, called_at TIMESTAMP, body STRING"
)
PENDING_SCHEMA = f"{MESSAGE_SCHEMA}, attempts INT, retry_at TIMESTAMP"

_REQUEST_COLUMN_MAPPING = {
    "source_id": "request_id",
    "due_at": "received_at",
    "body": "request_body",
    "message_key": "alert_id",
}


def build_alert_messages(alerts: DataFrame) -> DataFrame:
    """Convert alerts, which must have an ``alert_id``, to messages with a 13-field JSON body."""
    return alerts.withColumn("body", serialize_json(ALERT)).selectExpr(
        "record_id AS source_id",
        "alert_id AS message_key",
        "device_id AS token",
        "body",
        "produced_at AS due_at",
    )


def post_alerts(
    messages: DataFrame, open_client: ClientFactory, policy: SendPolicy = POST_POLICY
) -> tuple[DataFrame, DataFrame]:
    """Post alert messages and return the receipts and the messages deferred to a later call.

    If the policy never defers, evaluating the receipts posts the messages, so write them only once.
    """
    results = deliver(messages, open_client, policy)
    results = stage(results) if policy.defers else results
    receipts = results.filter("retry_at IS NULL").selectExpr(
        "source_id AS record_id",
        "message_key AS alert_id",
        "token AS device_id",
        "due_at AS produced_at",
        "attempts",
        "ok",
        "IF(ok, called_at, NULL) AS delivered_at",
        "error_code",
        "called_at",
        "body",
    )
    return receipts, results.filter(lit(policy.defers) & col("retry_at").isNotNull())


def posted_requests(receipts: DataFrame) -> DataFrame:
    """Convert successful delivery receipts to the requests the notifier received."""
    return receipts.filter("ok").selectExpr(
        "record_id AS request_id",
        "delivered_at AS received_at",
        "body AS request_body",
        "alert_id",
    )


class Outbox:
    """A sender that appends alerts to a request table for a downstream stage to consume."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{ALERT_REQUESTS.schema}, alert_id STRING, token STRING"
        self.requests = BatchLog(spark, path, schema)

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        self.requests.append(
            messages.withColumnsRenamed(_REQUEST_COLUMN_MAPPING), batch_id
        )

    @staticmethod
    def as_messages(requests: DataFrame) -> DataFrame:
        """Convert outbox rows back to alert messages."""
        inverse_mapping = {
            request_col: message_col
            for message_col, request_col in _REQUEST_COLUMN_MAPPING.items()
        }
        return requests.withColumnsRenamed(inverse_mapping).select(
            column_names(MESSAGE_SCHEMA)
        )


class AlertSender:
    """Posts batches of alerts and stores their ``receipts``, skipping batches that have them.

    An alert awaiting retry is stored in the ``pending`` table, and later alerts for the same device
    queue behind it. Pending alerts are included in every subsequent batch, even after a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        open_client: ClientFactory,
        policy: SendPolicy = POST_POLICY,
    ):
        self.receipts = BatchLog(spark, f"{output_dir}/receipts", RECEIPT_SCHEMA)
        self.pending = VersionedTable(spark, f"{output_dir}/pending", PENDING_SCHEMA)
        self._open_client = open_client
        self._policy = policy

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        if self.pending.has_reached(batch_id):
            return
        next_retry = self.pending.properties.get("next_retry")
        queue = messages.selectExpr("*", "0 AS attempts", "timestamp(NULL) AS retry_at")
        queue = queue if next_retry is None else queue.unionByName(self.pending.read())
        if self.receipts.has(batch_id):
            # The previous run stopped between the two writes. Alerts with no receipt stay pending.
            completed_keys = self.receipts.read(batch_id).selectExpr(
                "alert_id AS message_key"
            )
            deferred = queue.join(completed_keys, "message_key", "left_anti")
        elif (
            next_retry is None or next_retry > current_time_micros()
        ) and messages.isEmpty():
            return
        else:
            receipts, deferred = post_alerts(queue, self._open_client, self._policy)
            self.receipts.append(receipts, batch_id)
        (earliest_retry,) = deferred.selectExpr(
            "min(nvl(unix_micros(retry_at), 0))"
        ).first()
        if earliest_retry is not None or next_retry is not None:
            self.pending.replace(
                self.pending.partitions(),
                deferred,
                batch_id,
                {"next_retry": earliest_retry},
            )


def post_backlog(
    messages: DataFrame, sender: AlertSender, per_wave: int = ALERTS_PER_WAVE
) -> None:
    """Post a backlog oldest first, with about ``per_wave`` alerts of the busiest device per batch.

    Preserving order requires a single task to send all of a device's alerts. Batching keeps that
    task short, which limits duplicate sends after an executor is lost. Alerts that already have a
    receipt are skipped, so an interrupted run is safe to rerun.
    """
    completed_keys = sender.receipts.read().selectExpr("alert_id AS message_key")
    unsent = messages.join(completed_keys, "message_key", "left_anti")
    with staging_scope(messages.sparkSession):
        backlog = stage(unsent.withColumn("_due", unix_micros("due_at")))
        (max_per_device,) = backlog.groupBy("token").count().agg(F.max("count")).first()
        num_batches = math.ceil((max_per_device or 0) / per_wave)
        batches = (
            split_into_increments(backlog, "_due", num_batches)
            if num_batches > 1
            else [backlog]
        )
        for batch_id, batch_df in enumerate(
            batches, start=sender.receipts.next_batch_id()
        ):
            sender(batch_df.drop("_due"), batch_id)


def dry_run_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post the log's alerts to a stub notifier and return the stored receipts."""
    client_factory = make_stub_client_factory(
        NOTIFIER, SERVICE_OUTAGES.read(spark, data_dir)
    )
    sender = AlertSender(
        spark, create_scratch_folder(spark), client_factory, DRY_RUN_POLICY
    )
    post_backlog(build_alert_messages(detected_alerts(spark, data_dir)), sender)
    return sender.receipts.read()


def post_alerts_with_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert's simulated delivery outcome, given the notifier's recorded outages."""
    return dry_run_receipts(spark, data_dir).drop("produced_at", "called_at", "body")
