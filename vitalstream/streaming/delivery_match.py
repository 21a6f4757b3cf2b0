"""Join alert requests with the pushes received by phones to find undelivered alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from vitalstream.functions.time import (
    DAY,
    MINUTE,
    millis_between,
    period_index,
    explode_nearby_periods,
    add_seconds,
)
from vitalstream.operators.alerts import filter_valid_alerts
from vitalstream.operators.as_of import AsOfSide, join_next
from vitalstream.sources.tables import ALERT_REQUESTS, PHONE_MESSAGES
from vitalstream.storage.partitioning import partition_by_period
from vitalstream.storage.staging import create_scratch_folder, stage
from vitalstream.storage.time_lookup import read_time_window
from vitalstream.storage.versioned_table import VersionedTable
from vitalstream.streaming.runner import StreamJob

# Maximum delay between a request and the gateway sending its push.
MATCH_SECONDS = 10

PUSH_SCHEMA = "device_id STRING, minute BIGINT, sent_at TIMESTAMP, push_id BIGINT, shown_at TIMESTAMP"
STATUS_SCHEMA = (
    "request_id BIGINT, device_id STRING, minute BIGINT, requested_at TIMESTAMP, "
    "push STRUCT<sent_at: TIMESTAMP, push_id: BIGINT, shown_at: TIMESTAMP>"
)

_REQUEST_COLUMNS = ("request_id", "device_id", "minute", "requested_at")


def union_requests_and_pushes(
    requests: DataFrame, phone_messages: DataFrame
) -> DataFrame:
    """Union valid requests and visible pushes into one stream so they share a checkpoint."""
    valid_requests = filter_valid_alerts(requests).selectExpr(
        "request_id", "device_id", "received_at AS requested_at"
    )
    visible_pushes = phone_messages.dropna(
        subset=["device_id", "sent_at", "notification"]
    ).selectExpr("push_id", "device_id", "sent_at", "received_at AS shown_at")
    events = valid_requests.unionByName(visible_pushes, allowMissingColumns=True)
    return events.withColumn(
        "minute", period_index(coalesce("requested_at", "sent_at"), MINUTE)
    )


def match_pushes(requests: DataFrame, pushes: DataFrame) -> DataFrame:
    """Add ``push``: the first push sent to the request's device within ten seconds, or null."""
    unique_pushes = pushes.select(
        "device_id", "sent_at", "push_id", "shown_at"
    ).distinct()
    joined = join_next(
        AsOfSide(requests, "device_id", "requested_at", "request_id"),
        AsOfSide(unique_pushes, "device_id", "sent_at", "push_id"),
        "push",
    )
    is_within_window = col("push.sent_at") <= add_seconds("requested_at", MATCH_SECONDS)
    return joined.withColumn("push", when(is_within_window, col("push")))


def _keep_first_push(statuses: DataFrame) -> DataFrame:
    return statuses.groupBy(*_REQUEST_COLUMNS).agg(F.min("push").alias("push"))


class DeliveryMatchJob(StreamJob):
    """Maintains one delivery status row per request from the `union_requests_and_pushes` stream.

    Phone logs can arrive days late, which is too late for a stream-stream join. Instead, both
    sides are persisted and each batch looks up matching rows by device and minute.
    """

    def __init__(self, spark: SparkSession, output: str, period_seconds: int = DAY):
        super().__init__(spark, output)
        by_sent_at, by_requested_at = (
            partition_by_period(column, period_seconds)
            for column in ("sent_at", "requested_at")
        )
        self._pushes = VersionedTable(
            spark, f"{output}/pushes", PUSH_SCHEMA, by_sent_at
        )
        self._status = VersionedTable(
            spark,
            f"{output}/status",
            STATUS_SCHEMA,
            by_requested_at,
            combine=_keep_first_push,
        )

    def add_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self._status.has_reached(batch_id):
            return
        staged_batch = stage(batch)
        new_pushes = staged_batch.filter("push_id IS NOT NULL")
        new_requests = staged_batch.filter("request_id IS NOT NULL").select(
            *_REQUEST_COLUMNS
        )

        affected = self._near(self._status, new_pushes, "sent_at", before=MATCH_SECONDS)
        requests = new_requests.unionByName(affected.select(*_REQUEST_COLUMNS))
        pushes = self._near(
            self._pushes, new_requests, "requested_at", after=MATCH_SECONDS
        )
        pushes = pushes.unionByName(new_pushes.select(*pushes.columns))
        self._pushes.merge(new_pushes, batch_id)
        self._status.merge(match_pushes(requests, pushes), batch_id)

    def read(self) -> DataFrame:
        return self._status.read().select(
            "request_id",
            "device_id",
            "push.push_id",
            millis_between("requested_at", "push.shown_at").alias("latency_ms"),
            col("push").isNotNull().alias("reached"),
        )

    def _near(
        self, table: VersionedTable, rows: DataFrame, time_column: str, **bounds: int
    ) -> DataFrame:
        """Look up ``rows`` in ``table`` by device and the minutes their time windows overlap."""
        lookup_keys = rows.select(
            "device_id",
            explode_nearby_periods(time_column, MINUTE, **bounds).alias("minute"),
        )
        return read_time_window(table, rows, time_column, lookup_keys, **bounds)


def alert_delivery_match_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream requests and phone messages, and return the delivery status of each request."""
    events = union_requests_and_pushes(
        ALERT_REQUESTS.stream(spark, data_dir), PHONE_MESSAGES.stream(spark, data_dir)
    )
    return DeliveryMatchJob(spark, create_scratch_folder(spark)).catch_up(events)
