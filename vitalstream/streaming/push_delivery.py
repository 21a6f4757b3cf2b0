"""Send push messages to the gateway, and record the results in a delivery log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json

from vitalstream.delivery.clients import ClientFactory
from vitalstream.delivery.outages import GATEWAY
from vitalstream.delivery.sending import SendPolicy, deliver
from vitalstream.delivery.stand_in import make_stub_client_factory
from vitalstream.operators.as_of import AsOfSide
from vitalstream.plans.notifier import notify
from vitalstream.sources.tables import ALERT_REQUESTS, SERVICE_OUTAGES, TOKEN_CHANGES
from vitalstream.storage.batch_log import BatchLog
from vitalstream.storage.staging import create_scratch_folder, stage, write_table
from vitalstream.streaming.runner import StreamJob
from vitalstream.tokens.events import build_token_events, with_latest_event

# One attempt per push. Gateways don't guarantee ordering, so any task may send for any token.
PUSH_POLICY = SendPolicy(in_order=False)

LOG_SCHEMA = (
    "request_id BIGINT, token STRING, ok BOOLEAN, error_code STRING, gateway_message_id STRING, "
    "received_at TIMESTAMP, alert_id STRING"
)


def build_gateway_messages(pushes: DataFrame) -> DataFrame:
    """Build gateway messages with the token, notification and data serialized as a JSON body."""
    body = struct("token", struct("title", "body").alias("notification"), "data")
    return pushes.select(
        col("request_id").alias("source_id"),
        col("alert_id").alias("message_key"),
        "token",
        to_json(body).alias("body"),
        col("received_at").alias("due_at"),
    )


def send_push(
    messages: DataFrame, open_client: ClientFactory, policy: SendPolicy = PUSH_POLICY
) -> DataFrame:
    """Return one delivery log row per gateway message.

    Evaluating the result sends the messages, so write it only once.
    """
    if policy.defers:
        raise ValueError(
            "Pushes aren't kept for later attempts, so their delays must be 0"
        )
    return deliver(messages, open_client, policy).selectExpr(
        "source_id AS request_id",
        "token",
        "ok",
        "error_code",
        "reply_id AS gateway_message_id",
        "due_at AS received_at",
        "message_key AS alert_id",
    )


class PushDeliveryJob(StreamJob):
    """Sends each batch of push messages and logs the outcomes. Logged batches are never resent.

    If ``token_changes`` is given, each message is passed to the client with ``is_registered``,
    indicating whether its token was active at request time. The changes are read once, at startup.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        open_client: ClientFactory,
        policy: SendPolicy = PUSH_POLICY,
        token_changes: DataFrame | None = None,
    ):
        super().__init__(spark, output)
        self.delivery_log = BatchLog(spark, f"{output}/delivery_log", LOG_SCHEMA)
        self._open_client = open_client
        self._policy = policy
        self._events = None
        if token_changes is not None:
            path = f"{create_scratch_folder(spark)}/token_events"
            self._events = write_table(build_token_events(token_changes), path)

    def prepare(self, rows: DataFrame) -> DataFrame:
        return build_gateway_messages(rows)

    def add_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.delivery_log.has(batch_id):
            return
        if self._events is not None:
            batch = stage(batch)
            events = self._events.join(batch, "token", "left_semi")
            joined = with_latest_event(
                AsOfSide(batch, "token", "due_at", "source_id"), events
            )
            batch = joined.selectExpr(
                *batch.columns, "event.is_issued <=> true AS is_registered"
            )
        self.delivery_log.append(
            send_push(batch, self._open_client, self._policy), batch_id
        )

    def read(self) -> DataFrame:
        return self.delivery_log.read()


def build_dry_run_delivery_job(
    spark: SparkSession, output: str, data_dir: str
) -> PushDeliveryJob:
    """Build a dry-run job whose stub gateway uses the outages and active tokens in ``data_dir``."""
    return PushDeliveryJob(
        spark,
        output,
        open_client=make_stub_client_factory(
            GATEWAY, SERVICE_OUTAGES.read(spark, data_dir)
        ),
        policy=SendPolicy(dry_run=True, in_order=False),
        token_changes=TOKEN_CHANGES.read(spark, data_dir),
    )


def run_delivery_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send a push to the stub gateway for each valid alert request, and return the delivery log."""
    job = build_dry_run_delivery_job(spark, create_scratch_folder(spark), data_dir)
    return job.catch_up(notify(ALERT_REQUESTS.stream(spark, data_dir)))


def send_push_delivery_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the push outcome for each valid alert request, given the outages and active tokens."""
    return run_delivery_dry_run(spark, data_dir).drop("received_at", "alert_id")
