"""Dispatch the detector's outbox in a separate stream so outbound calls never block detection."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vitalstream.delivery.alerts import POST_POLICY, Outbox, AlertSender
from vitalstream.delivery.clients import ClientFactory
from vitalstream.delivery.sending import SendPolicy
from vitalstream.streaming.runner import EVERY_SECOND, StreamJob

_RATE_SOURCE_OPTIONS = {"rowsPerBatch": 1, "numPartitions": 1}


class OutboxDispatcher(StreamJob):
    """Posts the requests in an `Outbox`, and stores their receipts and pending retries.

    With ``AVAILABLE_NOW``, retries that aren't due yet are deferred to a later run.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        open_client: ClientFactory,
        policy: SendPolicy = POST_POLICY,
    ):
        super().__init__(spark, output)
        self._poster = AlertSender(spark, self.output, open_client, policy)
        self._policy = policy
        self.receipts = self._poster.receipts

    def prepare(self, rows: DataFrame) -> DataFrame:
        return Outbox.as_messages(rows)

    def add_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._poster(batch, batch_id)

    def read(self) -> DataFrame:
        return self.receipts.read()

    def start(
        self,
        stream: DataFrame,
        checkpoint: str | None = None,
        trigger: str = EVERY_SECOND,
        before_batch: Callable[[], None] | None = None,
    ) -> StreamingQuery:
        if self._policy.defers:
            # Trigger empty batches with a rate source so that retries run while the outbox is idle.
            ticks = self.spark.readStream.load(
                format="rate-micro-batch", **_RATE_SOURCE_OPTIONS
            )
            stream = stream.unionByName(
                ticks.filter("value < 0"), allowMissingColumns=True
            )
        return super().start(stream, checkpoint, trigger, before_batch)
