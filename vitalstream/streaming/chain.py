"""End-to-end streaming pipeline, from raw device messages to push gateway calls."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from vitalstream.delivery.alerts import DRY_RUN_POLICY, Outbox, posted_requests
from vitalstream.delivery.outages import NOTIFIER
from vitalstream.delivery.stand_in import make_stub_client_factory
from vitalstream.operators.push import flatten_push_data
from vitalstream.plans.detector import Detector
from vitalstream.plans.notifier import messages_among
from vitalstream.sources.tables import DEVICE_MESSAGES, SERVICE_OUTAGES
from vitalstream.storage.batch_log import BatchLog
from vitalstream.storage.staging import create_scratch_folder
from vitalstream.streaming.bridge import Bridge
from vitalstream.streaming.detection import DetectionJob
from vitalstream.streaming.notifier import NotifierJob
from vitalstream.streaming.posting import OutboxDispatcher
from vitalstream.streaming.push_delivery import (
    PushDeliveryJob,
    build_dry_run_delivery_job,
)
from vitalstream.streaming.runner import (
    AVAILABLE_NOW,
    EVERY_SECOND,
    StreamJob,
    await_any_termination,
)


class _PipelineStage(NamedTuple):
    """A streaming job, its source table, and an optional transform applied to its input."""

    job: StreamJob
    source: BatchLog
    adapt: Callable[[DataFrame], DataFrame] | None = None


class StreamingPipeline:
    """Runs the bridge, detector and notifier as streams with separate outputs and checkpoints.

    Each stage reads the upstream stage's output table, so one that lags or restarts doesn't block
    the others. Message IDs and ``alert_id`` values are preserved end to end.

    With ``sending``, push messages are delivered to a gateway. With ``posting``, the notifier
    receives only successfully posted alerts, timestamped when they were posted. Stages archive
    consumed batches to keep latency stable; ``keep_batches`` leaves them for other consumers.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        detector: Detector,
        posting: OutboxDispatcher | None = None,
        sending: PushDeliveryJob | None = None,
        keep_normal: bool = False,
        keep_batches: bool = False,
    ):
        self.outbox = Outbox(spark, f"{output}/detector/outbox")
        self.bridge = Bridge(spark, f"{output}/bridge")
        self.detection = DetectionJob(
            spark, f"{output}/detector", detector, self.outbox, keep_normal
        )
        self.notifier = NotifierJob(spark, f"{output}/notifier")
        self.posting, self.sending = posting, sending
        self._keep_batches = keep_batches

    def run(self, messages: DataFrame, trigger: str = EVERY_SECOND) -> None:
        """Run until a stage stops or fails; with ``AVAILABLE_NOW``, until all have caught up."""
        with self.running(messages, trigger) as queries:
            await_any_termination(queries)

    @contextmanager
    def running(
        self, messages: DataFrame, trigger: str = EVERY_SECOND
    ) -> Iterator[list[StreamingQuery]]:
        """Start all stages and stop them on exit. With ``AVAILABLE_NOW``, they run sequentially."""
        with ExitStack() as stack:
            queries = []
            for query in self._start_stages(messages, trigger):
                queries.append(query)
                stack.callback(query.stop)
                if trigger == AVAILABLE_NOW:
                    query.awaitTermination()
            yield queries

    def trace(self) -> DataFrame:
        """Return the current outcome of each message. Requires both ``posting`` and ``sending``.

        An alert that is still in flight has the outcome ``alert``.
        """
        quarantined = self.bridge.quarantined().selectExpr(
            "message_id", "'rejected' AS outcome"
        )
        detections = self.detection.outcomes.read().selectExpr(
            "record_id AS message_id", "device_id AS token", "outcome", "alert_id"
        )
        posts = self.posting.read().selectExpr(
            "alert_id", "ok", "delivered_at AS posted_at"
        )
        pushes = self.sending.read().selectExpr(
            "alert_id", "nvl(error_code, 'sent') AS answer"
        )
        alerts = (
            detections.filter("outcome = 'alert'")
            .join(posts, "alert_id", "left")
            .join(pushes, "alert_id", "left")
            .withColumn(
                "outcome", expr("IF(NOT ok, 'not_posted', nvl(answer, outcome))")
            )
        )
        non_alerts = detections.filter("outcome <> 'alert'").unionByName(
            quarantined, True
        )
        outcomes = alerts.unionByName(non_alerts, allowMissingColumns=True)
        return outcomes.select(
            "message_id", "token", "outcome", "posted_at", "alert_id"
        )

    def _start_stages(
        self, messages: DataFrame, trigger: str
    ) -> Iterator[StreamingQuery]:
        yield self.bridge.start(messages, trigger=trigger)
        for job, source, transform in self._links():
            stream = transform(source.stream()) if transform else source.stream()
            if self._keep_batches:
                yield job.start(stream, trigger=trigger)
            else:
                yield job.consume(source, stream, trigger=trigger)

    def _links(self) -> Iterator[_PipelineStage]:
        yield _PipelineStage(self.detection, self.bridge.log)
        if self.posting:
            yield _PipelineStage(self.posting, self.outbox.requests)
            yield _PipelineStage(self.notifier, self.posting.receipts, posted_requests)
        else:
            yield _PipelineStage(self.notifier, self.outbox.requests)
        if self.sending:
            yield _PipelineStage(self.sending, self.notifier.outcomes, messages_among)


def device_to_push_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the captured device messages through the pipeline and return the push messages."""
    pipeline = StreamingPipeline(
        spark, create_scratch_folder(spark), Detector.stored(spark, data_dir)
    )
    pipeline.run(DEVICE_MESSAGES.stream(spark, data_dir), AVAILABLE_NOW)
    messages = pipeline.notifier.read().withColumnRenamed("request_id", "message_id")
    return flatten_push_data(messages.drop("received_at", "alert_id"))


def deliver_and_trace_messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline against notifier and gateway stubs and return each message's outcome."""
    scratch_dir = create_scratch_folder(spark)
    client_factory = make_stub_client_factory(
        NOTIFIER, SERVICE_OUTAGES.read(spark, data_dir)
    )
    pipeline = StreamingPipeline(
        spark,
        scratch_dir,
        Detector.stored(spark, data_dir),
        posting=OutboxDispatcher(
            spark, f"{scratch_dir}/posting", client_factory, DRY_RUN_POLICY
        ),
        sending=build_dry_run_delivery_job(spark, f"{scratch_dir}/sending", data_dir),
        keep_normal=True,
    )
    pipeline.run(DEVICE_MESSAGES.stream(spark, data_dir), AVAILABLE_NOW)
    return pipeline.trace()
