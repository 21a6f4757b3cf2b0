"""Helpers for starting streaming queries, and the base class for micro-batch jobs."""

import json
import logging
import time
from abc import ABC, abstractmethod
from collections import deque
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vitalstream.storage.batch_log import BatchLog
from vitalstream.storage.files import Location
from vitalstream.storage.staging import staging_scope

logger = logging.getLogger(__name__)

# A trigger is a processing-time interval, or AVAILABLE_NOW to process available input and stop.
EVERY_SECOND = "1 second"
AS_FAST_AS_POSSIBLE = "0 seconds"
AVAILABLE_NOW = "available-now"

BatchHandler = Callable[[DataFrame, int], None]


def run_stream(
    writer: DataStreamWriter, checkpoint: str, trigger: str
) -> StreamingQuery:
    """Start a query, or resume it from its checkpoint. Each query needs its own checkpoint."""
    trigger_options = (
        {"availableNow": True}
        if trigger == AVAILABLE_NOW
        else {"processingTime": trigger}
    )
    return (
        writer.trigger(**trigger_options)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def start_console_sink(
    rows: DataFrame, checkpoint: str, trigger: str
) -> StreamingQuery:
    """Print each batch to the console."""
    return run_stream(rows.writeStream.format("console"), checkpoint, trigger)


def start_parquet_sink(
    rows: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append each batch to a Parquet table, exactly once."""
    writer = (
        rows.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    return run_stream(writer, checkpoint, trigger)


def start_foreach_batch_sink(
    rows: DataFrame, handler: BatchHandler, checkpoint: str, trigger: str
) -> StreamingQuery:
    """Call ``handler(batch, batch_id)`` for each batch. An interrupted batch is replayed."""

    def handle_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with staging_scope(batch.sparkSession):
            handler(batch, batch_id)

    return run_stream(
        rows.writeStream.foreachBatch(handle_with_cleanup), checkpoint, trigger
    )


def await_any_termination(queries: Sequence[StreamingQuery]) -> None:
    """Block until one of the queries terminates, and raise its error if it failed."""
    while not any(query.awaitTermination(timeout=1) for query in queries):
        pass


class StreamJob(ABC):
    """Base class for jobs that apply each micro-batch to tables under their ``output`` folder.

    Jobs keep their state in those tables and use no watermark, so late records are never
    dropped. After a failure, Spark replays the unfinished batch with the same id, so
    ``add_batch`` must be idempotent: it must complete missing writes without repeating others.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = str(output)

    def prepare(self, rows: DataFrame) -> DataFrame:
        """Apply row-level transformations. They are planned once, as part of the stream."""
        return rows

    @abstractmethod
    def add_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one batch of prepared rows to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's main result as currently stored."""

    def start(
        self,
        stream: DataFrame,
        checkpoint: str | None = None,
        trigger: str = EVERY_SECOND,
        before_batch: Callable[[], None] | None = None,
    ) -> StreamingQuery:
        """Start or resume the job. The checkpoint is stored in the output folder by default."""
        checkpoint = checkpoint or f"{self.output}/checkpoint"
        output_claimed = False

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            nonlocal output_claimed
            if not output_claimed:
                self._claim_output(checkpoint)
                output_claimed = True
            start_time = time.monotonic()
            if before_batch:
                before_batch()
            self.add_batch(batch, batch_id)
            logger.info(
                "%s: batch %d took %.2f s",
                self.output,
                batch_id,
                time.monotonic() - start_time,
            )

        return start_foreach_batch_sink(
            self.prepare(stream), process_batch, checkpoint, trigger
        )

    def consume(
        self,
        source: BatchLog,
        stream: DataFrame | None = None,
        checkpoint: str | None = None,
        trigger: str = EVERY_SECOND,
    ) -> StreamingQuery:
        """Start the job as the only consumer of ``source`` and archive processed batches.

        Archiving keeps file listing time constant as the source grows. ``stream`` may be derived
        from the source's stream, but must not be rate limited. With ``AVAILABLE_NOW``, this call
        blocks until the job has caught up.
        """
        listings: deque[list[int]] = deque(maxlen=2)

        def archive_committed_batches() -> None:
            # Input listed in batch N is read by batch N+1, which commits before batch N+2 starts.
            source.archive(listings[0] if len(listings) == 2 else ())
            listings.append(source.live_ids())

        source.archive(())
        pending_ids = source.live_ids()
        rows = source.stream() if stream is None else stream
        if trigger != AVAILABLE_NOW:
            return self.start(rows, checkpoint, trigger, archive_committed_batches)
        query = self.start(rows, checkpoint, trigger)
        query.awaitTermination()
        source.archive(pending_ids)
        return query

    def catch_up(self, stream: DataFrame, checkpoint: str | None = None) -> DataFrame:
        """Process all available input, stop, and return the main result."""
        self.start(stream, checkpoint, AVAILABLE_NOW).awaitTermination()
        return self.read()

    def feed(self, rows: DataFrame, batch_id: int) -> None:
        """Process a static DataFrame as one batch, without starting a stream."""
        with staging_scope(self.spark):
            self.add_batch(self.prepare(rows), batch_id)

    def _claim_output(self, checkpoint: str) -> None:
        """Refuse the output of another checkpoint, where new batches would pass for replays."""
        metadata_file = Location(self.spark, checkpoint) / "metadata"
        stream_id = json.loads(metadata_file.read_text())["id"]
        owner_file = Location(self.spark, self.output) / "_stream_id"
        if not owner_file.exists():
            owner_file.create_text(stream_id)
        elif owner_file.read_text() != stream_id:
            raise RuntimeError(
                f"{self.output} belongs to another checkpoint than {checkpoint}"
            )
