"""Monitor detector lag: backlog, throughput and batch duration."""

import json
import queue
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from vitalstream.frames import create_local_df
from vitalstream.plans.detector import Detector
from vitalstream.sources.log import read_records
from vitalstream.sources.progress import FileSourceProgress
from vitalstream.sources.replay import write_backlog
from vitalstream.sources.tables import HEARTBEAT_RECORDS
from vitalstream.storage.batch_log import BatchLog
from vitalstream.storage.staging import create_scratch_folder
from vitalstream.streaming.detection import DetectionJob
from vitalstream.streaming.runner import AVAILABLE_NOW

TRIGGER_MS = 1_000

SCHEMA = (
    "batch_no BIGINT, started_at TIMESTAMP, records BIGINT, records_done BIGINT, "
    "backlog_records BIGINT, batch_ms BIGINT, records_per_second DOUBLE, overrun_ms BIGINT, "
    "within_trigger BOOLEAN"
)


class _ProgressListener(StreamingQueryListener):
    """Queues a progress report each time the given query completes a batch."""

    def __init__(self, query: StreamingQuery):
        self._run_id = str(query.runId)
        self._queue: queue.SimpleQueue[dict] = queue.SimpleQueue()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        if str(event.progress.runId) == self._run_id:
            self._queue.put(json.loads(event.progress.json))

    def onQueryTerminated(self, event) -> None:
        pass

    def take(self, timeout: float) -> list[dict]:
        """Drain the queue, waiting up to ``timeout`` seconds for the first report."""
        try:
            first = self._queue.get(timeout=timeout)
        except queue.Empty:
            return []
        return [first, *(self._queue.get() for _ in range(self._queue.qsize()))]


class LagMonitor:
    """Records a row of metrics as soon as each batch of a running query completes.

    Kafka sources report their own lag. For a file source, pass ``progress``. The metrics are then
    derived from the query's checkpoint, so they stay correct even if the monitor missed batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        progress: FileSourceProgress | None = None,
        trigger_ms: int = TRIGGER_MS,
    ):
        self._spark = spark
        self._table = BatchLog(spark, path, SCHEMA)
        self._progress = progress
        self._trigger_ms = trigger_ms
        latest_metrics = self._table.read(*self._table.live_ids()[-1:])
        last_batch, records_done = latest_metrics.agg(
            F.max("batch_no"), F.max("records_done")
        ).first()
        self._next_batch = 0 if last_batch is None else last_batch + 1
        self._done = records_done or 0

    def follow(
        self, query: StreamingQuery, other_queries: Sequence[StreamingQuery] = ()
    ) -> None:
        """Record a newly started query's progress until it or any of ``other_queries`` stops."""

        def get_recent_reports() -> list[dict]:
            return [json.loads(progress.json) for progress in query.recentProgress]

        listener = _ProgressListener(query)
        self._spark.streams.addListener(listener)
        try:
            # The bounded recentProgress buffer covers batches that completed before the listener
            # was registered, and events it hasn't yet received at shutdown.
            self.record(get_recent_reports())
            while all(stream.isActive for stream in (query, *other_queries)):
                self.record(listener.take(timeout=0.2))
        finally:
            self._spark.streams.removeListener(listener)
            self.record(listener.take(timeout=0) + get_recent_reports())
        if error := query.exception():
            raise error

    def record(self, reports: list[dict]) -> None:
        """Store metrics from Spark's progress reports, skipping batches already recorded."""
        by_id = {r["batchId"]: r for r in reports if "addBatch" in r["durationMs"]}
        batches = [
            by_id[batch_id]
            for batch_id in sorted(by_id)
            if batch_id >= self._next_batch
        ]
        if not batches:
            return
        total_records = None
        if self._progress:
            offset = batches[-1]["sources"][0]["endOffset"]["logOffset"]
            record_count = sum(batch["sources"][0]["numInputRows"] for batch in batches)
            if batches[0]["batchId"] > self._next_batch:
                self._done = max(
                    self._done, self._progress.taken_records(offset) - record_count
                )
            total_records = (
                self._done + record_count + self._progress.waiting_records(offset)
            )
        rows = [
            tuple(self._describe(report, total_records).values()) for report in batches
        ]
        self._table.append(create_local_df(self._spark, rows, SCHEMA), self._next_batch)
        self._next_batch = batches[-1]["batchId"] + 1

    def read(self) -> DataFrame:
        return self._table.read()

    def _describe(self, report: dict, total_records: int | None) -> dict:
        (source,) = report["sources"]
        record_count = source["numInputRows"]
        batch_ms = report["durationMs"]["triggerExecution"]
        self._done += record_count
        return {
            "batch_no": report["batchId"],
            "started_at": datetime.fromisoformat(report["timestamp"]),
            "records": record_count,
            "records_done": self._done,
            "backlog_records": (
                _get_offset_lag(source)
                if total_records is None
                else total_records - self._done
            ),
            "batch_ms": batch_ms,
            "records_per_second": 1000 * record_count / max(batch_ms, 1),
            "overrun_ms": max(batch_ms - self._trigger_ms, 0),
            "within_trigger": batch_ms <= self._trigger_ms,
        }


def _get_offset_lag(source: dict) -> int | None:
    """Return a Kafka source's offset lag at the end of a batch, summed over all partitions."""
    if not source.get("latestOffset"):
        return None
    return sum(
        latest_offset - source["endOffset"].get(topic, {}).get(partition, 0)
        for topic, partitions in source["latestOffset"].items()
        for partition, latest_offset in partitions.items()
    )


def detection_lag_monitor(
    spark: SparkSession, data_dir: str, batches: int = 4
) -> DataFrame:
    """Run the detector over the whole log in size-limited batches, and return per-batch metrics."""
    scratch_dir = create_scratch_folder(spark)
    backlog_dir = f"{scratch_dir}/log"
    batch_limit = write_backlog(
        HEARTBEAT_RECORDS.read(spark, data_dir), backlog_dir, batches
    )
    job = DetectionJob(
        spark, f"{scratch_dir}/detector", Detector.stored(spark, data_dir)
    )
    progress = FileSourceProgress(spark, backlog_dir, f"{job.output}/checkpoint")
    monitor = LagMonitor(spark, f"{scratch_dir}/lag", progress)
    monitor.follow(
        job.start(read_records(spark, backlog_dir, batch_limit), trigger=AVAILABLE_NOW)
    )
    return monitor.read()
