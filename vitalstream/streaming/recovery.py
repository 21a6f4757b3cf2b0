"""Recovery drill: replay retained records to verify exactly-once detection across restarts."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from vitalstream.plans.detector import Detector
from vitalstream.sources.log import read_records
from vitalstream.sources.replay import split_into_increments, write_increment
from vitalstream.sources.tables import HEARTBEAT_RECORDS
from vitalstream.storage.staging import create_scratch_folder
from vitalstream.streaming.detection import DetectionJob


class _FaultInjectingSender:
    """A no-op sender that raises an error while ``armed`` is set.

    Senders run after a batch's outputs are written but before Spark commits the batch, which is
    the worst-case point for a job to fail.
    """

    def __init__(self):
        self.armed = False
        self.tripped = False

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        if self.armed:
            self.tripped = True
            raise RuntimeError(f"Recovery drill: planned stop in batch {batch_id}")


def run_recovery_drill(
    records: DataFrame, detector: Detector, output_dir: str
) -> DataFrame:
    """Run a detector over the records in three increments, injecting a failure during the second.

    The third increment arrives while the job is down. The job then restarts from its checkpoint,
    and restarts again with no new input. Returns the final stored outcome of every record.
    """
    spark = records.sparkSession
    input_dir = create_scratch_folder(spark)
    stream = read_records(spark, input_dir)
    increments = split_into_increments(records, "record_id", 3)

    def publish_increment(index: int) -> None:
        if index < len(increments):
            write_increment(increments[index], input_dir)

    def create_job(sender: _FaultInjectingSender) -> DetectionJob:
        return DetectionJob(
            spark, f"{output_dir}/detector", detector, sender, keep_normal=True
        )

    sender = _FaultInjectingSender()
    first_run = create_job(sender)
    publish_increment(0)
    first_run.catch_up(stream)

    publish_increment(1)
    sender.armed = True
    try:
        first_run.catch_up(stream)
    except StreamingQueryException:
        if not sender.tripped:
            raise

    publish_increment(2)
    create_job(_FaultInjectingSender()).catch_up(stream)
    idle_run = create_job(_FaultInjectingSender())
    idle_run.catch_up(stream)
    return idle_run.outcomes.read().select(
        "record_id", "device_id", "outcome", "run_no"
    )


def detect_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recovery drill on the log; every record must have exactly one outcome."""
    records = HEARTBEAT_RECORDS.read(spark, data_dir)
    return run_recovery_drill(
        records, Detector.stored(spark, data_dir), create_scratch_folder(spark)
    )
