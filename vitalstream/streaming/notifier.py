"""The notifier job: write a push message for each valid alert request, and quarantine the rest."""

from pyspark.sql import DataFrame, SparkSession

from vitalstream.plans.notifier import (
    RESPONSE_SCHEMA,
    process_requests,
    messages_among,
    select_quarantined,
)
from vitalstream.storage.batch_log import BatchLog
from vitalstream.streaming.runner import StreamJob


class NotifierJob(StreamJob):
    """Appends push messages and quarantined requests to separate partitions of ``outcomes``."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.outcomes = BatchLog(
            spark, f"{output}/outcomes", RESPONSE_SCHEMA, "outcome"
        )

    def prepare(self, rows: DataFrame) -> DataFrame:
        return process_requests(rows)

    def add_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.outcomes.append(batch, batch_id)

    def read(self) -> DataFrame:
        return messages_among(self.outcomes.read())

    def quarantined(self) -> DataFrame:
        return select_quarantined(self.outcomes.read())
