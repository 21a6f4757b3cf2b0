"""Run a candidate model in shadow mode: it scores live readings but never raises alerts."""

from pyspark.sql import DataFrame, SparkSession

from vitalstream.models.linear import CANDIDATE_MODEL, load_stored_model
from vitalstream.models.scorer import Scorer
from vitalstream.plans.detector import ALERT_SCHEMA, Detector, select_alerts
from vitalstream.sources.tables import HEARTBEAT_RECORDS
from vitalstream.storage.batch_log import BatchLog
from vitalstream.storage.staging import cached, create_scratch_folder
from vitalstream.streaming.runner import StreamJob

DISAGREEMENT_SCHEMA = (
    "record_id BIGINT, device_id STRING, standard_score DOUBLE, candidate_score DOUBLE, "
    "difference STRING"
)


class ShadowModelJob(StreamJob):
    """Writes the deployed model's ``alerts`` and the candidate's ``disagreements`` with it.

    Each record is parsed and encoded once, so both models see the same features.
    """

    def __init__(
        self, spark: SparkSession, output: str, detector: Detector, candidate: Scorer
    ):
        super().__init__(spark, output)
        self.alerts = BatchLog(spark, f"{output}/alerts", ALERT_SCHEMA)
        self.disagreements = BatchLog(
            spark, f"{output}/disagreements", DISAGREEMENT_SCHEMA
        )
        self._detector = detector
        self._candidate = candidate

    def prepare(self, rows: DataFrame) -> DataFrame:
        candidate_scored = Detector(self._detector.vocabulary, self._candidate).score(
            rows
        )
        candidate_scored = candidate_scored.drop(
            "record_key", "record_value", "text"
        ).withColumnsRenamed(
            {"score": "candidate_score", "prediction": "candidate_prediction"}
        )
        scored = self._detector.scorer.score(candidate_scored)
        return scored.filter("prediction = 1 OR candidate_prediction = 1")

    def add_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.alerts.append(select_alerts(batch), batch_id)
            disagreements = batch.filter(
                "prediction <> candidate_prediction"
            ).selectExpr(
                "*",
                "score AS standard_score",
                "IF(prediction = 1, 'lost_alert', 'new_alert') AS difference",
            )
            self.disagreements.append(disagreements, batch_id)

    def read(self) -> DataFrame:
        return self.disagreements.read()


def shadow_model_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log through the deployed and candidate models and return their disagreements."""
    candidate = load_stored_model(spark, data_dir, CANDIDATE_MODEL)
    job = ShadowModelJob(
        spark, create_scratch_folder(spark), Detector.stored(spark, data_dir), candidate
    )
    return job.catch_up(HEARTBEAT_RECORDS.stream(spark, data_dir))
