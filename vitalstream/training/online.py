"""Keep a classifier current as diagnosed exams arrive, without retraining on all of them."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from vitalstream.models.linear import LinearModel
from vitalstream.models.scorer import predict_above
from vitalstream.models.store import read_model_metadata, save_model
from vitalstream.models.vocabulary import Vocabulary
from vitalstream.operators.metrics import write_holdout_metrics
from vitalstream.plans.detector import Detector
from vitalstream.schema import AGE, CHOLESTEROL, MAX_HR, RESTING_BP, VITALS
from vitalstream.sources.replay import split_into_increments, write_increment
from vitalstream.sources.tables import CLINIC_EXAMS
from vitalstream.storage.files import Location
from vitalstream.storage.staging import create_scratch_folder, stage
from vitalstream.storage.versioned_table import VersionedTable
from vitalstream.streaming.runner import AVAILABLE_NOW, StreamJob
from vitalstream.training.exams import usable_exams
from vitalstream.training.newton import NUM_TERMS, Objective, to_examples, minimise

# Before any exam, a change of this size in a vital (1 in the others) is expected to move the
# log-odds by about 1, either way. The intercept is left almost free.
FEATURE_SCALES = {AGE: 10, RESTING_BP: 20, CHOLESTEROL: 50, MAX_HR: 25}
INTERCEPT_PRECISION = 1e-3


@dataclass(frozen=True, eq=False)
class Belief:
    """A logistic model and how firmly the exams so far have pinned down its weights.

    The ``precision`` stands in for those exams in the next fit, as in the Laplace approximation to
    Bayesian updating. The result is close to that of one fit to all of them.
    """

    weights: np.ndarray
    precision: np.ndarray
    exams_learned: int

    @classmethod
    def untrained(cls) -> "Belief":
        firmness = (FEATURE_SCALES.get(field, 1) ** 2 for field in VITALS)
        return cls(np.zeros(NUM_TERMS), np.diag([INTERCEPT_PRECISION, *firmness]), 0)

    @classmethod
    def from_notes(cls, notes: dict) -> "Belief":
        return cls(
            np.array(notes["weights"]),
            np.array(notes["precision"]),
            notes["exams_learned"],
        )

    def as_notes(self) -> dict:
        return {name: np.asarray(value).tolist() for name, value in vars(self).items()}

    def updated(self, encoded_exams: DataFrame) -> "Belief":
        problem = Objective(folds=[0], centre=self.weights, precision=self.precision)
        ((weights, sums),) = minimise(to_examples(encoded_exams), [problem])
        return Belief(
            weights, self.precision + sums.curvature, self.exams_learned + sums.rows
        )

    def as_linear_model(self) -> LinearModel:
        return LinearModel(
            "online", float(self.weights[0]), tuple(self.weights[1:].tolist())
        )


class OnlineTrainingJob(StreamJob):
    """Updates the model with each batch's usable training exams.

    Each batch publishes a model version under ``versions``, which a detector can load.
    Only the ids of learned exams are kept, so that a copy in a later batch isn't learned again.
    """

    def __init__(self, spark: SparkSession, output: str, vocabulary: Vocabulary):
        super().__init__(spark, output)
        self._vocabulary = vocabulary
        self._versions = Location(spark, f"{output}/versions")
        self._learned = VersionedTable(
            spark, f"{output}/learned_exams", "exam_id BIGINT"
        )

    def add_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self._learned.has_reached(batch_id):
            return
        training = usable_exams(batch, self._vocabulary).filter("NOT is_holdout")
        fresh = stage(self._learned.unseen(training, ["exam_id"]))
        version = self._versions / f"{batch_id:012}"
        if not version.exists():
            belief = self.latest().updated(fresh)
            model = belief.as_linear_model()
            save_model(
                self.spark, version.path, self._vocabulary, model, belief.as_notes()
            )
        self._learned.merge(fresh, batch_id)

    def latest(self) -> Belief:
        names = self._versions.names()
        if not names:
            return Belief.untrained()
        newest = self._versions / names[-1]
        return Belief.from_notes(read_model_metadata(self.spark, newest.path)["notes"])

    def read(self) -> DataFrame:
        """The latest model, as a row of a ``linear_models`` table."""
        return self.latest().as_linear_model().as_table(self.spark)


def online_model_refresh_stream(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Let the exams arrive in batches and learn from each; then predict every usable exam."""
    output = output or create_scratch_folder(spark)
    exams = CLINIC_EXAMS.read(spark, data_dir)
    deployed = Detector.stored(spark, data_dir)
    inbox = create_scratch_folder(spark)
    job = OnlineTrainingJob(spark, output, deployed.vocabulary)
    for arrival in split_into_increments(exams, "exam_id", batches):
        write_increment(arrival, inbox)
        job.start(
            CLINIC_EXAMS.stream_from(spark, inbox), trigger=AVAILABLE_NOW
        ).awaitTermination()

    belief = job.latest()
    model = belief.as_linear_model()
    usable = usable_exams(exams, deployed.vocabulary)
    scored = {"online": model.score(usable), "deployed": deployed.scorer.score(usable)}
    write_holdout_metrics(scored, f"{output}/holdout_metrics")
    return usable.select(
        "exam_id",
        "is_holdout",
        "heart_disease",
        lit(belief.exams_learned).cast("bigint").alias("exams_learned"),
        model.probability_column().alias("probability"),
    ).withColumn("prediction", predict_above("probability", 0.5))
