"""Regularised logistic models for the linear scorer, and the choice of their penalty."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from statistics import fmean

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
)

from vitalstream.frames import create_empty_df, create_local_df
from vitalstream.models.linear import LinearModel
from vitalstream.models.store import save_model
from vitalstream.models.vocabulary import Vocabulary
from vitalstream.operators.features import feature_sql
from vitalstream.schema import VITALS
from vitalstream.sources.tables import CLINIC_EXAMS
from vitalstream.storage.staging import create_scratch_folder, stage
from vitalstream.training.exams import has_both_classes, usable_exams
from vitalstream.training.newton import (
    NUM_TERMS,
    Objective,
    to_examples,
    minimise,
    sum_losses,
)
from vitalstream.training.scaling import Scaling

DEFAULT_PENALTY = 0.01
PENALTY_GRID = (0.0001, 0.001, 0.01, 0.1, 1.0)
NUM_FOLDS = 5

WEIGHT_SCHEMA = "term STRING, standard_weight DOUBLE, raw_weight DOUBLE"
FOLD_SCHEMA = (
    "penalty DOUBLE, fold_no INT, exams BIGINT, log_loss DOUBLE, is_best BOOLEAN"
)

_FEATURE_EXPRS = [feature_sql(field) for field in VITALS]


@dataclass(frozen=True, eq=False)
class LogisticFit:
    """One model, intercept first, stated for standardised features and for the features as read."""

    standard: np.ndarray
    raw: np.ndarray

    def as_linear_model(self, name: str) -> LinearModel:
        return LinearModel(name, float(self.raw[0]), tuple(self.raw[1:].tolist()))


@dataclass(frozen=True)
class FoldLoss:
    """The mean log loss on one fold, of the model fitted to the other folds with one penalty."""

    penalty: float
    fold_no: int
    exams: int
    log_loss: float


def fit_logistic(training: DataFrame, penalty: float = DEFAULT_PENALTY) -> LogisticFit:
    """Minimise the mean log loss plus ``penalty / 2`` times the squared standardised weights."""
    scaling = Scaling.from_row(training.agg(Scaling.aggregate(_FEATURE_EXPRS)).first())
    examples = training.select(
        array_to_vector(scaling.standardise(_FEATURE_EXPRS)).alias("features"),
        "heart_disease",
    )
    estimator = LogisticRegression(labelCol="heart_disease", regParam=penalty, tol=1e-9)
    model = estimator.fit(examples)
    weights = model.coefficients.toArray()
    raw_weights = weights * scaling.factor
    return LogisticFit(
        standard=np.array([model.intercept, *weights]),
        raw=np.array([model.intercept - raw_weights @ scaling.mean, *raw_weights]),
    )


def cross_validate(
    training: DataFrame,
    penalties: Sequence[float] = PENALTY_GRID,
    folds: int = NUM_FOLDS,
) -> list[FoldLoss]:
    """Cross-validate the model of `fit_logistic`, keeping each patient in one fold.

    All models are fitted in the same few passes. Standardising is folded into the penalty: that on
    a standardised weight equals one on the raw weight, times the feature's variance.
    """
    fold = pmod("patient_id", lit(folds)).cast("int")
    others = array_except(sequence(lit(0), lit(folds - 1)), array(fold))
    per_left_out = (
        training.withColumn("left_out", explode(others))
        .groupBy("left_out")
        .agg(
            Scaling.aggregate(_FEATURE_EXPRS),
            count("*").alias("exams"),
            expr("min(heart_disease) < max(heart_disease) AS has_both_labels"),
        )
    )
    problems = {
        (penalty, rest.left_out): Objective(
            folds=[other for other in range(folds) if other != rest.left_out],
            centre=np.zeros(NUM_TERMS),
            precision=_build_ridge_penalty(
                Scaling.from_row(rest), rest.exams * penalty
            ),
        )
        for rest in per_left_out.filter("has_both_labels").collect()
        for penalty in penalties
    }
    if not problems:
        return []
    examples = to_examples(training, fold)
    models = [model for model, _ in minimise(examples, list(problems.values()))]
    tested = sum_losses(examples, models, [[left_out] for _, left_out in problems])
    return [
        FoldLoss(penalty, left_out, sums.rows, float(sums.loss / sums.rows))
        for (penalty, left_out), sums in zip(problems, tested)
        if sums.rows
    ]


def _build_ridge_penalty(scaling: Scaling, strength: float) -> np.ndarray:
    """The intercept is free. It can stand in for a constant feature, so any penalty zeroes that."""
    variance = np.where(scaling.stddev > 0, scaling.stddev**2, 1 + scaling.mean**2)
    return np.diag([0, *(strength * variance)])


def select_best_penalty(losses: Sequence[FoldLoss]) -> float:
    """The penalty with the lowest plain mean of its folds' losses; the larger one in a tie."""

    def mean_loss(penalty: float) -> float:
        return fmean(loss.log_loss for loss in losses if loss.penalty == penalty)

    return min(sorted({loss.penalty for loss in losses}, reverse=True), key=mean_loss)


def _load_training_exams(
    spark: SparkSession, data_dir: str
) -> tuple[Vocabulary, DataFrame]:
    vocabulary = Vocabulary.in_use(spark, data_dir)
    usable = usable_exams(CLINIC_EXAMS.read(spark, data_dir), vocabulary)
    return vocabulary, stage(usable.filter("NOT is_holdout"))


def fit_logistic_weights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a logistic model to the training exams, publish it, and list its weights."""
    vocabulary, training = _load_training_exams(spark, data_dir)
    if not has_both_classes(training):
        return create_empty_df(spark, WEIGHT_SCHEMA)
    fit = fit_logistic(training)
    path = f"{output or create_scratch_folder(spark)}/model"
    save_model(spark, path, vocabulary, fit.as_linear_model("logistic"))
    terms = ["intercept", *(field.key for field in VITALS)]
    return create_local_df(spark, zip(terms, fit.standard, fit.raw), WEIGHT_SCHEMA)


def cross_validate_penalty(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare five penalties on five folds, and publish the model refitted with the best one."""
    vocabulary, training = _load_training_exams(spark, data_dir)
    losses = cross_validate(training)
    if not losses:
        return create_empty_df(spark, FOLD_SCHEMA)
    best = select_best_penalty(losses)
    refitted = fit_logistic(training, best).as_linear_model("cross_validated")
    save_model(
        spark, f"{output or create_scratch_folder(spark)}/model", vocabulary, refitted
    )
    rows = ((*astuple(loss), loss.penalty == best) for loss in losses)
    return create_local_df(spark, rows, FOLD_SCHEMA)
