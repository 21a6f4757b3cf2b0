"""Newton's method for logistic models, where Spark ML would need too many passes or a warm start.

In each pass, every task sums the gradient and Hessian of the log loss over its partition, for any
number of models at once, and Spark aggregates the partial sums. Only the totals are collected to
the driver: 158 numbers per model, regardless of the number of exams. A fit takes about six passes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_prepend, col, lit

from vitalstream.operators.features import feature_array
from vitalstream.schema import VITALS
from vitalstream.session import register_pickle_by_value

# A model is a vector holding the intercept followed by the weights of the unscaled features.
NUM_TERMS = 1 + len(VITALS)

MAX_ITERATIONS = 60

# A fit has converged when a full step would lower the mean loss by less than about this much.
TOLERANCE = 1e-9


@dataclass(frozen=True, eq=False)
class Objective:
    """The summed log loss over ``folds``, plus a quadratic penalty on the weights ``w``.

    The penalty is ``(w - centre) @ precision @ (w - centre) / 2``.
    """

    folds: Sequence[int]
    centre: np.ndarray
    precision: np.ndarray


@dataclass(frozen=True, eq=False)
class LossSums:
    """The log loss, gradient and Hessian of one model, summed over ``rows`` examples."""

    rows: int
    loss: float
    gradient: np.ndarray
    curvature: np.ndarray


def to_examples(encoded: DataFrame, fold: Column | None = None) -> DataFrame:
    """Convert encoded exams to the solver's input schema. ``fold`` defaults to 0 for all rows."""
    return encoded.select(
        array_prepend(feature_array(), 1.0).alias("terms"),
        col("heart_disease").alias("label"),
        (lit(0) if fold is None else fold).alias("fold"),
    )


def sum_losses(
    examples: DataFrame, models: Sequence[np.ndarray], folds: Sequence[Sequence[int]]
) -> list[LossSums]:
    """Compute each model's loss sums over the examples in its folds, in a single pass."""
    register_pickle_by_value()
    shape = (len(models), 2 + NUM_TERMS + NUM_TERMS**2)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            terms = batch["terms"].flatten().to_numpy().reshape(-1, NUM_TERMS)
            labels = batch["label"].to_numpy()
            fold_ids = batch["fold"].to_numpy()
            for model_sums, model, model_folds in zip(sums, models, folds):
                mask = np.isin(fold_ids, model_folds)
                model_sums += _compute_loss_sums(model, terms[mask], labels[mask])
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    cells = (
        examples.mapInArrow(sum_partition, "cell BIGINT, value DOUBLE")
        .groupBy("cell")
        .sum("value")
    )
    totals = np.zeros(shape)
    for flat_index, value in cells.collect():
        totals.flat[flat_index] = value
    return [
        LossSums(
            int(row[0]),
            row[1],
            row[2 : 2 + NUM_TERMS],
            row[2 + NUM_TERMS :].reshape(NUM_TERMS, NUM_TERMS),
        )
        for row in totals
    ]


def _compute_loss_sums(
    weights: np.ndarray, terms: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    logits = terms @ weights
    softplus = np.logaddexp(0, logits)
    probs = np.exp(logits - softplus)
    hessian = (terms.T * (probs * (1 - probs))) @ terms
    loss = np.sum(softplus - labels * logits)
    return np.concatenate(
        [[len(labels), loss], terms.T @ (probs - labels), hessian.ravel()]
    )


class _SolverState:
    """State for one objective: the best weights so far and the trial weights for the next pass."""

    def __init__(self, problem: Objective):
        self.problem = problem
        self.best = self.trial = problem.centre
        self.sums: LossSums | None = None
        self.is_done = False
        self._objective = np.inf

    def learn(self, sums: LossSums) -> None:
        """Take a Newton step from the trial, or halve the last step if the objective increased."""
        penalty_gradient = self.problem.precision @ (self.trial - self.problem.centre)
        objective_value = (
            sums.loss + penalty_gradient @ (self.trial - self.problem.centre) / 2
        )
        if objective_value > self._objective:
            self.trial = (self.best + self.trial) / 2
            return
        self.best, self.sums, self._objective = self.trial, sums, objective_value
        gradient = sums.gradient + penalty_gradient
        step = np.linalg.solve(sums.curvature + self.problem.precision, gradient)
        self.trial = self.best - step
        self.is_done = gradient @ step <= TOLERANCE * sums.rows


def minimise(
    examples: DataFrame, objectives: Sequence[Objective]
) -> list[tuple[np.ndarray, LossSums]]:
    """Minimise all objectives in shared passes, returning each one's weights and last loss sums."""
    states = [_SolverState(objective) for objective in objectives]
    for _ in range(MAX_ITERATIONS):
        active_states = [state for state in states if not state.is_done]
        if not active_states:
            return [(state.trial, state.sums) for state in states]
        trials = [state.trial for state in active_states]
        folds = [state.problem.folds for state in active_states]
        for state, sums in zip(active_states, sum_losses(examples, trials, folds)):
            state.learn(sums)
    raise ArithmeticError(f"The logistic fit did not settle in {MAX_ITERATIONS} passes")
