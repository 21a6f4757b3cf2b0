"""Scoring with a user-supplied Python model, such as a scikit-learn classifier."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from vitalstream.operators.barriers import flatten
from vitalstream.operators.features import feature_struct
from vitalstream.session import register_pickle_by_value


@dataclass(frozen=True)
class SuppliedModel:
    """Runs any picklable object with ``predict(pdf)`` on the executors, in Arrow batches.

    The pandas DataFrame has the eleven features, named by JSON key and in schema order. It is never
    empty and never contains the device token or rows with missing features. The score is the second
    column of ``predict_proba(pdf)`` if the model has that method, and the prediction otherwise.
    With ``predict_proba`` and a ``threshold``, the prediction is whether the score exceeds the
    threshold, and ``predict`` isn't called.
    """

    model: Any
    threshold: float | None = None

    def score(self, encoded_df: DataFrame) -> DataFrame:
        register_pickle_by_value()
        model, threshold = self.model, self.threshold

        @pandas_udf("score DOUBLE, prediction INT")
        def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for features in batches:
                yield _predict_batch(model, threshold, features)

        return flatten(encoded_df, predict(feature_struct()))


def _predict_batch(
    model: Any, threshold: float | None, features: pd.DataFrame
) -> pd.DataFrame:
    is_valid = np.isfinite(features.to_numpy(dtype=float)).all(axis=1)
    scores = np.full(len(features), np.nan)
    predictions = np.zeros(len(features), dtype=np.int32)
    if is_valid.any():
        pdf = features[is_valid].reset_index(drop=True)
        if hasattr(model, "predict_proba"):
            scores[is_valid] = probs = np.asarray(model.predict_proba(pdf))[:, 1]
            predictions[is_valid] = (
                model.predict(pdf) if threshold is None else probs > threshold
            )
        else:
            scores[is_valid] = predictions[is_valid] = model.predict(pdf)
    return pd.DataFrame({"score": scores, "prediction": predictions})
