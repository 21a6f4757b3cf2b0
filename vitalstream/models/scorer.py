"""The classifier interface used by the detector."""

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


class Scorer(Protocol):
    """A classifier that scores encoded rows in batch or streaming DataFrames."""

    def score(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``score`` (higher means greater risk) and ``prediction`` (1 or 0).

        Rows with missing or non-finite features must not raise; their results are undefined.
        """


def predict_above(score: Column | str, threshold: float) -> Column:
    """Return 1 if the score is strictly above the threshold, else 0."""
    return ((col(score) if isinstance(score, str) else score) > threshold).cast("int")
