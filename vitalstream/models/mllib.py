"""Scoring with a fitted Spark ML classifier."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, lit, struct, when

from vitalstream.models.scorer import predict_above
from vitalstream.operators.barriers import flatten
from vitalstream.operators.features import feature_array, has_features
from vitalstream.schema import VITALS


@dataclass(frozen=True)
class SparkMLModel:
    """A Spark ML model that scores a ``features`` vector by its positive-class ``probability``."""

    model: PipelineModel

    def score(self, encoded_df: DataFrame) -> DataFrame:
        # Spark ML rejects nulls, so use a zero vector for rows with missing features.
        zeros = array_repeat(lit(0.0), len(VITALS))
        vector = array_to_vector(when(has_features(), feature_array()).otherwise(zeros))
        predictions_df = self.model.transform(encoded_df.withColumn("features", vector))
        score = struct(vector_to_array("probability")[1].alias("score"))
        scored_df = flatten(predictions_df, score).selectExpr(
            *encoded_df.columns, "score"
        )
        return scored_df.withColumn("prediction", predict_above("score", 0.5))
