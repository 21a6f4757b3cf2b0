"""Linear classifiers, stored as table rows and evaluated as a single column expression."""

import math
from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import exp, explode, expr, lit, timestamp_micros

from vitalstream.frames import collect_bounded
from vitalstream.functions.literals import typed_literal
from vitalstream.models.scorer import predict_above
from vitalstream.operators.features import feature_sql
from vitalstream.schema import VITALS
from vitalstream.sources.tables import LINEAR_MODELS

DEPLOYED_MODEL = "standard"
CANDIDATE_MODEL = "candidate"

MAX_MODELS = 10_000


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per vital, in schema order. Predicts 1 if the score exceeds 0."""

    name: str
    intercept: float
    weights: tuple[float, ...]
    rollout_micros: int | None = None

    def __post_init__(self):
        coefficients = (self.intercept, *self.weights)
        if len(self.weights) != len(VITALS) or not all(
            map(math.isfinite, coefficients)
        ):
            raise ValueError(
                f"Model {self.name!r} needs {len(VITALS)} weights, all finite"
            )

    def score_column(self) -> Column:
        terms = (
            f"{float(w)}D * {feature_sql(f)}" for w, f in zip(self.weights, VITALS)
        )
        return expr(" + ".join([f"{float(self.intercept)}D", *terms]))

    def probability_column(self) -> Column:
        """Convert the score from log-odds to a probability."""
        return 1 / (1 + exp(-self.score_column()))

    def score(self, encoded_df: DataFrame) -> DataFrame:
        scored_df = encoded_df.withColumn("score", self.score_column())
        return scored_df.withColumn("prediction", predict_above("score", 0))

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a single-row ``linear_models`` DataFrame."""
        return spark.range(1, numPartitions=1).select(
            lit(self.name).alias("model_name"),
            timestamp_micros(lit(self.rollout_micros).cast("bigint")).alias(
                "rollout_at"
            ),
            lit(float(self.intercept)).alias("intercept"),
            *(
                lit(float(w)).alias(f"w_{f.column}")
                for w, f in zip(self.weights, VITALS)
            ),
        )


def models_to_array(models: Iterable[LinearModel]) -> Column:
    """Convert models to a literal array of structs that a query can index or explode."""
    fields = "name: STRING, intercept: DOUBLE, weights: ARRAY<DOUBLE>, rollout_micros: BIGINT"
    return typed_literal(
        [asdict(model) for model in models], f"ARRAY<STRUCT<{fields}>>"
    )


def score_with_models(encoded_df: DataFrame, models: Column) -> DataFrame:
    """Score each row with every model in a `models_to_array` column.

    Returns one row per input row and model, with the model name, score and prediction.
    """
    terms = (f"_model.weights[{i}] * {feature_sql(f)}" for i, f in enumerate(VITALS))
    return (
        encoded_df.withColumn("_model", explode(models))
        .selectExpr(
            "* EXCEPT (_model)",
            "_model.name AS model_name",
            f"_model.intercept + {' + '.join(terms)} AS score",
        )
        .withColumn("prediction", predict_above("score", 0))
    )


def load_linear_models(spark: SparkSession, path: str) -> dict[str, LinearModel]:
    """Load all models from a ``linear_models`` table, keyed by name."""
    models_df = LINEAR_MODELS.read_from(spark, path).selectExpr(
        "model_name",
        "unix_micros(rollout_at)",
        "intercept",
        *(f"w_{f.column}" for f in VITALS),
    )
    return {
        name: LinearModel(name, intercept, tuple(weights), rollout)
        for name, rollout, intercept, *weights in collect_bounded(
            models_df, MAX_MODELS, "models"
        )
    }


def load_stored_models(spark: SparkSession, data_dir: str) -> dict[str, LinearModel]:
    """Load all linear models from a data directory, keyed by name."""
    return load_linear_models(spark, LINEAR_MODELS.path_in(data_dir))


def load_stored_model(
    spark: SparkSession, data_dir: str, name: str = DEPLOYED_MODEL
) -> LinearModel:
    """Load the named linear model from a data directory."""
    models = load_stored_models(spark, data_dir)
    if name not in models:
        raise ValueError(
            f"No model is named {name!r}; choose from {', '.join(sorted(models))}"
        )
    return models[name]
