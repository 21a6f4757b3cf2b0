"""Detect anomalous readings by their Mahalanobis distance from the vitals of healthy patients."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from vitalstream.frames import create_empty_df, create_local_df
from vitalstream.models.vocabulary import Vocabulary
from vitalstream.operators.features import feature_sql
from vitalstream.plans.detector import encode_log, is_scorable
from vitalstream.schema import AGE, CHOLESTEROL, MAX_HR, OLDPEAK, RESTING_BP
from vitalstream.sources.tables import CLINIC_EXAMS, HEARTBEAT_RECORDS
from vitalstream.storage.staging import create_scratch_folder
from vitalstream.training.exams import usable_exams
from vitalstream.training.scaling import Scaling

DISTANCE_FIELDS = (AGE, RESTING_BP, CHOLESTEROL, MAX_HR, OLDPEAK)

# Chi-squared critical value for 5 degrees of freedom at p = 0.001; assumes normal features.
SQUARED_DISTANCE_THRESHOLD = 20.5

# A correlation matrix eigenvalue below this means the vitals are linearly dependent.
SINGULARITY_TOLERANCE = 1e-12

DISTRIBUTION_SCHEMA = "feature STRING, mean DOUBLE, covariance ARRAY<DOUBLE>"
DISTANCE_SCHEMA = (
    "record_id BIGINT, device_id STRING, squared_distance DOUBLE, is_unusual BOOLEAN"
)

_FEATURE_EXPRS = [feature_sql(field) for field in DISTANCE_FIELDS]


@dataclass(frozen=True, eq=False)
class HealthyShape:
    """The mean vector and sample covariance matrix of five vitals."""

    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def fit(cls, exams: DataFrame) -> "HealthyShape | None":
        """Fit on healthy exams. Return None if there are too few or the covariance is singular."""
        covariance_sql = ", ".join(
            f"covar_samp({a}, {b})" for a in _FEATURE_EXPRS for b in _FEATURE_EXPRS
        )
        stats = (
            exams.filter("heart_disease = 0")
            .agg(
                count("*").alias("exams"),
                Scaling.aggregate(_FEATURE_EXPRS),
                expr(f"array({covariance_sql})").alias("pairs"),
            )
            .first()
        )
        if stats.exams <= len(DISTANCE_FIELDS):
            return None
        scaling = Scaling.from_row(stats)
        covariance = np.reshape(
            stats.pairs, (len(DISTANCE_FIELDS), len(DISTANCE_FIELDS))
        )
        correlation = covariance * np.outer(scaling.factor, scaling.factor)
        if np.linalg.eigvalsh(correlation).min() < SINGULARITY_TOLERANCE:
            return None
        return cls(scaling.mean, covariance)

    def as_table(self, spark: SparkSession) -> DataFrame:
        feature_names = (field.key for field in DISTANCE_FIELDS)
        return create_local_df(
            spark, zip(feature_names, self.mean, self.covariance), DISTRIBUTION_SCHEMA
        )

    def squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance, as a sum of squares so it is never negative."""
        whitening = np.linalg.inv(np.linalg.cholesky(self.covariance))
        centred = [
            f"({feature} - {mean}D)" for feature, mean in zip(_FEATURE_EXPRS, self.mean)
        ]
        whitened = (
            " + ".join(f"{w}D * {x}" for w, x in zip(row, centred)) for row in whitening
        )
        return expr(" + ".join(f"pow({component}, 2)" for component in whitened))


def vitals_anomaly_distances(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the distribution of healthy exams, and score the log's readings against it."""
    vocabulary = Vocabulary.in_use(spark, data_dir)
    distribution = HealthyShape.fit(
        usable_exams(CLINIC_EXAMS.read(spark, data_dir), vocabulary)
    )
    if distribution is None:
        return create_empty_df(spark, DISTANCE_SCHEMA)
    distribution.as_table(spark).write.parquet(
        f"{output or create_scratch_folder(spark)}/healthy_shape"
    )
    readings = encode_log(HEARTBEAT_RECORDS.read(spark, data_dir), vocabulary).filter(
        is_scorable()
    )
    return readings.select(
        "record_id",
        "device_id",
        distribution.squared_distance().alias("squared_distance"),
    ).withColumn("is_unusual", col("squared_distance") > SQUARED_DISTANCE_THRESHOLD)
