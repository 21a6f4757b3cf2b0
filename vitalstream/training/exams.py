"""Prepare clinic exams for model training and evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from vitalstream.models.vocabulary import Vocabulary
from vitalstream.operators.features import has_finite_oldpeak, has_known_labels
from vitalstream.operators.readings import drop_incomplete
from vitalstream.schema import VITALS, columns_of
from vitalstream.sources.tables import CLINIC_EXAMS

# Every seventh patient is held out. Splitting by patient keeps a patient's exams in the same set.
HOLDOUT_MODULUS = 7


def get_labelled_exams(exams: DataFrame) -> DataFrame:
    """Return distinct exams with a diagnosis and complete, finite vitals, adding ``is_holdout``."""
    valid_exams = drop_incomplete(exams, VITALS).filter(has_finite_oldpeak())
    return (
        valid_exams.filter("heart_disease IN (0, 1)")
        .selectExpr(
            "exam_id", "patient_id", "clinic", *columns_of(VITALS), "heart_disease"
        )
        .distinct()
        .withColumn("is_holdout", col("patient_id") % HOLDOUT_MODULUS == 0)
    )


def usable_exams(exams: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode the labelled exams, dropping those with out-of-vocabulary categories."""
    return vocabulary.encode(get_labelled_exams(exams)).filter(has_known_labels())


def load_usable_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the usable exams from ``data_dir``, encoded with the deployed vocabulary."""
    return usable_exams(
        CLINIC_EXAMS.read(spark, data_dir), Vocabulary.in_use(spark, data_dir)
    )


def has_both_classes(df: DataFrame, label_col: str = "heart_disease") -> bool:
    """Return whether the binary label column contains both 0 and 1."""
    return tuple(df.agg(F.min(label_col), F.max(label_col)).first()) == (0, 1)
