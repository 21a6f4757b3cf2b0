"""Evaluate the impact of a vocabulary change on the deployed model.

Category codes are indices into a sorted list, so adding a label can shift the other codes. Unless
the model is retrained, it then silently predicts from incorrectly encoded features.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, when

from vitalstream.functions.time import utc_date
from vitalstream.models.vocabulary import Vocabulary
from vitalstream.plans.detector import Detector, is_scorable
from vitalstream.sources.tables import CLINIC_EXAMS, HEARTBEAT_RECORDS
from vitalstream.training.vocabulary import index_labels


def compare_vocabularies(
    records_df: DataFrame, detector: Detector, new_vocabulary: Vocabulary
) -> DataFrame:
    """Count the scorable readings and alerts gained and lost per day under a new vocabulary."""
    baseline_df = (
        detector.assess(records_df).withColumnRenamed("prediction", "old").drop("score")
    )
    rescored_df = detector.scorer.score(new_vocabulary.encode(baseline_df))
    conditions = {
        "scored": "old IS NOT NULL",
        "readings_gained": "old IS NULL AND new IS NOT NULL",
        "readings_lost": "old IS NOT NULL AND new IS NULL",
        "alerts": "old = 1",
        "alerts_gained": "new = 1 AND NOT old <=> 1",
        "alerts_lost": "old = 1 AND NOT new <=> 1",
    }
    return (
        rescored_df.withColumn("new", when(is_scorable(), col("prediction")))
        .groupBy(utc_date("produced_at").alias("reading_date"))
        .agg(
            *(
                count_if(expr(condition)).alias(name)
                for name, condition in conditions.items()
            )
        )
    )


def vocabulary_swap_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of refitting the vocabulary on the current exams without retraining."""
    new_vocabulary = Vocabulary(index_labels(CLINIC_EXAMS.read(spark, data_dir)))
    records_df = HEARTBEAT_RECORDS.read(spark, data_dir)
    return compare_vocabularies(
        records_df, Detector.stored(spark, data_dir), new_vocabulary
    )
