"""Train the detector's classifier with Spark ML, and publish it as a model version."""

from collections.abc import Callable

from pyspark.ml import Pipeline
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vitalstream.frames import create_empty_df
from vitalstream.models.mllib import SparkMLModel
from vitalstream.models.store import save_model
from vitalstream.models.vocabulary import Vocabulary
from vitalstream.operators.features import feature_array, has_known_labels
from vitalstream.operators.metrics import write_holdout_metrics
from vitalstream.plans.detector import Detector
from vitalstream.sources.tables import CLINIC_EXAMS, HEARTBEAT_RECORDS
from vitalstream.storage.staging import create_scratch_folder, stage, write_table
from vitalstream.training.exams import has_both_classes, get_labelled_exams
from vitalstream.training.vocabulary import index_labels

# Any other pipeline from "features" and "label" to a "probability" works as well.
MODEL_FAMILIES: dict[str, Callable[[], Pipeline]] = {
    "logistic": lambda: Pipeline(stages=[LogisticRegression(regParam=0.001)]),
    "forest": lambda: Pipeline(
        stages=[
            RandomForestClassifier(
                numTrees=20, maxDepth=7, minInstancesPerNode=5, seed=0
            )
        ]
    ),
    "boosted": lambda: Pipeline(stages=[GBTClassifier(maxIter=30, maxDepth=3, seed=0)]),
}

EXAM_SCHEMA = "exam_id BIGINT, is_holdout BOOLEAN, heart_disease INT, probability DOUBLE, prediction INT"
RESCORED_SCHEMA = "origin STRING, row_id BIGINT, probability DOUBLE, prediction INT"


def train_classifier(encoded: DataFrame, pipeline: Pipeline) -> SparkMLModel:
    """Fit the pipeline to predict ``heart_disease`` from the eleven features only.

    Tree models sample rows by position within a partition. Repartitioning and sorting by
    ``exam_id`` makes the model independent of input order and upstream filters.
    """
    num_partitions = encoded.sparkSession.sparkContext.defaultParallelism
    sorted_exams = encoded.repartition(num_partitions, "exam_id").sortWithinPartitions(
        "exam_id"
    )
    examples = sorted_exams.select(
        array_to_vector(feature_array()).alias("features"),
        col("heart_disease").cast("double").alias("label"),
    )
    return SparkMLModel(pipeline.fit(examples))


def score_exams(labelled: DataFrame, detector: Detector) -> DataFrame:
    """Score and classify the labelled exams whose categories are in the detector's vocabulary."""
    return detector.scorer.score(
        detector.vocabulary.encode(labelled).filter(has_known_labels())
    )


def publish_model_version(
    labelled: DataFrame,
    vocabulary: Vocabulary,
    pipeline: Pipeline,
    deployed: Detector,
    output: str,
) -> Detector | None:
    """Fit on the training exams, save the version as ``model``, and return the reloaded detector.

    ``holdout_metrics`` compares it with the deployed detector on the exams that both can score.
    Nothing is published unless the training exams contain both classes.
    """
    spark = labelled.sparkSession
    encoded = vocabulary.encode(labelled).filter(has_known_labels())
    training = encoded.filter("NOT is_holdout")
    if not has_both_classes(training):
        return None
    save_model(
        spark, f"{output}/model", vocabulary, train_classifier(training, pipeline)
    )
    published = Detector.published(spark, f"{output}/model")

    common = deployed.vocabulary.encode(encoded).filter(has_known_labels())
    scored = {
        "new": score_exams(common, published),
        "deployed": score_exams(common, deployed),
    }
    write_holdout_metrics(scored, f"{output}/holdout_metrics")
    return published


def train_and_publish_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    family: str = "logistic",
) -> DataFrame:
    """Train and publish a classifier with the deployed vocabulary, and score every usable exam."""
    deployed = Detector.stored(spark, data_dir)
    labelled = stage(get_labelled_exams(CLINIC_EXAMS.read(spark, data_dir)))
    published = publish_model_version(
        labelled,
        deployed.vocabulary,
        MODEL_FAMILIES[family](),
        deployed,
        output or create_scratch_folder(spark),
    )
    if published is None:
        return create_empty_df(spark, EXAM_SCHEMA)
    return score_exams(labelled, published).selectExpr(
        "exam_id", "is_holdout", "heart_disease", "score AS probability", "prediction"
    )


def retrain_and_rescore_log(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    family: str = "forest",
) -> DataFrame:
    """Refit the vocabulary and classifier, then score the holdout exams and the whole log.

    Readings with categories found only in the new vocabulary are scored too. No alerts are sent.
    """
    output = output or create_scratch_folder(spark)
    labelled = stage(get_labelled_exams(CLINIC_EXAMS.read(spark, data_dir)))
    vocabulary = Vocabulary(index_labels(labelled.filter("NOT is_holdout")))
    deployed = Detector.stored(spark, data_dir)
    published = publish_model_version(
        labelled, vocabulary, MODEL_FAMILIES[family](), deployed, output
    )
    if published is None:
        return create_empty_df(spark, RESCORED_SCHEMA)

    output_exprs = ("score AS probability", "prediction")
    readings = published.score(HEARTBEAT_RECORDS.read(spark, data_dir))
    readings = write_table(
        readings.selectExpr("record_id", *output_exprs), f"{output}/log_predictions"
    )
    exams = score_exams(labelled.filter("is_holdout"), published)
    return exams.selectExpr(
        "'exam' AS origin", "exam_id AS row_id", *output_exprs
    ).union(readings.selectExpr("'record'", "*"))
