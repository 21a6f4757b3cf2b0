"""Score the retained log, returning both positive and negative predictions."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from vitalstream.models.forest import MAJORITY_THRESHOLD, Forest
from vitalstream.models.supplied import SuppliedModel
from vitalstream.models.vocabulary import Vocabulary
from vitalstream.operators.features import feature_sql
from vitalstream.plans.detector import Detector, read_scored_log
from vitalstream.schema import OLDPEAK, VITALS
from vitalstream.sources.tables import FOREST_NODES, HEARTBEAT_RECORDS


def score_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every scorable reading with its features and the deployed model's score."""
    feature_exprs = (
        f"{feature_sql(field) if field == OLDPEAK else field.feature_column} AS {field.column}"
        for field in VITALS
    )
    scored = read_scored_log(spark, data_dir)
    return scored.selectExpr(
        "record_id", "device_id", *feature_exprs, "score", "prediction"
    )


def score_with_supplied_model(
    spark: SparkSession, data_dir: str, model: Any = None
) -> DataFrame:
    """Score every scorable reading with the supplied model, defaulting to the stored forest."""
    if model is None:
        scorer = SuppliedModel(
            Forest.load(spark, FOREST_NODES.path_in(data_dir)), MAJORITY_THRESHOLD
        )
    else:
        scorer = SuppliedModel(model)
    detector = Detector(Vocabulary.in_use(spark, data_dir), scorer)
    scored = detector.score(HEARTBEAT_RECORDS.read(spark, data_dir))
    return scored.selectExpr(
        "record_id", "device_id", "score AS probability", "prediction"
    )
