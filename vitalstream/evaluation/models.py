"""Evaluate stored linear models against the diagnosis labels."""

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit, posexplode, sort_array

from vitalstream.models.linear import (
    LinearModel,
    models_to_array,
    score_with_models,
    load_stored_model,
    load_stored_models,
)
from vitalstream.operators.metrics import classification_metrics
from vitalstream.operators.summaries import count_above_thresholds
from vitalstream.plans.detector import Detector
from vitalstream.schema import VITALS
from vitalstream.sources.tables import CLINIC_EXAMS, HEARTBEAT_RECORDS
from vitalstream.training.exams import load_usable_exams, usable_exams

THRESHOLDS = tuple(i / 4 for i in range(-24, 25))


def evaluate_by_group(exams_df: DataFrame, models: Sequence[LinearModel]) -> DataFrame:
    """Compute each model's metrics on the usable exams: overall, by sex and by clinic."""
    groups_sql = (
        "stack(3, 'all', 'all', 'sex', sex, 'clinic', coalesce(clinic, '(none)')) "
        "AS (group_kind, group_value)"
    )
    scored_df = score_with_models(exams_df, models_to_array(models)).selectExpr(
        "*", groups_sql
    )
    return classification_metrics(
        scored_df, ["model_name", "group_kind", "group_value"]
    )


def evaluate_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's confusion matrix and exact AUC: overall, by sex and by clinic."""
    models = list(load_stored_models(spark, data_dir).values())
    return evaluate_by_group(load_usable_exams(spark, data_dir), models).drop(
        "accuracy"
    )


def rank_features(exams_df: DataFrame, model: LinearModel) -> DataFrame:
    """Rank features by ablation: the drop in AUC when a feature's weight is set to 0."""
    variants = [dataclasses.replace(model, name="full")]
    for field in VITALS:
        weights = tuple(
            0.0 if other == field else w for other, w in zip(VITALS, model.weights)
        )
        variants.append(dataclasses.replace(model, name=field.key, weights=weights))
    metrics_df = classification_metrics(
        score_with_models(exams_df, models_to_array(variants)), ["model_name"]
    )

    # A global aggregation puts all twelve AUCs in one row, and returns a row even for empty input.
    auc_df = metrics_df.agg(
        expr("map_from_entries(collect_list(struct(model_name, auc))) AS auc")
    )
    structs_sql = ", ".join(
        f"struct(auc['{field.key}'] AS auc_without, {index} AS index, '{field.key}' AS feature)"
        for index, field in enumerate(VITALS)
    )
    sorted_features = sort_array(expr(f"array({structs_sql})"))
    ranked_df = auc_df.select(
        "auc", posexplode(sorted_features).alias("position", "vital")
    )
    return ranked_df.selectExpr(
        "vital.feature",
        "auc['full'] AS auc_full",
        "vital.auc_without",
        "position + 1 AS place",
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's feature importance by ablation on the exams."""
    return rank_features(
        load_usable_exams(spark, data_dir), load_stored_model(spark, data_dir)
    )


def sweep_thresholds(
    scored_exams_df: DataFrame,
    scored_readings_df: DataFrame,
    thresholds: Sequence[float] = THRESHOLDS,
) -> DataFrame:
    """Compute true and false positives on the exams and alert volume on the log, per threshold."""
    score = col("score")
    is_positive = col("heart_disease") == 1
    num_positives, num_negatives = scored_exams_df.agg(
        count_if(is_positive), count_if(~is_positive)
    ).first()
    exam_counts_df = count_above_thresholds(
        scored_exams_df,
        score,
        thresholds,
        {"true_pos": is_positive, "false_pos": ~is_positive},
    )
    alert_counts_df = count_above_thresholds(
        scored_readings_df,
        score,
        thresholds,
        {"log_alerts": lit(True)},
        col("device_id"),
    )
    return exam_counts_df.join(alert_counts_df, "threshold").selectExpr(
        "threshold",
        "true_pos",
        "false_pos",
        f"try_divide(true_pos, {num_positives}) AS sensitivity",
        f"try_divide(false_pos, {num_negatives}) AS false_pos_rate",
        "try_divide(true_pos, true_pos + false_pos) AS positive_value",
        "log_alerts",
        "items AS log_devices",
    )


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exam metrics and alert volume on the log for each threshold from -6 to 6."""
    detector = Detector.stored(spark, data_dir)
    exams_df = usable_exams(CLINIC_EXAMS.read(spark, data_dir), detector.vocabulary)
    scored_readings_df = detector.score(HEARTBEAT_RECORDS.read(spark, data_dir))
    return sweep_thresholds(detector.scorer.score(exams_df), scored_readings_df)
