"""Exact classification metrics, for any number of models and groups in one pass."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from vitalstream.operators.ordered import Ordered, running_sum

_CONFUSION_MATRIX_CELLS = {
    "true_pos": (1, 1),
    "false_pos": (1, 0),
    "false_neg": (0, 1),
    "true_neg": (0, 0),
}


def classification_metrics(
    scored_df: DataFrame, group_cols: Sequence[str], label_col: str = "heart_disease"
) -> DataFrame:
    """Compute each group's confusion matrix, sensitivity, specificity, accuracy and AUC.

    AUC is the probability that a positive row scores higher than a negative one, with ties counting
    as half. It is computed from integer counts over the distinct scores, without binning. Ratios
    with a zero denominator are null.
    """
    cell_counts = (
        expr(f"count_if(prediction = {predicted} AND {label_col} = {actual}) AS {cell}")
        for cell, (predicted, actual) in _CONFUSION_MATRIX_CELLS.items()
    )
    score_counts_df = scored_df.groupBy(*group_cols, "score").agg(*cell_counts)
    positives = "(true_pos + false_neg)"
    negatives = "(true_neg + false_pos)"
    ranked = Ordered.of(score_counts_df, group_cols, ["score"]).before(
        outranked=running_sum(expr(negatives))
    )
    auc_numerator = (
        f"CAST({positives} AS DECIMAL(16, 0)) * (2 * outranked + {negatives})"
    )
    return (
        ranked.rows.groupBy(*group_cols)
        .agg(
            *(F.sum(cell).alias(cell) for cell in _CONFUSION_MATRIX_CELLS),
            F.sum(expr(auc_numerator)).alias("half_wins"),
        )
        .selectExpr(
            *group_cols,
            *_CONFUSION_MATRIX_CELLS,
            f"try_divide(true_pos, {positives}) AS sensitivity",
            f"try_divide(true_neg, {negatives}) AS specificity",
            f"(true_pos + true_neg) / ({positives} + {negatives}) AS accuracy",
            f"try_divide(CAST(half_wins AS DOUBLE), 2D * {positives} * {negatives}) AS auc",
        )
    )


def write_holdout_metrics(scored_exams: Mapping[str, DataFrame], path: str) -> None:
    """Write one row of metrics per named model, evaluated on its scored holdout exams."""
    holdout_dfs = (
        exams_df.filter("is_holdout").select(
            lit(name).alias("model_name"), "score", "prediction", "heart_disease"
        )
        for name, exams_df in scored_exams.items()
    )
    metrics_df = classification_metrics(
        reduce(DataFrame.unionByName, holdout_dfs), ["model_name"]
    )
    metrics_df.write.parquet(path)
