"""Feature attribution: the vitals that raise an alert's score most relative to the mean reading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, posexplode, sort_array

from vitalstream.models.linear import LinearModel, load_stored_model
from vitalstream.operators.alerts import filter_alerts
from vitalstream.operators.features import feature_sql
from vitalstream.plans.detector import read_scorable_log
from vitalstream.schema import VITALS
from vitalstream.storage.staging import stage

TOP_FACTOR_COUNT = 3


def top_factors(
    scorable: DataFrame, model: LinearModel, top_n: int = TOP_FACTOR_COUNT
) -> DataFrame:
    """Return each alert's largest feature contributions, computed as ``weight * (value - mean)``."""
    readings = stage(
        scorable.selectExpr("record_id", *(field.feature_column for field in VITALS))
    )
    means = readings.selectExpr(
        *(f"coalesce(avg({feature_sql(f)}), 0)" for f in VITALS)
    ).first()
    contributions = (
        f"{weight}D * ({feature_sql(field)} - {mean}D) + 0D"
        for field, weight, mean in zip(VITALS, model.weights, means)
    )
    # The structs sort by contribution descending, with ties broken by schema order.
    factor_structs = ", ".join(
        f"struct(-({value}) AS rank, {index} AS index, '{field.key}' AS feature, {value} AS value)"
        for index, (field, value) in enumerate(zip(VITALS, contributions))
    )
    top_contributions = F.slice(sort_array(expr(f"array({factor_structs})")), 1, top_n)
    return (
        filter_alerts(model.score(readings))
        .select("record_id", posexplode(top_contributions).alias("position", "factor"))
        .selectExpr(
            "record_id",
            "position + 1 AS place",
            "factor.feature",
            "factor.value AS contribution",
        )
    )


def alert_top_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three vitals that contribute most to each alert in the log."""
    return top_factors(
        read_scorable_log(spark, data_dir), load_stored_model(spark, data_dir)
    )
