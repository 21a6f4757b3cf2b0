"""Blood pressure and heart rate outliers against each wearer's baseline, regardless of prediction."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag

from vitalstream.operators.ordered import Ordered
from vitalstream.operators.summaries import TIME_ORDER
from vitalstream.plans.detector import read_scored_log
from vitalstream.schema import MAX_HR, RESTING_BP, columns_of

MONITORED_VITALS = (RESTING_BP, MAX_HR)
BASELINE_READINGS = 30
MAX_DEVIATIONS = 4


def find_deviations(scored: DataFrame) -> DataFrame:
    """Find values over four standard deviations from the mean of the device's previous 30 readings.

    The comparison uses integer arithmetic, so a value exactly at the threshold is never flagged.
    """
    readings = scored.select(
        "device_id", *TIME_ORDER, "prediction", *columns_of(MONITORED_VITALS)
    )
    ordered = Ordered.of(readings, ["device_id"], TIME_ORDER)
    with_baseline = ordered.looking_back(
        BASELINE_READINGS, _with_baselines
    ).rows.filter("has_baseline")

    n = BASELINE_READINGS
    baseline_structs = ", ".join(
        f"struct('{field.key}' AS feature, {field.column} AS observed, "
        f"CAST({field.column}_sum AS DECIMAL(12, 0)) AS total, {field.column}_squares AS squares)"
        for field in MONITORED_VITALS
    )
    return (
        with_baseline.selectExpr("*", f"inline(array({baseline_structs}))")
        .withColumn("spread", expr(f"{n} * squares - total * total"))
        .withColumn("gap", expr(f"{n}L * observed - total"))
        .filter(f"spread > 0 AND gap * gap > {MAX_DEVIATIONS**2} * spread")
        .selectExpr(
            "record_id",
            "feature",
            "device_id",
            "observed",
            f"CAST(total AS DOUBLE) / {n} AS baseline_mean",
            f"sqrt(spread) / {n} AS baseline_stddev",
            "prediction",
        )
    )


def _with_baselines(readings: DataFrame, in_order: WindowSpec) -> DataFrame:
    """Add the rolling sum and sum of squares for each baseline.

    Adding each value and subtracting the one 30 rows earlier costs the same for any window size,
    whereas Spark would recompute a sliding frame for every row.
    """
    preceding = in_order.rowsBetween(Window.unboundedPreceding, -1)
    columns = {
        "has_baseline": lag("record_id", BASELINE_READINGS).over(in_order).isNotNull()
    }
    for field in MONITORED_VITALS:
        value = col(field.column).cast("bigint")
        lagged = lag(value, BASELINE_READINGS, 0).over(in_order)
        squares_delta = (value * value - lagged * lagged).cast("decimal(19, 0)")
        columns[f"{field.column}_sum"] = F.sum(value - lagged).over(preceding)
        columns[f"{field.column}_squares"] = F.sum(squares_delta).over(preceding)
    return readings.withColumns(columns)


def personal_baseline_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report log readings whose blood pressure or heart rate is an outlier for their device."""
    return find_deviations(read_scored_log(spark, data_dir))
