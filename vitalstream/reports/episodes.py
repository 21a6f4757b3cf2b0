"""Per-device alert episodes and summaries of the readings preceding each alert."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    min_by,
    some,
    struct,
    try_divide,
    when,
)

from vitalstream.functions.time import MINUTE, millis_between, add_seconds
from vitalstream.operators.alerts import is_alert
from vitalstream.operators.ordered import Ordered, nearest_non_null, running_sum
from vitalstream.operators.summaries import TIME_ORDER
from vitalstream.plans.detector import read_scored_log

EPISODE_GAP_SECONDS = 30
PRE_ALERT_WINDOW_SECONDS = 5 * MINUTE


def sessionize_alerts(
    scored: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS
) -> DataFrame:
    """Group a device's consecutive alerts at most ``gap_seconds`` apart into one row per episode.

    ``recovered`` is true if a normal reading follows within the gap, and false on a timeout.
    """
    readings = scored.select("device_id", *TIME_ORDER, "score", "prediction")
    continues_episode = (col("previous.prediction") == 1) & (
        col("produced_at") <= add_seconds("previous.produced_at", gap_seconds)
    )
    sessionized = (
        Ordered.of(readings, ["device_id"], TIME_ORDER)
        .before(previous=nearest_non_null(struct("produced_at", "prediction")))
        .with_columns(opens=when(~continues_episode.eqNullSafe(True), col("record_id")))
        .before(opened_by=nearest_non_null(col("opens")))
    )
    score_desc_key = struct(-col("score"), *TIME_ORDER)
    # The normal reading that ends an episode is grouped with that episode's alerts.
    return (
        sessionized.rows.filter(is_alert() | col("opens").isNull())
        .groupBy(coalesce("opens", "opened_by").alias("first_record_id"), "device_id")
        .agg(
            F.min("produced_at").alias("started_at"),
            F.max(when(is_alert(), col("produced_at"))).alias("ended_at"),
            count_if(is_alert()).alias("alerts"),
            F.max(when(is_alert(), col("score"))).alias("peak_score"),
            min_by("record_id", when(is_alert(), score_desc_key)).alias(
                "peak_record_id"
            ),
            some(~is_alert()).alias("recovered"),
        )
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the log's alerts into episodes, each with its length and highest-scoring reading."""
    return sessionize_alerts(read_scored_log(spark, data_dir))


def summarize_pre_alert_window(
    scored: DataFrame, window_seconds: int = PRE_ALERT_WINDOW_SECONDS
) -> DataFrame:
    """Summarize the device's readings in the window before each alert, and its last normal reading.

    Each alert adds a marker row at both ends of its window. The window's aggregates are the
    difference between the running totals at the two markers, however many readings it contains.
    """
    readings = scored.select("device_id", *TIME_ORDER, "resting_bp", "prediction")
    # The sign is 0 for a reading, -1 for the start marker and 1 for the end marker.
    sign = col("sign")
    with_markers = readings.withColumn(
        "sign", expr("explode(sequence(-prediction, prediction))")
    )
    sort_time = when(sign == -1, add_seconds("produced_at", -window_seconds)).otherwise(
        col("produced_at")
    )
    with_markers = with_markers.withColumns(
        {"place": sort_time, "is_reading": sign == 0}
    )

    measures = {
        "readings": lit(1),
        "alerts": col("prediction"),
        "bp": col("resting_bp"),
    }
    running_totals = Ordered.of(
        with_markers, ["device_id"], ["place", "is_reading", "record_id"]
    ).before(
        normal=nearest_non_null(
            when(col("prediction") == 0, struct(*TIME_ORDER, "resting_bp"))
        ),
        **{
            name: running_sum(when(sign == 0, value))
            for name, value in measures.items()
        },
    )
    since_normal = {
        "last_normal_id": col("normal.record_id"),
        "since_normal_ms": millis_between("normal.produced_at", "produced_at"),
        "bp_rise": col("resting_bp").cast("bigint") - col("normal.resting_bp"),
    }
    window_totals = {name: F.sum(sign * col(name)) for name in measures}
    return (
        running_totals.rows.filter(is_alert())
        .groupBy("record_id", "device_id")
        .agg(
            window_totals["readings"].alias("prior_readings"),
            window_totals["alerts"].alias("prior_alerts"),
            try_divide(window_totals["bp"], window_totals["readings"]).alias(
                "prior_mean_bp"
            ),
            *(
                F.max(when(sign == 0, value)).alias(name)
                for name, value in since_normal.items()
            ),
        )
    )


def alert_lead_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the device's previous five minutes and last normal reading for each logged alert."""
    return summarize_pre_alert_window(read_scored_log(spark, data_dir))
