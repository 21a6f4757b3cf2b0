"""Record counts at each stage of the detection funnel, and reports on missed alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    nullif,
    struct,
    when,
)

from vitalstream.functions.text import try_decode_utf8
from vitalstream.functions.time import DAY, HOUR, period_start
from vitalstream.models.linear import load_stored_model
from vitalstream.operators.alerts import filter_alerts, is_alert
from vitalstream.operators.features import has_features
from vitalstream.operators.readings import is_complete
from vitalstream.operators.relay import CONSTANT_KEY, DEVICE_TOPIC
from vitalstream.plans.detector import Detector, read_assessed_log, read_encoded_log
from vitalstream.sources.tables import DEVICE_MESSAGES

GRAINS = {"hour": HOUR, "day": DAY}


def count_funnel_stages(assessed: DataFrame) -> DataFrame:
    """Count records at each stage and exact distinct alerted devices, per hour and per day.

    Records are pre-aggregated by hour once, and both grains are rolled up from that result.
    """
    stages = {
        "records": lit(True),
        "readable": col("readable"),
        "complete": is_complete(),
        "scored": col("prediction").isNotNull(),
        "alerts": is_alert(),
    }
    hourly = assessed.groupBy(
        period_start("produced_at", HOUR).alias("hour"),
        when(is_alert(), col("device_id")).alias("alerted_device"),
    ).agg(*(count_if(condition).alias(stage) for stage, condition in stages.items()))

    periods = [
        struct(
            lit(grain).alias("grain"),
            period_start("hour", seconds).alias("period_start"),
        )
        for grain, seconds in GRAINS.items()
    ]
    return (
        hourly.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            *(F.sum(stage).alias(stage) for stage in stages),
            count_distinct("alerted_device").alias("devices_alerted"),
        )
    )


def detection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the log's readable, complete, scored and alerting records by hour and day."""
    return count_funnel_stages(read_assessed_log(spark, data_dir))


def missed_alerts_without_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that would have raised an alert if the phone had sent a push token.

    ``key_token`` holds the record key when it could be a token, to help identify the sender.
    """
    tokenless = read_encoded_log(spark, data_dir).filter(
        col("device_id").isNull() & has_features()
    )
    missed_alerts = filter_alerts(load_stored_model(spark, data_dir).score(tokenless))
    key_token = nullif(try_decode_utf8("record_key"), lit(CONSTANT_KEY))
    return missed_alerts.select(
        "record_id", "produced_at", "score", key_token.alias("key_token")
    )


def count_misrouted(messages: DataFrame, detector: Detector) -> DataFrame:
    """Count scorable readings and missed alerts for each topic other than the device topic."""
    misrouted = messages.filter(col("topic") != DEVICE_TOPIC)
    return (
        detector.score(misrouted.withColumnRenamed("payload", "record_value"))
        .groupBy("topic")
        .agg(
            count("*").alias("readings"),
            count_if(is_alert()).alias("missed_alerts"),
            count_distinct("device_id").alias("devices"),
            F.max("received_at").alias("last_seen"),
        )
    )


def misrouted_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize readings published to the wrong topic, which the bridge never forwards."""
    return count_misrouted(
        DEVICE_MESSAGES.read(spark, data_dir), Detector.stored(spark, data_dir)
    )
