"""Outage impact and latency of the delivery services between the detector and the phones."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lit,
    percentile_approx,
    sequence,
    when,
)

from vitalstream.delivery.outages import get_outage_boundaries
from vitalstream.functions.time import millis_between, utc_date
from vitalstream.operators.alerts import filter_alerts
from vitalstream.operators.as_of import join_previous, unkeyed_side
from vitalstream.operators.summaries import TIME_ORDER
from vitalstream.plans.detector import read_scored_log
from vitalstream.reports.fleet import QUANTILE_ACCURACY
from vitalstream.sources.tables import PHONE_MESSAGES, SERVICE_OUTAGES
from vitalstream.storage.staging import stage

LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def count_alerts_per_outage(alerts: DataFrame, outages: DataFrame) -> DataFrame:
    """Count the alerts and distinct alerting devices during each outage.

    Outage boundaries split the timeline into segments, each fully inside or outside any given
    outage. A device is counted only in the first segment of an outage in which it alerted. Alerts
    can therefore be pre-aggregated by segment and the device's previous alerting segment, so the
    join with outages does not grow with alert volume, however much the outages overlap.
    """
    boundaries = stage(get_outage_boundaries(outages))
    with_boundary = join_previous(
        unkeyed_side(
            alerts.select("record_id", "device_id", "produced_at"), *TIME_ORDER
        ),
        unkeyed_side(boundaries, "edge_at", "edge_no"),
        "edge",
    )
    alert_aggs = F.sum("alerts").alias("alerts"), F.min("first_alert_at").alias(
        "first_alert_at"
    )
    # A device has at most one row per segment in this window.
    prev_segment = lag("segment", default=-1).over(
        Window.partitionBy("device_id").orderBy("segment")
    )
    segment_stats = (
        with_boundary.filter("edge.open_outages > 0")
        .groupBy(col("edge.edge_no").alias("segment"), "device_id")
        .agg(count("*").alias("alerts"), F.min("produced_at").alias("first_alert_at"))
        .withColumn("previous", prev_segment)
        .groupBy("segment", "previous")
        .agg(*alert_aggs, count("*").alias("devices"))
    )
    last_segment = coalesce("last", lit(boundaries.count()))
    outage_segments = (
        outages.filter("ended_at IS NULL OR ended_at > started_at")
        .join(
            boundaries.selectExpr("edge_at AS started_at", "edge_no AS first"),
            "started_at",
        )
        .join(
            boundaries.selectExpr("edge_at AS ended_at", "edge_no - 1 AS last"),
            "ended_at",
            "left",
        )
        .withColumn("segment", explode(sequence("first", last_segment)))
    )
    device_count = expr("sum(IF(previous < first, devices, 0)) AS devices")
    impact = (
        segment_stats.join(outage_segments, "segment")
        .groupBy("outage_id")
        .agg(*alert_aggs, device_count)
    )
    all_outages = outages.join(impact, "outage_id", "left").fillna(
        0, subset=["alerts", "devices"]
    )
    return all_outages.select(
        "outage_id", "service_name", "alerts", "devices", "first_alert_at"
    )


def outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the log's alerts and devices affected by each notifier or gateway outage."""
    alerts = filter_alerts(read_scored_log(spark, data_dir))
    return count_alerts_per_outage(alerts, SERVICE_OUTAGES.read(spark, data_dir))


def daily_push_latency(messages: DataFrame) -> DataFrame:
    """Estimate daily latency percentiles of visible pushes; negative delays count as clock errors."""
    delays = (
        messages.dropna(subset=["notification", "sent_at"])
        .select(
            "push_id",
            utc_date("sent_at").alias("sent_date"),
            millis_between("sent_at", "received_at").alias("delay"),
        )
        .distinct()
    )
    valid_delay = when(col("delay") >= 0, col("delay"))
    probabilities = list(LATENCY_QUANTILES.values())
    daily_stats = delays.groupBy("sent_date").agg(
        count(valid_delay).alias("messages"),
        count_if(col("delay") < 0).alias("clock_errors"),
        percentile_approx(valid_delay, probabilities, QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantile_exprs = (
        f"quantiles[{index}] AS {name}" for index, name in enumerate(LATENCY_QUANTILES)
    )
    return daily_stats.selectExpr(
        "sent_date", "messages", "clock_errors", *quantile_exprs
    )


def push_latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily median and tail latency between the push gateway and the phones."""
    return daily_push_latency(PHONE_MESSAGES.read(spark, data_dir))
