"""Derive service downtime from outage records."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from vitalstream.frames import collect_bounded
from vitalstream.operators.ordered import Ordered, running_sum

NOTIFIER = "notifier"
GATEWAY = "gateway"

# Each dry-run task holds one service's outages in memory. They don't grow with devices or traffic.
MAX_OUTAGES = 100_000

# Start and end in epoch microseconds. The end is infinite for an ongoing outage.
TimeInterval = tuple[int, float]


def get_outage_boundaries(outages: DataFrame) -> DataFrame:
    """Return each timestamp ``edge_at`` at which an outage of positive duration starts or ends.

    ``edge_no`` numbers them from 1. ``open_outages`` counts the outages active until the next one.
    """
    deltas = (
        outages.filter("ended_at IS NULL OR ended_at > started_at")
        .selectExpr("stack(2, started_at, 1, ended_at, -1) AS (edge_at, step)")
        .filter("edge_at IS NOT NULL")
        .groupBy(lit("all").alias("edges"), "edge_at")
        .agg(F.sum("step").alias("step"))
    )
    running_totals = Ordered.of(deltas, ["edges"], ["edge_at"]).before(
        earlier=running_sum(lit(1)), opened=running_sum(col("step"))
    )
    return running_totals.rows.selectExpr(
        "edge_at", "earlier + 1 AS edge_no", "opened + step AS open_outages"
    )


def collect_downtime_intervals(service: str, outages: DataFrame) -> list[TimeInterval]:
    """Collect a service's outages to the driver and merge overlapping or adjacent intervals."""
    service_outages = outages.filter(col("service_name") == service)
    intervals_df = service_outages.select(
        unix_micros("started_at"), unix_micros("ended_at")
    )
    rows = collect_bounded(intervals_df, MAX_OUTAGES, "outages")
    merged: list[TimeInterval] = []
    for start, end in sorted(
        (start, math.inf if end is None else end) for start, end in rows
    ):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        elif start < end:
            merged.append((start, end))
    return merged
