"""Alert throttling: at most one alert per device per cooldown period.

Each decision depends on the previous one, so a device's alerts are processed sequentially when they
fit in a single task. Skewed devices use an equivalent join-based algorithm.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from vitalstream.functions.time import add_seconds
from vitalstream.operators.as_of import AsOfSide, join_next
from vitalstream.operators.graph import find_reachable_nodes
from vitalstream.operators.ordered import Ordered, running_max, nearest_non_null
from vitalstream.storage.staging import stage

_ALERT_COLUMNS = ("record_id", "device_id", "produced_at")
_ARRIVAL_ORDER = ("is_new", "record_id")


def apply_cooldown(
    alerts_df: DataFrame, last_sent_df: DataFrame, cooldown_seconds: int
) -> DataFrame:
    """Throttle each device's alerts in ``record_id`` order, resuming from ``last_sent_df``.

    ``is_sent`` is true for the first alert and for any alert at least ``cooldown_seconds`` after
    the last sent one. Other alerts are suppressed, with ``held_by`` set to that sent alert's ID.
    """
    combined_df = last_sent_df.selectExpr(
        *_ALERT_COLUMNS, "false AS is_new"
    ).unionByName(alerts_df.selectExpr(*_ALERT_COLUMNS, "true AS is_new"))
    unskewed_df, skewed_alerts = Ordered.of(
        combined_df, ["device_id"], _ARRIVAL_ORDER
    ).split()
    assigned_df = _assign_sent_ids_sequentially(unskewed_df, cooldown_seconds)
    if skewed_alerts is not None:
        assigned_df = assigned_df.unionByName(
            _assign_sent_ids_by_joins(skewed_alerts, cooldown_seconds)
        )
    return assigned_df.filter("is_new").selectExpr(
        *_ALERT_COLUMNS,
        "sent_id = record_id AS is_sent",
        "nullif(sent_id, record_id) AS held_by"
    )


def _assign_sent_ids_sequentially(
    alerts_df: DataFrame, cooldown_seconds: int
) -> DataFrame:
    """Add ``sent_id``: the ID of the device's last sent alert at or before each row."""
    queue = col("queue")

    def make_state(index: Column, ready_at: Column, sent_indices: Column) -> Column:
        return struct(
            index.alias("seen"), ready_at.alias("ready_at"), sent_indices.alias("sent")
        )

    def update_state(acc: Column, alert: Column) -> Column:
        index, ready_at, sent_indices = (
            acc[name] for name in ("seen", "ready_at", "sent")
        )
        sent_state = make_state(
            index + 1,
            add_seconds(alert["produced_at"], cooldown_seconds),
            array_append(sent_indices, index),
        )
        suppressed_state = make_state(index + 1, ready_at, sent_indices)
        return when(alert["produced_at"] < ready_at, suppressed_state).otherwise(
            sent_state
        )

    def slice_cooldown_run(start: Column, i: Column) -> Column:
        return F.slice(
            queue, start + 1, coalesce(get("sent", i + 1), size(queue)) - start
        )

    initial_state = make_state(
        lit(0), lit(None).cast("timestamp"), array().cast("ARRAY<INT>")
    )
    return (
        alerts_df.groupBy("device_id")
        .agg(
            sort_array(collect_list(struct(*_ARRIVAL_ORDER, "produced_at"))).alias(
                "queue"
            )
        )
        .withColumn("sent", aggregate(queue, initial_state, update_state)["sent"])
        .select(
            "device_id", explode(transform("sent", slice_cooldown_run)).alias("run")
        )
        .selectExpr("device_id", "run[0].record_id AS sent_id", "run")
        .selectExpr("device_id", "sent_id", "inline(run)")
    )


def _assign_sent_ids_by_joins(
    ordered_alerts: Ordered, cooldown_seconds: int
) -> DataFrame:
    """Add ``sent_id`` without collecting all of a device's alerts in one task.

    An alert is a candidate for sending only if its timestamp exceeds those of all earlier arrivals.
    If it does so by a full cooldown, it is guaranteed to be sent. Each sent alert's successor is
    the first candidate at least one cooldown later, so the remaining sent alerts are found by
    traversing those edges from the guaranteed ones.
    """
    is_guaranteed = col("latest").isNull() | (
        col("produced_at") >= add_seconds("latest", cooldown_seconds)
    )
    candidates_df = stage(
        ordered_alerts.before(latest=running_max(col("produced_at")))
        .rows.filter("latest IS NULL OR produced_at > latest")
        .select(*_ALERT_COLUMNS, is_guaranteed.alias("is_sure"))
    )
    cooldown_ends_df = candidates_df.withColumn(
        "produced_at", add_seconds("produced_at", cooldown_seconds)
    )
    successors_df = join_next(
        AsOfSide(cooldown_ends_df, "device_id", "produced_at", "record_id"),
        AsOfSide(candidates_df, "device_id", "produced_at", "record_id"),
        "successor",
    )
    edges_df = successors_df.selectExpr(
        "record_id AS node",
        "IF(successor.is_sure, NULL, successor.record_id) AS next",
        "is_sure AS is_start",
    )
    flagged_df = ordered_alerts.rows.join(
        find_reachable_nodes(edges_df), col("record_id") == col("node"), "left"
    )
    with_previous_sent = Ordered.of(flagged_df, ["device_id"], _ARRIVAL_ORDER).before(
        earlier=nearest_non_null(col("node"))
    )
    return with_previous_sent.rows.selectExpr(
        *_ALERT_COLUMNS, "is_new", "coalesce(node, earlier) AS sent_id"
    )
