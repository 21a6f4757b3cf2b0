"""Reroute alerts addressed to a retired token to the token that was active at alert time."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from vitalstream.operators.alerts import filter_alerts
from vitalstream.operators.as_of import AsOfSide
from vitalstream.operators.summaries import latest_per_key
from vitalstream.plans.detector import read_scored_log
from vitalstream.sources.tables import TOKEN_CHANGES
from vitalstream.storage.staging import stage
from vitalstream.tokens.events import (
    CHANGE_ORDER,
    build_token_events,
    with_latest_event,
)

_ALERT_COLUMNS = ("record_id", "device_id", "produced_at")


def reroute_alerts(alerts: DataFrame, changes: DataFrame) -> DataFrame:
    """Follow the replacement chain of each alert's token as of the alert's timestamp.

    Alerts to an active token are omitted. The rest are ``rerouted`` to an active ``target_token``,
    ``withdrawn``, or ``unknown`` if no change had referenced their token. ``hops`` counts the
    retired tokens traversed.

    A token's replacement depends on the time, so each hop is an as-of join. After a token's final
    change, however, its replacement is fixed. Runs of such tokens, which make up nearly all of a
    long chain, are skipped with jump tables (binary lifting) instead.
    """
    events = stage(build_token_events(changes))
    initial_walks = alerts.selectExpr(
        *_ALERT_COLUMNS, "device_id AS token", "0 AS hops"
    )
    steps = [
        stage(
            _advance_one_hop(initial_walks, events).filter("NOT outcome <=> 'rerouted'")
        )
    ]
    jump_tables = None
    while not (
        unresolved := steps[-1].filter("outcome IS NULL").drop("outcome")
    ).isEmpty():
        if jump_tables is None:
            jump_tables = _build_jump_tables(events)
        steps.append(
            stage(
                _advance_one_hop(
                    reduce(_apply_jump_table, reversed(jump_tables), unresolved), events
                )
            )
        )
    return (
        reduce(DataFrame.unionByName, steps)
        .filter("outcome IS NOT NULL")
        .withColumn("target_token", when(col("outcome") == "rerouted", col("token")))
        .select("record_id", "device_id", "outcome", "target_token", "hops")
    )


def _advance_one_hop(walks: DataFrame, events: DataFrame) -> DataFrame:
    """Advance each retired token to its replacement, and set ``outcome`` where the chain ends."""
    joined = with_latest_event(
        AsOfSide(walks, "token", "produced_at", "record_id"), events
    )
    is_retired = expr("event.is_issued <=> false")
    outcome = (
        when(col("event").isNull(), "unknown")
        .when(~is_retired, "rerouted")
        .when(col("event.replaced_by").isNull(), "withdrawn")
    )
    return joined.withColumns(
        {
            "token": when(is_retired, col("event.replaced_by")).otherwise(col("token")),
            "hops": col("hops") + is_retired.cast("int"),
            "outcome": outcome,
        }
    ).drop("event")


def _build_jump_tables(events: DataFrame) -> list[DataFrame]:
    """Build tables that map a token to the ``target`` 1, 2, 4, ... final replacements ahead.

    A jump is valid from the time of its last replacement, as times never decrease along a chain.
    """
    final_replacements = latest_per_key(events, "token", CHANGE_ORDER).filter(
        "replaced_by IS NOT NULL"
    )
    table = final_replacements.selectExpr(
        "token", "replaced_by AS target", "changed_at AS since", "1 AS length"
    )
    tables = []
    while not (table := stage(table)).isEmpty():
        tables.append(table)
        next_jumps = table.drop("length").toDF("target", "next_target", "next_since")
        table = table.join(next_jumps, "target").selectExpr(
            "token",
            "next_target AS target",
            "next_since AS since",
            "2 * length AS length",
        )
    return tables


def _apply_jump_table(walks: DataFrame, shortcut: DataFrame) -> DataFrame:
    can_jump = "since <= produced_at"
    return walks.join(shortcut, "token", "left").selectExpr(
        *_ALERT_COLUMNS,
        f"IF({can_jump}, target, token) AS token",
        f"IF({can_jump}, hops + length, hops) AS hops",
    )


def reroute_alerts_to_current_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reroute the log's alerts whose token wasn't active when they were raised."""
    alerts = filter_alerts(read_scored_log(spark, data_dir))
    return reroute_alerts(alerts, TOKEN_CHANGES.read(spark, data_dir))
