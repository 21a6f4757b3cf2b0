"""Limit log growth by compacting batches into daily partitions and expiring old records."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_micros

from vitalstream.functions.time import add_seconds
from vitalstream.operators.alerts import is_alert
from vitalstream.operators.as_of import AsOfSide, join_next
from vitalstream.operators.summaries import TIME_ORDER
from vitalstream.plans.detector import Detector
from vitalstream.reports.episodes import PRE_ALERT_WINDOW_SECONDS
from vitalstream.sources.replay import split_into_increments
from vitalstream.sources.tables import HEARTBEAT_RECORDS
from vitalstream.storage.batch_log import BatchLog
from vitalstream.storage.partitioning import partition_by_day
from vitalstream.storage.staging import create_scratch_folder, stage, staging_scope
from vitalstream.storage.versioned_table import TIME_MICROS, VersionedTable

RECENT_DAYS = 3

SCHEMA = (
    f"{HEARTBEAT_RECORDS.schema}, device_id STRING, is_alert BOOLEAN, kept_as STRING"
)


def select_records_to_retain(
    expired: DataFrame, context_records: DataFrame, is_expired: Column
) -> DataFrame:
    """Return the expired records that are alerts or fall in a pre-alert window of their device.

    ``context_records`` holds the expired records plus any others within one pre-alert window.
    """
    key_columns = ("device_id", *TIME_ORDER)
    alert_flag = col("is_alert")
    timeline = context_records.filter("device_id IS NOT NULL").filter(
        is_expired | alert_flag
    )
    with_next_alert = join_next(
        AsOfSide(timeline.select(*key_columns, alert_flag), *key_columns),
        alert_flag,
        "alert",
    )
    is_pre_alert = col("alert.produced_at") <= add_seconds(
        "produced_at", PRE_ALERT_WINDOW_SECONDS
    )
    retention_reasons = with_next_alert.filter(
        is_expired & (alert_flag | is_pre_alert)
    ).selectExpr("record_id", "IF(is_alert, 'alert', 'lead_up') AS kept_as")
    return expired.drop("kept_as").join(stage(retention_reasons), "record_id")


class LogHistory:
    """Historical log records, preserved byte for byte in a table partitioned by day.

    Compaction and expiry are each one atomic update, so an interrupted run is safe to retry.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.records = VersionedTable(
            spark, path, SCHEMA, partition_by_day("produced_at")
        )

    def maintain(
        self, log: BatchLog, detector: Detector, days: int = RECENT_DAYS
    ) -> list[str]:
        """Compact the batches the detector has archived and apply retention beyond ``days`` days.

        Files both written and replaced by this run are deleted. Returns the obsolete folders from
        earlier runs, which are left for the owner's retention policy to clean up.
        """
        if days < 1:
            raise ValueError("At least the latest day must be kept")
        initial_folders = self.records.folders()
        batch_ids = log.archived_ids(
            -1 if self.records.position is None else self.records.position
        )
        with staging_scope(self._spark):
            if batch_ids:
                assessed = detector.assess(log.read(*batch_ids))
                retention_columns = {"is_alert": is_alert(), "kept_as": lit("recent")}
                self.records.merge(
                    assessed.withColumns(retention_columns), batch_ids[-1]
                )
            self._expire(
                days, merged=set(self.records.folders()).difference(initial_folders)
            )
        removed_folders = self.records.remove_replaced()
        obsolete_folders = set(initial_folders).difference(
            self.records.folders(), removed_folders
        )
        return [*log.release(batch_ids), *sorted(obsolete_folders)]

    def _expire(self, days: int, merged: set[str]) -> None:
        """Apply retention to expired partitions that still contain records marked ``recent``.

        The newly ``merged`` folders always contain such records, so they need no scan to check.
        """
        stored_days = self.records.partitions()
        expired_days = [
            day for day in stored_days if day <= _add_days(stored_days[-1], -days)
        ]
        pending_days = [
            day
            for day in expired_days
            if merged.intersection(self.records.folders([day]))
        ]
        other_records = self.records.read(set(expired_days).difference(pending_days))
        pending_days += self.records.partitions_hit(
            other_records.filter("kept_as = 'recent'")
        )
        if pending_days:
            next_days = [_add_days(day, 1) for day in pending_days]
            lookahead_end = add_seconds(
                lit(f"{max(next_days)}T00:00:00Z").cast("timestamp"),
                PRE_ALERT_WINDOW_SECONDS,
            )
            within_lookahead = col(TIME_MICROS) <= unix_micros(lookahead_end)
            context_records = self.records.read(
                [*pending_days, *next_days], times=within_lookahead
            )
            is_pending = self.records.partitioning.value.isin(
                *map(date.fromisoformat, pending_days)
            )
            self.records.replace(
                pending_days,
                select_records_to_retain(
                    self.records.read(pending_days), context_records, is_pending
                ),
            )


def _add_days(day: str, days: int) -> str:
    return (date.fromisoformat(day) + timedelta(days)).isoformat()


def compact_and_expire_log(
    spark: SparkSession, data_dir: str, batches: int = 10
) -> DataFrame:
    """Write the log as already consumed batches, run maintenance and return the retained records."""
    folder = create_scratch_folder(spark)
    log = BatchLog(spark, f"{folder}/log", HEARTBEAT_RECORDS.schema)
    increments = split_into_increments(
        HEARTBEAT_RECORDS.read(spark, data_dir), "record_id", batches
    )
    for batch_id, batch in enumerate(increments):
        log.append(batch, batch_id)
    log.archive(log.live_ids())

    history = LogHistory(spark, f"{folder}/history")
    history.maintain(log, Detector.stored(spark, data_dir))
    metadata_columns = ("record_id", "log_partition", "log_offset", "produced_at")
    retained = history.records.read()
    return retained.selectExpr(
        *metadata_columns, "length(record_value) AS value_bytes", "kept_as"
    )
