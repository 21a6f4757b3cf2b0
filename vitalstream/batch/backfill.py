"""Backfill the alert table's daily partitions from the retained log, without notifications."""

import calendar
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds

from vitalstream.functions.time import DAY, utc_date
from vitalstream.plans.detector import (
    REJECT_SCHEMA,
    Detector,
    select_alerts,
    clear_scored_raw_values,
)
from vitalstream.schema import ALERT, ddl_of
from vitalstream.sources.tables import HEARTBEAT_RECORDS
from vitalstream.storage.partitioning import partition_by_day
from vitalstream.storage.staging import cached, create_scratch_folder
from vitalstream.storage.versioned_table import VersionedTable

ALERT_SCHEMA = f"record_id BIGINT, alert_date DATE, produced_at TIMESTAMP, {ddl_of(ALERT, widen=True)}"


@dataclass(frozen=True)
class DateRange:
    """Inclusive range of UTC dates from ``first`` to ``last``. Either end may be unbounded."""

    first: date | None = None
    last: date | None = None

    def select(self, records: DataFrame) -> DataFrame:
        """Filter records to this range, comparing the column directly to allow predicate pushdown.

        Log archives are also filtered on ``log_date`` for partition pruning.
        """
        if "log_date" in records.columns:
            records = records.filter(col("log_date").between(*self._bounds()))
        if self.first:
            records = records.filter(col("produced_at") >= _utc_midnight(self.first))
        if self.last:
            records = records.filter(
                col("produced_at") < _utc_midnight(self.last, days_later=1)
            )
        return records

    def among(self, days: list[str]) -> list[str]:
        first, last = self._bounds()
        return [day for day in days if first <= day <= last]

    def _bounds(self) -> tuple[str, str]:
        return (self.first or date.min).isoformat(), (self.last or date.max).isoformat()


def _utc_midnight(day: date, days_later: int = 0) -> Column:
    return timestamp_seconds(lit(calendar.timegm(day.timetuple()) + days_later * DAY))


class AlertArchive:
    """Tables of alerts (with decoded labels) and rejected records, both partitioned by day."""

    def __init__(self, spark: SparkSession, path: str):
        partitioning = partition_by_day("produced_at")
        self.alerts = VersionedTable(
            spark, f"{path}/alerts", ALERT_SCHEMA, partitioning
        )
        self.rejects = VersionedTable(
            spark, f"{path}/rejects", REJECT_SCHEMA, partitioning
        )

    def backfill(
        self,
        records: DataFrame,
        detector: Detector,
        date_range: DateRange = DateRange(),
    ) -> None:
        """Overwrite only the partitions in ``date_range``, including any that now have no alerts."""
        assessed = clear_scored_raw_values(detector.assess(date_range.select(records)))
        with cached(assessed.filter("NOT prediction <=> 0")) as alerts_and_rejects:
            alerts = select_alerts(alerts_and_rejects, labels=True)
            dated_alerts = alerts.withColumn("alert_date", utc_date("produced_at"))
            self.alerts.replace(
                date_range.among(self.alerts.partitions()), dated_alerts
            )
            rejects = alerts_and_rejects.filter("reason IS NOT NULL")
            self.rejects.replace(date_range.among(self.rejects.partitions()), rejects)


def detect_backfill_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full log, then reprocess the latest day, which may have been incomplete."""
    records = HEARTBEAT_RECORDS.read(spark, data_dir)
    detector = Detector.stored(spark, data_dir)
    archive = AlertArchive(spark, create_scratch_folder(spark))
    archive.backfill(records, detector)
    (latest_date,) = records.agg(utc_date(F.max("produced_at"))).first()
    archive.backfill(records, detector, DateRange(latest_date, latest_date))
    return archive.alerts.read()
