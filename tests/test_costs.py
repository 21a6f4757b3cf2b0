"""Tests that per-batch I/O scales with the batch rather than with accumulated history."""

import json
import re
from collections.abc import Callable
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.building import (
    ACUTE_VITALS,
    ENCODED_ACUTE_VITALS,
    to_dataframe,
    timestamp_at,
    make_log_df,
    reading,
    record,
    write_data_dir,
)
from vitalstream.batch.backfill import DateRange
from vitalstream.batch.log_maintenance import LogHistory
from vitalstream.functions.time import DAY, HOUR
from vitalstream.reports.episodes import sessionize_alerts
from vitalstream.sources.log import read_records
from vitalstream.sources.tables import HEARTBEAT_RECORDS
from vitalstream.storage.batch_log import BatchLog
from vitalstream.storage.versioned_table import PAGE_ROWS
from vitalstream.streaming.archive import start_archive
from vitalstream.streaming.delivery_match import (
    DeliveryMatchJob,
    union_requests_and_pushes,
)
from vitalstream.streaming.gap_filling import GapFillingJob
from vitalstream.streaming.phones import PhoneNotificationJob
from vitalstream.streaming.redeliveries import RedeliveryFilterJob
from vitalstream.streaming.runner import AVAILABLE_NOW
from vitalstream.streaming.sessions import DeviceSessionJob
from vitalstream.streaming.silences import SilenceDetectionJob
from vitalstream.streaming.surges import FleetSurgeJob
from vitalstream.tokens.erasure import erase_withdrawn_phones

MIDNIGHT = 600

# (event ID, device ID, event time in seconds)
Event = tuple[int, str, float]


def count_scanned_rows(spark: SparkSession, action: Callable[[], None]) -> int:
    """Run the action and return the number of rows read from files across all its stages."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    job_group = f"counted-{context.newRddId()}"
    spark.sparkContext.setJobGroup(job_group, "counts the rows read")
    try:
        action()
    finally:
        context.clearJobGroup()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def as_records(spark, events: list[Event]) -> DataFrame:
    rows = [
        record(n, reading(ACUTE_VITALS, device), seconds)
        for n, device, seconds in events
    ]
    return to_dataframe(spark, "heartbeat_records", rows)


def as_packets(spark, events: list[Event]) -> DataFrame:
    rows = [
        (n, timestamp_at(s), "watch/heartbeat", 1, n % 999, device.encode())
        for n, device, s in events
    ]
    return to_dataframe(spark, "device_messages", rows)


def as_pushes(spark, events: list[Event]) -> DataFrame:
    rows = [
        (n, device, timestamp_at(s), timestamp_at(s), {}) for n, device, s in events
    ]
    return to_dataframe(spark, "phone_messages", rows)


def as_both_sides(spark, events: list[Event]) -> DataFrame:
    rows = [
        (n, timestamp_at(s), json.dumps(ENCODED_ACUTE_VITALS | {"DEVICE_ID": device}))
        for n, device, s in events
    ]
    return union_requests_and_pushes(
        to_dataframe(spark, "alert_requests", rows), as_pushes(spark, events)
    )


@pytest.mark.parametrize(
    "job_type, as_input",
    [
        (RedeliveryFilterJob, as_packets),
        (PhoneNotificationJob, as_pushes),
        (DeliveryMatchJob, as_both_sides),
        (FleetSurgeJob, as_records),
    ],
)
def test_batch_scan_stays_bounded_when_daily_volume_grows_tenfold(
    spark, detector, tmp_path, job_type, as_input
):
    job = job_type(spark, tmp_path, *([detector] if job_type is FleetSurgeJob else []))

    def measure_scan_after_load(start_hour: int, end_hour: int, batch_id: int) -> int:
        seconds = range(start_hour * HOUR, end_hour * HOUR)
        job.feed(
            as_input(spark, [(n, f"dev-{n}", MIDNIGHT + n) for n in seconds]), batch_id
        )
        on_time_event = (10**6 + end_hour, "x", MIDNIGHT + seconds[-1])
        late_event = (10**7 + end_hour, "y", MIDNIGHT)
        return count_scanned_rows(
            spark,
            lambda: job.feed(
                as_input(spark, [on_time_event, late_event]), batch_id + 1
            ),
        )

    scanned_1x = measure_scan_after_load(0, 2, batch_id=0)
    scanned_10x = measure_scan_after_load(2, 20, batch_id=2)
    assert 0 < scanned_10x < 2 * scanned_1x


@pytest.mark.parametrize("job_type", [DeviceSessionJob, SilenceDetectionJob])
def test_late_record_rewrites_only_affected_device_rows(
    spark, detector, tmp_path, job_type
):
    def list_parquet_files() -> set[Path]:
        return set(tmp_path.rglob("*.parquet"))

    job = job_type(spark, tmp_path, detector)
    events = [
        (n, f"dev-{n % 6_000}", MIDNIGHT + n // 6_000 * DAY + n) for n in range(18_000)
    ]
    job.feed(as_records(spark, events), 0)
    files_before = list_parquet_files()
    job.feed(as_records(spark, [(99_999, "dev-7", MIDNIGHT + 20)]), 1)
    written_rows = [
        row
        for file in list_parquet_files() - files_before
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert {row["device_id"] for row in written_rows} == {"dev-7"}
    assert len(written_rows) <= 4


def test_log_maintenance_limits_scans_of_expired_day_and_next_day(
    spark, detector, tmp_path
):
    expired_events = [(n, f"dev-{n % 50}", -n) for n in range(5_000)]
    recent_events = [(10**6 + n, f"dev-{n % 50}", MIDNIGHT + n) for n in range(20_000)]
    log = BatchLog(spark, f"{tmp_path}/log", HEARTBEAT_RECORDS.schema)
    log.append(as_records(spark, expired_events + recent_events), 0)
    log.archive([0])
    history = LogHistory(spark, f"{tmp_path}/history")
    scanned = count_scanned_rows(spark, lambda: history.maintain(log, detector, days=1))
    # The expired day is merged, counted and matched to its alerts, then read with its
    # retention reasons.
    assert scanned <= 5 * len(expired_events) + len(recent_events) + 2 * PAGE_ROWS
    assert history.records.read().count() == len(expired_events + recent_events)


def test_gap_filling_matches_donors_without_extra_copy(spark, detector, tmp_path):
    payloads = [reading(Age=50 if n % 10 else None) for n in range(1, 2_001)]
    job = GapFillingJob(spark, tmp_path, detector)
    scanned = count_scanned_rows(
        spark, lambda: job.feed(make_log_df(spark, payloads), 0)
    )
    # The staged batch is scanned to count rows, match donors and find each device's latest donor.
    assert 0 < scanned <= 3 * len(payloads)
    assert job.read().filter("donor_id = record_id - 1").count() == 200


def test_erasure_scans_source_twice_and_output_once(spark, tmp_path):
    # Every row is duplicated and has the withdrawn token in its key, its value, both or neither.
    records = [
        (n, f"dev-{n % 7}".encode(), *record(n, reading(device=f"dev-{n % 10}"))[2:])
        for n in range(2_000)
    ] * 2
    changes = [(0, timestamp_at(0), "dev-0", None)]
    data_dir = write_data_dir(
        tmp_path, heartbeat_records=records, token_changes=changes
    )
    scanned = count_scanned_rows(spark, lambda: erase_withdrawn_phones(spark, data_dir))
    assert 2 * len(records) < scanned < 3.25 * len(records)


def test_sessionize_alerts_sorts_readings_once(spark, detector, capsys):
    sessionize_alerts(
        detector.score(make_log_df(spark, [reading(ACUTE_VITALS)]))
    ).explain()
    plan_lines = capsys.readouterr().out.splitlines()
    assert (
        len([line for line in plan_lines if "Sort [" in line and "produced_at" in line])
        == 1
    )


def test_backfill_prunes_archive_partitions(spark, awkward_dir, tmp_path, capsys):
    records_df = read_records(spark, HEARTBEAT_RECORDS.path_in(awkward_dir))
    start_archive(
        records_df, f"{tmp_path}/log", f"{tmp_path}/done", AVAILABLE_NOW
    ).awaitTermination()
    archive_df = HEARTBEAT_RECORDS.read_from(spark, f"{tmp_path}/log")
    filtered_df = DateRange(last=date(2025, 3, 8)).select(archive_df)
    filtered_df.explain("formatted")
    assert re.search("PartitionFilters.*<= 2025-03-08", capsys.readouterr().out)
    assert (
        filtered_df.count()
        == archive_df.filter(archive_df.produced_at < timestamp_at(MIDNIGHT)).count()
        > 0
    )


def test_table_read_leaves_session_config_unchanged(spark, empty_dir):
    session = spark.newSession()
    session.conf.unset("spark.sql.files.openCostInBytes")
    conf_before = session.conf.getAll
    HEARTBEAT_RECORDS.read(session, empty_dir)
    HEARTBEAT_RECORDS.stream(session, empty_dir)
    assert session.conf.getAll == conf_before
