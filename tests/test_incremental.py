"""Tests that batch boundaries, late data, failures and replays don't change streaming output."""

from collections.abc import Callable
from functools import partial

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, length, lit, xxhash64

from tests.building import (
    ACUTE_VITALS,
    NORMAL_VITALS,
    to_dataframe,
    timestamp_at,
    reading,
    record,
)
from tests.comparing import assert_matches_reference, collect_rows
from vitalstream.functions.time import HOUR
from vitalstream.models.linear import load_stored_model
from vitalstream.sources.replay import split_into_increments
from vitalstream.sources.tables import (
    ALERT_REQUESTS,
    DEVICE_MESSAGES,
    HEARTBEAT_RECORDS,
    PHONE_MESSAGES,
)
from vitalstream.storage.files import Location
from vitalstream.streaming.cooldown import Cooldown
from vitalstream.streaming.delivery_match import (
    DeliveryMatchJob,
    union_requests_and_pushes,
)
from vitalstream.streaming.escalations import EscalationJob
from vitalstream.streaming.gap_filling import GapFillingJob
from vitalstream.streaming.latest import LatestAlertsJob, LatestReadingsJob
from vitalstream.streaming.phones import PhoneNotificationJob
from vitalstream.streaming.redeliveries import RedeliveryFilterJob
from vitalstream.streaming.runner import StreamJob
from vitalstream.streaming.sessions import DeviceSessionJob
from vitalstream.streaming.shadow import ShadowModelJob
from vitalstream.streaming.silences import SilenceDetectionJob
from vitalstream.streaming.surges import FleetSurgeJob
from vitalstream.streaming.windows import SlidingWindowJob


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the job's process."""


def run_batches_with_crashes(
    job_factory: Callable[[], StreamJob], batches: list[DataFrame]
) -> DataFrame:
    """Process each batch in a new run, crashing and retrying the second after each of its writes."""
    original_publish = Location.publish

    def publish_and_crash(target: Location, staging: Location) -> None:
        original_publish(target, staging)
        raise SimulatedCrash

    for batch_id, batch_df in enumerate(batches):
        with pytest.MonkeyPatch.context() as patch:
            if batch_id == 1:
                patch.setattr(Location, "publish", publish_and_crash)
            while True:
                try:
                    job_factory().feed(batch_df, batch_id)
                    break
                except SimulatedCrash:
                    continue
    return job_factory().read()


def make_out_of_order_batches(df: DataFrame, time_expr: str) -> list[DataFrame]:
    """Return three batches: a hash-sampled third of the rows, then the rest split at midnight."""
    in_first_batch = xxhash64(*df.columns) % 3 == 0
    before_midnight = expr(time_expr) < lit(timestamp_at(600))
    return [
        df.filter(in_first_batch),
        df.filter(~in_first_batch & before_midnight),
        df.filter(~in_first_batch & ~before_midnight),
    ]


@pytest.fixture
def log(spark, awkward_dir) -> DataFrame:
    return HEARTBEAT_RECORDS.read(spark, awkward_dir)


@pytest.mark.parametrize(
    "job, name",
    [
        (
            lambda spark, output, _: LatestReadingsJob(spark, output),
            "latest_reading_upsert_stream",
        ),
        (LatestAlertsJob, "latest_alert_upsert_stream"),
        (SlidingWindowJob, "vitals_sliding_windows_stream"),
        (DeviceSessionJob, "device_sessions_stream"),
        (SilenceDetectionJob, "silence_after_alert_stream"),
        (FleetSurgeJob, "fleet_alert_surges_stream"),
    ],
)
def test_views_handle_out_of_order_records(
    spark, awkward_dir, detector, tmp_path, log, job, name
):
    batches = make_out_of_order_batches(log, "produced_at")
    result_df = run_batches_with_crashes(
        lambda: job(spark, tmp_path, detector), batches
    )
    assert_matches_reference(result_df, name, awkward_dir)


def test_cooldown_state_persists_across_batches(
    spark, awkward_dir, detector, tmp_path, log
):
    batches = split_into_increments(log, "record_id", 3)
    decisions_df = run_batches_with_crashes(
        lambda: Cooldown(spark, tmp_path, detector), batches
    )
    assert_matches_reference(decisions_df, "alert_cooldown_stream", awkward_dir)
    to_send_df = Cooldown(spark, tmp_path, detector).to_send.read().select("record_id")
    sent_df = decisions_df.filter("is_sent").select("record_id")
    assert sorted(to_send_df.collect()) == sorted(sent_df.collect())


@pytest.mark.parametrize(
    "job, name",
    [(Cooldown, "alert_cooldown_stream"), (EscalationJob, "sustained_alerts_stream")],
)
def test_state_carries_over_to_skewed_batch(
    spark, awkward_dir, detector, tmp_path, log, small_slices, job, name
):
    stream_job = job(spark, tmp_path, detector)
    stream_job.feed(log.filter("record_id < 500"), 0)
    stream_job.feed(log.filter("record_id >= 500"), 1)
    assert_matches_reference(stream_job.read(), name, awkward_dir)


def test_escalation_state_persists_across_batches(
    spark, awkward_dir, detector, tmp_path, log
):
    batches = split_into_increments(log, "record_id", 3)
    result_df = run_batches_with_crashes(
        lambda: EscalationJob(spark, tmp_path, detector), batches
    )
    assert_matches_reference(result_df, "sustained_alerts_stream", awkward_dir)


def test_imputes_missing_vitals_across_batches(
    spark, awkward_dir, detector, tmp_path, log
):
    batches = split_into_increments(log, "record_id", 3)
    filled_df = run_batches_with_crashes(
        lambda: GapFillingJob(spark, tmp_path, detector), batches
    )
    output_columns = (
        "record_id",
        "device_id",
        "donor_id",
        "filled_fields",
        "score",
        "prediction",
    )
    assert_matches_reference(
        filled_df.select(*output_columns), "fill_missing_vitals_stream", awkward_dir
    )


def test_shadow_model_does_not_emit_alerts(spark, awkward_dir, detector, tmp_path, log):
    job = ShadowModelJob(
        spark, tmp_path, detector, load_stored_model(spark, awkward_dir, "candidate")
    )
    result_df = run_batches_with_crashes(
        lambda: job, make_out_of_order_batches(log, "produced_at")
    )
    assert_matches_reference(result_df, "shadow_model_stream", awkward_dir)
    assert_matches_reference(job.alerts.read(), "detected_alerts", awkward_dir)


def test_deduplicates_redeliveries_across_batches(spark, awkward_dir, tmp_path):
    messages_df = DEVICE_MESSAGES.read(spark, awkward_dir)
    batches = split_into_increments(messages_df, "message_id", 3)
    job_factory = partial(RedeliveryFilterJob, spark, tmp_path, period_seconds=HOUR)
    deduplicated_df = run_batches_with_crashes(job_factory, batches)
    assert deduplicated_df.exceptAll(messages_df).isEmpty()
    result_df = deduplicated_df.withColumn("payload_bytes", length("payload")).drop(
        "topic", "qos", "payload"
    )
    assert_matches_reference(result_df, "drop_redeliveries_stream", awkward_dir)


def test_deduplicates_notifications_across_batches(spark, awkward_dir, tmp_path):
    messages_df = PHONE_MESSAGES.read(spark, awkward_dir)
    batches = [*make_out_of_order_batches(messages_df, "received_at")[:2], messages_df]
    notifications_df = run_batches_with_crashes(
        lambda: PhoneNotificationJob(spark, tmp_path), batches
    )
    assert_matches_reference(
        notifications_df, "phone_notifications_stream", awkward_dir
    )


def test_late_requests_and_pushes_update_delivery_status(spark, awkward_dir, tmp_path):
    events_df = union_requests_and_pushes(
        ALERT_REQUESTS.read(spark, awkward_dir), PHONE_MESSAGES.read(spark, awkward_dir)
    )
    batches = make_out_of_order_batches(events_df, "coalesce(requested_at, sent_at)")
    status_df = run_batches_with_crashes(
        lambda: DeliveryMatchJob(spark, tmp_path), batches
    )
    assert_matches_reference(status_df, "alert_delivery_match_stream", awkward_dir)


def test_silence_is_reported_updated_and_retracted(spark, detector, tmp_path):
    job = SilenceDetectionJob(spark, tmp_path, detector)
    steps = [
        (record(1, reading(ACUTE_VITALS), 590), []),
        (record(2, None, 650), []),
        (record(3, None, 651), [(1, None)]),
        (record(4, reading(NORMAL_VITALS), 200_000), [(1, 199_410_000)]),
        (record(5, reading(NORMAL_VITALS), 700), [(1, 110_000)]),
        (record(6, reading(NORMAL_VITALS, Age=None), 595), []),
    ]
    for batch_id, (input_record, expected) in enumerate(steps):
        job.feed(to_dataframe(spark, "heartbeat_records", [input_record]), batch_id)
        assert [
            (row.record_id, row.silence_ms) for row in job.read().collect()
        ] == expected


def test_late_record_merges_sessions_across_midnight(spark, detector, tmp_path):
    job = DeviceSessionJob(spark, tmp_path, detector)
    initial_records = [
        record(1, reading(ACUTE_VITALS), 580),
        record(2, reading(NORMAL_VITALS), 640),
    ]
    for batch_id, rows in enumerate(
        [initial_records, [], [record(3, reading(Age=None), 610)]]
    ):
        job.feed(to_dataframe(spark, "heartbeat_records", rows), batch_id)
    (session,) = collect_rows(job.read())
    assert tuple(session.values()) == (
        "dev-test",
        timestamp_at(580),
        timestamp_at(640),
        3,
        2,
        1,
    )
