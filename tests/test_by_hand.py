"""Small test cases with hand-computed expected results, independent of the SQL definitions."""

import json
import re
from datetime import date

import pytest

from tests.building import (
    ACUTE_VITALS,
    NORMAL_VITALS,
    ENCODED_ACUTE_VITALS,
    to_dataframe,
    timestamp_at,
    make_message,
    reading,
    record,
    write_data_dir,
)
from tests.comparing import collect_rows
from vitalstream.batch.log_maintenance import LogHistory
from vitalstream.catalog import JOBS
from vitalstream.frames import create_local_df
from vitalstream.functions.time import DAY
from vitalstream.operators.cooldown import apply_cooldown
from vitalstream.sources.tables import HEARTBEAT_RECORDS, PHONE_MESSAGES
from vitalstream.storage.batch_log import BatchLog
from vitalstream.streaming.cooldown import STATE_SCHEMA
from vitalstream.streaming.gap_filling import GapFillingJob
from vitalstream.tokens.erasure import erase_withdrawn_phones

# Expected linear scores: intercept + sum(weight * feature).
ACUTE_SCORE, CALM_SCORE = 4.9375, -2.3984375


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name: str, **tables: list[tuple]) -> list[tuple]:
        return to_sorted_tuples(JOBS[name](spark, write_data_dir(tmp_path, **tables)))

    return run_job


def to_sorted_tuples(result) -> list[tuple]:
    return sorted(tuple(row.values()) for row in collect_rows(result))


def request(request_id: int, seconds: float, **overrides) -> tuple:
    return (
        request_id,
        timestamp_at(seconds),
        json.dumps(ENCODED_ACUTE_VITALS | overrides),
    )


def make_exam(exam_id: int, vitals: dict, label: int) -> tuple:
    return (exam_id, exam_id, timestamp_at(0), "north", None, *vitals.values(), label)


def test_alerts_with_risk(run):
    # The score bins starting at 4.875, 5.875 and 6.875 have positive rates of 1/2, 0 and 1.
    # Calibration pools the first two.
    older = ACUTE_VITALS | {"Age": 100}
    oldest = ACUTE_VITALS | {"Age": 132}
    exams = [
        make_exam(1, ACUTE_VITALS, 1),
        make_exam(2, ACUTE_VITALS, 0),
        make_exam(3, older, 0),
        make_exam(4, oldest, 1),
    ]
    records = [
        record(n, reading(ACUTE_VITALS, Age=age)) for n, age in enumerate([4, 129, 130])
    ]
    alerts = run("alerts_with_risk", clinic_exams=exams, heartbeat_records=records)
    assert [row[3] for row in alerts] == [2.9375, 6.84375, 6.875]
    assert [row[4] for row in alerts] == pytest.approx([1 / 3, 1 / 3, 1])


def test_alerts_to_resend(run):
    intervals = [(0, 500), (500, 1_000), (100, 200), (2_000, None)]
    outages = [
        (n, "notifier", timestamp_at(start), end and timestamp_at(end))
        for n, (start, end) in enumerate(intervals)
    ]
    outages.append((9, "gateway", timestamp_at(900), timestamp_at(1_500)))
    events = [("a", 699), ("a", 10), ("a", 700), ("b", 0), ("b", 1_999), ("b", 2_000)]
    records = [
        record(n, reading(ACUTE_VITALS, token), seconds)
        for n, (token, seconds) in enumerate(events)
    ]
    assert run(
        "alerts_to_resend", heartbeat_records=records, service_outages=outages
    ) == [
        (0, "a", timestamp_at(1_000), 301_000, 2),
        (3, "b", timestamp_at(1_000), 1_000_000, 1),
        (5, "b", None, None, 1),
    ]


def test_outage_impact(run):
    intervals = [(0, 10), (5, None), (10, 10), (20, 30)]
    outages = [
        (n, "gateway", timestamp_at(start), end and timestamp_at(end))
        for n, (start, end) in enumerate(intervals)
    ]
    events = [("a", -1), ("a", 0), ("a", 7), ("b", 10), ("a", 30)]
    records = [
        record(n, reading(ACUTE_VITALS, token), seconds)
        for n, (token, seconds) in enumerate(events)
    ]
    impact = run("outage_impact", heartbeat_records=records, service_outages=outages)
    assert [row[2:] for row in impact] == [
        (2, 1, timestamp_at(0)),
        (3, 2, timestamp_at(7)),
        (0, 0, None),
        (0, 0, None),
    ]


def test_dead_tokens(run):
    transitions = [
        (0, None, "old"),
        (50, "old", "new"),
        (50, None, "early"),
        (60, None, "brief"),
    ]
    transitions.append((70, "brief", None))
    changes = [
        (n, timestamp_at(seconds), old, new)
        for n, (seconds, old, new) in enumerate(transitions)
    ]
    pushes = [
        (90, "old"),
        (10, "old"),
        (10, "early"),
        (10, "brief"),
        (10, "unknown"),
        (90, "new"),
    ]
    requests = [
        request(n, seconds, DEVICE_ID=token)
        for n, (seconds, token) in enumerate(pushes)
    ]
    assert run("dead_tokens", token_changes=changes, alert_requests=requests) == [
        ("brief", 1, 0, None),
        ("old", 1, 1, "new"),
        ("unknown", 1, 0, None),
    ]


def test_misrouted_readings(run):
    payloads = [
        reading(ACUTE_VITALS, "a"),
        reading(NORMAL_VITALS, "a"),
        reading(ACUTE_VITALS, "b"),
        reading(Age=None),
    ]
    messages = [
        make_message(n, payload, "Watch/heartbeat")
        for n, payload in enumerate(payloads)
    ]
    messages += [
        make_message(8, reading(ACUTE_VITALS)),
        make_message(9, b"21 degrees", "home/attic"),
    ]
    topics = run("misrouted_readings", device_messages=messages)
    assert topics == [("Watch/heartbeat", 3, 2, 2, timestamp_at(2))]


def test_contradicted_alert_requests(run):
    requests = [request(0, 0), request(1, 0, prediction=0), request(2, 0, RestingBP=2)]
    requests += [
        request(3, 0, prediction=0, Sex="7"),
        request(4, 0, prediction=0, Age=None),
    ]
    assert run("contradicted_alert_requests", alert_requests=requests) == [
        (1, timestamp_at(0), "dev-test", 0, ACUTE_SCORE),
        (2, timestamp_at(0), "dev-test", 1, 0.0),
    ]


def test_vocabulary_swap_impact(run):
    # In the new vocabulary only ST is still encoded as 1, lowering an acute reading's score by 0.5.
    exams = [
        make_exam(1, ACUTE_VITALS, 1),
        make_exam(2, ACUTE_VITALS | {"RestingECG": "LVH"}, 0),
    ]
    payloads = [
        reading(ACUTE_VITALS),
        reading(ACUTE_VITALS, RestingBP=10),
        reading(ACUTE_VITALS, RestingECG="LVH"),
    ]
    records = [
        record(n, payload)
        for n, payload in enumerate([*payloads, reading(NORMAL_VITALS), b"junk"])
    ]
    impact = run(
        "vocabulary_swap_impact", clinic_exams=exams, heartbeat_records=records
    )
    assert impact == [(date(2025, 3, 8), 3, 1, 1, 2, 1, 1)]


def test_daily_wear_time(run):
    records = [
        record(n, reading(), seconds)
        for n, seconds in enumerate([0, 30, 61, 580, 610, 615])
    ]
    assert run(
        "daily_wear_time", heartbeat_records=[*records, record(9, reading(device=None))]
    ) == [
        ("dev-test", date(2025, 3, 8), 3, 50_000, 30_000),
        ("dev-test", date(2025, 3, 9), 1, 15_000, 15_000),
    ]


def test_gap_filling(run):
    null_vitals = dict.fromkeys(NORMAL_VITALS)
    records = [
        record(0, reading(NORMAL_VITALS, Age=None), 0),
        record(1, reading(ACUTE_VITALS), 0),
        record(2, reading(null_vitals, Age=36, Oldpeak=float("nan")), 30),
        record(3, reading(ACUTE_VITALS, Age=None), 31),
        record(4, reading(null_vitals), 1),
        record(5, reading(ACUTE_VITALS, Age=None, Sex="?"), 1),
        record(6, reading(NORMAL_VITALS), 9),
        record(7, reading(ACUTE_VITALS, Age=None), 8),
        record(8, reading(NORMAL_VITALS, Sex=None, MaxHR="fast"), 9),
    ]
    assert run("fill_missing_vitals_stream", heartbeat_records=records) == [
        (2, "dev-test", 1, ",".join(list(NORMAL_VITALS)[1:]), ACUTE_SCORE - 1, 1),
        (8, "dev-test", 6, "Sex,MaxHR", CALM_SCORE, 0),
    ]


def test_gap_filling_handles_duplicate_ids_late_ids_and_null_devices(
    spark, detector, tmp_path
):
    incomplete_reading = reading(Age=None)
    first_batch = [record(5, reading()), record(6, reading(device=None))]
    last_batch = [
        *[record(1, reading())] * 2,
        *[record(2, incomplete_reading)] * 2,
        record(7, incomplete_reading),
        record(8, reading(device=None, Age=None)),
        record(9, incomplete_reading),
        record(9, reading()),
        record(10, None),
    ]
    job = GapFillingJob(spark, tmp_path, detector)
    for batch_id, rows in enumerate([first_batch, [], last_batch]):
        job.feed(to_dataframe(spark, "heartbeat_records", rows), batch_id)
    assert to_sorted_tuples(job.read().select("record_id", "donor_id")) == [
        (2, 1),
        (2, 1),
        (7, 5),
        (9, 9),
    ]


@pytest.mark.parametrize("flood", [0, 900], ids=["ordinary", "flooding"])
def test_cooldown(spark, small_slices, capsys, flood):
    times = [59.999, 60, -500, 119, 125, 121, *(185 + n for n in range(flood))]
    alerts_df = create_local_df(
        spark, [(n, "a", timestamp_at(s)) for n, s in enumerate(times, 1)], STATE_SCHEMA
    )
    result_df = apply_cooldown(
        alerts_df, create_local_df(spark, [(0, "a", timestamp_at(0))], STATE_SCHEMA), 60
    )
    expected = [0, None, 2, 2, None, 5]
    expected += [7 + n // 60 * 60 if n % 60 else None for n in range(flood)]
    assert [row.held_by for row in result_df.orderBy("record_id").collect()] == expected
    result_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_log_maintenance_preserves_unconsumed_batches_and_is_idempotent(
    spark, detector, tmp_path
):
    consumed_records = [
        record(0, reading(), 399),
        record(1, reading(Age=None), 400),
        record(2, reading(ACUTE_VITALS), 700),
        record(3, reading(device="other"), 699),
        record(4, None, 699),
        record(5, reading(), 701),
        record(6, b"\xff", 600 + DAY),
        record(7, reading(), 600 + 3 * DAY),
    ]
    log = BatchLog(spark, str(tmp_path / "log"), HEARTBEAT_RECORDS.schema)
    history = LogHistory(spark, str(tmp_path / "history"))
    for batch_id, rows in enumerate(
        [consumed_records[:6], consumed_records[6:], [record(8, reading(), 0)]]
    ):
        log.append(to_dataframe(spark, "heartbeat_records", rows), batch_id)
    for batch_ids in ([0], [1], []):
        log.archive(batch_ids)
        assert history.maintain(log, detector) == []

    retention_reasons = {1: "lead_up", 2: "alert", 6: "recent", 7: "recent"}
    retained_records = to_sorted_tuples(
        history.records.read().drop("device_id", "is_alert")
    )
    assert retained_records == [
        (*consumed_records[n], reason) for n, reason in retention_reasons.items()
    ]
    on_disk_df = spark.read.schema("record_id BIGINT").parquet(
        *map(str, tmp_path.rglob("*.parquet"))
    )
    assert to_sorted_tuples(on_disk_df) == [(1,), (2,), (6,), (7,), (8,)]


def test_log_maintenance_handles_late_data_duplicate_ids_and_null_devices(
    spark, detector, tmp_path
):
    # Midnight is at 600 seconds. The late batch adds to the first and third days, not the second.
    on_time_batch = [
        record(0, reading(ACUTE_VITALS), 899),
        record(1, reading(ACUTE_VITALS), 899.999 + 2 * DAY),
        record(2, None, 600 + 4 * DAY),
    ]
    late_batch = [
        record(3, reading(), 598.999),
        record(4, reading(), 599),
        record(5, reading(), 599.999 + 2 * DAY),
        record(6, reading(ACUTE_VITALS, None), 599),
        record(7, None, 599),
        *[record(8, reading(ACUTE_VITALS, "twice"), 5)] * 2,
        record(9, reading(device="twice"), 5),
        record(9, None, 6),
        record(0, reading(device="quiet"), 7),
    ]
    log = BatchLog(spark, str(tmp_path / "log"), HEARTBEAT_RECORDS.schema)
    history = LogHistory(spark, str(tmp_path / "history"))
    for batch_id, rows in enumerate([[], on_time_batch, late_batch]):
        log.append(to_dataframe(spark, "heartbeat_records", rows), batch_id)
        log.archive([batch_id])
        history.maintain(log, detector)

    assert to_sorted_tuples(
        history.records.read().groupBy("record_id", "kept_as").count()
    ) == [
        (0, "alert", 1),
        (1, "recent", 1),
        (2, "recent", 1),
        (4, "lead_up", 1),
        (5, "lead_up", 1),
        (8, "alert", 4),
        (9, "lead_up", 2),
    ]


def test_erasure_follows_token_lineage_and_is_idempotent(spark, tmp_path):
    transitions = [
        (None, "a"),
        ("a", "b"),
        ("b", None),
        ("c", "d"),
        ("c", "e"),
        ("e", None),
    ]
    keyed_record = (2, b"b", *record(2, reading(device="d"))[2:])
    retained_records = [
        record(3, reading(device="a")[:-1]),
        record(4, reading(device="A")),
        record(5, None),
    ]
    data_dir = write_data_dir(
        tmp_path,
        token_changes=[
            (n, timestamp_at(n), old, new) for n, (old, new) in enumerate(transitions)
        ],
        heartbeat_records=[
            record(1, reading(device="a", Age=None)),
            keyed_record,
            *retained_records,
        ],
        device_messages=[
            make_message(1, reading(device="b"), "other"),
            make_message(2, reading(device="e")),
        ],
        alert_requests=[
            (1, timestamp_at(0), "{'DEVICE_ID': 'a'}"),
            request(2, 0),
            (3, timestamp_at(0), None),
        ],
        phone_messages=[(1, "b", None, timestamp_at(0), None)] * 2
        + [(2, None, None, timestamp_at(0), None)],
    )
    output_dir = str(tmp_path / "copies")
    for _ in range(2):
        assert to_sorted_tuples(
            erase_withdrawn_phones(spark, data_dir, output_dir)
        ) == [
            ("alert_requests", 1, 1),
            ("device_messages", 1, 1),
            ("heartbeat_records", 1, 1),
            ("heartbeat_records", 2, 1),
            ("phone_messages", 1, 2),
        ]
    assert (
        to_sorted_tuples(HEARTBEAT_RECORDS.read(spark, output_dir)) == retained_records
    )
    assert to_sorted_tuples(PHONE_MESSAGES.read(spark, output_dir)) == [
        (2, None, None, timestamp_at(0), None)
    ]
    assert HEARTBEAT_RECORDS.read(spark, data_dir).count() == 5


def test_erasure_counts_all_rows_with_duplicate_id(spark, tmp_path):
    def make_keyed_record(
        record_id: int, key: bytes | None, device: str | None
    ) -> tuple:
        return (record_id, key, *record(record_id, reading(device=device))[2:])

    # The tokens and the corrupted key are synthetic test data.
    duplicate_records = [
        make_keyed_record(1, b"a", "a"),
        make_keyed_record(2, b"a", "b"),
        make_keyed_record(3, b"b", None),
    ] * 2
    pushes = [(1, "a"), (1, None), (None, "c")]
    retained_records = [
        make_keyed_record(4, b"\xff", None),
        make_keyed_record(5, None, None),
        make_keyed_record(6, b"live", "live"),
    ]
    data_dir = write_data_dir(
        tmp_path,
        token_changes=[
            (0, timestamp_at(0), "a", "b"),
            (1, timestamp_at(1), "b", None),
            (2, timestamp_at(2), None, None),
        ],
        heartbeat_records=duplicate_records + retained_records,
        device_messages=[
            make_message(1, reading(device=device))
            for device in ("a", "b", "live", None)
        ],
        phone_messages=[(n, token, None, timestamp_at(0), None) for n, token in pushes],
    )
    output_dir = str(tmp_path / "copies")
    assert to_sorted_tuples(erase_withdrawn_phones(spark, data_dir, output_dir)) == [
        ("device_messages", 1, 4),
        ("heartbeat_records", 1, 2),
        ("heartbeat_records", 2, 2),
        ("heartbeat_records", 3, 2),
        ("phone_messages", 1, 2),
    ]
    assert (
        to_sorted_tuples(HEARTBEAT_RECORDS.read(spark, output_dir)) == retained_records
    )
    assert to_sorted_tuples(PHONE_MESSAGES.read(spark, output_dir)) == [
        (None, "c", None, timestamp_at(0), None)
    ]


def test_erasure_does_not_publish_if_null_id_row_retains_withdrawn_token(
    spark, tmp_path
):
    changes = [(0, timestamp_at(0), "a", None)]
    pushes = [(None, "a", None, timestamp_at(0), None)]
    data_dir = write_data_dir(tmp_path, token_changes=changes, phone_messages=pushes)
    with pytest.raises(RuntimeError, match="phone_messages still holds"):
        erase_withdrawn_phones(spark, data_dir, str(tmp_path / "copies"))
    assert not (tmp_path / "copies/phone_messages.parquet").exists()
