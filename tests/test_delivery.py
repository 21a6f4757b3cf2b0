"""Tests for delivery ordering, retries, receipts and replays. No test opens a connection."""

import http.client
import json
import time
import uuid
from datetime import UTC, datetime
from operator import itemgetter
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tests.building import (
    ACUTE_VITALS,
    ENCODED_ACUTE_VITALS,
    to_dataframe,
    timestamp_at,
    write_stream_file,
    make_log_df,
    make_message,
    reading,
)
from tests.comparing import collect_rows
from vitalstream.delivery.alerts import (
    Outbox,
    AlertSender,
    build_alert_messages,
    post_backlog,
)
from vitalstream.delivery.clients import SendResult, ClientFactory, HttpClient
from vitalstream.delivery.sending import MESSAGE_SCHEMA, SendPolicy
from vitalstream.frames import create_local_df
from vitalstream.plans.notifier import notify
from vitalstream.sources.tables import DEVICE_MESSAGES, HEARTBEAT_RECORDS
from vitalstream.streaming.chain import StreamingPipeline
from vitalstream.streaming.posting import OutboxDispatcher
from vitalstream.streaming.push_delivery import PushDeliveryJob
from vitalstream.streaming.runner import AVAILABLE_NOW, AS_FAST_AS_POSSIBLE

DRY_RUN = SendPolicy(delays=(0, 30, 300), timeout=2.5, dry_run=True)


def make_recording_client_factory(calls_dir: Path) -> ClientFactory:
    """Return a factory for fake clients that each record their calls to a separate file.

    The message token selects which failure, if any, the client simulates.
    """
    calls_dir.mkdir()

    class RecordingClient:
        def __init__(self):
            self.file = (calls_dir / uuid.uuid4().hex).open("w")

        def send(self, message, at_micros, timeout):
            call = {**message, "timeout": timeout, "clock": time.monotonic_ns()}
            print(
                json.dumps(call | {"task": TaskContext.get().partitionId()}),
                file=self.file,
            )
            time.sleep(0.05 if message["token"].startswith("is-slow") else 0)
            errors_by_token = {"times-out": TimeoutError, "has-a-bug": KeyError}
            if message["token"] in errors_by_token:
                raise errors_by_token[message["token"]]
            return SendResult(
                "http_422" if message["token"] == "is-refused" else None, "reply"
            )

        def close(self):
            self.file.close()

    return RecordingClient


def read_recorded_calls(calls_dir: Path) -> list[list[dict]]:
    return [
        list(map(json.loads, path.read_text().splitlines()))
        for path in calls_dir.iterdir()
    ]


def test_each_device_uses_one_client_and_sends_in_time_order(
    spark, detector, awkward_dir, tmp_path
):
    records_df = HEARTBEAT_RECORDS.read(spark, awkward_dir).repartition(5)
    alerts_df = detector.detect(records_df)
    sender = AlertSender(
        spark,
        str(tmp_path / "receipts"),
        make_recording_client_factory(tmp_path / "calls"),
        DRY_RUN,
    )
    sender(build_alert_messages(alerts_df), 0)
    sender(build_alert_messages(alerts_df), 0)
    assert sender.receipts.read().filter("ok").count() == alerts_df.count()

    calls_per_client = read_recorded_calls(tmp_path / "calls")
    assert sum(map(len, calls_per_client)) == alerts_df.count()
    tokens = [
        token
        for calls in calls_per_client
        for token in {call["token"] for call in calls}
    ]
    assert len(tokens) == len(set(tokens))
    for calls in calls_per_client:
        sorted_by_token = sorted(calls, key=lambda call: call["token"])
        assert sorted_by_token == sorted(
            calls, key=itemgetter("token", "due_micros", "source_id")
        )
        assert {call["timeout"] for call in calls} == {2.5}


def test_post_backlog_sends_in_small_batches_and_resumes(spark, detector, tmp_path):
    alerts_df = detector.detect(make_log_df(spark, [reading(ACUTE_VITALS)] * 90))
    sender = AlertSender(
        spark,
        str(tmp_path / "receipts"),
        make_recording_client_factory(tmp_path / "calls"),
        DRY_RUN,
    )
    post_backlog(
        build_alert_messages(alerts_df.filter("record_id < 30")), sender, per_wave=30
    )
    post_backlog(build_alert_messages(alerts_df), sender, per_wave=30)
    assert sender.receipts.read().count() == 90
    calls_per_client = read_recorded_calls(tmp_path / "calls")
    assert [len(calls) for calls in calls_per_client] == [30, 30, 30]
    ordered_calls = sorted(
        (call for calls in calls_per_client for call in calls),
        key=lambda call: call["clock"],
    )
    assert [call["source_id"] for call in ordered_calls] == list(range(90))


def test_failures_produce_receipts_and_only_transient_errors_are_retried(
    spark, detector, tmp_path
):
    tokens = ["times-out", "has-a-bug", "is-refused", "is-fine"]
    alerts_df = detector.detect(
        make_log_df(spark, [reading(ACUTE_VITALS, token) for token in tokens])
    )
    sender = AlertSender(
        spark,
        str(tmp_path / "receipts"),
        make_recording_client_factory(tmp_path / "calls"),
    )
    sender(build_alert_messages(alerts_df), 0)
    receipts = sender.receipts.read().orderBy("record_id").collect()
    assert [
        (r.attempts, r.error_code, r.delivered_at is not None) for r in receipts
    ] == [
        (3, "unavailable", False),
        (1, "KeyError", False),
        (1, "http_422", False),
        (1, None, True),
    ]


def make_due_messages(spark, tokens: list[str], first_id: int = 0) -> DataFrame:
    now = datetime.now(UTC)
    rows = [
        (n, f"key-{n}", token, "{}", now) for n, token in enumerate(tokens, first_id)
    ]
    return create_local_df(spark, rows, MESSAGE_SCHEMA)


def attempts_by_id(sender: AlertSender | OutboxDispatcher) -> dict[int, int]:
    receipts = sender.receipts.read().select("record_id", "attempts").collect()
    assert len(receipts) == len(dict(receipts))
    return dict(receipts)


def test_pending_retry_blocks_only_its_device_across_batches(spark, tmp_path):
    long_backoff_policy = SendPolicy(delays=(0, 3_600), tasks=1, connections=1)
    sender = AlertSender(
        spark,
        str(tmp_path / "out"),
        make_recording_client_factory(tmp_path / "calls"),
        long_backoff_policy,
    )
    sender(make_due_messages(spark, ["times-out", "times-out", "is-fine"]), 0)
    sender(make_due_messages(spark, ["times-out", "is-fine"], first_id=3), 1)
    assert attempts_by_id(sender) == {2: 1, 4: 1}
    pending_df = sender.pending.read().select("source_id", "attempts")
    assert dict(pending_df.collect()) == {0: 1, 1: 0, 3: 0}
    assert sum(map(len, read_recorded_calls(tmp_path / "calls"))) == 3


def test_pending_retries_resume_after_restart_without_new_input(spark, tmp_path):
    outbox = Outbox(spark, str(tmp_path / "outbox"))
    client_factory = make_recording_client_factory(tmp_path / "calls")
    policy = SendPolicy(delays=(0, 3), tasks=1)
    future_dated_df = make_due_messages(
        spark, ["times-out", "times-out", "is-fine"]
    ).withColumn("due_at", expr("due_at + INTERVAL 1 DAY"))
    outbox(future_dated_df, 0)
    dispatcher = OutboxDispatcher(spark, tmp_path / "out", client_factory, policy)
    dispatcher.consume(outbox.requests, trigger=AVAILABLE_NOW)
    assert attempts_by_id(dispatcher) == {2: 1}

    query = OutboxDispatcher(spark, tmp_path / "out", client_factory, policy).consume(
        outbox.requests
    )
    deadline = time.monotonic() + 90
    while len(attempts_by_id(dispatcher)) < 3 and time.monotonic() < deadline:
        query.awaitTermination(1)
    query.stop()
    assert attempts_by_id(dispatcher) == {0: 2, 1: 2, 2: 1}
    calls = sorted(
        sum(read_recorded_calls(tmp_path / "calls"), []), key=itemgetter("clock")
    )
    assert [call["source_id"] for call in calls if call["token"] == "times-out"] == [
        0,
        0,
        1,
        1,
    ]


def test_restart_after_failure_sends_failed_and_new_batches(spark, tmp_path):
    def failing_client_factory():
        raise ValueError("no credentials")

    outbox = Outbox(spark, str(tmp_path / "outbox"))
    outbox(make_due_messages(spark, ["is-fine"]), 0)
    with pytest.raises(StreamingQueryException, match="no credentials"):
        OutboxDispatcher(spark, tmp_path / "out", failing_client_factory).consume(
            outbox.requests, trigger=AVAILABLE_NOW
        )
    outbox(make_due_messages(spark, ["is-fine"], first_id=1), 1)
    dispatcher = OutboxDispatcher(
        spark, tmp_path / "out", make_recording_client_factory(tmp_path / "calls")
    )
    dispatcher.consume(outbox.requests, trigger=AVAILABLE_NOW)
    assert attempts_by_id(dispatcher) == {0: 1, 1: 1}


def test_crash_after_writing_receipts_preserves_pending_alerts(spark, tmp_path):
    client_factory = make_recording_client_factory(tmp_path / "calls")
    policy = SendPolicy(delays=(0, 3_600), tasks=1)
    messages_df = make_due_messages(spark, ["times-out", "is-fine"])
    failing_sender = AlertSender(spark, str(tmp_path / "out"), client_factory, policy)
    failing_sender.pending.replace = Mock(side_effect=OSError)
    with pytest.raises(OSError):
        failing_sender(messages_df, 0)
    sender = AlertSender(spark, str(tmp_path / "out"), client_factory, policy)
    sender(messages_df, 0)
    assert attempts_by_id(sender) == {1: 1}
    assert [row.source_id for row in sender.pending.read().collect()] == [0]


def test_small_batch_uses_many_clients_and_isolates_hot_key_in_time_limited_task(
    spark, tmp_path
):
    policy = SendPolicy(tasks=3, turn_seconds=0.2)
    sender = AlertSender(
        spark,
        str(tmp_path / "out"),
        make_recording_client_factory(tmp_path / "calls"),
        policy,
    )
    sender(
        make_due_messages(
            spark, [f"is-slow-{n}" for n in range(60)] + ["is-slow"] * 60
        ),
        0,
    )
    calls_per_client = read_recorded_calls(tmp_path / "calls")
    tasks = {
        (call["task"], call["token"] == "is-slow")
        for calls in calls_per_client
        for call in calls
    }
    assert tasks == {(0, True), (1, False), (2, False), (3, False)}
    assert len(calls_per_client) > 2 * len(tasks)
    completed_ids = sorted(attempts_by_id(sender))
    assert (
        completed_ids == list(range(len(completed_ids)))
        and 60 < len(completed_ids) < 70
    )
    assert sender.pending.read().count() == 120 - len(completed_ids)


def test_pipeline_sends_via_custom_client_with_alert_id_as_message_key(
    spark, detector, inbox, tmp_path
):
    delivery_job = PushDeliveryJob(
        spark, tmp_path / "sending", make_recording_client_factory(tmp_path / "calls")
    )
    pipeline = StreamingPipeline(
        spark, str(tmp_path / "out"), detector, sending=delivery_job
    )
    with pipeline.running(
        DEVICE_MESSAGES.stream_from(spark, str(inbox)), AS_FAST_AS_POSSIBLE
    ) as queries:
        write_stream_file(
            inbox,
            "device_messages",
            make_message(1, reading(ACUTE_VITALS)),
            make_message(2, reading()),
        )
        for query in queries:
            query.processAllAvailable()
    ((call,),), (log_entry,) = (
        read_recorded_calls(tmp_path / "calls"),
        delivery_job.read().collect(),
    )
    assert (
        call["message_key"]
        == log_entry.alert_id
        == pipeline.detection.read().first().alert_id
    )
    assert (log_entry.request_id, log_entry.token, log_entry.ok) == (
        1,
        "dev-test",
        True,
    )


def test_replayed_batch_does_not_resend_pushes(spark, tmp_path):
    requests_df = to_dataframe(
        spark,
        "alert_requests",
        [
            (1, timestamp_at(0), json.dumps(ENCODED_ACUTE_VITALS)),
            (2, timestamp_at(0), "{}"),
        ],
    )
    job = PushDeliveryJob(
        spark, tmp_path / "out", make_recording_client_factory(tmp_path / "calls")
    )
    job.feed(notify(requests_df), 0)
    job.feed(notify(requests_df), 0)
    (log_entry,) = collect_rows(job.read())
    assert tuple(log_entry.values()) == (
        1,
        "dev-test",
        True,
        None,
        "reply",
        timestamp_at(0),
        "request-1",
    )
    ((call,),) = read_recorded_calls(tmp_path / "calls")
    assert json.loads(call["body"]) == {
        "token": "dev-test",
        "notification": {"title": "Heart rate alert", "body": "Emergency!!!"},
        "data": {key: str(value) for key, value in ENCODED_ACUTE_VITALS.items()},
    }


@pytest.mark.parametrize(
    "response, answer",
    [
        (SimpleNamespace(status=200, read=lambda: b"id-1"), SendResult(None, "id-1")),
        (SimpleNamespace(status=422, read=lambda: b"no"), SendResult("http_422")),
        (
            SimpleNamespace(status=404, read=lambda: b"no such page"),
            SendResult("http_404"),
        ),
        (
            SimpleNamespace(status=404, read=lambda: b'{"e":"UNREGISTERED"}'),
            SendResult("unregistered"),
        ),
        (SimpleNamespace(status=410, read=lambda: b""), SendResult("unregistered")),
        (SimpleNamespace(status=429, read=lambda: b""), SendResult("unavailable")),
        (SimpleNamespace(status=503, read=lambda: b""), SendResult("unavailable")),
        (TimeoutError(), SendResult("unavailable")),
    ],
)
def test_http_client_maps_responses_to_send_results(monkeypatch, response, answer):
    connection = Mock(getresponse=Mock(side_effect=[response]))
    monkeypatch.setattr(http.client, "HTTPConnection", lambda host, port: connection)
    client = HttpClient("http://notifier.invalid:3000/alerts?v=1")
    assert client.send({"message_key": "key-1", "body": "{}"}, 0, timeout=3) == answer
    headers = {"Content-Type": "application/json", "Idempotency-Key": "key-1"}
    connection.request.assert_called_once_with("POST", "/alerts?v=1", b"{}", headers)
    assert connection.timeout == 3


def test_invalid_url_is_rejected_before_any_task_runs():
    with pytest.raises(ValueError, match="http or https"):
        HttpClient.factory("notifier.invalid/alerts")
