"""Streaming tests for the bridge, detector, monitor and notifier, using synthetic payloads."""

import json
import statistics

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tests.building import (
    ACUTE_VITALS,
    NORMAL_VITALS,
    ENCODED_ACUTE_VITALS,
    to_dataframe,
    timestamp_at,
    write_stream_file,
    make_message,
    reading,
    record,
)
from tests.comparing import get_reference_rows
from vitalstream.frames import create_empty_df, create_local_df
from vitalstream.operators.relay import to_log_records
from vitalstream.sources.kafka import KafkaTopic, from_kafka_columns, to_kafka_columns
from vitalstream.sources.log import read_records
from vitalstream.sources.progress import FileSourceProgress
from vitalstream.sources.tables import (
    ALERT_REQUESTS,
    DEVICE_MESSAGES,
    HEARTBEAT_RECORDS,
    PHONE_MESSAGES,
)
from vitalstream.storage.batch_log import BatchLog
from vitalstream.streaming.bridge import Bridge
from vitalstream.streaming.chain import StreamingPipeline
from vitalstream.streaming.delivery_match import (
    DeliveryMatchJob,
    union_requests_and_pushes,
)
from vitalstream.streaming.detection import DetectionJob
from vitalstream.streaming.lag import LagMonitor, detection_lag_monitor
from vitalstream.streaming.monitor import start_monitor
from vitalstream.streaming.notifier import NotifierJob
from vitalstream.streaming.recovery import detect_resume_after_stop, run_recovery_drill
from vitalstream.streaming.runner import AVAILABLE_NOW, AS_FAST_AS_POSSIBLE, run_stream


def ids(df: DataFrame) -> list[int]:
    return sorted(row[0] for row in df.collect())


def test_bridge_recovers_from_failed_append_without_data_loss(spark, inbox, tmp_path):
    class FailingLog:
        def append(self, records_df, batch_id):
            raise OSError("no space left")

    stream_df = DEVICE_MESSAGES.stream_from(spark, str(inbox))
    write_stream_file(
        inbox,
        "device_messages",
        make_message(1, b""),
        make_message(2, b"\xe9"),
        make_message(3, b"x", "other"),
    )
    Bridge(spark, tmp_path / "out").catch_up(stream_df)
    write_stream_file(inbox, "device_messages", make_message(4, b"not json"))
    with pytest.raises(StreamingQueryException, match="no space left"):
        Bridge(spark, tmp_path / "out", FailingLog()).catch_up(stream_df)

    bridge = Bridge(spark, tmp_path / "out")
    bridge.catch_up(stream_df)
    forwarded_df = bridge.receipts.read().filter("outcome = 'forwarded'")
    assert ids(bridge.read()) == ids(forwarded_df) == [1, 4]
    assert list(map(tuple, bridge.errors.read().collect())) == [
        (4, "OSError: no space left")
    ]
    assert [bytes(row.payload) for row in bridge.quarantined().collect()] == [b"\xe9"]


def test_detection_resumes_and_handles_batches_without_valid_readings(
    spark, detector, inbox, tmp_path
):
    sent_batches = []

    def capture_messages(messages_df, batch_id):
        sent_batches.append([json.loads(row.body) for row in messages_df.collect()])

    for input_record in (
        record(1, b"junk"),
        record(2, reading(ACUTE_VITALS)),
        record(3, reading(NORMAL_VITALS)),
    ):
        write_stream_file(inbox, "heartbeat_records", input_record)
        job = DetectionJob(spark, tmp_path / "out", detector, capture_messages)
        job.catch_up(read_records(spark, str(inbox)))
    assert sent_batches == [[], [ENCODED_ACUTE_VITALS], []]
    assert ids(job.read()) == [2]
    assert [(r.reason, bytes(r.record_value)) for r in job.quarantined().collect()] == [
        ("bad_json", b"junk")
    ]

    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        job.catch_up(
            read_records(spark, str(inbox)), checkpoint=str(tmp_path / "fresh")
        )


def test_notifier_quarantines_invalid_requests_with_bad_fields(spark, tmp_path):
    bodies = [
        json.dumps(ENCODED_ACUTE_VITALS),
        json.dumps(ENCODED_ACUTE_VITALS | {"Age": 1.5}),
    ]
    notifier = NotifierJob(spark, tmp_path)
    notifier.feed(
        to_dataframe(
            spark, "alert_requests", [(n, timestamp_at(0), bodies[n]) for n in (0, 1)]
        ),
        0,
    )
    assert ids(notifier.read()) == [0]
    assert [tuple(row)[2:] for row in notifier.quarantined().collect()] == [
        (bodies[1], "Age")
    ]


def test_recovery_drill_outputs_each_record_exactly_once(spark, awkward_dir):
    outcome_by_prediction = {1: "alert", 0: "normal", None: "rejected"}
    result = detect_resume_after_stop(spark, awkward_dir).collect()
    assert sorted(tuple(row)[:3] for row in result) == sorted(
        (row["record_id"], row["device_id"], outcome_by_prediction[row["prediction"]])
        for row in get_reference_rows("assessed", awkward_dir)
    )
    assert {row.run_no for row in result} == {1, 2}


def test_recovery_drill_splits_three_records_across_both_runs(
    spark, detector, tmp_path
):
    rows = [record(2**62 + i, reading(ACUTE_VITALS)) for i in range(3)]
    result_df = run_recovery_drill(
        to_dataframe(spark, "heartbeat_records", rows), detector, str(tmp_path)
    )
    assert [row.run_no for row in result_df.orderBy("record_id").collect()] == [1, 1, 2]


def test_monitor_resumes_with_console_and_file_sinks(spark, inbox, tmp_path):
    def run_and_count_input_rows(checkpoint: str, output_path: str | None) -> int:
        records_df = read_records(spark, str(inbox))
        query = start_monitor(
            records_df, str(tmp_path / checkpoint), output_path, AVAILABLE_NOW
        )
        query.awaitTermination()
        return sum(progress.numInputRows for progress in query.recentProgress)

    for record_id in (1, 2):
        write_stream_file(
            inbox, "heartbeat_records", record(record_id, reading(Age=record_id))
        )
        assert (
            run_and_count_input_rows("console", None)
            == run_and_count_input_rows("folder", str(tmp_path / "vitals"))
            == 1
        )
    assert sorted(
        r.age for r in spark.read.parquet(str(tmp_path / "vitals")).collect()
    ) == [1, 2]


def test_pipeline_runs_stages_concurrently_from_cold_start(
    spark, detector, inbox, tmp_path
):
    pipeline = StreamingPipeline(spark, str(tmp_path / "out"), detector)
    with pipeline.running(
        DEVICE_MESSAGES.stream_from(spark, str(inbox)), AS_FAST_AS_POSSIBLE
    ) as queries:
        for first_id in (10, 20):
            payloads = (reading(ACUTE_VITALS), reading(NORMAL_VITALS), b"\xff", b"{")
            write_stream_file(
                inbox,
                "device_messages",
                *(make_message(first_id + n, p) for n, p in enumerate(payloads)),
            )
            for query in queries:
                query.processAllAvailable()
    assert not any(query.isActive for query in queries)
    assert ids(pipeline.notifier.read()) == [10, 20]
    assert ids(pipeline.bridge.quarantined()) == [12, 22]
    assert ids(pipeline.detection.quarantined()) == [13, 23]


def test_file_discovery_stays_fast_after_an_hour_of_batches(
    spark, detector, inbox, tmp_path
):
    log = BatchLog(spark, str(inbox), HEARTBEAT_RECORDS.schema)
    for batch_id in range(3_600):
        (inbox / f"batch_id={batch_id}").mkdir()
    write_stream_file(
        inbox / "batch_id=7", "heartbeat_records", record(7, reading(ACUTE_VITALS))
    )
    job = DetectionJob(spark, tmp_path / "out", detector)
    job.consume(log, trigger=AVAILABLE_NOW)

    query = job.consume(log, trigger=AS_FAST_AS_POSSIBLE)
    for batch_id in range(3_600, 3_605):
        batch_df = to_dataframe(
            spark, "heartbeat_records", [record(batch_id, reading(ACUTE_VITALS))]
        )
        log.append(batch_df, batch_id)
        query.processAllAvailable()
    query.stop()
    assert (
        statistics.median(p.durationMs["latestOffset"] for p in query.recentProgress)
        < 500
    )
    assert log.live_ids() == [3_603, 3_604]
    all_records_df = HEARTBEAT_RECORDS.read_from(spark, str(inbox))
    assert ids(job.read()) == ids(all_records_df) == [7, *range(3_600, 3_605)]
    with pytest.raises(ValueError, match="would miss batches"):
        read_records(spark, str(inbox))


def test_batches_are_not_archived_until_consumed(spark, detector, inbox, tmp_path):
    def fail_to_send(messages_df, batch_id):
        raise OSError("down")

    log = BatchLog(spark, str(inbox), HEARTBEAT_RECORDS.schema)
    log.append(
        to_dataframe(spark, "heartbeat_records", [record(1, reading(ACUTE_VITALS))]), 0
    )
    with pytest.raises(StreamingQueryException, match="down"):
        DetectionJob(spark, tmp_path / "out", detector, fail_to_send).consume(
            log, trigger=AVAILABLE_NOW
        )
    log.append(
        to_dataframe(spark, "heartbeat_records", [record(2, reading(ACUTE_VITALS))]), 1
    )
    assert log.live_ids() == [0, 1]

    job = DetectionJob(spark, tmp_path / "out", detector)
    job.consume(log, trigger=AVAILABLE_NOW)
    log.append(
        to_dataframe(spark, "heartbeat_records", [record(2, reading(ACUTE_VITALS))]), 1
    )
    assert (log.live_ids(), log.next_batch_id()) == ([], 2)
    assert ids(job.read()) == ids(log.read()) == [1, 2]


def test_delivery_match_resumes_both_streams(spark, inbox, tmp_path):
    phones_dir = tmp_path / "phones"
    phones_dir.mkdir()

    def match_requests_to_pushes() -> dict[int, int | None]:
        events_df = union_requests_and_pushes(
            ALERT_REQUESTS.stream_from(spark, str(inbox)),
            PHONE_MESSAGES.stream_from(spark, str(phones_dir)),
        )
        status_df = DeliveryMatchJob(spark, tmp_path / "out").catch_up(events_df)
        return {row.request_id: row.push_id for row in status_df.collect()}

    write_stream_file(
        inbox,
        "alert_requests",
        (1, timestamp_at(595), json.dumps(ENCODED_ACUTE_VITALS)),
    )
    assert match_requests_to_pushes() == {1: None}
    write_stream_file(
        phones_dir,
        "phone_messages",
        (9, "dev-test", timestamp_at(605), timestamp_at(606), {}),
    )
    assert match_requests_to_pushes() == {1: 9}
    write_stream_file(
        inbox,
        "alert_requests",
        (2, timestamp_at(599), json.dumps(ENCODED_ACUTE_VITALS)),
    )
    write_stream_file(
        phones_dir,
        "phone_messages",
        (8, "dev-test", timestamp_at(596), timestamp_at(90_000), {}),
    )
    assert match_requests_to_pushes() == {1: 8, 2: 9}


def test_backlog_drains_in_bounded_batches(spark, awkward_dir):
    batches = (
        detection_lag_monitor(spark, awkward_dir, batches=3)
        .orderBy("batch_no")
        .collect()
    )
    total_records = HEARTBEAT_RECORDS.read(spark, awkward_dir).count()
    assert len(batches) >= 3
    assert sum(batch.records for batch in batches) == total_records
    assert all(
        batch.records_done + batch.backlog_records == total_records for batch in batches
    )
    assert batches[-1].backlog_records == 0
    assert max(batch.records for batch in batches) < total_records / 2


def test_lag_monitor_records_every_fast_batch_after_attaching_late(
    spark, inbox, tmp_path
):
    checkpoint = str(tmp_path / "checkpoint")

    def start_query(record_ids: range):
        for record_id in record_ids:
            write_stream_file(inbox, "heartbeat_records", record(record_id, None))
        writer = read_records(spark, str(inbox), max_intake=1).writeStream.format(
            "noop"
        )
        return run_stream(writer, checkpoint, AVAILABLE_NOW)

    def create_monitor() -> LagMonitor:
        progress = FileSourceProgress(spark, str(inbox), checkpoint)
        return LagMonitor(spark, str(tmp_path / "lag"), progress)

    start_query(range(2)).awaitTermination()
    create_monitor().follow(start_query(range(2, 112)))
    start_query(range(112, 113)).awaitTermination()
    create_monitor().follow(start_query(range(113, 115)))
    metrics = (
        create_monitor()
        .read()
        .select("batch_no", "records_done", "backlog_records")
        .collect()
    )
    expected = [(n, n + 1, 111 - n) for n in range(2, 112)] + [
        (113, 114, 1),
        (114, 115, 0),
    ]
    assert sorted(map(tuple, metrics)) == expected


def test_kafka_backlog_comes_from_offsets_and_each_batch_is_recorded_once(
    spark, tmp_path
):
    offsets = {
        "endOffset": {"log": {"0": 5}},
        "latestOffset": {"log": {"0": 9, "1": 2}},
    }
    progress = {
        "batchId": 0,
        "timestamp": "2025-03-01T00:00:00.000Z",
        "durationMs": {"addBatch": 1, "triggerExecution": 1_250},
        "sources": [{"numInputRows": 5, **offsets}],
    }
    LagMonitor(spark, str(tmp_path)).record([progress])
    monitor = LagMonitor(spark, str(tmp_path))
    monitor.record([progress, progress | {"batchId": 1}])
    metrics = (
        monitor.read().select("records_done", "backlog_records", "overrun_ms").collect()
    )
    assert sorted(map(tuple, metrics)) == [(5, 6, 250), (10, 6, 250)]


def test_parses_kafka_uri_into_reader_options():
    assert KafkaTopic.parse("/data/log") is None
    assert KafkaTopic.parse("kafka://a:1,b:2/heartbeat").reader_options(64, 500) == {
        "kafka.bootstrap.servers": "a:1,b:2",
        "subscribe": "heartbeat",
        "startingOffsets": "earliest",
        "minPartitions": "64",
        "maxOffsetsPerTrigger": "500",
    }
    with pytest.raises(ValueError, match="host:port/topic"):
        KafkaTopic.parse("kafka://a:1")


def test_record_bytes_round_trip_through_kafka_columns(spark):
    records_df = to_log_records(
        to_dataframe(spark, "device_messages", [make_message(1, b"payload")])
    )
    (produced_row,) = to_kafka_columns(records_df).collect()
    consumed_df = create_local_df(
        spark,
        [(*produced_row, partition, 7, timestamp_at(0), 0) for partition in (0, 1)],
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
        "timestamp TIMESTAMP, timestampType INT",
    )
    log_df = from_kafka_columns(consumed_df)
    assert log_df.dtypes == create_empty_df(spark, HEARTBEAT_RECORDS.schema).dtypes
    assert log_df.select("record_id").distinct().count() == 2
    assert tuple(log_df.first())[1:4] == (b"device_id", b"payload", "heartbeat")
