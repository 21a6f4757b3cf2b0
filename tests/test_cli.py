"""Tests that CLI subcommands forward their options to the jobs."""

import math
from functools import partial
from unittest.mock import Mock

import numpy as np
import pytest

from tests.building import LABELS
from tests.comparing import assert_matches_reference, get_reference_rows
from vitalstream.batch.backfill import AlertArchive
from vitalstream.cli import streams
from vitalstream.cli.main import build_parser, main
from vitalstream.delivery.clients import UNREGISTERED, SendResult, HttpClient
from vitalstream.delivery.stand_in import StubClient
from vitalstream.models.vocabulary import Vocabulary
from vitalstream.streaming import runner


def run(command_line: str) -> None:
    main(command_line.split())


def test_pipeline_stages_run_individually(spark, awkward_dir, tmp_path):
    out = tmp_path
    trigger_arg = "--trigger available-now"
    messages_path = f"{awkward_dir}/device_messages.parquet"
    run(
        f"bridge --source {messages_path} --output {out}/b --target {out}/log {trigger_arg}"
    )
    run(
        f"detect --source {out}/log --output {out}/d --tables {awkward_dir} --record-lag {trigger_arg}"
    )
    run(
        f"notify --source {out}/d/outbox --output {out}/n --checkpoint {out}/progress {trigger_arg}"
    )

    expected = get_reference_rows("device_to_push_end_to_end", awkward_dir)
    pushes = (
        spark.read.parquet(f"{out}/n/outcomes").filter("outcome = 'message'").collect()
    )
    assert sorted(p.request_id for p in pushes) == sorted(
        row["message_id"] for row in expected
    )
    assert [
        row.backlog_records for row in spark.read.parquet(f"{out}/d/lag").collect()
    ] == [0]


@pytest.mark.parametrize("command", streams.COMMANDS, ids=lambda command: command.name)
def test_stream_command_forwards_checkpoint_and_trigger(
    spark, empty_dir, tmp_path, monkeypatch, command
):
    mock_run_stream = Mock()
    monkeypatch.setattr(runner, "run_stream", mock_run_stream)
    flag_values = {
        "--source": tmp_path,
        "--phone-messages": tmp_path,
        "--output": tmp_path / "out",
        "--checkpoint": tmp_path / "progress",
        "--tables": empty_dir,
        "--trigger": "7 seconds",
        "--gateway-url": "http://gateway.invalid/",
        "--notifier-url": "http://notifier.invalid/",
    }
    options = [
        f"{flag}={flag_values[flag]}"
        for flag, _ in command.options
        if flag in flag_values
    ]
    main([command.name, *options])
    _, checkpoint, trigger = mock_run_stream.call_args.args
    assert checkpoint.startswith(str(tmp_path))
    assert trigger == "7 seconds"


def own_model():
    class HighBloodPressureModel:
        def predict(self, features):
            return (features["RestingBP"] > 150) & (features["Sex"] == 0)

    return HighBloodPressureModel()


def test_detect_uses_external_encoders_and_model(spark, awkward_dir, tmp_path):
    vocabulary = Vocabulary.from_labels(spark, LABELS | {"Sex": np.array(["M", "F"])})
    vocabulary.save(f"{tmp_path}/category_codes.parquet")
    run(
        f"detect --source {awkward_dir}/heartbeat_records.parquet --output {tmp_path}/out "
        f"--tables {tmp_path} --model-object {__name__}:own_model --trigger available-now"
    )
    scored_rows = get_reference_rows("scored", awkward_dir)
    outbox_requests = spark.read.parquet(f"{tmp_path}/out/outbox").collect()
    assert sorted(request.request_id for request in outbox_requests) == sorted(
        row["record_id"]
        for row in scored_rows
        if row["resting_bp"] > 150 and row["sex"] == "M"
    )


def test_detect_trigger_defaults_to_one_second():
    assert (
        build_parser().parse_args("detect --source a --output b".split()).trigger
        == "1 second"
    )


def test_backfill_accepts_date_range(spark, awkward_dir, tmp_path):
    log_path = f"{awkward_dir}/heartbeat_records.parquet"
    run(
        f"backfill --source {log_path} --tables {awkward_dir} --output {tmp_path} --last-day 2025-03-08"
    )
    assert AlertArchive(spark, str(tmp_path)).alerts.partitions() == ["2025-03-08"]


def refusing_gateway():
    return Mock(send=Mock(return_value=SendResult(UNREGISTERED)))


def test_downstream_commands_read_streaming_pipeline_logs(
    spark, awkward_dir, tmp_path, capsys
):
    out = tmp_path
    tables_arg = f"--tables {awkward_dir}"
    run(
        f"chain --source {awkward_dir}/device_messages.parquet --output {out} {tables_arg} "
        f"--client {__name__}:refusing_gateway --trigger available-now"
    )
    run(
        f"dead-tokens --delivery-log {out}/sending/delivery_log {tables_arg} --output {out}/dead"
    )
    pushed_tokens = {
        row["token"]
        for row in get_reference_rows("device_to_push_end_to_end", awkward_dir)
    }
    assert (
        set()
        < {row.token for row in spark.read.parquet(f"{out}/dead").collect()}
        <= pushed_tokens
    )

    run(f"maintain-log --source {out}/bridge/log {tables_arg} --output {out}/history")
    assert capsys.readouterr().out.strip().endswith("log/_archive/block=0/batch_id=0")
    assert list(tmp_path.glob("bridge/log/_archive/*/*/*.parquet"))


def test_detect_dispatches_outbox_and_resends_lists_undelivered_alerts(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        HttpClient, "factory", lambda url: partial(StubClient, [(0, math.inf)])
    )
    out = tmp_path
    tables_arg = f"--tables {awkward_dir}"
    run(
        f"detect --source {awkward_dir}/heartbeat_records.parquet --output {out} {tables_arg} "
        "--notifier-url http://notifier.invalid/ --post-delays 0 --trigger available-now"
    )
    run(f"resends --receipts {out}/posting/receipts {tables_arg} --output {out}/again")
    undelivered_count = sum(
        row.alerts_lost for row in spark.read.parquet(f"{out}/again").collect()
    )
    assert undelivered_count == len(get_reference_rows("alerts", awkward_dir))


def test_runs_report_by_name(spark, awkward_dir, tmp_path):
    run(f"run log_partition_audit --tables {awkward_dir} --result {tmp_path}/audit")
    assert_matches_reference(
        spark.read.parquet(f"{tmp_path}/audit"), "log_partition_audit", awkward_dir
    )


def test_train_exits_with_error_without_exams(empty_dir, tmp_path):
    with pytest.raises(SystemExit, match="both diagnoses"):
        run(f"train --tables {empty_dir} --output {tmp_path} --family boosted")
