"""Tests for batch jobs that maintain tables: reruns, idempotent loads and persisted output."""

import json
from collections import defaultdict
from datetime import date

from tests.building import (
    ACUTE_VITALS,
    to_dataframe,
    timestamp_at,
    make_log_df,
    reading,
)
from tests.comparing import (
    assert_matches_reference,
    assert_rows_equal,
    get_reference_rows,
    collect_rows,
)
from vitalstream.batch.backfill import AlertArchive, DateRange
from vitalstream.batch.daily_summary import DailySummary
from vitalstream.batch.keyed_relay import build_keyed_log, relay_keyed_by_device
from vitalstream.batch.quarantine import ScoredStore, quarantine_rejected_records
from vitalstream.models.linear import LinearModel
from vitalstream.models.vocabulary import Vocabulary
from vitalstream.plans.detector import Detector
from vitalstream.sources.tables import HEARTBEAT_RECORDS, TOKEN_CHANGES
from vitalstream.tokens.history import TokenHistory


def test_backfill_overwrites_date_range_even_when_result_is_empty(
    spark, detector, awkward_dir, tmp_path
):
    records_df = HEARTBEAT_RECORDS.read(spark, awkward_dir)
    backfill_date = date(2025, 3, 9)
    AlertArchive(spark, str(tmp_path)).backfill(records_df, detector)
    no_alert_detector = Detector(
        detector.vocabulary, LinearModel("quiet", -1, (0,) * 11)
    )
    archive = AlertArchive(spark, str(tmp_path))
    archive.backfill(
        records_df, no_alert_detector, DateRange(backfill_date, backfill_date)
    )

    all_alerts = get_reference_rows("detect_backfill_by_day", awkward_dir)
    expected_alerts = [
        alert for alert in all_alerts if alert["alert_date"] != backfill_date
    ]
    assert 0 < len(expected_alerts) < len(all_alerts)
    assert_rows_equal(collect_rows(archive.alerts.read()), expected_alerts)
    rejects_df = archive.rejects.read().select(
        "record_id", "device_id", "reason", "bad_fields"
    )
    assert_matches_reference(rejects_df, "quarantine_rejected_records", awkward_dir)


def test_quarantine_partitions_by_reason_and_preserves_payloads_and_offsets(
    spark, awkward_dir, tmp_path
):
    quarantine_rejected_records(spark, awkward_dir, str(tmp_path))
    assert len(list(tmp_path.glob("quarantine/reason=*"))) == 6
    columns = ["record_id", "record_value", "log_partition", "log_offset"]
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine")).select(columns)
    assert quarantined_df.exceptAll(
        HEARTBEAT_RECORDS.read(spark, awkward_dir).select(columns)
    ).isEmpty()


def test_replaying_repaired_records_is_idempotent(
    spark, detector, awkward_dir, tmp_path
):
    records_df = HEARTBEAT_RECORDS.read(spark, awkward_dir)
    ScoredStore(spark, str(tmp_path)).rebuild(records_df, detector)
    for _ in range(2):
        store = ScoredStore(spark, str(tmp_path))
        store.replay_repaired(detector)
    merged_df = store.scored.read().drop("produced_at")
    assert_matches_reference(merged_df, "replay_repaired_labels", awkward_dir)
    stored_rows = store.scored.read().collect() + store.quarantine.read().collect()
    assert sorted(r.record_id for r in stored_rows) == sorted(
        r.record_id for r in records_df.collect()
    )


def test_label_repair_skips_ambiguous_and_non_ascii_matches(spark, detector, tmp_path):
    extra_codes_df = to_dataframe(
        spark, "category_codes", [("Sex", "m", 2), ("Sex", "K", 3)]
    )
    ambiguous_detector = Detector(
        Vocabulary(detector.vocabulary.table.union(extra_codes_df)), detector.scorer
    )
    labels = ["m", "M ", "\N{KELVIN SIGN}", "\tF", " k "]
    store = ScoredStore(spark, str(tmp_path))
    store.rebuild(
        make_log_df(spark, [reading(ACUTE_VITALS, Sex=label) for label in labels]),
        ambiguous_detector,
    )
    store.replay_repaired(ambiguous_detector)
    assert {r.record_id: r.repaired for r in store.scored.read().collect()} == {
        0: False,
        4: True,
    }


def test_keyed_log_preserves_order_per_device(spark, awkward_dir, small_slices):
    log_rows = sorted(relay_keyed_by_device(spark, awkward_dir, partitions=3).collect())
    payloads = get_reference_rows("parsed_payloads", awkward_dir)
    assert [tuple(row)[:3] for row in log_rows] == sorted(
        (row["id"], row["device_id"], row["text"])
        for row in payloads
        if row["source"] == "broker"
    )
    offsets_by_partition = defaultdict(list)
    partitions_by_key = defaultdict(set)
    for row in log_rows:
        offsets_by_partition[row.log_partition].append(row.log_offset)
        partitions_by_key[row.record_key].add(row.log_partition)
    assert partitions_by_key.pop(None) == {0, 1, 2}
    assert all(len(partitions) == 1 for partitions in partitions_by_key.values())
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )


def test_keyed_log_distributes_devices_across_all_partitions(spark):
    rows = [
        (n, timestamp_at(0), "watch/heartbeat", 0, None, reading(device=f"dev-{n}"))
        for n in range(200)
    ]
    log_df = build_keyed_log(to_dataframe(spark, "device_messages", rows))
    assert {row.log_partition for row in log_df.collect()} == set(range(8))


def test_daily_summary_loads_each_record_once(spark, detector, awkward_dir, tmp_path):
    records_df = HEARTBEAT_RECORDS.read(spark, awkward_dir)
    for through_id in (-1, 5_000, 5_000, 100):
        summary = DailySummary(spark, str(tmp_path), detector)
        summary.load(records_df, through_id)
    first_day_paths = summary.table.folders(["2025-03-08"])
    summary.load(records_df.filter("record_id > 5000"), 20_000)
    assert_matches_reference(summary.read(), "device_daily_summary_merge", awkward_dir)
    assert first_day_paths and summary.table.folders(["2025-03-08"]) == first_day_paths


def test_token_history_skips_already_loaded_increments(spark, awkward_dir, tmp_path):
    for through_id in (150, 150, 20, 1_000):
        history = TokenHistory(spark, str(tmp_path))
        history.load(TOKEN_CHANGES.read(spark, awkward_dir), through_id)
    assert_matches_reference(history.read(), "token_history_merge", awkward_dir)
