"""Tests that sketches and samples match exact results within their stated error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.comparing import get_reference_rows, run_sql
from vitalstream.plans.detector import read_scored_log
from vitalstream.reports.clinical import draw_stratified_sample, review_sample
from vitalstream.reports.delivery import (
    LATENCY_QUANTILES,
    push_latency_quantiles_approx,
)
from vitalstream.reports.fleet import (
    MEASURED_VITALS,
    VITAL_QUANTILES,
    active_devices_approx,
    vitals_quantiles_approx,
)


def assert_quantile(estimate, values: list, probability: float) -> None:
    if not values:
        assert estimate is None
        return
    assert estimate in values
    assert (
        sum(value < estimate for value in values)
        <= (probability + 0.002) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (probability - 0.002) * len(values) - 1
    )


def test_approx_active_device_counts_are_within_tolerance(spark, data_dir):
    device_ids_by_day = defaultdict(list)
    for row in get_reference_rows("assessed", data_dir):
        if row["device_id"] is not None:
            device_ids_by_day[row["day"]].append(row["device_id"])
    daily_stats = active_devices_approx(spark, data_dir).collect()
    assert {day.reading_date: day.records for day in daily_stats} == {
        d: len(ids) for d, ids in device_ids_by_day.items()
    }
    for day in daily_stats:
        recent_devices = [
            set(device_ids_by_day[day.reading_date - timedelta(days=days_ago)])
            for days_ago in range(3)
        ]
        assert day.devices_day == pytest.approx(len(recent_devices[0]), rel=0.03)
        assert day.devices_3_days == pytest.approx(
            len(set().union(*recent_devices)), rel=0.03
        )


def test_approx_vitals_quantiles_are_within_tolerance(spark, data_dir):
    values_by_group = defaultdict(list)
    for row in get_reference_rows("scored", data_dir):
        for field in MEASURED_VITALS:
            values_by_group[row["day"], field.key].append(row[field.column])
    groups = vitals_quantiles_approx(spark, data_dir).collect()
    assert {tuple(g)[:2]: g.readings for g in groups} == {
        k: len(v) for k, v in values_by_group.items()
    }
    for group in groups:
        for name, probability in VITAL_QUANTILES.items():
            assert_quantile(
                group[name],
                values_by_group[group.reading_date, group.feature],
                probability,
            )


def test_approx_push_latency_quantiles_are_within_tolerance(spark, data_dir):
    latencies_by_day = defaultdict(list)
    for row in run_sql("SELECT DISTINCT * FROM phone_messages", data_dir).to_pylist():
        if row["notification"] is not None and row["sent_at"] is not None:
            latency_ms = (row["received_at"] - row["sent_at"]) // timedelta(
                milliseconds=1
            )
            latencies_by_day[row["sent_at"].date()].append(latency_ms)
    daily_stats = push_latency_quantiles_approx(spark, data_dir).collect()
    assert sorted(day.sent_date for day in daily_stats) == sorted(latencies_by_day)
    for day in daily_stats:
        valid_latencies = [
            latency_ms
            for latency_ms in latencies_by_day[day.sent_date]
            if latency_ms >= 0
        ]
        assert (
            day.messages
            == len(valid_latencies)
            == len(latencies_by_day[day.sent_date]) - day.clock_errors
        )
        for name, probability in LATENCY_QUANTILES.items():
            assert_quantile(day[name], valid_latencies, probability)


def test_stratified_sample_has_exact_sizes_and_ignores_row_order(spark, data_dir):
    strata = defaultdict(set)
    for row in get_reference_rows("scored", data_dir):
        strata[row["day"], row["prediction"]].add((row["device_id"], row["record_id"]))
    sample = sorted(review_sample(spark, data_dir).collect())
    for stratum, readings in strata.items():
        device_count = len({device_id for device_id, _ in readings})
        stratum_sample = [row for row in sample if tuple(row)[:2] == stratum]
        assert [row.draw_no for row in stratum_sample] == list(
            range(1, min(device_count, 20) + 1)
        )
        assert len({row.device_id for row in stratum_sample}) == len(stratum_sample)
        assert {row.stratum_devices for row in stratum_sample} == {device_count}
        assert {(row.device_id, row.record_id) for row in stratum_sample} <= readings
    assert (
        sorted(
            draw_stratified_sample(
                read_scored_log(spark, data_dir).repartition(7)
            ).collect()
        )
        == sample
    )


def test_sampling_is_not_biased_toward_high_volume_devices(spark):
    num_days = 2_000
    readings_df = spark.range(num_days * 20).selectExpr(
        "id AS record_id",
        "timestamp_seconds(id div 20 * 86400) AS produced_at",
        "0 AS prediction",
        "concat('dev-', least(id % 20, 3)) AS device_id",
    )
    sample = draw_stratified_sample(readings_df, devices=1).collect()
    counts_by_device = Counter(row.device_id for row in sample)
    assert list(counts_by_device.values()) == pytest.approx(
        [num_days / 4] * 4, rel=0.15
    )
    assert len({row.record_id % 20 for row in sample}) == 20
