"""Tests for the detector's query plan and its supported scorers and vocabularies."""

import json
import math
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from tests.building import (
    ACUTE_VITALS,
    NORMAL_VITALS,
    INTERCEPT,
    WEIGHTS,
    to_arrow_table,
    to_dataframe,
    write_stream_file,
    make_log_df,
    reading,
    record,
)
from tests.comparing import assert_rows_equal, get_reference_rows, collect_rows
from vitalstream.models.linear import LinearModel, load_stored_model
from vitalstream.models.store import save_model
from vitalstream.models.supplied import SuppliedModel
from vitalstream.models.vocabulary import Vocabulary
from vitalstream.operators.lookup import MAX_INLINE_ENTRIES
from vitalstream.plans.detector import Detector
from vitalstream.plans.stages import alert_bodies, detected_alerts
from vitalstream.schema import ALERT, VITALS
from vitalstream.sources.tables import HEARTBEAT_RECORDS
from vitalstream.streaming.detection import DetectionJob


def outcomes(detector: Detector, records_df) -> list[dict]:
    return collect_rows(
        detector.assess(records_df).select("record_id", "prediction", "reason")
    )


def test_scores_known_readings(spark, detector):
    payloads = [
        reading(ACUTE_VITALS),
        reading(ACUTE_VITALS, RestingECG="Abnormal"),
        reading(NORMAL_VITALS),
    ]
    scored_df = detector.score(make_log_df(spark, payloads)).orderBy("record_id")
    assert [(row.score, row.prediction) for row in scored_df.collect()] == [
        (4.9375, 1),
        (4.9375, 1),
        (-2.3984375, 0),
    ]


def test_alerts_contain_category_codes_or_labels(spark, detector):
    log_df = make_log_df(
        spark, [reading(ACUTE_VITALS, RestingECG="Abnormal", Oldpeak=2.3)]
    )
    encoded, labelled = (
        tuple(detector.detect(log_df, use_labels).first())[3:]
        for use_labels in (False, True)
    )
    oldpeak = 2.299999952316284
    assert encoded == (
        68,
        "1",
        "3",
        160,
        320,
        1,
        "1",
        120,
        "1",
        oldpeak,
        "0",
        "dev-test",
        1,
    )
    assert labelled == (
        68,
        "M",
        "TA",
        160,
        320,
        1,
        "ST",
        120,
        "Y",
        oldpeak,
        "Down",
        "dev-test",
        1,
    )


def test_alert_bodies_deserialize_to_reference_alerts(spark, awkward_dir):
    bodies = {
        row.record_id: row.body for row in alert_bodies(spark, awkward_dir).collect()
    }
    assert {record_id: json.loads(body) for record_id, body in bodies.items()} == {
        alert["record_id"]: {field.key: alert[field.column] for field in ALERT}
        for alert in get_reference_rows("alerts", awkward_dir)
    }


def test_detection_is_one_narrow_stage_with_one_typed_parse(spark, sample_dir, capsys):
    detected_alerts(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan
    assert "Python" not in plan
    assert plan.count("from_json(StructField(Age,IntegerType") == 1
    assert (
        "struct<record_id:bigint,record_value:binary,topic:string,produced_at:timestamp>"
        in plan
    )


def test_codegen_method_size_is_within_jit_limit(
    spark, detector, sample_dir, tmp_path, capsys
):
    records_df = HEARTBEAT_RECORDS.read(spark, sample_dir)
    DetectionJob(spark, tmp_path, detector).prepare(records_df).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) <= 8_000


def test_strict_mode_raises_on_unknown_labels_only_for_complete_readings(
    spark, detector
):
    strict_detector = Detector(detector.vocabulary, detector.scorer, strict=True)
    assert (
        strict_detector.detect(
            make_log_df(spark, [reading(ACUTE_VITALS), reading(Sex="?", Age=None)])
        ).count()
        == 1
    )
    with pytest.raises(SparkRuntimeException, match="Unknown RestingECG label 'LVH'"):
        strict_detector.detect(
            make_log_df(spark, [reading(RestingECG="LVH", ST_Slope="?")])
        ).collect()
    with pytest.raises(SparkRuntimeException, match="Unknown Sex label 'm'"):
        strict_detector.score(
            make_log_df(spark, [reading(Sex="m", Oldpeak=math.inf)])
        ).count()


def test_large_vocabulary_join_matches_inline_lookup(spark, detector, awkward_dir):
    extra_entries = [
        ("Sex", f"label-{code}", code) for code in range(2, MAX_INLINE_ENTRIES + 2)
    ]
    large_vocabulary = Vocabulary(
        detector.vocabulary.table.union(
            to_dataframe(spark, "category_codes", extra_entries)
        )
    )
    log_df = HEARTBEAT_RECORDS.read(spark, awkward_dir)
    assert_rows_equal(
        outcomes(Detector(large_vocabulary, detector.scorer), log_df),
        outcomes(detector, log_df),
    )


@pytest.mark.parametrize("extra_labels", [0, 300])
def test_running_detector_ignores_vocabulary_file_changes(
    spark, detector, inbox, tmp_path, extra_labels
):
    entries = [tuple(row) for row in detector.vocabulary.table.collect()]
    entries += [("Sex", f"label-{n}", 2 + n) for n in range(extra_labels)]
    pq.write_table(
        to_arrow_table("category_codes", entries),
        path := str(tmp_path / "codes.parquet"),
    )
    loaded_detector = Detector(Vocabulary.load(spark, path), detector.scorer)
    job = DetectionJob(spark, tmp_path / "out", loaded_detector)
    query = job.start(HEARTBEAT_RECORDS.stream_from(spark, str(inbox)))
    pq.write_table(
        to_arrow_table("category_codes", [(*entry[:2], 0) for entry in entries]), path
    )
    write_stream_file(inbox, "heartbeat_records", record(1, reading(ACUTE_VITALS)))
    query.processAllAvailable()
    query.stop()
    assert [alert.sex for alert in job.read().collect()] == ["1"]


def test_supplied_model_receives_only_valid_named_features(
    spark, detector, awkward_dir
):
    feature_names = [field.key for field in VITALS]

    class InputValidatingModel:
        def predict(self, features):
            if (
                list(features.columns) != feature_names
                or features.empty
                or not np.isfinite(features).all(axis=None)
            ):
                raise ValueError(f"Unusable input: {features}")
            return features @ np.array(WEIGHTS) + INTERCEPT > 0

    custom_detector = Detector(
        detector.vocabulary, SuppliedModel(InputValidatingModel())
    )
    records_df = HEARTBEAT_RECORDS.read(spark, awkward_dir)
    assert_rows_equal(
        outcomes(custom_detector, records_df), outcomes(detector, records_df)
    )
    assert (
        outcomes(custom_detector, make_log_df(spark, [b"{}"]))[0]["prediction"] is None
    )


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, detector, tmp_path):
    path = str(tmp_path / "v1")
    save_model(spark, path, detector.vocabulary, detector.scorer)
    loaded_detector = Detector.published(spark, path)
    assert loaded_detector.scorer == detector.scorer
    assert_rows_equal(
        collect_rows(loaded_detector.vocabulary.table),
        collect_rows(detector.vocabulary.table),
    )
    with pytest.raises(Exception, match="already exists"):
        save_model(spark, path, detector.vocabulary, detector.scorer)


def test_rejects_unknown_or_non_finite_models(spark, empty_dir):
    with pytest.raises(ValueError, match="choose from candidate, standard"):
        load_stored_model(spark, empty_dir, "missing")
    with pytest.raises(ValueError, match="finite"):
        LinearModel("broken", math.nan, WEIGHTS)
