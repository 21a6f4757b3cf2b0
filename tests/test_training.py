"""Tests for trained models against NumPy reference implementations and holdout labels."""

import bisect
from datetime import timedelta
from itertools import starmap
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit

from tests.building import NORMAL_VITALS, reading, record, write_data_dir
from tests.comparing import assert_rows_equal, collect_rows, run_sql
from vitalstream.definitions import build_definition_sql
from vitalstream.models.store import load_model
from vitalstream.models.vocabulary import Vocabulary
from vitalstream.plans.detector import Detector, read_scorable_log, read_scored_log
from vitalstream.schema import VITALS, columns_of
from vitalstream.sources.tables import CLINIC_EXAMS, HEARTBEAT_RECORDS
from vitalstream.streaming.detection import DetectionJob
from vitalstream.training.anomalies import (
    DISTANCE_FIELDS,
    HealthyShape,
    vitals_anomaly_distances,
)
from vitalstream.training.classifier import (
    MODEL_FAMILIES,
    retrain_and_rescore_log,
    train_and_publish_classifier,
    train_classifier,
)
from vitalstream.training.clusters import (
    MEAN_FEATURES,
    cluster_devices,
    device_vitals_clusters,
)
from vitalstream.training.early_warning import (
    FEATURE_COLUMNS,
    build_examples,
    early_warning_forecast,
)
from vitalstream.training.exams import load_usable_exams
from vitalstream.training.logistic import cross_validate_penalty, fit_logistic_weights
from vitalstream.training.online import (
    Belief,
    OnlineTrainingJob,
    online_model_refresh_stream,
)
from vitalstream.training.vocabulary import fit_vocabulary

TERMS = ["intercept", *(field.key for field in VITALS)]


def load_reference_result(name: str, data_dir: str, index: str) -> pd.DataFrame:
    return (
        run_sql(build_definition_sql(name), data_dir)
        .to_pandas()
        .set_index(index)
        .sort_index()
    )


def load_exams(data_dir: str) -> pd.DataFrame:
    exams = load_reference_result("usable_exams", data_dir, "exam_id")
    return exams.assign(is_holdout=exams.patient_id % 7 == 0)


def auc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    return (scores.rank()[labels == 1].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


def fit_reference_model(
    exams: pd.DataFrame, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit L2 logistic regression by gradient descent and return standardised and raw weights."""
    features = np.stack(exams.features)
    mean = features.mean(axis=0)
    stddev = features.std(axis=0, ddof=1)
    stddev[stddev == 0] = np.inf
    design_matrix = np.column_stack([np.ones(len(exams)), (features - mean) / stddev])
    weights = np.zeros(12)
    labels = exams.heart_disease.to_numpy()
    for _ in range(1_500):
        errors = 1 / (1 + np.exp(-design_matrix @ weights)) - labels
        weights -= (
            design_matrix.T @ errors / len(exams) + penalty * np.r_[0, weights[1:]]
        ) / (1 + penalty)
    raw_weights = weights[1:] / stddev
    return weights, np.r_[weights[0] - raw_weights @ mean, raw_weights]


def load_saved_weights(spark, folder: Path) -> list[float]:
    _, model = load_model(spark, str(folder / "model"))
    return [model.intercept, *model.weights]


def assert_predicts_exams(result, exams: pd.DataFrame, tolerance: float) -> None:
    """Assert all usable exams are scored and holdout metrics don't regress from the deployed model."""
    predicted = result.toPandas().set_index("exam_id").sort_index()
    assert predicted[["is_holdout", "heart_disease"]].equals(
        exams[["is_holdout", "heart_disease"]]
    )
    assert predicted.probability.between(0, 1).all()
    assert (predicted.prediction == (predicted.probability > 0.5)).all()
    new = predicted[exams.is_holdout]
    baseline = exams[exams.is_holdout]
    assert (
        auc(new.probability, new.heart_disease)
        >= auc(baseline.score, baseline.heart_disease) - tolerance
    )
    baseline_accuracy = ((baseline.score > 0) == baseline.heart_disease).mean()
    assert (new.prediction == new.heart_disease).mean() >= baseline_accuracy - tolerance


def test_fitted_vocabulary_round_trips(spark, awkward_dir, tmp_path):
    fitted = fit_vocabulary(spark, awkward_dir, str(tmp_path)).select(
        "feature", "category", "code"
    )
    loaded = Vocabulary.load(spark, str(tmp_path / "vocabulary"))
    assert_rows_equal(collect_rows(loaded.table), collect_rows(fitted))


def test_logistic_weights_match_reference_fit(spark, data_dir, tmp_path):
    standard_weights, raw_weights = fit_reference_model(
        load_exams(data_dir).query("~is_holdout"), penalty=0.01
    )
    terms = (
        fit_logistic_weights(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index("term")
    )
    assert list(terms.standard_weight[TERMS]) == pytest.approx(
        standard_weights, abs=1e-4
    )
    assert list(terms.raw_weight[TERMS]) == pytest.approx(raw_weights, abs=1e-3)
    assert load_saved_weights(spark, tmp_path) == list(terms.raw_weight[TERMS])


def test_cross_validation_matches_per_fold_reference_fits(spark, data_dir, tmp_path):
    training = load_exams(data_dir).query("~is_holdout")
    losses = cross_validate_penalty(spark, data_dir, str(tmp_path)).toPandas()
    assert len(losses) == 25
    for row in losses.itertuples():
        validation = training[training.patient_id % 5 == row.fold_no]
        _, raw_weights = fit_reference_model(
            training.drop(validation.index), row.penalty
        )
        scores = raw_weights[0] + np.stack(validation.features) @ raw_weights[1:]
        loss = np.mean(np.logaddexp(0, scores) - validation.heart_disease * scores)
        assert (row.exams, row.log_loss) == (
            len(validation),
            pytest.approx(loss, abs=1e-7),
        )
    best_penalty = losses.groupby("penalty").log_loss.mean().idxmin()
    assert (losses.is_best == (losses.penalty == best_penalty)).all()
    assert load_saved_weights(spark, tmp_path) == pytest.approx(
        fit_reference_model(training, best_penalty)[1], abs=1e-3
    )


def test_published_classifier_meets_baseline_and_produces_alerts(
    spark, data_dir, tmp_path
):
    exams = load_exams(data_dir)
    assert_predicts_exams(
        train_and_publish_classifier(spark, data_dir, str(tmp_path)), exams, 0.02
    )
    metrics = pd.read_parquet(tmp_path / "holdout_metrics").set_index("model_name")
    holdout = exams[exams.is_holdout]
    assert sorted(metrics.index) == ["deployed", "new"]
    assert metrics.auc["deployed"] == pytest.approx(
        auc(holdout.score, holdout.heart_disease)
    )

    published_detector = Detector.published(spark, str(tmp_path / "model"))
    job = DetectionJob(spark, tmp_path / "detector", published_detector)
    assert job.catch_up(HEARTBEAT_RECORDS.stream(spark, data_dir)).count() > 0
    rejected = load_reference_result(
        "quarantine_rejected_records", data_dir, "record_id"
    )
    assert job.quarantined().count() == len(rejected)


def test_retraining_scores_previously_unknown_categories(spark, data_dir):
    result = (
        retrain_and_rescore_log(spark, data_dir)
        .toPandas()
        .set_index(["origin", "row_id"])
    )
    assert result.index.is_unique
    assert (result.prediction == (result.probability > 0.5)).all()
    holdout = load_exams(data_dir).query("is_holdout")
    new_auc = auc(result.probability["exam"][holdout.index], holdout.heart_disease)
    assert new_auc >= auc(holdout.score, holdout.heart_disease) - 0.03

    exams = run_sql("FROM clinic_exams WHERE isfinite(oldpeak)", data_dir).to_pandas()
    exams = exams.dropna(subset=columns_of(VITALS)).query("heart_disease in (0, 1)")
    exams = exams.assign(ecg_label=exams.resting_ecg.replace("Abnormal", "ST"))
    category_columns = [
        "sex",
        "chest_pain_type",
        "ecg_label",
        "exercise_angina",
        "st_slope",
    ]
    known_labels = {
        column: set(exams[exams.patient_id % 7 != 0][column])
        for column in category_columns
    }
    exams = exams[
        exams[category_columns].isin(known_labels).all(axis=1)
        & (exams.patient_id % 7 == 0)
    ]
    log = load_reference_result("assessed", data_dir, "record_id").query(
        "complete and abs(oldpeak) < inf"
    )
    log = log[log[category_columns].isin(known_labels).all(axis=1)]
    assert log.score.isna().any()
    assert set(result.loc["exam"].index) == set(exams.exam_id)
    assert set(result.loc["record"].index) == set(log.index)


def test_forest_training_is_independent_of_row_order(spark, awkward_dir):
    exams = load_usable_exams(spark, awkward_dir)
    first, second = (
        collect_rows(
            train_classifier(training, MODEL_FAMILIES["forest"]()).score(exams)
        )
        for training in (exams, exams.repartition(3, "age"))
    )
    assert_rows_equal(first, second)


def test_online_training_meets_baseline(spark, data_dir, tmp_path):
    exams = load_exams(data_dir)
    result = online_model_refresh_stream(spark, data_dir, str(tmp_path))
    assert_predicts_exams(result, exams, 0.03)
    assert {row.exams_learned for row in result.collect()} == {
        (~exams.is_holdout).sum()
    }
    versions = [
        Detector.published(spark, str(path)) for path in tmp_path.glob("versions/0*")
    ]
    assert len({version.scorer for version in versions}) == 3


def test_online_training_skips_duplicates_and_holdout(
    spark, detector, awkward_dir, tmp_path
):
    exams = CLINIC_EXAMS.read(spark, awkward_dir)
    training = exams.where("patient_id % 7 <> 0").distinct()

    def train_on_batches(name: str, batches: list[tuple]) -> Belief:
        for batch_id, batch in batches:
            job = OnlineTrainingJob(spark, tmp_path / name, detector.vocabulary)
            job.feed(batch, batch_id)
        return job.latest()

    is_early = col("exam_id") < 450
    early_exams = exams.where(is_early)
    dirty_model = train_on_batches(
        "messy", [(0, early_exams), (0, early_exams), (1, exams.limit(0)), (2, exams)]
    )
    clean_model = train_on_batches(
        "clean", [(0, training.where(is_early)), (1, training.where(~is_early))]
    )
    usable = load_exams(awkward_dir)
    assert (
        dirty_model.exams_learned
        == clean_model.exams_learned
        == (~usable.is_holdout).sum()
    )
    assert dirty_model.weights == pytest.approx(clean_model.weights, abs=1e-6)

    # Compare probabilities rather than weights: incremental training only approximates a
    # full-batch fit, and constant features make the intercept unidentifiable.
    def predict_proba(model: Belief) -> np.ndarray:
        return 1 / (
            1
            + np.exp(-model.weights[0] - np.stack(usable.features) @ model.weights[1:])
        )

    assert predict_proba(dirty_model) == pytest.approx(
        predict_proba(train_on_batches("at-once", [(0, training)])), abs=0.03
    )


def test_clusters_converge_with_low_inertia(spark, sample_dir, tmp_path):
    devices = device_vitals_clusters(spark, sample_dir, str(tmp_path)).toPandas()
    devices = devices.set_index("device_id").sort_index()
    scored = load_reference_result("scored", sample_dir, "record_id")
    means = scored.groupby("device_id")[columns_of(MEAN_FEATURES.values())].mean()
    assert np.allclose(devices[list(MEAN_FEATURES)], means)

    points = (means - means.mean()) / means.std()
    centroids = points.groupby(devices.cluster_no).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == devices.cluster_no).mean() >= 0.95

    def compute_inertia(groups) -> float:
        return (
            ((points - points.groupby(groups).transform("mean")) ** 2).to_numpy().sum()
        )

    bp_quintiles = pd.qcut(devices.mean_bp.rank(method="first"), 5, labels=False)
    assert compute_inertia(devices.cluster_no) < compute_inertia(bp_quintiles)
    assert len(pd.read_parquet(tmp_path / "cluster_centres")) == 20


def test_clustering_recovers_five_profiles_despite_invalid_records(spark, tmp_path):
    profiles = [
        {"RestingBP": 200},
        {"Cholesterol": 400},
        {"MaxHR": 60},
        {"Oldpeak": 5.0},
        {},
    ]
    payloads = [
        reading(
            NORMAL_VITALS | {"MaxHR": 170 + device_no} | profile,
            f"{profile_no}-{device_no}",
        )
        for profile_no, profile in enumerate(profiles)
        for device_no in [*range(12), *[0] * 40]
    ]
    payloads += [
        None,
        b"{",
        reading(device="0-1", Oldpeak="Infinity"),
        reading(device=None),
    ]
    folder = write_data_dir(
        tmp_path, heartbeat_records=list(starmap(record, enumerate(payloads)))
    )
    devices = device_vitals_clusters(spark, folder).collect()
    assert len(devices) == 60
    assert len({device.cluster_no for device in devices}) == 5
    assert len({(device.device_id[0], device.cluster_no) for device in devices}) == 5


def test_devices_with_equal_means_share_a_cluster(spark, awkward_dir, tmp_path):
    has_normal_vitals = "resting_bp = 120 AND max_hr = 175 AND oldpeak = 1"
    normal_readings = read_scorable_log(spark, awkward_dir).where(has_normal_vitals)
    assignments = cluster_devices(normal_readings, str(tmp_path / "centres")).collect()
    assert len(assignments) > 5
    assert len({device.cluster_no for device in assignments}) == 1


def test_anomaly_distances_are_mahalanobis_distances(spark, data_dir):
    healthy = load_exams(data_dir).query("heart_disease == 0")[
        columns_of(DISTANCE_FIELDS)
    ]
    deviations = (
        load_reference_result("scored", data_dir, "record_id")[healthy.columns]
        - healthy.mean()
    )
    expected = (
        deviations * (deviations.to_numpy() @ np.linalg.inv(healthy.cov()))
    ).sum(axis=1)
    result = vitals_anomaly_distances(spark, data_dir).orderBy("record_id").toPandas()
    assert list(result.record_id) == list(expected.index)
    assert np.allclose(result.squared_distance, expected, rtol=1e-9)
    assert list(result.is_unusual) == list(expected > 20.5)


def test_anomaly_fit_returns_none_for_too_few_rows_or_singular_covariance(
    spark, sample_dir
):
    healthy = load_usable_exams(spark, sample_dir).where("heart_disease = 0")
    assert HealthyShape.fit(healthy.limit(5)) is None
    assert HealthyShape.fit(healthy.withColumn("oldpeak", lit(0.1))) is None
    assert (
        HealthyShape.fit(healthy.withColumn("max_hr", expr("220 - age + resting_bp")))
        is None
    )


def test_forecast_has_correct_labels_and_meets_baseline_auc(spark, data_dir):
    scored = load_reference_result("scored", data_dir, "record_id")
    alert_times = (
        scored.query("prediction == 1").groupby("device_id").produced_at.apply(sorted)
    )

    def alert_follows(row) -> bool:
        times = alert_times.get(row.device_id, [])
        horizon = row.produced_at + timedelta(seconds=10)
        return bisect.bisect_right(times, horizon) > bisect.bisect_right(
            times, row.produced_at
        )

    test_set = scored[
        (scored.prediction == 0) & (scored.day >= scored.day.max() - timedelta(days=1))
    ]
    result = (
        early_warning_forecast(spark, data_dir)
        .toPandas()
        .set_index("record_id")
        .sort_index()
    )
    assert list(result.index) == list(test_set.index)
    assert list(result.alert_follows) == list(map(alert_follows, test_set.itertuples()))
    assert result.risk.between(0, 1).all()
    labels = result.alert_follows
    if min(labels.sum(), (1 - labels).sum()) >= 200:
        assert auc(result.risk, labels) >= auc(test_set.score, labels) - 0.02


def test_forecast_features_do_not_leak_future_readings(
    spark, awkward_dir, small_slices
):
    scored = read_scored_log(spark, awkward_dir)
    is_past = "produced_at < timestamp '2025-03-09 00:10:05Z'"
    with_future = (
        build_examples(scored).where(is_past).select("record_id", *FEATURE_COLUMNS)
    )
    without_future = build_examples(scored.where(is_past)).select(
        "record_id", *FEATURE_COLUMNS
    )
    assert_rows_equal(collect_rows(with_future), collect_rows(without_future))
