"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.building import NON_UTC_TIMEZONE, write_data_dir
from vitalstream.operators.ordered import SAMPLES_PER_SLICE, SLICE_ROWS_SETTING
from vitalstream.plans.detector import Detector
from vitalstream.session import build_session
from vitalstream.storage.staging import CHECKPOINT_DIR_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Tests inspect their jobs' stages. Past the default of 1,000, Spark evicts even recent ones.
        "spark.ui.retainedStages": "1000000",
    }
    session = build_session("vitalstream-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_DIR_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def foreign_time_zone(spark) -> None:
    """Set a non-UTC session time zone, since results must not depend on it."""
    spark.conf.set("spark.sql.session.timeZone", NON_UTC_TIMEZONE)


@pytest.fixture
def small_slices(spark) -> Iterator[None]:
    """Lower the hot-key threshold to a few hundred rows to exercise the skew-handling code paths."""
    spark.conf.set(SLICE_ROWS_SETTING, SAMPLES_PER_SLICE)
    yield
    spark.conf.unset(SLICE_ROWS_SETTING)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Sample dataset with a week of realistic traffic from on the order of a hundred devices."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name a folder with sample data")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Small edge-case dataset with ties, boundary values, duplicates, late rows and hot keys."""
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Dataset with category codes and models, but no traffic or exams."""
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def inbox(tmp_path) -> Path:
    """Empty input directory for a streaming file source."""
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture(scope="session")
def detector(spark, empty_dir) -> Detector:
    return Detector.stored(spark, empty_dir)
