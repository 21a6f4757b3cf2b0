"""Tests that every job exactly matches its SQL definition and handles empty input tables."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.building import NON_UTC_TIMEZONE
from tests.comparing import assert_tables_equal, run_sql
from vitalstream.catalog import JOBS
from vitalstream.definitions import build_definition_sql, has_definition
from vitalstream.operators.ordered import SAMPLES_PER_SLICE, SLICE_ROWS_SETTING

JOBS_WITH_DEFINITION = [name for name in JOBS if has_definition(name)]
JOBS_WITHOUT_DEFINITION = [name for name in JOBS if not has_definition(name)]

HAS_SAMPLE = "TEST_DATA_DIR" in os.environ
REALISTIC = pytest.param(
    "realistic", marks=pytest.mark.skipif(not HAS_SAMPLE, reason="no sample")
)


@pytest.fixture(scope="module")
def runs(request, spark, awkward_dir, empty_dir) -> Iterator[dict[tuple, Future]]:
    """Run all selected cases concurrently, since one job on small tables leaves most cores idle."""
    data_dirs = {"awkward": awkward_dir, "empty": empty_dir}
    if HAS_SAMPLE:
        data_dirs["realistic"] = request.getfixturevalue("sample_dir")
    sessions = {tables: spark.newSession() for tables in data_dirs}
    for session in sessions.values():
        session.conf.set("spark.sql.session.timeZone", NON_UTC_TIMEZONE)
    sessions["awkward"].conf.set(SLICE_ROWS_SETTING, SAMPLES_PER_SLICE)

    def run_case(tables: str, name: str) -> tuple[pa.Table, pa.Table | None]:
        expected = (
            run_sql(build_definition_sql(name), data_dirs[tables])
            if name in JOBS_WITH_DEFINITION
            else None
        )
        return JOBS[name](sessions[tables], data_dirs[tables]).toArrow(), expected

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        item.callspec.params
        for item in selected_items
        if item.callspec.params["tables"] in data_dirs
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["tables"], case["name"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", [REALISTIC, "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_DEFINITION)
def test_job_matches_sql_definition(runs, tables, name):
    actual, expected = runs[tables, name].result()
    assert (
        expected.num_rows or tables == "empty"
    ), "these tables should give the job some work"
    assert_tables_equal(actual, expected)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", JOBS_WITHOUT_DEFINITION)
def test_job_handles_empty_input(runs, tables, name):
    actual, _ = runs[tables, name].result()
    if name == "detection_lag_monitor":
        assert not any(actual["records"].to_pylist())
    else:
        assert actual.num_rows == 0
