"""Tests that reports expressible in plain SQL match their reference queries."""

import pytest

from tests.comparing import assert_matches_reference
from vitalstream.llm.queries import benchmark_overlap, page_verdicts


@pytest.mark.parametrize("report", [benchmark_overlap, page_verdicts])
def test_report_matches_reference_sql(spark, sample_dir, report):
    assert_matches_reference(report(spark, sample_dir), report.__name__, sample_dir)
