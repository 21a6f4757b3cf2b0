"""Comparing a job's rows with those of its SQL definition."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from vitalstream.definitions import build_definition_sql


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB, with each table of the folder as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else str(path)
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def get_reference_rows(name: str, data_dir: str) -> list[dict]:
    """The rows of a job or shared relation, according to its definition."""
    return run_sql(build_definition_sql(name), data_dir).to_pylist()


def collect_rows(result: DataFrame) -> list[dict]:
    """A result as dictionaries, with timestamps as instants whatever the local time zone."""
    return result.toArrow().to_pylist()


def assert_rows_equal(actual: list[dict], expected: list[dict]) -> None:
    """The same rows in any order, with floats equal to nine digits."""
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert list(got) == list(wanted)
        assert all(
            _values_match(name, got[name], wanted[name]) for name in got
        ), f"{got} != {wanted}"


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert_rows_equal(actual.to_pylist(), expected.to_pylist())


def assert_matches_reference(result: DataFrame, name: str, data_dir: str) -> None:
    assert_tables_equal(result.toArrow(), run_sql(build_definition_sql(name), data_dir))


def _row_sort_key(row: dict) -> list[str]:
    def text(value) -> str:
        if isinstance(value, datetime):
            return repr(value.timestamp())
        return f"{value + 0.0:.4g}" if isinstance(value, float) else repr(value)

    return [
        text(value)
        for value in sorted(row.values(), key=lambda v: isinstance(v, float))
    ]


def _values_match(name: str, got, wanted) -> bool:
    if (
        name == "data_oldpeak"
        and 0 < abs(float(wanted))
        and not 1e-3 <= abs(float(wanted)) < 1e7
    ):
        # The two engines write very small and very large numbers in different notations.
        return float(got) == float(wanted)
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
