"""Test helpers for comparing results with DuckDB and inspecting query plans."""

import inspect
import json
import math
import os
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tallymill.sources.versions import COMMIT_MARKER

NAN, INF = math.nan, math.inf


def data_dir(scale_factor: str) -> str:
    """Return the directory of the shared test tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def run_sql(tables_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def sql_rows(tables_dir: str, sql: str) -> list[tuple]:
    """Return the result of :func:`run_sql` as a list of tuples."""
    return collect_rows(run_sql(tables_dir, sql))


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect a small DataFrame or Arrow table into a list of tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def expected_sql_path(job: Callable) -> Path:
    """Return the path of the SQL file that defines a job's expected result. The file may not exist."""
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def _sort_key(row: Sequence[Any]) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | list | None)
    ]
    return exact_values, [
        f"{value + 0.0:.5e}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_match(actual: Any, expected: Any, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _values_match(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=min(tolerance, 1e-9), abs_tol=tolerance
        )
    return actual == expected


def assert_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs have the same rows, ignoring order and comparing floats within ``tolerance``."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    mismatches = [
        (a, e) for a, e in zip(actual, expected) if not _values_match(a, e, tolerance)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, the first being {mismatches[0]}"


def assert_matches_sql(result_df: DataFrame, tables_dir: str, sql: str) -> int:
    """Assert that the DataFrame's column names, types and rows match the DuckDB query, and return the row count."""
    actual = result_df.toArrow()
    expected = run_sql(tables_dir, sql)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_rows(collect_rows(actual), collect_rows(expected))
    return len(actual)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text: the final plan if the DataFrame has run, otherwise the initial plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def latest_version_path(output_dir: Path | str) -> Path:
    """Return the directory of an output's latest committed version."""
    return max(Path(output_dir).glob(f"v*/{COMMIT_MARKER}")).parent


def read_metrics(output_dir: Path | str) -> dict:
    """Read the job metrics saved with an output's latest committed version."""
    return json.loads((latest_version_path(output_dir) / "metrics.json").read_text())
