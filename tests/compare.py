"""Run SQL over a dataset with DuckDB, and compare its result with a DataFrame."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from jobtally.specs import expand_sql


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a self-contained SQL statement against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(statement))


def select(statement: str, data_dir: str) -> list[tuple]:
    """Expand the shared relations and macros in a statement, run it and return the sorted rows."""
    return collect_sorted_rows(run_sql(expand_sql(statement), data_dir))


def _strip_timezones(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so floating-point error cannot change the order."""
    exact_values = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(exact_values), [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps as naive UTC values."""
    table = _strip_timezones(result)
    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=_sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def assert_rows_equal(actual: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that the rows match, including duplicates and ignoring order."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        is_equal = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert (
            is_equal
        ), f"got {actual_row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that the schemas (column names, types and order) and the rows match."""
    actual_table = _strip_timezones(actual)
    expected_table = _strip_timezones(expected)
    assert (
        actual_table.schema == expected_table.schema
    ), f"got {list(actual_table.schema)}, expected {list(expected_table.schema)}"
    assert_rows_equal(actual_table, collect_sorted_rows(expected_table))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
