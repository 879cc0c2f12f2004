"""Helpers for comparing Spark, DuckDB and plain Python results, ignoring row order."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from barsmith.sources.dataset import TABLE_SCHEMAS

TOLERANCE = 1e-10


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(source)).create_view(name)
        return pa.table(connection.sql(sql).arrow())


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[Sequence],
) -> list[tuple]:
    """Collect rows as sorted tuples, converting timestamps to naive UTC datetimes."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(
            *[
                column.cast(_normalize_type(column.type)).to_pylist()
                for column in result.columns
            ]
        )
    return sorted((tuple(map(_to_naive_utc, row)) for row in result), key=_sort_key)


def assert_same_rows(actual, expected, tolerance: float = TOLERANCE) -> None:
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"\n got    {actual_row}\n wanted {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)}\n{_columns(expected)}"
    assert expected.num_rows, "The tables give this query nothing to show"
    assert_same_rows(actual, expected)


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_list(data_type):
        return pa.list_(data_type.value_type)
    return pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(_normalize_type(field.type))) for field in table.schema]


def _to_naive_utc(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    """Sort by exact values first, so floating-point error cannot reorder rows that have a key."""
    exact = [str(value) for value in row if not isinstance(value, float | list | None)]
    inexact = [value for value in row if isinstance(value, float | None)]
    return (
        exact,
        [(value is None, value or 0.0) for value in inexact],
        [v is None for v in row],
    )


def _is_close(actual, expected, tolerance: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=tolerance)
    return False
