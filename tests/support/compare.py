"""Compare Spark results with DuckDB results or expected rows, ignoring row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``input_dir``."""
    connection = duckdb.connect()
    for path in Path(input_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def fetch_sql_rows(input_dir: str, query: str) -> list[tuple]:
    with connect(input_dir) as connection:
        return connection.sql(query).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first so that floating-point error cannot misalign rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [f"{value:.6g}" for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} rows, expected {len(expected)})"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, input_dir: str, query: str) -> int:
    """Assert that column names, types and rows match a DuckDB query, and return the row count."""
    with connect(input_dir) as connection:
        result = connection.sql(query)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        expected_dtypes = list(zip(result.columns, spark_types, strict=True))
        assert (
            df.dtypes == expected_dtypes
        ), f"got columns {df.dtypes}, expected {expected_dtypes}"
        expected = result.fetchall()
    assert_same_rows(df, expected)
    return len(expected)
