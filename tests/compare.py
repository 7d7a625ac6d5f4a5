"""Helpers for comparing DataFrames with each other and with DuckDB results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

Rows = DataFrame | Iterable[Sequence]

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect(config={"threads": 2})
    for table_path in Path(data_dir).glob("*.parquet"):
        pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{pattern}')"
        )
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows of a DataFrame as plain tuples."""
    return list(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def assert_same_rows(actual: Rows, expected: Rows):
    """Assert that two multisets of rows are equal, within a floating-point tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path):
    """Assert that column names, types and rows match the result of running `sql` in DuckDB."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types))
        assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
        assert_same_rows(df, expected.fetchall())


def _sort_rows(rows: Rows) -> list[tuple]:
    def key(row: tuple) -> list[str]:
        return [
            f"{value + 0.0:.6e}" if isinstance(value, float) else str(value)
            for value in row
        ]

    return sorted(
        collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows), key=key
    )


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-10)
    return left == right
