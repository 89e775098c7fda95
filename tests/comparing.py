"""Test helpers for comparing Spark results with each other and with DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `folder`."""
    connection = duckdb.connect()
    for path in filter(Path.is_file, Path(folder).glob("*.parquet")):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
    return connection


def fetch_sql_rows(folder: str, query: str) -> list[tuple]:
    """Run a DuckDB query against the tables in `folder` and return its rows."""
    with connect_duckdb(folder) as connection:
        return connection.sql(query).fetchall()


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls first and float columns used only as tiebreakers."""
    tuples = [tuple(row) for row in rows]
    float_indices = {
        index
        for row in tuples
        for index, value in enumerate(row)
        if isinstance(value, float)
    }
    sort_indices = (
        sorted(range(len(tuples[0])), key=float_indices.__contains__) if tuples else []
    )
    return sorted(
        tuples,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in sort_indices
        ],
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only `columns`."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, want in zip(actual, expected):
        assert all(
            _values_equal(a, b) for a, b in zip(got, want, strict=True)
        ), f"got {got}, expected {want}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_matches_sql(df: DataFrame, folder: str, query: str) -> None:
    """Assert that `df` has the same column names, types and rows as the result of a DuckDB query."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(query)
        types = [str(dtype).lower() for dtype in expected.types]
        expected_dtypes = [
            (name, SPARK_TYPE_NAMES.get(dtype, dtype))
            for name, dtype in zip(expected.columns, types)
        ]
        assert (
            df.dtypes == expected_dtypes
        ), f"got {df.dtypes}, expected {expected_dtypes}"
        assert_same_rows(df.collect(), expected.fetchall())
