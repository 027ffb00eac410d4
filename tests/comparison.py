"""Test helpers for comparing Spark results with independently computed rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ratinglab.registry import build_result_sql
from ratinglab.sources.tables import SCHEMAS

TOLERANCE = 1e-9


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection and load the tables in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def query_reference_sql(
    data_dir: str, name: str, query: str = "SELECT * FROM result"
) -> list[tuple]:
    """Run `query` with the reference SQL `name` (as `result`) and its dependencies as CTEs."""
    with_clause = build_result_sql(name).removesuffix(f"SELECT * FROM {name}")
    return (
        connect(data_dir)
        .sql(f"{with_clause}, result AS (FROM {name}) {query}")
        .fetchall()
    )


def assert_matches_sql(df: DataFrame, data_dir: str, name: str) -> None:
    """Assert that `df` has the same columns and rows as the result of the reference SQL `name`."""
    expected = connect(data_dir).sql(build_result_sql(name))
    assert df.columns == list(expected.columns)
    assert_same_rows(df, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance: float = TOLERANCE,
) -> None:
    """Assert that rows match in any order, including duplicates, with floats within `tolerance`."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} differs from {expected_row}"


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple[str, list[str]]:
        exact_key = repr(
            [None if isinstance(value, float | list) else value for value in row]
        )
        return exact_key, [
            f"{value + 1e-7:.5f}" for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        pairs = zip(actual, expected, strict=False)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
