"""Helpers for comparing a DataFrame with the result of a DuckDB query."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(location: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with one view per Parquet table in `location`."""
    connection = duckdb.connect()
    for table in Path(location).glob("*.parquet"):
        files = f"{table}/*.parquet" if table.is_dir() else table
        connection.execute(
            f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def _sorted_rows(rows: list[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = tuple(
            repr(value) for value in row if not isinstance(value, float)
        )
        return exact_values, tuple(value for value in row if isinstance(value, float))

    return sorted(rows, key=sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def arrow_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"found    {actual_row}\nexpected {expected_row}"


def assert_matches_sql(result: DataFrame, sql: str, location: str | Path) -> None:
    relation = connect(location).sql(sql)
    assert result.columns == relation.columns
    assert_same_rows(arrow_rows(result.toArrow()), relation.fetchall())
