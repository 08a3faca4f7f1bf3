"""Helpers for comparing results as multisets of rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tickgrove.schemas import FEEDS


def connect_duckdb(folder: str | Path):
    """Return a DuckDB connection with each feed in the folder registered as a view."""
    connection = duckdb.connect()
    for name in FEEDS:
        path = Path(folder, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def fetch_sql_rows(folder: str | Path, sql: str) -> list[tuple]:
    return connect_duckdb(folder).sql(sql).fetchall()


def assert_matches_sql(result: DataFrame, folder: str | Path, sql: str) -> None:
    expected = connect_duckdb(folder).sql(sql)
    assert result.columns == list(expected.columns)
    assert_same_rows(result, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal, ignoring row order and floating-point rounding error."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"


def snapshot_files(folder: str | Path) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def read_text_lines(folder: str | Path) -> list[str]:
    """Return the lines of all text files in the folder, in filename order."""
    return [
        line
        for path in sorted(Path(folder).glob("*.txt"))
        for line in path.read_text("utf-8").splitlines()
    ]


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    rows = [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]
    float_columns = {
        column
        for row in rows
        for column, value in enumerate(row)
        if isinstance(value, float)
    }

    def floats_last_key(row: tuple) -> list:
        return [
            (row[column] is None, row[column])
            for column in sorted(range(len(row)), key=float_columns.__contains__)
        ]

    return sorted(rows, key=floats_last_key)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
