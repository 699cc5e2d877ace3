"""Helpers for order-insensitive row comparison and computing reference results with DuckDB."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = ("rsvp_messages", "rsvp_archive", "archive_lines", "rsvp_store")


def duckdb_rows(data_dir: str, sql: str, tables: Iterable[str] = TABLES) -> list[dict]:
    """Run a DuckDB query against the tables in ``data_dir`` and return the rows."""
    with duckdb.connect() as connection:
        for table in tables:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        cursor = connection.execute(sql)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row, strict=True)) for row in cursor.fetchall()]


def spark_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows with timestamps in UTC, regardless of the system time zone."""
    return df.toArrow().to_pylist()


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, ignoring order.

    Floats are compared with a tolerance. NaN equals NaN, and -0.0 differs from 0.0.
    """
    left = _sort_rows(actual)
    right = _sort_rows(expected)
    for actual_row, expected_row in zip(left, right, strict=False):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row} ({len(left)} and {len(right)} rows)"
    assert len(left) == len(
        right
    ), f"unmatched rows: {(left[len(right):] + right[len(left):])[:3]}"


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    normalized_rows = [
        _normalize_value(row)
        for row in (spark_rows(rows) if isinstance(rows, DataFrame) else rows)
    ]
    return sorted(normalized_rows, key=_sort_key)


def _sort_key(row: tuple) -> tuple[str, list[str]]:
    """Build a sort key with non-float values first, so rounding differences do not affect row order."""
    exact_values = [value for value in row if not isinstance(value, float)]
    return repr(exact_values), [
        f"{value:.7f}" for value in row if isinstance(value, float)
    ]


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if (
        isinstance(left, float)
        and isinstance(right, float)
        and left != right
        and not math.isnan(left)
    ):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return repr(left) == repr(right)
