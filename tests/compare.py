"""Helpers for comparing Spark results with equivalent DuckDB SQL queries."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLE_NAMES = (
    "friend_lines",
    "profile_lines",
    "friend_edges",
    "user_profiles",
    "pair_requests",
    "friend_changes",
    "profile_changes",
)


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_NAMES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{Path(data_dir) / name}.parquet'"
            )
        return pa.table(connection.sql(query))


def _normalize_timestamps(table: pa.Table) -> pa.Table:
    """Cast timestamps to epoch microseconds so that comparisons are independent of time zone."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*[column.to_pylist() for column in sorted_table.columns]))


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows, ignoring row order."""
    actual, expected = _normalize_timestamps(actual), _normalize_timestamps(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert actual.num_rows == expected.num_rows


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    assert_same_table(result.toArrow(), run_sql(query, data_dir))
