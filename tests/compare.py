"""Compare Spark results with expected rows and with DuckDB query results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from farehouse.entities import ENTITIES

TABLES = (
    *(entity.received_table for entity in ENTITIES),
    "export_lines",
    "arrival_log",
)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each received table in `data_dir`."""
    connection = duckdb.connect()
    # With this optimizer, DuckDB misorders by `isnan` on Parquet columns that have NaN but no null.
    connection.execute("SET disabled_optimizers = 'statistics_propagation'")
    for table in TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
    return connection


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, with NaN equal to NaN and a tolerance for doubles."""
    left = _sorted_rows(actual)
    right = _sorted_rows(expected)
    for l_row, r_row in zip(left, right):
        assert len(l_row) == len(r_row) and all(
            map(_values_match, l_row, r_row)
        ), f"{l_row} != {r_row}"
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"


def assert_matches_sql(
    actual: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    expected = connection.sql(sql)
    assert actual.columns == expected.columns
    assert_same_rows(actual, expected.fetchall())


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=_sort_key)


def _sort_key(row: Sequence) -> list[str]:
    return [
        f"{value:.9g}" if isinstance(value, float) else repr(value) for value in row
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return left == right
