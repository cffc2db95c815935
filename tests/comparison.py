"""Helpers for comparing Spark results against DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from starphrase.plans.catalog import equivalent_sql
from starphrase.sources.tables import SCHEMAS

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal, ignoring row order and floating-point rounding error."""
    actual = sorted(map(tuple, actual), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that a query's result has the same columns, types and rows as its equivalent SQL in DuckDB."""
    expected = connect(data_dir).sql(equivalent_sql(query_name))
    types = [
        SPARK_TYPES.get(str(data_type), str(data_type).lower())
        for data_type in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, types))
    assert_same_rows(result.collect(), expected.fetchall())


def _row_sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
