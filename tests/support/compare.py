"""Helpers for comparing DataFrames with expected rows or with reference SQL run in DuckDB."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from functools import cache
from threading import Lock

import duckdb
from pyspark.sql import DataFrame

from quaybook.catalog import resolve_sql_dependencies
from quaybook.sources.schemas import SCHEMAS

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "array<int>": "INTEGER[]",
    "array<string>": "VARCHAR[]",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each input table."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')"
        )
    return connection


_get_shared_connection = cache(connect)
_database_lock = Lock()


def run_sql_file(data_dir: str, query_name: str) -> duckdb.DuckDBPyRelation:
    """Return the result of the named SQL file, materializing it and its dependencies for other tests to reuse."""
    connection = _get_shared_connection(data_dir)
    for table, sql in resolve_sql_dependencies(query_name).items():
        connection.execute(f"CREATE TABLE IF NOT EXISTS {table} AS {sql}")
    return connection.table(query_name)


def assert_matches_sql(df: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that column names, types and rows match the result of the named SQL file."""
    actual_rows = collect_rows(df)
    with _database_lock:
        expected = run_sql_file(data_dir, query_name)
        expected_types = list(
            zip(expected.columns, map(str, expected.types), strict=True)
        )
        expected_rows = expected.fetchall()
    assert [
        (column, _DUCKDB_TYPES.get(dtype, dtype.upper())) for column, dtype in df.dtypes
    ] == expected_types
    assert_same_rows(actual_rows, expected_rows)


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame's rows match the expected rows, ignoring order."""
    assert_same_rows(collect_rows(df), expected)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC regardless of the system time zone."""
    timestamp_cols = {
        name: df[name].cast("timestamp_ntz")
        for name, dtype in df.dtypes
        if dtype == "timestamp"
    }
    return [tuple(row) for row in df.withColumns(timestamp_cols).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including the details of each operator."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match, ignoring order and allowing doubles to differ by one in the sixth decimal place."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr([value for value in row if not isinstance(value, float)])
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1.01e-6)
    return got == wanted
