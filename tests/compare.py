"""Helpers for comparing Spark results with reference SQL and expected rows."""

import math
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from playlake import plain_sql

TABLES = "activity_log activity_delta song_metadata song_delta log_files song_files erasure_requests".split()

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps in UTC regardless of the system time zone."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return sort_rows(zip(*columns))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    normalized = [tuple(map(_normalize_value, row)) for row in rows]
    return sorted(normalized, key=lambda row: tuple(map(_sort_key, row)))


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame has exactly the expected rows, ignoring order and small floating-point errors."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = sort_rows(expected)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def list_parquet_files(directory: str) -> set[Path]:
    """Recursively list the Parquet files under a local directory."""
    return set(Path(directory.removeprefix("file:")).rglob("*.parquet"))


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in the data directory."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        # Parquet min/max statistics exclude NaN, so they must not be used to evaluate range filters.
        conn.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}', can_have_nan = true)"
        )
    return conn


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a query in DuckDB and return its rows. It may include the library's reference queries as `$name`."""
    return connect(data_dir).sql(plain_sql.expand_references(query)).fetchall()


def assert_equals_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the query's column names, column types and rows."""
    conn = connect(data_dir)
    sql_schema = conn.sql(f"DESCRIBE {query}").fetchall()
    expected = [
        (name, _SPARK_TYPES.get(sql_type, sql_type.lower()))
        for name, sql_type, *_ in sql_schema
    ]
    assert df.dtypes == expected, f"{df.dtypes} != {expected}"
    assert_rows(df, conn.sql(query).fetchall())


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 9))
    return (1, value)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
