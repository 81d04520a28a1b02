"""Helpers for comparing Spark results with expected rows or DuckDB query results."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as sorted tuples, converting timestamps to naive UTC."""
    columns = [
        [_to_naive_utc(value) for value in column.to_pylist()]
        for column in df.toArrow().columns
    ]
    return _sort_rows(zip(*columns))


def assert_rows_equal(actual_df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring order and allowing for floating-point error."""
    actual_rows = collect_sorted_rows(actual_df)
    expected_rows = _sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the schema and rows match DuckDB's result for ``query`` over the tables in ``data_dir``."""
    columns = query_duckdb(f"DESCRIBE {query}", data_dir)
    assert actual_df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype, *_ in columns
    ]
    assert_rows_equal(actual_df, query_duckdb(query, data_dir))


def query_duckdb(query: str, data_dir: str) -> list[tuple]:
    """Run ``query`` in DuckDB and return its rows, loading only the tables it references from ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if re.search(rf"\b{path.stem}\b", query):
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE TABLE {path.stem} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(query).fetchall()


def _to_naive_utc(value: object) -> object:
    return (
        value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if isinstance(value, dt.datetime)
        else value
    )


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        return (
            (0,)
            if value is None
            else (1, round(value, 6) if isinstance(value, float) else value)
        )

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
