"""Helpers for comparing Spark results with DuckDB queries over the same Parquet tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession


@contextmanager
def started_cases(
    spark: SparkSession, request: pytest.FixtureRequest, queries: Mapping[str, Callable]
) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit queries for the module's selected tests and yield futures keyed by query ``name`` and ``data`` fixture.

    These small queries spend most of their time waiting, so they run concurrently.
    """
    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [item.callspec.params for item in module_items if hasattr(item, "callspec")]
    data_dirs = {
        data: request.getfixturevalue(data) for data in {case["data"] for case in cases}
    }

    def run_query(name: str, data: str) -> pa.Table:
        return queries[name](spark, data_dirs[data]).toArrow()

    pool = ThreadPoolExecutor(4)
    try:
        yield {
            (case["name"], case["data"]): pool.submit(run_query, **case)
            for case in cases
        }
    finally:
        pool.shutdown(cancel_futures=True)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(
    result: pa.Table, data_dir: str, sql: str, ignored_columns: Sequence[str] = ()
) -> None:
    assert_same_table(
        result.drop_columns(list(ignored_columns)), run_sql(data_dir, sql)
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, column order, types and rows match, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert _types(actual) == _types(expected)
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            for i, (actual_value, expected_value) in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist())
            ):
                assert _values_match(
                    actual_value, expected_value
                ), f"{name} should be {expected_value!r} in {actual.slice(i, 1).to_pylist()}"


def _types(table: pa.Table) -> dict[str, str]:
    return {
        field.name: (
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type)
        )
        for field in table.schema
    }


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
