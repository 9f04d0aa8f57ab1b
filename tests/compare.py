"""Compare DataFrames with expected rows, or with DuckDB query results over the same tables."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from lakewarden.session import run_concurrently


def lake_folder(name: str) -> str:
    """Return the path of a sample lake under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(lake: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the tables in ``lake`` and return the column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(lake).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        result = conn.execute(sql)
        return [description[0] for description in result.description], result.fetchall()


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing floats to nine significant digits."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(_normalize_value, side), key=_sort_key) for side in (rows, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert _values_equal(
            left, right
        ), f"{left} != {right} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, lake: str, sql: str) -> None:
    """Assert that ``df`` has the same columns, in order, and the same rows as the SQL result."""
    expected_columns, expected_rows = run_sql(lake, sql)
    assert df.columns == expected_columns
    assert_rows(df, expected_rows)


def assert_query_matches_sql(spark: SparkSession, query: Callable, sql: str) -> None:
    """Assert that ``query`` matches ``sql`` on the sample lake.

    Also checks the variant of the lake with nulls and duplicate keys, if it exists.
    """

    def check_lake(lake: str) -> None:
        assert_matches_sql(query(spark, lake), lake, sql)

    lakes = [lake_folder("sf0.01"), *filter(os.path.isdir, [lake_folder("odd")])]
    run_concurrently(spark, [partial(check_lake, lake) for lake in lakes])


def assert_estimates_match_sql(df: DataFrame, lake: str, sql: str) -> None:
    """Like :func:`assert_matches_sql`, but compare the last column approximately."""
    expected_columns, expected_rows = run_sql(lake, sql)
    actual_rows = df.collect()
    assert df.columns == expected_columns
    assert_rows([row[:-1] for row in actual_rows], [row[:-1] for row in expected_rows])
    exact_by_key = {row[0]: row[-1] for row in expected_rows}
    for row in actual_rows:
        assert is_close_estimate(row[-1], exact_by_key[row[0]]), row


def is_close_estimate(estimate: int, exact: int) -> bool:
    """Return whether ``estimate`` is within five standard errors for the sketches in use."""
    return abs(estimate - exact) <= 0.08 * exact


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        return _normalize_value(tuple(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return bytes(value) if isinstance(value, bytearray) else value


def _sort_key(value: object) -> str:
    if isinstance(value, tuple):
        return "(" + ",".join(map(_sort_key, value)) + ")"
    return f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right
