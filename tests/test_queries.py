"""Test built-in queries on a sample lake against reference SQL, or Python where SQL is insufficient."""

import inspect
import math
import statistics

import pytest

from lakewarden.queries import (
    bronze,
    history,
    payloads,
    profiling,
    publishing,
    streams,
    suggesting,
    verifying,
)
from lakewarden.queries.sql_parts import INGEST_DATE, unpivot
from tests.builders import sigma_clip
from tests.compare import (
    assert_estimates_match_sql,
    assert_matches_sql,
    assert_query_matches_sql,
    assert_rows,
    is_close_estimate,
    run_sql,
)

MODULES = (
    bronze,
    history,
    payloads,
    profiling,
    publishing,
    streams,
    suggesting,
    verifying,
)
STATED_IN_SQL = [
    pytest.param(query, getattr(module, f"{name.upper()}_SQL"), id=name)
    for module in MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if hasattr(module, f"{name.upper()}_SQL")
]


def query_lab_values(lake, column_path):
    return [
        value
        for (value,) in run_sql(lake, f"SELECT {column_path}::DOUBLE FROM lab_results")[
            1
        ]
    ]


@pytest.mark.parametrize(("query", "statement"), STATED_IN_SQL)
def test_query_matches_reference_sql(spark, query, statement):
    assert_query_matches_sql(spark, query, statement)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (suggesting.run_quality, suggesting.RUN_QUALITY_WITHOUT_WORDING_SQL),
        (verifying.verify_checks, verifying.VERIFY_CHECKS_WITHOUT_MESSAGES_SQL),
        (verifying.verify_catalog, verifying.VERIFY_CATALOG_WITHOUT_MESSAGES_SQL),
    ],
    ids=["run_quality", "verify_checks", "verify_catalog"],
)
def test_query_matches_reference_sql_excluding_constraint_text(
    spark, lake, query, statement
):
    result_df = query(spark, lake).drop(
        "constraint_text", "constraint_code", "constraint_message"
    )
    assert_matches_sql(result_df, lake, statement)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (profiling.merge_metric_states, profiling.EXACT_MONTHLY_METRICS_SQL),
        (profiling.rolling_metrics_from_states, profiling.EXACT_WEEKLY_METRICS_SQL),
        (streams.stream_running_profile, streams.EXACT_STREAM_PROFILE_SQL),
    ],
    ids=[
        "merge_metric_states",
        "rolling_metrics_from_states",
        "stream_running_profile",
    ],
)
def test_sketch_estimates_match_exact_sql_within_tolerance(
    spark, lake, query, statement
):
    assert_estimates_match_sql(query(spark, lake), lake, statement)


def test_profile_tables(spark, lake):
    profiles_df = profiling.profile_tables(spark, lake)
    exact_metrics_df = profiles_df.drop("approx_distinct")
    assert_matches_sql(
        exact_metrics_df, lake, profiling.PROFILE_TABLES_EXACT_COLUMNS_SQL
    )
    estimates = {row[:2]: row.approx_distinct for row in profiles_df.collect()}
    for table in ("daily_cases", "site_survey"):
        counts_sql = f"SELECT column_name, count(DISTINCT value) FROM {unpivot(table)} GROUP BY ALL"
        for column, exact_distinct in run_sql(lake, counts_sql)[1]:
            assert is_close_estimate(estimates[table, column], exact_distinct)


def test_approx_distinct_counts(spark, lake):
    rows = profiling.approx_distinct_counts(spark, lake).collect()
    assert len(rows) == 13
    for column, non_null, estimate in rows:
        counts_sql = (
            f"SELECT count({column}), count(DISTINCT {column}) FROM lab_results"
        )
        ((expected_non_null, exact_distinct),) = run_sql(lake, counts_sql)[1]
        assert non_null == expected_non_null and is_close_estimate(
            estimate, exact_distinct
        )


def test_approx_quantiles(spark, lake):
    finite_values = {
        path: [
            v
            for v in query_lab_values(lake, path)
            if v is not None and math.isfinite(v)
        ]
        for path in profiling.LAB_NUMBERS
    }
    rows = profiling.approx_quantiles(spark, lake).collect()
    assert len(rows) == 28
    for path, percentile, count, value in rows:
        assert count == len(finite_values[path]) and value in finite_values[path]
        assert (
            sum(v < value for v in finite_values[path])
            <= (percentile / 100 + 0.003) * count
        )
        assert (
            sum(v <= value for v in finite_values[path])
            >= (percentile / 100 - 0.003) * count
        )


def test_learn_numeric_bounds(spark, lake):
    assert_rows(
        profiling.learn_numeric_bounds(spark, lake),
        [
            (path, *sigma_clip(query_lab_values(lake, path)))
            for path in profiling.LAB_NUMBERS
        ],
    )


def test_sampled_completeness(spark, lake):
    completeness_sql = f"SELECT column_name, count(value) / count(*) FROM {unpivot('site_survey')} GROUP BY ALL"
    exact_completeness = dict(run_sql(lake, completeness_sql)[1])
    rows = profiling.sampled_completeness(spark, lake).collect()
    assert sorted(row.column_name for row in rows) == sorted(exact_completeness)
    assert len({row.sample_rows for row in rows}) == 1
    for column, sample_size, completeness in rows:
        assert abs(completeness - exact_completeness[column]) <= 2 / math.sqrt(
            sample_size
        )


def test_table_size_forecast_outperforms_naive_baseline(spark, lake):
    last_sizes_sql = f"""
        SELECT (team, dataset, table_name), last(value ORDER BY {INGEST_DATE}, value)
        FROM metric_history WHERE name = 'Size' AND {INGEST_DATE} < '{history.FORECAST_FROM}'
        GROUP BY ALL
    """
    last_sizes = dict(run_sql(lake, last_sizes_sql)[1])
    rows = history.forecast_table_size(spark, lake).collect()

    def median_relative_error(predict):
        return statistics.median(
            abs(predict(r) - r.actual) / max(r.actual, 1) for r in rows
        )

    assert len(rows) > 50
    assert median_relative_error(
        lambda row: row.predicted
    ) < 0.3 * median_relative_error(lambda row: last_sizes[row[:3]])
