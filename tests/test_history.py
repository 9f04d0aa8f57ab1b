import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakewarden.plans.maintenance import split_by_month
from lakewarden.plans.suggestion_merge import merge_suggestions, read_suggestion_catalog
from lakewarden.quality import history, trends
from tests.builders import make_df
from tests.compare import assert_rows

PARTITION_COLUMNS = "team dataset table_name year month day hour min".split()
CHECKS_SCHEMA = "check_name string, check_level string, constraint_text string, constraint_status string"
METRICS_SCHEMA = "entity string, instance string, name string, value double"
SUGGESTIONS_SCHEMA = "column_name string, constraint_code string, enable string"


def day(day_of_year):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day_of_year - 1)


def results(spark, result_schema, rows):
    """Build a results DataFrame from ``(table_name, day_of_year, *values)`` rows."""
    schema = ", ".join(
        [*(f"{name} string" for name in PARTITION_COLUMNS), result_schema]
    )
    result_rows = [
        ("t", "d", table_name, *f"{day(day_of_year):%Y %m %d %H %M}".split(), *values)
        for table_name, day_of_year, *values in rows
    ]
    return make_df(spark, schema, result_rows)


def make_size_metrics_df(spark, rows):
    return results(
        spark,
        METRICS_SCHEMA,
        [(t, n, "Dataset", "*", "Size", float(v)) for t, n, v in rows],
    )


@pytest.fixture
def checks(spark):
    outcomes = [
        (1, "Failure"),
        (2, "Success"),
        (3, "Success"),
        (3, "Failure"),
        (6, "Skipped"),
    ]
    warning_level_rows = [
        ("x", n, "c", "Warning", "k", status) for n, status in outcomes
    ]
    error_level_rows = [
        ("x", 6, "c", "Error", "other", "Success"),
        ("y", 40, "c", "Error", "k", "Failure"),
    ]
    return results(spark, CHECKS_SCHEMA, warning_level_rows + error_level_rows * 2)


def test_latest_status(checks):
    assert_rows(
        history.latest_status(checks).drop("team", "dataset"),
        [("x", day(6), 2, 1, "Warning", day(2)), ("y", day(40), 1, 1, "Error", None)],
    )


def test_failure_streaks_span_missed_days_and_count_any_failing_row(checks):
    assert_rows(
        history.failure_streaks(checks).drop(
            "team", "dataset", "check_name", "constraint_text"
        ),
        [
            ("x", day(1), day(1), 1, day(2)),
            ("x", day(3), day(6), 2, None),
            ("y", day(40), day(40), 1, None),
        ],
    )


def test_scorecard_counts_runs_not_rows(checks):
    assert_rows(
        history.scorecard(checks).filter("run_month = '2024-01'").drop("run_month"),
        [
            ("dataset", "t", "d", 1, 4, 1, 0.25),
            ("team", "t", None, 1, 4, 1, 0.25),
            ("lake", None, None, 1, 4, 1, 0.25),
        ],
    )


def test_missed_runs_extend_to_latest_run_date_across_tables(spark):
    metrics_df = make_size_metrics_df(
        spark, [("x", 1, 0), ("x", 1, 0), ("x", 4, 0), ("y", 5, 0), ("y", 6, 0)]
    )
    assert_rows(
        history.missed_runs(metrics_df).drop("team", "dataset"),
        [
            ("x", day(2).date(), day(3).date(), 2, False),
            ("x", day(5).date(), day(6).date(), 2, True),
        ],
    )


def test_metric_changes_ignore_non_finite_values_and_exact_ten_percent_changes(spark):
    values = [(1, 0), (2, 1), (2, 0.2), (3, "nan"), (4, 1.1), (5, "inf"), (6, 0.55)]
    changes_df = trends.metric_changes(
        make_size_metrics_df(spark, [("x", *value) for value in values])
    )
    assert_rows(
        changes_df.select("run_at", "previous_run_at", "relative_change"),
        [(day(2), day(1), None), (day(6), day(4), -0.5)],
    )


def test_anomaly_detection_requires_minimum_history(spark):
    early_outlier_rows = [("early", n, 100 if n < 7 else 0) for n in range(1, 8)]
    in_bounds_rows = [("within", n, 100 if n < 8 else 100.05) for n in range(1, 9)]
    late_outlier_rows = [("late", n, 100 if n < 8 else 101) for n in range(1, 9)]
    anomalies_df = trends.metric_anomalies(
        make_size_metrics_df(
            spark, early_outlier_rows + in_bounds_rows + late_outlier_rows
        )
    )
    assert_rows(
        anomalies_df.select(
            "table_name", "run_at", "expected", "lower_bound", "upper_bound"
        ),
        [("late", day(8), 100.0, 99.9, 100.1)],
    )


def test_forecast_ignores_outliers_and_holdout_period(spark):
    outliers = {17: 0, 20: 2400, 21: 10**9, 22: 0}
    growing_rows = [
        ("growing", n, outliers.get(n, 1000 + 10 * n)) for n in range(1, 23) if n != 12
    ]
    shrinking_rows = [("shrinking", n, max(200 - 10 * n, 0)) for n in range(1, 22)]
    short_history_rows = [("young", n, 5) for n in range(8, 23)]
    forecast_df = trends.forecast_size(
        make_size_metrics_df(spark, growing_rows + shrinking_rows + short_history_rows),
        day(21).date(),
    )
    assert_rows(
        forecast_df.select("table_name", F.day("run_date"), "predicted"),
        [("growing", 21, 1210.0), ("growing", 22, 1220.0), ("shrinking", 21, 0.0)],
    )


@pytest.fixture
def suggestions(spark):
    rows = [(1, "a", "Y"), (1, "a", "N"), (1, "b", None), (2, "a", "Y"), (33, "a", "Y")]
    rows.append((33, "c", "n"))
    return results(
        spark,
        SUGGESTIONS_SCHEMA,
        [("x", day_of_year, "col", *values) for day_of_year, *values in rows],
    )


def test_suggestion_changes(suggestions):
    changes_df = history.suggestion_changes(suggestions)
    assert_rows(
        changes_df.select("previous_run_at", "run_at", "constraint_code", "change"),
        [(day(1), day(2), "b", "removed"), (day(2), day(33), "c", "added")],
    )


def test_suggestion_merge_preserves_enable_flags_and_counts_each_run_once(
    spark, suggestions, tmp_path
):
    (_, january_df), (_, february_df) = split_by_month(suggestions)
    for batch_df in (
        january_df.filter("day = '01'"),
        february_df,
        january_df,
        january_df,
    ):
        merge_suggestions(batch_df, str(tmp_path))
    assert_rows(
        read_suggestion_catalog(spark, str(tmp_path)).drop(
            *history.TABLE, "column_name"
        ),
        [
            ("a", day(1), day(33), 3, "N", True),
            ("b", day(1), day(1), 1, "Y", False),
            ("c", day(33), day(33), 1, "Y", True),
        ],
    )
