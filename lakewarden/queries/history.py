"""Reports on historical data quality results across the lake."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lakewarden.plans.maintenance import split_by_month
from lakewarden.plans.suggestion_merge import merge_suggestions, read_suggestion_catalog
from lakewarden.quality import history, trends
from lakewarden.queries.lake import table
from lakewarden.queries.sql_parts import INGEST_DATE, RUN_AT
from lakewarden.scratch import scratch_folder

FORECAST_FROM = dt.date(2024, 2, 27)

_TABLE = "team, dataset, table_name"
_SERIES = f"{_TABLE}, entity, instance, name"
_SERIES_VALUES = f"""(
    SELECT {_SERIES}, {RUN_AT} AS run_at, max(value) AS value
    FROM metric_history WHERE isfinite(value) GROUP BY ALL
)"""


def latest_quality_status(spark: SparkSession, lake: str) -> DataFrame:
    """Return each table's latest quality status and the time of its last successful run."""
    return history.latest_status(table(spark, lake, "check_history"))


LATEST_QUALITY_STATUS_SQL = f"""
WITH outcomes AS (
    SELECT {_TABLE}, {RUN_AT} AS run_at, check_name, check_level, constraint_text,
        bool_or(constraint_status <> 'Success') AS failed
    FROM check_history GROUP BY ALL
), runs AS (
    SELECT {_TABLE}, run_at, count(*) AS constraint_count, count(*) FILTER (failed) AS failed_count,
        CASE WHEN bool_or(failed AND check_level = 'Error') THEN 'Error'
            WHEN bool_or(failed) THEN 'Warning' ELSE 'Success' END AS status
    FROM outcomes GROUP BY ALL
)
SELECT *, max(run_at) FILTER (failed_count = 0) OVER (PARTITION BY {_TABLE}) AS last_success_at
FROM runs QUALIFY run_at = max(run_at) OVER (PARTITION BY {_TABLE})
"""


def failure_streaks(spark: SparkSession, lake: str) -> DataFrame:
    """Group each constraint's consecutive failed runs into incidents."""
    return history.failure_streaks(table(spark, lake, "check_history"))


FAILURE_STREAKS_SQL = f"""
WITH outcomes AS (
    SELECT {_TABLE}, check_name, constraint_text, {RUN_AT} AS run_at,
        bool_or(constraint_status <> 'Success') AS failed
    FROM check_history GROUP BY ALL
), islands AS (
    SELECT *, lead(run_at) OVER w AS next_run,
        row_number() OVER w - count(*) FILTER (failed) OVER w AS island
    FROM outcomes WINDOW w AS (PARTITION BY {_TABLE}, check_name, constraint_text ORDER BY run_at)
)
SELECT {_TABLE}, check_name, constraint_text, min(run_at) AS first_failed_at,
    max(run_at) AS last_failed_at, count(*) AS failed_runs,
    last(next_run ORDER BY run_at) AS recovered_at
FROM islands WHERE failed GROUP BY {_TABLE}, check_name, constraint_text, island
"""


def quality_scorecard(spark: SparkSession, lake: str) -> DataFrame:
    """Compute monthly pass rates for each dataset, each team and the whole lake."""
    return history.scorecard(table(spark, lake, "check_history"))


QUALITY_SCORECARD_SQL = f"""
WITH runs AS (
    SELECT {_TABLE}, {RUN_AT} AS run_at, strftime({RUN_AT}, '%Y-%m') AS run_month,
        bool_and(constraint_status = 'Success') AS clean
    FROM check_history GROUP BY ALL
)
SELECT run_month,
    CASE grouping(team, dataset) WHEN 0 THEN 'dataset' WHEN 1 THEN 'team' ELSE 'lake' END AS scope,
    team, dataset, count(DISTINCT ({_TABLE})) AS table_count, count(*) AS run_count,
    count(*) FILTER (clean) AS clean_runs, avg(clean::INT) AS pass_rate
FROM runs GROUP BY run_month, ROLLUP (team, dataset)
"""


def missed_quality_runs(spark: SparkSession, lake: str) -> DataFrame:
    """Find date ranges in which a table's daily run recorded no metrics."""
    return history.missed_runs(table(spark, lake, "metric_history"))


MISSED_QUALITY_RUNS_SQL = f"""
WITH ran AS (SELECT DISTINCT {_TABLE}, {INGEST_DATE} AS date FROM metric_history),
due AS (
    SELECT {_TABLE}, unnest(
        generate_series(min(date), (SELECT max(date) FROM ran), INTERVAL 1 DAY)
    )::DATE AS date
    FROM ran GROUP BY {_TABLE}
), missed AS (
    SELECT *, date - row_number() OVER (PARTITION BY {_TABLE} ORDER BY date)::INT AS island
    FROM (FROM due EXCEPT FROM ran)
)
SELECT {_TABLE}, min(date) AS first_missed, max(date) AS last_missed, count(*)::INT AS missed_days,
    max(date) = (SELECT max(date) FROM ran) AS ongoing
FROM missed GROUP BY {_TABLE}, island
"""


def metric_changes(spark: SparkSession, lake: str) -> DataFrame:
    """Return metrics that changed by more than 10% since the previous run."""
    return trends.metric_changes(table(spark, lake, "metric_history"))


METRIC_CHANGES_SQL = f"""
SELECT *, lag(run_at) OVER w AS previous_run_at, lag(value) OVER w AS previous_value,
    (value - previous_value) / nullif(abs(previous_value), 0) AS relative_change
FROM {_SERIES_VALUES}
WINDOW w AS (PARTITION BY {_SERIES} ORDER BY run_at)
QUALIFY abs(value - previous_value) - 0.1 * abs(previous_value) > 1e-7
"""


def metric_anomalies(spark: SparkSession, lake: str) -> DataFrame:
    """Return metrics outside the expected range computed from their previous 14 runs."""
    return trends.metric_anomalies(table(spark, lake, "metric_history"))


METRIC_ANOMALIES_SQL = f"""
SELECT *, avg(value) OVER w AS expected,
    expected - (3 * stddev_pop(value) OVER w + 0.001 * abs(expected)) AS lower_bound,
    expected + (3 * stddev_pop(value) OVER w + 0.001 * abs(expected)) AS upper_bound
FROM {_SERIES_VALUES}
WINDOW w AS (PARTITION BY {_SERIES} ORDER BY run_at ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w >= 7 AND (value < lower_bound OR value > upper_bound)
"""


def forecast_table_size(spark: SparkSession, lake: str) -> DataFrame:
    """Compare each table's size over the last week with a forecast from its earlier growth."""
    return trends.forecast_size(table(spark, lake, "metric_history"), FORECAST_FROM)


def suggestion_changes(spark: SparkSession, lake: str) -> DataFrame:
    """Find suggestions added or removed between runs to detect drift self-verification misses."""
    return history.suggestion_changes(table(spark, lake, "suggestion_history"))


SUGGESTION_CHANGES_SQL = f"""
WITH made AS (
    SELECT DISTINCT {_TABLE}, {RUN_AT} AS made_at, column_name, constraint_code
    FROM suggestion_history
), pairs AS (
    SELECT {_TABLE}, made_at AS run_at,
        lag(made_at) OVER (PARTITION BY {_TABLE} ORDER BY made_at) AS previous_run_at
    FROM (SELECT DISTINCT {_TABLE}, made_at FROM made) QUALIFY previous_run_at IS NOT NULL
), later AS (SELECT * EXCLUDE made_at FROM pairs JOIN made USING ({_TABLE}) WHERE made_at = run_at),
earlier AS (
    SELECT * EXCLUDE made_at FROM pairs JOIN made USING ({_TABLE}) WHERE made_at = previous_run_at
)
SELECT {_TABLE}, run_at, column_name, constraint_code, previous_run_at, change FROM (
    SELECT *, 'added' AS change FROM (FROM later EXCEPT FROM earlier)
    UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)
)
"""


def merge_suggestion_catalog(spark: SparkSession, lake: str) -> DataFrame:
    """Merge all suggestions into one catalog by month, preserving data stewards' decisions."""
    catalog_path = scratch_folder(spark, "suggestion-catalog")
    for _, suggestions_df in split_by_month(table(spark, lake, "suggestion_history")):
        merge_suggestions(suggestions_df, catalog_path)
    return read_suggestion_catalog(spark, catalog_path)


MERGE_SUGGESTION_CATALOG_SQL = f"""
SELECT {_TABLE}, column_name, constraint_code, min({RUN_AT}) AS first_suggested_at,
    max({RUN_AT}) AS last_suggested_at, count(DISTINCT {RUN_AT}) AS run_count,
    CASE WHEN bool_or(enable = 'N') THEN 'N' ELSE 'Y' END AS enable,
    last_suggested_at = max(last_suggested_at) OVER (PARTITION BY {_TABLE}) AS is_current
FROM suggestion_history GROUP BY {_TABLE}, column_name, constraint_code
"""
