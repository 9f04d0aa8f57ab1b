"""Jobs that suggest and verify data quality constraints for the lake's tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.functions.columns import column, get_string_columns
from lakewarden.functions.dates import ingest_date
from lakewarden.operators.cells import union_all
from lakewarden.plans import quality_runs, suggestion_runs
from lakewarden.quality import suggestions
from lakewarden.quality.checks import SUCCESS
from lakewarden.quality.profile import column_statistics, completeness_profile
from lakewarden.queries import sql_parts as sql
from lakewarden.queries.lake import (
    BASELINE_END,
    DATASET,
    TEAM,
    current_run,
    table,
    table_path,
)
from lakewarden.scratch import scratch_folder
from lakewarden.session import run_concurrently

UNLIKE_TABLES = ("lab_results", "site_survey", "orders")
TABLES_WITH_SUGGESTIONS = ("daily_cases", "site_survey")


def suggest_completeness(spark: SparkSession, lake: str) -> DataFrame:
    """Suggest completeness thresholds for site survey columns, with a margin of error."""
    rules = [suggestions.suggest_complete, suggestions.suggest_completeness_floor]
    profile = completeness_profile(table(spark, lake, "site_survey"))
    return suggestions.apply_rules(profile, rules).select(
        "column_name", "rule", F.col("observed").alias("completeness"), "threshold"
    )


SUGGEST_COMPLETENESS_SQL = f"""
SELECT column_name, rule, p AS completeness, threshold
FROM {sql.suggestions("site_survey")} WHERE rule_no <= 2
"""


def suggest_value_ranges(spark: SparkSession, lake: str) -> DataFrame:
    """Suggest the allowed values for categorical site survey columns with few singleton values."""
    survey = table(spark, lake, "site_survey")
    constraints = suggestions.suggest_constraints(
        survey, [suggestions.suggest_value_range]
    )
    return _explode_allowed_values(constraints).select(
        "column_name", "value", "position", F.size("allowed").alias("set_size")
    )


SUGGEST_VALUE_RANGES_SQL = f"""
SELECT column_name, value, position::INT AS position, set_size::INT AS set_size
FROM {sql.ranked_values("site_survey")} WHERE is_categorical AND singletons <= 0.1
"""


def suggest_fractional_ranges(spark: SparkSession, lake: str) -> DataFrame:
    """Suggest sets of frequent values for site survey columns, with their minimum row coverage."""
    survey = table(spark, lake, "site_survey")
    constraints = suggestions.suggest_constraints(
        survey, [suggestions.suggest_fractional_range]
    )
    return _explode_allowed_values(constraints).select(
        "column_name",
        "value",
        "position",
        F.col("observed").alias("covered"),
        "threshold",
    )


SUGGEST_FRACTIONAL_RANGES_SQL = f"""
SELECT column_name, value, position::INT AS position,
    sum(k) OVER (PARTITION BY column_name) / n AS covered,
    {sql.lower_confidence_bound("covered", "n")} AS threshold
FROM {sql.ranked_values("site_survey")} WHERE is_categorical AND is_top AND singletons <= 0.4
QUALIFY covered >= 0.9 AND covered < 1
"""


def suggest_type(spark: SparkSession, lake: str) -> DataFrame:
    """Suggest type constraints for site survey columns inferred as integer, numeric or boolean."""
    survey = table(spark, lake, "site_survey")
    constraints = suggestions.apply_rules(
        column_statistics(survey), [suggestions.suggest_type]
    )
    return constraints.select("column_name", "kind")


SUGGEST_TYPE_SQL = f"""
SELECT column_name, lower(inferred) AS kind
FROM {sql.suggestions("site_survey")} WHERE rule = 'type'
"""


def suggest_non_negative(spark: SparkSession, lake: str) -> DataFrame:
    """Suggest non-negative constraints for numeric site survey columns with no negative values."""
    statistics = column_statistics(table(spark, lake, "site_survey"))
    constraints = suggestions.apply_rules(
        statistics, [suggestions.suggest_non_negative]
    )
    return constraints.select("column_name", "threshold")


SUGGEST_NON_NEGATIVE_SQL = f"""
SELECT column_name, threshold FROM {sql.suggestions("site_survey")} WHERE rule = 'non_negative'
"""


def suggest_constraints(spark: SparkSession, lake: str) -> DataFrame:
    """Apply all default suggestion rules to the large, typed ``lineitem`` table."""
    constraints = suggestions.suggest_constraints(table(spark, lake, "lineitem"))
    return constraints.select("column_name", "rule", "observed", "threshold")


SUGGEST_CONSTRAINTS_SQL = f"""
SELECT column_name, rule, p AS observed, threshold FROM {sql.suggestions("lineitem")}
"""


def run_quality(spark: SparkSession, lake: str) -> DataFrame:
    """Run the quality job on the daily cases and return a report of its three result tables."""
    result = quality_runs.run_quality_at(
        spark,
        table_path(lake, "daily_cases"),
        scratch_folder(spark, "quality"),
        current_run("daily_cases"),
    )
    return result.report().drop("table_name", "threshold")


RUN_QUALITY_WITHOUT_WORDING_SQL = f"""
SELECT column_name, rule,
    '##engineering##legislators##daily_cases##' || column_name || '##'
        || row_number() OVER (ORDER BY column_name, rule_no) AS suggestion_hash_key,
    'engineering-legislators-daily_cases' AS table_hash_key, 'Y' AS enable, p AS metric,
    'Success' AS constraint_status
FROM {sql.suggestions("daily_cases")}
"""


def run_quality_many_tables(spark: SparkSession, lake: str) -> DataFrame:
    """Run the quality job on a nested, a very wide and a flat table, sharing one output root."""
    tables = [(table_path(lake, name), current_run(name)) for name in UNLIKE_TABLES]
    reports = quality_runs.run_quality_jobs(
        spark, tables, scratch_folder(spark, "quality")
    )
    return reports.select(
        "table_name", "column_name", "rule", "metric", "constraint_status"
    )


RUN_QUALITY_MANY_TABLES_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, column_name, rule, p AS metric, 'Success' AS constraint_status
    FROM {sql.suggestions(name)}
    """ for name in UNLIKE_TABLES)


def verify_stored_suggestions(spark: SparkSession, lake: str) -> DataFrame:
    """Verify each day of two bronze tables against the preceding run's enabled suggestions."""
    stored = table(spark, lake, "bronze_suggestions")
    root = scratch_folder(spark, "quality")
    verify = partial(
        suggestion_runs.verify_stored_suggestions, stored=stored, root=root
    )
    jobs = [
        partial(verify, table(spark, lake, n), run=current_run(n))
        for n in TABLES_WITH_SUGGESTIONS
    ]
    return union_all(run_concurrently(spark, jobs))


_DATED_CELLS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, * FROM {sql.unpivot(name, ingest_date=sql.INGEST_DATE)}"
    for name in TABLES_WITH_SUGGESTIONS
)

VERIFY_STORED_SUGGESTIONS_SQL = f"""
WITH cells AS MATERIALIZED ({_DATED_CELLS}),
stored AS (
    SELECT table_name, {sql.RUN_AT} AS suggested_at, column_name, constraint_code,
        if(json_valid(constraint_code), constraint_code, NULL)::JSON AS code,
        bool_and(enable IS NOT DISTINCT FROM 'Y') AS is_on
    FROM bronze_suggestions WHERE team = '{TEAM}' AND dataset = '{DATASET}' GROUP BY ALL),
previous AS (
    SELECT table_name, ingest_date, max(suggested_at) AS suggested_at
    FROM (SELECT DISTINCT table_name, ingest_date FROM cells) JOIN stored USING (table_name)
    WHERE suggested_at::DATE < ingest_date GROUP BY ALL),
measured AS (
    SELECT table_name, ingest_date, suggested_at, column_name, constraint_code,
        try_cast((code -> 'min')::VARCHAR AS DOUBLE) AS threshold,
        avg(CASE
            WHEN cells.column_name IS NULL THEN NULL
            WHEN (code ->> 'rule') IN ('complete', 'completeness_floor') THEN value NOTNULL
            WHEN (code ->> 'rule') IN ('value_range', 'fractional_range')
                AND json_type(code, 'values') = 'ARRAY' THEN coalesce(
                    list_contains(code ->> '$.values[*]', value), (code ->> 'rule') = 'value_range')
            WHEN (code ->> 'rule') = 'non_negative' THEN value IS NULL
                OR (regexp_full_match(value, {sql.NUMERAL}) AND try_cast(value AS DOUBLE) >= 0)
            WHEN (code ->> 'rule') = 'type' THEN CASE code ->> 'type'
                WHEN 'Integral' THEN regexp_full_match(coalesce(value, '0'), {sql.INTEGRAL})
                WHEN 'Fractional' THEN regexp_full_match(coalesce(value, '0'), {sql.NUMERAL})
                WHEN 'Boolean' THEN coalesce(value, 'true') IN ('true', 'false') END
        END::INT) AS share
    FROM previous JOIN stored USING (table_name, suggested_at)
    LEFT JOIN cells USING (table_name, ingest_date, column_name)
    WHERE is_on GROUP BY ALL)
SELECT * EXCLUDE (threshold, share), if(threshold NOTNULL, share, NULL) AS metric,
    if(share >= threshold, 'Success', 'Failure') AS constraint_status,
    if(bool_and(coalesce(share >= threshold, false)) OVER (PARTITION BY table_name, ingest_date),
        'Success', 'Error') AS check_status
FROM measured
"""


def holdout_suggestions(spark: SparkSession, lake: str) -> DataFrame:
    """Suggest constraints from cases ingested before February and verify them on the rest."""
    cases = table(spark, lake, "daily_cases")
    is_baseline = ingest_date() < BASELINE_END
    result = quality_runs.run_quality(
        cases.filter(is_baseline).select(*map(column, get_string_columns(cases))),
        scratch_folder(spark, "holdout"),
        current_run("daily_cases"),
        verify_on=cases.filter(~is_baseline),
    )
    return result.report().select(
        "column_name",
        "rule",
        "threshold",
        F.col("metric").alias("test_metric"),
        (F.col("constraint_status") == SUCCESS).alias("holds"),
    )


_PAST = f"{sql.INGEST_DATE} < DATE '{BASELINE_END}'"

HOLDOUT_SUGGESTIONS_SQL = f"""
SELECT column_name, rule, threshold,
    avg(CASE
        WHEN rule_no <= 2 THEN value IS NOT NULL
        WHEN value IS NULL THEN rule <> 'fractional_range'
        WHEN rule = 'value_range' THEN list_contains(all_values, value)
        WHEN rule = 'fractional_range' THEN list_contains(top_values, value)
        WHEN rule = 'non_negative'
            THEN regexp_full_match(value, {sql.NUMERAL}) AND try_cast(value AS DOUBLE) >= 0
        WHEN inferred = 'Integral' THEN regexp_full_match(value, {sql.INTEGRAL})
        WHEN inferred = 'Fractional' THEN regexp_full_match(value, {sql.NUMERAL})
        ELSE value IN ('true', 'false')
    END::INT) AS test_metric,
    test_metric >= threshold AS holds
FROM {sql.suggestions(f"(SELECT * EXCLUDE (year, month, day) FROM daily_cases WHERE {_PAST})")}
JOIN {sql.unpivot(f"(FROM daily_cases WHERE NOT {_PAST})")} USING (column_name)
GROUP BY column_name, rule, threshold
"""


def _explode_allowed_values(constraints: DataFrame) -> DataFrame:
    exploded = constraints.select("*", F.posexplode("allowed").alias("place", "value"))
    return exploded.withColumn("position", F.col("place") + 1)
