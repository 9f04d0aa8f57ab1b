"""Metrics and profiles of the lake's bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.functions.dates import ingest_date
from lakewarden.operators.cells import union_all
from lakewarden.operators.sizing import ensure_parallelism
from lakewarden.quality import dependence, distributions, keys, metrics, profile, states
from lakewarden.queries import sql_parts as sql
from lakewarden.queries.lake import BASELINE_END, CASE_FIELDS, table
from lakewarden.scratch import scratch_folder
from lakewarden.session import run_concurrently

LAB_NUMBERS = ("ct_value", "copies_per_ml", "storage_c", "subject.age")
LAB_PREDICATES = {
    "ct_in_range": "ct_value BETWEEN 10 AND 45",
    "plausible_age": "subject.age BETWEEN 0 AND 120",
    "known_outcome": "outcome IN ('negative', 'positive', 'inconclusive', 'void')",
    "positive_has_ct": "NOT (outcome <=> 'positive' AND (ct_value IS NULL OR isnan(ct_value)))",
    "has_measured_target": "exists(targets.ct, ct -> ct IS NOT NULL)",
}
CASE_KEYS = (
    ("report_id",),
    ("report_id", "revision"),
    ("site_name", "report_date", "age_group"),
    ("region_code",),
    ("legacy_code",),
)
KEY_CANDIDATES = CASE_FIELDS[: CASE_FIELDS.index("case_status") + 1]
TRACKED_METRICS = {
    "age_completeness": metrics.completeness("age_group"),
    "cases_compliance": metrics.compliance(
        "new_cases is a count", r"new_cases RLIKE r'\A(\+?[0-9]+|-0+)\z'"
    ),
    "approx_reports": metrics.approx_distinct("report_id"),
}
SAMPLE_SEED = 42


def nested_completeness(spark: SparkSession, lake: str) -> DataFrame:
    """Compute row count and completeness of the lab results, including nested struct fields."""
    profile_df = profile.completeness_profile(
        table(spark, lake, "lab_results"), nested=True
    )
    return profile_df.withColumnRenamed("column_name", "path").drop("data_type")


NESTED_COMPLETENESS_SQL = f"""
WITH paths AS (
    SELECT *, subject.age AS "subject.age", subject.sex AS "subject.sex",
        subject.home AS "subject.home", subject.home.region_code AS "subject.home.region_code",
        subject.home.urban AS "subject.home.urban"
    FROM lab_results
)
SELECT column_name AS path, count(*) AS row_count, count(value) AS non_null,
    count(value) / count(*) AS completeness
FROM {sql.unpivot("paths")} GROUP BY ALL
"""


def predicate_compliance(spark: SparkSession, lake: str) -> DataFrame:
    """Compute the fraction of lab results that satisfy each named predicate."""
    metric_specs = [
        metrics.compliance(name, expr) for name, expr in LAB_PREDICATES.items()
    ]
    return metrics.compute_metrics(
        table(spark, lake, "lab_results"), metric_specs
    ).select(
        "instance",
        "row_count",
        F.col("tally").alias("matching"),
        F.col("value").alias("compliance"),
    )


PREDICATE_COMPLIANCE_SQL = f"""
WITH verdicts AS (
    SELECT ct_value BETWEEN 10 AND 45 AS ct_in_range,
        subject.age BETWEEN 0 AND 120 AS plausible_age,
        outcome IN ('negative', 'positive', 'inconclusive', 'void') AS known_outcome,
        outcome IS DISTINCT FROM 'positive' OR NOT isnan(ct_value) AS positive_has_ct,
        list_count([target.ct FOR target IN targets]) > 0 AS has_measured_target
    FROM lab_results
)
SELECT column_name AS instance, count(*) AS row_count,
    count(*) FILTER (value = 'true') AS matching, matching / row_count AS compliance
FROM {sql.unpivot("verdicts")} GROUP BY column_name
"""


def approx_distinct_counts(spark: SparkSession, lake: str) -> DataFrame:
    """Estimate the cardinality of every scalar column of the lab results."""
    return profile.cardinalities(table(spark, lake, "lab_results"))


def text_type_counts(spark: SparkSession, lake: str) -> DataFrame:
    """Count values by detected type and infer a type for each ``daily_cases`` string column."""
    return profile.type_counts(table(spark, lake, "daily_cases"))


TEXT_TYPE_COUNTS_SQL = f"""
SELECT column_name, count(*) - count(value) AS unknown_count,
    count(*) FILTER (regexp_full_match(value, {sql.INTEGRAL})) AS integral_count,
    count(*) FILTER (regexp_full_match(value, {sql.NUMERAL})) - integral_count AS fractional_count,
    count(*) FILTER (value IN ('true', 'false')) AS boolean_count,
    count(value) - integral_count - fractional_count - boolean_count AS string_count,
    {sql.INFERRED_TYPE} AS inferred_type
FROM {sql.unpivot(sql.CASE_TEXT)} GROUP BY column_name
"""


def numeric_summary(spark: SparkSession, lake: str) -> DataFrame:
    """Compute summary statistics for case counts (stored as strings) and lab measurements."""
    columns_by_table = {
        "daily_cases": ["new_cases", "new_deaths", "tests", "positivity"],
        "lab_results": ["ct_value", "copies_per_ml", "storage_c"],
    }
    return union_all(
        profile.numeric_summary(table(spark, lake, table_name), columns).select(
            F.lit(table_name).alias("table_name"), "*"
        )
        for table_name, columns in columns_by_table.items()
    )


NUMERIC_SUMMARY_SQL = f"""
WITH numbers AS (
    SELECT 'daily_cases' AS table_name, *,
        CASE WHEN regexp_full_match(value, {sql.NUMERAL}) THEN value::DOUBLE END AS x
    FROM {sql.unpivot("(SELECT new_cases, new_deaths, tests, positivity FROM daily_cases)")}
    UNION ALL
    SELECT 'lab_results', *, CASE WHEN isfinite(value::DOUBLE) THEN value::DOUBLE END
    FROM {sql.unpivot("(SELECT ct_value, copies_per_ml, storage_c FROM lab_results)")}
)
SELECT table_name, column_name, count(x) AS numbers, count(value) - count(x) AS skipped,
    min(x) AS minimum, max(x) AS maximum, avg(x) AS mean, sum(x) AS total, stddev_pop(x) AS stddev
FROM numbers GROUP BY ALL
"""


def value_histogram(spark: SparkSession, lake: str) -> DataFrame:
    """Compute value counts and proportions for the site survey's low-cardinality columns."""
    return profile.value_histogram(table(spark, lake, "site_survey"))


VALUE_HISTOGRAM_SQL = f"""
SELECT column_name, value, count(*) AS occurrences,
    count(*) / (SELECT count(*) FROM site_survey) AS share
FROM {sql.unpivot("site_survey")} GROUP BY column_name, value
QUALIFY count(value) OVER (PARTITION BY column_name) BETWEEN 1 AND 120
"""


def profile_tables(spark: SparkSession, lake: str) -> DataFrame:
    """Profile every column of the long ``daily_cases`` and very wide ``site_survey`` tables."""

    def profile_table(table_name: str) -> DataFrame:
        is_numeric = F.col("inferred_type").isin("Integral", "Fractional")
        top_entry = F.get("histogram", 0)
        return profile.profile(table(spark, lake, table_name)).select(
            F.lit(table_name).alias("table_name"),
            *(
                "column_name",
                "row_count",
                "completeness",
                "inferred_type",
                "approx_distinct",
            ),
            *(
                F.when(is_numeric, F.col(stat_name)).alias(stat_name)
                for stat_name in ("minimum", "maximum", "mean", "stddev")
            ),
            top_entry["value"].alias("top_value"),
            top_entry["occurrences"].alias("top_count"),
        )

    jobs = [lambda: profile_table("daily_cases"), lambda: profile_table("site_survey")]
    return union_all(run_concurrently(spark, jobs))


PROFILE_TABLES_EXACT_COLUMNS_SQL = f"""
WITH cells AS (
    SELECT *, try_cast(value AS DOUBLE) AS x,
        count(value) OVER (PARTITION BY table_name, column_name, value) AS k
    FROM (
        SELECT 'daily_cases' AS table_name, * FROM {sql.unpivot("daily_cases")}
        UNION ALL SELECT 'site_survey', * FROM {sql.unpivot("site_survey")}
    )
), facts AS (
    SELECT table_name, column_name, {sql.INFERRED_TYPE} AS inferred_type,
        inferred_type IN ('Integral', 'Fractional') AS is_numeric,
        inferred_type = 'String' AND count(DISTINCT value) <= 120 AS is_categorical
    FROM cells GROUP BY table_name, column_name
)
SELECT table_name, column_name, count(*) AS row_count, count(value) / count(*) AS completeness,
    inferred_type, min(x) FILTER (is_numeric) AS minimum, max(x) FILTER (is_numeric) AS maximum,
    avg(x) FILTER (is_numeric) AS mean, stddev_pop(x) FILTER (is_numeric) AS stddev,
    first(value ORDER BY k DESC, value) FILTER (is_categorical) AS top_value,
    max(k) FILTER (is_categorical) AS top_count
FROM cells JOIN facts USING (table_name, column_name) GROUP BY ALL
"""


def sampled_completeness(spark: SparkSession, lake: str) -> DataFrame:
    """Estimate the completeness of each site survey column from a reproducible 10% sample."""
    return profile.sampled_completeness(
        table(spark, lake, "site_survey"), 0.1, SAMPLE_SEED
    )


def approx_quantiles(spark: SparkSession, lake: str) -> DataFrame:
    """Compute approximate percentiles of the lab measurements."""
    lab_results_df = table(spark, lake, "lab_results")
    return distributions.approx_quantiles(
        lab_results_df, LAB_NUMBERS, (1, 5, 25, 50, 75, 95, 99)
    )


def learn_numeric_bounds(spark: SparkSession, lake: str) -> DataFrame:
    """Estimate bounds for each lab measurement to use as a candidate range constraint."""
    bounds_df = distributions.learn_numeric_bounds(
        table(spark, lake, "lab_results"), LAB_NUMBERS
    )
    return bounds_df.withColumnRenamed("passes", "rounds")


def frequent_values(spark: SparkSession, lake: str) -> DataFrame:
    """Find values with a frequency of at least 1% in each ``daily_cases`` string column."""
    frequent_df = distributions.frequent_values(table(spark, lake, "daily_cases"))
    return frequent_df.withColumnRenamed("occurrences", "approx_count")


FREQUENT_VALUES_SQL = f"""
SELECT column_name, value, count(*) AS approx_count,
    sum(count(*)) OVER (PARTITION BY column_name)::BIGINT AS non_null
FROM {sql.unpivot(sql.CASE_TEXT)} WHERE value IS NOT NULL GROUP BY column_name, value
QUALIFY 100 * approx_count >= non_null
"""


def distribution_drift(spark: SparkSession, lake: str) -> DataFrame:
    """Measure drift from the pre-February baseline in each categorical ``daily_cases`` column."""
    cases_df = table(spark, lake, "daily_cases")
    return distributions.distribution_drift(cases_df, ingest_date() < BASELINE_END)


DISTRIBUTION_DRIFT_SQL = f"""
WITH counts AS (
    SELECT column_name, value, count(*) FILTER (is_old) AS old, count(*) FILTER (NOT is_old) AS new,
        sum(old) OVER (PARTITION BY column_name) AS old_rows,
        sum(new) OVER (PARTITION BY column_name) AS new_rows
    FROM {sql.unpivot("daily_cases", is_old=f"{sql.INGEST_DATE} < DATE '{BASELINE_END}'")}
    WHERE column_name NOT IN ('year', 'month', 'day') GROUP BY column_name, value
)
SELECT column_name, sum(abs(old / old_rows - new / new_rows)) / 2 AS distance,
    count(value) FILTER (old = 0) AS new_values,
    coalesce(sum(new) FILTER (old = 0 AND value IS NOT NULL), 0)::BIGINT AS new_value_rows,
    count(value) FILTER (new = 0) AS vanished_values
FROM counts WHERE new_rows > 0 GROUP BY column_name
HAVING count(value) FILTER (old > 0) BETWEEN 1 AND 120
"""


def key_distinctness(spark: SparkSession, lake: str) -> DataFrame:
    """Compute distinctness and uniqueness for the candidate keys of ``daily_cases``."""
    return keys.key_distinctness(table(spark, lake, "daily_cases"), CASE_KEYS)


KEY_DISTINCTNESS_SQL = " UNION ALL ".join(f"""
    SELECT '{",".join(key)}' AS instance, coalesce(sum(k), 0)::BIGINT AS counted_rows,
        count(*) AS distinct_values, count(*) FILTER (k = 1) AS unique_values,
        distinct_values / sum(k) AS distinctness, unique_values / sum(k) AS uniqueness
    FROM (
        SELECT count(*) AS k FROM daily_cases
        WHERE {" AND ".join(f"{name} IS NOT NULL" for name in key)} GROUP BY {", ".join(key)}
    )
    """ for key in CASE_KEYS)


def discover_keys(spark: SparkSession, lake: str) -> DataFrame:
    """Find minimal column sets that form an approximate unique key of ``daily_cases``."""
    return keys.discover_keys(table(spark, lake, "daily_cases"), KEY_CANDIDATES)


DISCOVER_KEYS_SQL = f"""
WITH counts AS (
    SELECT left_out, count(*) AS distinct_values FROM (
        SELECT grouping({", ".join(KEY_CANDIDATES)}) AS left_out
        FROM daily_cases GROUP BY CUBE ({", ".join(KEY_CANDIDATES)})
    ) WHERE left_out < 127 GROUP BY ALL
), near AS (
    SELECT *, distinct_values / max(distinct_values) OVER () AS coverage
    FROM counts QUALIFY coverage >= 0.95
)
SELECT array_to_string(
        [name FOR name, i IN {list(KEY_CANDIDATES)} IF left_out >> (7 - i) & 1 = 0], ','
    ) AS key_columns,
    (7 - bit_count(left_out))::INT AS column_count, distinct_values, coverage
FROM near k WHERE NOT EXISTS (
    FROM near s WHERE s.left_out <> k.left_out AND s.left_out & k.left_out = k.left_out
)
"""


def profile_column_pairs(spark: SparkSession, lake: str) -> DataFrame:
    """Compute pairwise mutual information and correlation for ``daily_cases`` string columns."""
    return dependence.profile_pairs(
        ensure_parallelism(table(spark, lake, "daily_cases"))
    )


PROFILE_COLUMN_PAIRS_SQL = f"""
WITH cells AS MATERIALIZED (
    SELECT *, if(regexp_full_match(value, {sql.NUMERAL}), try_cast(value AS DOUBLE), NULL) AS number
    FROM {sql.unpivot(sql.CASE_TEXT, row_no="row_number() OVER ()")})
SELECT a.column_name AS column_a, b.column_name AS column_b,
    count(a.value || b.value) AS counted_rows,
    if(counted_rows > 0, round(ln(2) * entropy(a.value) FILTER (b.value NOTNULL), 6), NULL)
        AS entropy_a,
    if(counted_rows > 0, round(ln(2) * entropy(b.value) FILTER (a.value NOTNULL), 6), NULL)
        AS entropy_b,
    if(counted_rows > 0, round(ln(2) * (
        entropy(a.value) FILTER (b.value NOTNULL) + entropy(b.value) FILTER (a.value NOTNULL)
        - entropy(strlen(a.value) || ':' || a.value || b.value)), 6), NULL) AS mutual_information,
    count(a.number + b.number) AS numeric_rows,
    nullif(round(corr(a.number, b.number), 6), 'NaN') AS correlation
FROM cells a JOIN cells b ON a.row_no = b.row_no AND a.column_name < b.column_name
GROUP BY column_a, column_b
"""


def merge_metric_states(spark: SparkSession, lake: str) -> DataFrame:
    """Merge stored daily states into monthly and whole-table metrics for ``daily_cases``."""
    merged_df = states.monthly_metrics(
        _store_daily_states(spark, lake), TRACKED_METRICS
    )
    return merged_df.select("period", "row_count", *TRACKED_METRICS)


def rolling_metrics_from_states(spark: SparkSession, lake: str) -> DataFrame:
    """Merge stored daily states into rolling 7-day metrics for ``daily_cases``."""
    rolling_df = states.rolling_metrics(
        _store_daily_states(spark, lake), TRACKED_METRICS
    )
    return rolling_df.withColumnRenamed("days", "days_with_rows")


def _store_daily_states(spark: SparkSession, lake: str) -> DataFrame:
    cases_df = table(spark, lake, "daily_cases")
    return states.store_metric_states(
        cases_df, TRACKED_METRICS, scratch_folder(spark, "states")
    )


_EXACT_METRICS = f"""
    count(*) AS row_count, count(age_group) / count(*) AS age_completeness,
    count(*) FILTER (
        regexp_full_match(new_cases, {sql.INTEGRAL}) AND try_cast(new_cases AS DOUBLE) >= 0
    ) / count(*) AS cases_compliance,
    count(DISTINCT report_id) AS approx_reports
"""

EXACT_MONTHLY_METRICS_SQL = f"""
SELECT coalesce(strftime({sql.INGEST_DATE}, '%Y-%m'), 'all') AS period, {_EXACT_METRICS}
FROM daily_cases GROUP BY ROLLUP (strftime({sql.INGEST_DATE}, '%Y-%m'))
"""

EXACT_WEEKLY_METRICS_SQL = f"""
SELECT window_end, count(DISTINCT {sql.INGEST_DATE})::INT AS days_with_rows, {_EXACT_METRICS}
FROM (SELECT DISTINCT {sql.INGEST_DATE} AS window_end FROM daily_cases)
JOIN daily_cases ON {sql.INGEST_DATE} BETWEEN window_end - 6 AND window_end
GROUP BY window_end
"""
