"""Bronze table maintenance: deduplication, revision upserts, type casting and schema evolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.functions.columns import column, literal, get_string_columns
from lakewarden.operators import bronze
from lakewarden.operators.payloads import get_payload_columns
from lakewarden.plans import maintenance
from lakewarden.quality.profile import field_counts
from lakewarden.queries import sql_parts as sql
from lakewarden.queries.lake import table
from lakewarden.scratch import scratch_folder
from lakewarden.sources.raw_zone import select_feed
from lakewarden.sources.tables import read_table

CASE_REVISIONS = bronze.RevisionPolicy(
    key="report_id",
    revision="revision",
    values=["case_status", "new_cases", "new_deaths"],
)


def ingest_lateness(spark: SparkSession, lake: str) -> DataFrame:
    """Compute case arrival lag per ingest date, since data is partitioned by processing date."""
    return bronze.compute_ingest_lateness(
        table(spark, lake, "daily_cases"), "report_date"
    )


INGEST_LATENESS_SQL = f"""
SELECT year, month, day, count(*) AS row_count, count(*) - count(lag) AS undated,
    count(*) FILTER (lag < 0) AS future_rows, count(*) FILTER (lag > 3) AS late_rows,
    avg(lag) FILTER (lag >= 0) AS mean_lag, max(lag) FILTER (lag >= 0)::INT AS max_lag
FROM (
    SELECT *, CASE WHEN regexp_full_match(report_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        THEN {sql.INGEST_DATE} - try_cast(report_date AS DATE) END AS lag
    FROM daily_cases
) GROUP BY ALL
"""


def drop_replayed_rows(spark: SparkSession, lake: str) -> DataFrame:
    """Return the daily cases with duplicates from replayed files removed."""
    cases_df = table(spark, lake, "daily_cases")
    return maintenance.write_deduplicated(
        cases_df, scratch_folder(spark, "without-replays")
    )


DROP_REPLAYED_ROWS_SQL = f"""
SELECT * EXCLUDE (first_date, copies), year(first_date)::INT AS year,
    month(first_date)::INT AS month, day(first_date)::INT AS day, copies
FROM (
    SELECT * EXCLUDE (year, month, day), min({sql.INGEST_DATE}) AS first_date, count(*) AS copies
    FROM daily_cases GROUP BY ALL
)
"""


def merge_report_revisions(spark: SparkSession, lake: str) -> DataFrame:
    """Upsert the daily cases in monthly batches, keeping the latest revision of each report."""
    work_dir = scratch_folder(spark, "revisions")
    current_path = f"{work_dir}/current"
    rejects_path = f"{work_dir}/rejects"
    for month, batch_df in maintenance.split_by_month(
        table(spark, lake, "daily_cases")
    ):
        maintenance.merge_revisions(
            batch_df, CASE_REVISIONS, current_path, rejects_path, delivery=month
        )
    return read_table(spark, current_path)


MERGE_REPORT_REVISIONS_SQL = f"""
SELECT report_id, revision::BIGINT AS revision, {sql.INGEST_DATE} AS ingest_date,
    case_status, new_cases, new_deaths
FROM daily_cases WHERE report_id <> '' AND regexp_full_match(revision, '[0-9]{{1,18}}')
QUALIFY row_number() OVER (
    PARTITION BY report_id ORDER BY revision::BIGINT DESC, ingest_date DESC,
        case_status DESC NULLS LAST, new_cases DESC NULLS LAST, new_deaths DESC NULLS LAST
) = 1
"""


def cast_to_inferred_types(spark: SparkSession, lake: str) -> DataFrame:
    """Rewrite the daily cases with inferred types and summarise each original string column."""
    cases_df = table(spark, lake, "daily_cases")
    typed_df = maintenance.write_typed(cases_df, scratch_folder(spark, "typed"))
    sum_types = {"bigint": "decimal(38,0)", "double": "double", "boolean": "int"}

    def summarise_column(name: str) -> Column:
        dtype = typed_df.schema[name].dataType.simpleString()
        total = (
            F.sum(column(name).cast(sum_types[dtype])) if dtype in sum_types else None
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("stored_type"),
            F.count(column(name)).alias("non_null"),
            F.lit(total).cast("double").alias("total"),
        )

    summary_df = typed_df.agg(
        F.array(*map(summarise_column, get_string_columns(cases_df))).alias("columns")
    )
    return summary_df.select(F.inline("columns"))


CAST_TO_INFERRED_TYPES_SQL = f"""
SELECT column_name, CASE {sql.INFERRED_TYPE}
        WHEN 'Integral' THEN if(count(try_cast(value AS BIGINT)) = count(value), 'bigint', 'string')
        WHEN 'Fractional' THEN 'double' WHEN 'Boolean' THEN 'boolean' ELSE 'string'
    END AS stored_type, count(value) AS non_null, CASE stored_type
        WHEN 'string' THEN NULL
        WHEN 'boolean' THEN count(*) FILTER (value = 'true')
        ELSE sum(try_cast(value AS DOUBLE))
    END AS total
FROM {sql.unpivot(sql.CASE_TEXT)} GROUP BY column_name
"""


def promote_with_new_fields(spark: SparkSession, lake: str) -> DataFrame:
    """Promote the bed counts in monthly batches, evolving the schema as new fields appear."""
    target_path = scratch_folder(spark, "bed-counts")
    raw_df = select_feed(table(spark, lake, "raw_zone"), "bedcounts")
    for month, batch_df in maintenance.split_by_month(raw_df):
        maintenance.append_with_schema_evolution(batch_df, target_path, delivery=month)
    promoted_df = read_table(spark, target_path)
    columns = get_payload_columns(promoted_df.schema)
    month_by_field = {
        name: field.metadata[maintenance.ADDED_IN] for name, field in columns.items()
    }
    added_in = literal(month_by_field, "map<string,string>")[F.col("field")].alias(
        "added_in"
    )
    return field_counts(promoted_df).select("field", added_in, "row_count", "non_null")


PROMOTE_WITH_NEW_FIELDS_SQL = f"""
SELECT field, strftime(min({sql.INGEST_DATE}), '%Y-%m') AS added_in,
    (SELECT count(*) FROM raw_zone WHERE feed = 'bedcounts') AS row_count, count(value) AS non_null
FROM {sql.fields("raw_zone")} WHERE feed = 'bedcounts' GROUP BY field
"""
