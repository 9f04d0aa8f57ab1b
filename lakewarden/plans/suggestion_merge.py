"""Persistent suggestion catalog. Suggestions disabled by a steward stay disabled across runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.functions.dates import format_month
from lakewarden.operators.sizing import lookup_join
from lakewarden.quality.history import SUGGESTION_KEY_COLUMNS, TABLE, run_at
from lakewarden.scratch import materialize
from lakewarden.sources.upserts import upsert
from lakewarden.sources.versioned import VersionedTable


def merge_suggestions(suggestions_df: DataFrame, path: str) -> None:
    """Upsert stored suggestions into the catalog.

    The input must include all runs to date for each month it covers. The catalog stores one run
    count per suggestion and month, so a month can be merged again, with or without newer runs,
    and nothing is double-counted. It is partitioned by the month in which a suggestion was last
    made, which avoids rewriting long-inactive suggestions.
    """
    run_time = F.col("run_at")
    runs_df = suggestions_df.groupBy(*SUGGESTION_KEY_COLUMNS, run_at()).agg(
        F.bool_or(F.col("enable").eqNullSafe("N")).alias("is_off")
    )
    monthly_df = runs_df.groupBy(
        *SUGGESTION_KEY_COLUMNS, format_month(run_time).alias("month")
    ).agg(
        F.min(run_time).alias("first_suggested_at"),
        F.max(run_time).alias("last_suggested_at"),
        F.bool_or("is_off").alias("is_off"),
        F.count("*").alias("runs"),
    )
    updates_df = monthly_df.withColumn(
        "monthly_runs", F.array(F.struct("month", "runs"))
    ).drop("runs")
    table = VersionedTable(suggestions_df.sparkSession, path, partition_by=["month"])
    upsert(table, updates_df, SUGGESTION_KEY_COLUMNS, _combine_suggestions)


def read_suggestion_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalog with run counts, flagging the suggestions in each table's latest run."""
    catalog_df = VersionedTable(spark, path).read()
    latest_runs_df = materialize(
        catalog_df.groupBy(*TABLE).agg(F.max("last_suggested_at").alias("latest"))
    )
    run_count = F.aggregate(
        "monthly_runs.runs", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return lookup_join(
        catalog_df, latest_runs_df, on=TABLE, spread_by=SUGGESTION_KEY_COLUMNS
    ).select(
        *SUGGESTION_KEY_COLUMNS,
        "first_suggested_at",
        "last_suggested_at",
        run_count.alias("run_count"),
        F.when(F.col("is_off"), "N").otherwise("Y").alias("enable"),
        (F.col("last_suggested_at") == F.col("latest")).alias("is_current"),
    )


def _combine_suggestions(rows: DataFrame) -> DataFrame:
    monthly_runs_desc = F.sort_array(
        F.flatten(F.collect_list("monthly_runs")), asc=False
    )
    merged_df = rows.groupBy(*SUGGESTION_KEY_COLUMNS).agg(
        F.max("month").alias("month"),
        F.min("first_suggested_at").alias("first_suggested_at"),
        F.max("last_suggested_at").alias("last_suggested_at"),
        F.bool_or("is_off").alias("is_off"),
        monthly_runs_desc.alias("monthly_runs"),
    )
    deduplicated_monthly_runs = F.filter(
        "monthly_runs",
        lambda entry, i: ~entry["month"].eqNullSafe(
            F.get("monthly_runs", i - 1)["month"]
        ),
    )
    return merged_df.withColumn("monthly_runs", deduplicated_monthly_runs)
