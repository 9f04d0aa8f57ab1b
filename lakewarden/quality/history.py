"""Reports on stored verification and suggestion results across a data lake.

A *table* is identified by team, dataset and table name; a *run* by its table and timestamp, to the
minute. Results are first reduced to one row per run using map-side aggregation, so window
partitions grow with the number of runs rather than the number of result rows, even when the
history is heavily skewed towards one table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewarden.functions.dates import format_month
from lakewarden.operators.sizing import lookup_join
from lakewarden.quality.checks import ERROR, SUCCESS, WARNING
from lakewarden.scratch import materialize

TABLE = ("team", "dataset", "table_name")
SUGGESTION_KEY_COLUMNS = (*TABLE, "column_name", "constraint_code")


def run_at() -> Column:
    """Build the run timestamp from a result's partition columns."""
    parts = [
        F.col(name).cast("int") for name in ("year", "month", "day", "hour", "min")
    ]
    return F.make_timestamp_ntz(*parts, F.lit(0)).alias("run_at")


def latest_status(checks: DataFrame) -> DataFrame:
    """Return each table's latest run status and the time of its last run with no failures."""
    constraints = checks.groupBy(
        *TABLE, run_at(), "check_name", "check_level", "constraint_text"
    ).agg(_any_failure())
    failed = F.col("failed")
    status = (
        F.when(F.bool_or(failed & (F.col("check_level") == ERROR)), ERROR)
        .when(F.bool_or(failed), WARNING)
        .otherwise(SUCCESS)
    )
    runs = constraints.groupBy(*TABLE, "run_at").agg(
        F.count("*").alias("constraint_count"),
        F.count_if(failed).alias("failed_count"),
        status.alias("status"),
    )
    return (
        runs.groupBy(*TABLE)
        .agg(
            F.max(
                F.struct("run_at", "constraint_count", "failed_count", "status")
            ).alias("latest"),
            F.max(F.when(F.col("status") == SUCCESS, F.col("run_at"))).alias(
                "last_success_at"
            ),
        )
        .select(*TABLE, "latest.*", "last_success_at")
    )


def failure_streaks(checks: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive failures of a constraint, with its recovery time."""
    constraint_key = (*TABLE, "check_name", "constraint_text")
    failed = F.col("failed")
    run_timestamp = F.col("run_at")
    preceding_window = (
        Window.partitionBy(*constraint_key)
        .orderBy(run_timestamp)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Gaps and islands: a streak and the success that ends it have the same prior success count.
    return (
        checks.groupBy(*constraint_key, run_at())
        .agg(_any_failure())
        .withColumn("streak", F.count_if(~failed).over(preceding_window))
        .groupBy(*constraint_key, "streak")
        .agg(
            F.min(run_timestamp).alias("first_failed_at"),
            F.max(F.when(failed, run_timestamp)).alias("last_failed_at"),
            F.count_if(failed).alias("failed_runs"),
            F.max(F.when(~failed, run_timestamp)).alias("recovered_at"),
        )
        .filter(F.col("failed_runs") > 0)
        .drop("streak")
    )


def scorecard(checks: DataFrame) -> DataFrame:
    """Compute monthly run pass rates at the dataset, team and lake levels."""
    runs = checks.groupBy(*TABLE, run_at()).agg(_any_failure())
    monthly_counts = runs.groupBy(
        format_month(F.col("run_at")).alias("run_month"), *TABLE
    ).agg(F.count("*").alias("runs"), F.count_if(~F.col("failed")).alias("clean"))
    grouping_sets = [
        ["run_month", "team", "dataset"],
        ["run_month", "team"],
        ["run_month"],
    ]
    scope = (
        F.when(F.grouping("team") == 1, "lake")
        .when(F.grouping("dataset") == 1, "team")
        .otherwise("dataset")
    )
    count_columns = ("table_count", "run_count", "clean_runs")
    return (
        monthly_counts.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            scope.alias("scope"),
            F.count("*").alias("table_count"),
            F.sum("runs").alias("run_count"),
            F.sum("clean").alias("clean_runs"),
        )
        .select("run_month", "scope", "team", "dataset", *count_columns)
        .withColumn("pass_rate", F.col("clean_runs") / F.col("run_count"))
    )


def missed_runs(results: DataFrame) -> DataFrame:
    """Return the date ranges in which a table has no results, up to the lake's latest run date."""
    run_dates = results.select(*TABLE, run_at().cast("date").alias("date")).distinct()
    latest_date = run_dates.agg(F.max("date")).scalar()
    next_run = F.lead("date").over(Window.partitionBy(*TABLE).orderBy("date"))
    last_missed = F.coalesce(F.date_sub("next_run", 1), latest_date)
    return (
        run_dates.withColumn("next_run", next_run)
        .select(
            *TABLE,
            F.date_add("date", 1).alias("first_missed"),
            last_missed.alias("last_missed"),
            F.date_diff(last_missed, "date").alias("missed_days"),
            F.col("next_run").isNull().alias("ongoing"),
        )
        .filter(F.col("missed_days") > 0)
    )


def suggestion_changes(suggestions: DataFrame) -> DataFrame:
    """Return the suggestions added or removed between consecutive runs on each table."""
    timestamped_df = suggestions.select(*SUGGESTION_KEY_COLUMNS, run_at())
    run_window = Window.partitionBy(*TABLE).orderBy("run_at")
    runs = materialize(
        timestamped_df.select(*TABLE, "run_at")
        .distinct()
        .withColumns(
            {
                "earlier": F.lag("run_at").over(run_window),
                "later": F.lead("run_at").over(run_window),
            }
        )
    )

    def build_comparison(
        later_column: str, earlier_column: str, in_later_run: bool
    ) -> Column:
        return F.struct(
            F.col(later_column).alias("run_at"),
            F.col(earlier_column).alias("previous_run_at"),
            F.lit(in_later_run).alias("in_later"),
        )

    # Each suggestion is compared against both the previous run and the next run.
    comparisons = F.array(
        build_comparison("run_at", "earlier", True),
        build_comparison("later", "run_at", False),
    )
    change_type = F.when(F.bool_and("in_later"), "added").when(
        ~F.bool_or("in_later"), "removed"
    )
    return (
        lookup_join(
            timestamped_df,
            runs,
            on=[*TABLE, "run_at"],
            spread_by=[F.spark_partition_id()],
        )
        .select(*SUGGESTION_KEY_COLUMNS, F.inline(comparisons))
        .dropna(subset=["run_at", "previous_run_at"])
        .groupBy(*TABLE, "run_at", "column_name", "constraint_code", "previous_run_at")
        .agg(change_type.alias("change"))
        .filter(F.col("change").isNotNull())
    )


def _any_failure() -> Column:
    return F.bool_or(~F.col("constraint_status").eqNullSafe(SUCCESS)).alias("failed")
