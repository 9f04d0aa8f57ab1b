"""Jobs that apply the data stewards' rule catalog: verification, metrics, gating and quarantine."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewarden.functions.columns import literal
from lakewarden.functions.dates import DATE_PARTS, ingest_date
from lakewarden.operators.sizing import collect_metadata
from lakewarden.quality import metrics
from lakewarden.quality.catalog import (
    CatalogRule,
    build_checks,
    failed_rules,
    compute_rule_metrics,
)
from lakewarden.quality.checks import (
    ERROR,
    FAILURE,
    to_check_results,
    evaluate,
    required_metrics,
    to_success_metrics,
    verify,
)
from lakewarden.scratch import materialize
from lakewarden.session import run_concurrently
from lakewarden.sources.results import METRICS, VERIFICATIONS, Run, write_results
from lakewarden.sources.versioned import VersionedTable, partition_of


def verify_rules(
    df: DataFrame, rules: Sequence[CatalogRule], root: str, run: Run
) -> DataFrame:
    """Verify the rules in one scan, append the verification results and return them per rule."""
    results_df = materialize(verify(df, build_checks(rules)))
    write_results(to_check_results(results_df), root, VERIFICATIONS, run)
    column_by_rule = literal(
        {rule.rule_id: rule.test.column for rule in rules}, "map<string,string>"
    )
    return results_df.select(
        "rule_id",
        F.lit(run.table).alias("table_name"),
        column_by_rule[F.col("rule_id").cast("string")].alias("column_name"),
        *("check_name", "check_level", "check_status"),
        *("metric", "constraint_status", "constraint_message"),
    )


def analyze_rules(
    df: DataFrame, rules: Sequence[CatalogRule], root: str, run: Run
) -> DataFrame:
    """Compute each metric required by the rules once, and append the metric results.

    Returns one row per computable metric, with the lowest id and the count of the rules using it.
    """
    metrics_df = materialize(
        compute_rule_metrics(df, rules).filter(F.col("value").isNotNull())
    )
    write_results(to_success_metrics(metrics_df), root, METRICS, run)
    return metrics_df.select(
        F.array_min("rule_ids").alias("rule_id"),
        F.size("rule_ids").cast("bigint").alias("rule_count"),
        F.lit(run.table).alias("table_name"),
        *("entity", "column_name", "name", "value"),
    )


def gate_partitions(
    df: DataFrame, rules: Sequence[CatalogRule], published: str, failure_log: str
) -> DataFrame:
    """Verify each ingest date of ``df`` separately and publish those with no Error-level failures.

    Both tables are versioned, and a run overwrites their partitions for its dates, so reruns are
    idempotent and unpublish any date that now fails. Returns the decision for each date.
    """
    spark = df.sparkSession
    checks = build_checks(rules)
    metric_specs = [*required_metrics(checks), metrics.size()]
    metrics_df = materialize(metrics.compute_metrics(df, metric_specs, by=DATE_PARTS))
    failures_df = evaluate(metrics_df, checks, DATE_PARTS).filter(
        F.col("constraint_status") == FAILURE
    )
    is_error = F.col("check_level") == ERROR
    decisions_df = materialize(
        metrics_df.filter(F.col("name") == "Size")
        .join(failures_df, list(DATE_PARTS), "left")
        .groupBy(*DATE_PARTS, "row_count")
        .agg(
            F.count_if(is_error).alias("failed_errors"),
            F.count_if(~is_error).alias("failed_warnings"),
        )
        .withColumn(
            "decision",
            F.when(F.col("failed_errors") > 0, "held").otherwise("published"),
        )
    )
    decision_by_date = dict(
        collect_metadata(decisions_df.select(ingest_date(), "decision"), "ingest dates")
    )
    passed_dates = [
        date for date, decision in decision_by_date.items() if decision == "published"
    ]

    failure_table = VersionedTable(spark, failure_log, DATE_PARTS)
    published_table = VersionedTable(spark, published, DATE_PARTS)
    partitions = [(date.year, date.month, date.day) for date in decision_by_date]
    jobs = [
        partial(failure_table.replace_partitions, failures_df, partitions),
        partial(
            published_table.replace_partitions,
            df.filter(ingest_date().isin(passed_dates)),
            partitions,
        ),
    ]
    run_concurrently(spark, jobs)
    return decisions_df


def quarantine_rows(
    df: DataFrame, rules: Sequence[CatalogRule], target: str
) -> tuple[DataFrame, DataFrame]:
    """Split a bronze table in one pass without a shuffle; return the clean and quarantined rows.

    Rows that pass every rule are clean and unchanged. The rest are quarantined with all their
    columns, plus the violated rules in ``failed_rules``. Both are stored under ``target``,
    partitioned by ``rule_outcome``. A run atomically overwrites its ingest dates, so it is idempotent.
    """
    is_valid = F.col("failed_rules") == ""
    evaluated_df = df.withColumn("failed_rules", failed_rules(df, rules)).withColumn(
        "rule_outcome", F.when(is_valid, "clean").otherwise("quarantine")
    )
    table = VersionedTable(df.sparkSession, target, ["rule_outcome", *DATE_PARTS])
    new_folders = table.stage(evaluated_df)
    dates = {partition_of(folder)[1:] for folder in new_folders}
    stale_folders = [
        folder for folder in table.manifest.folders if partition_of(folder)[1:] in dates
    ]
    table.commit(evaluated_df.schema, new_folders, stale_folders)
    stored_df = table.read()
    clean_df, quarantined_df = (
        stored_df.filter(F.col("rule_outcome") == outcome)
        for outcome in ("clean", "quarantine")
    )
    return clean_df.drop("rule_outcome", "failed_rules"), quarantined_df.drop(
        "rule_outcome"
    )
