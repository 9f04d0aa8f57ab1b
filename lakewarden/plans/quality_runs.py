"""Data quality job: profile a table, suggest and verify constraints, and store the results."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.operators.cells import union_all
from lakewarden.operators.sizing import create_metadata_df
from lakewarden.quality import metrics
from lakewarden.quality.checks import (
    SUCCESS,
    Check,
    to_check_results,
    evaluate,
    required_metrics,
    to_success_metrics,
)
from lakewarden.quality.suggestions import (
    build_check,
    suggest_constraints,
    suggestion_catalog,
)
from lakewarden.scratch import materialize
from lakewarden.session import run_concurrently
from lakewarden.sources.results import (
    METRICS,
    SUGGESTIONS,
    VERIFICATIONS,
    Run,
    write_results,
)
from lakewarden.sources.tables import Options, read_table


@dataclass(frozen=True)
class QualityResult:
    """One run attempt's output to the three result tables, read back from the files it wrote."""

    check: Check
    suggestions: DataFrame
    verifications: DataFrame
    metrics: DataFrame

    def status(self) -> str:
        """Return ``Success`` if every constraint passed, otherwise the check's severity level."""
        failures_df = self.verifications.filter(F.col("constraint_status") != SUCCESS)
        return SUCCESS if failures_df.isEmpty() else self.check.level

    def report(self) -> DataFrame:
        """Return one row per suggestion with its rule, threshold, metric and status."""
        constraint_metrics_df = create_metadata_df(
            self.suggestions.sparkSession,
            [
                {
                    "constraint_text": c.name,
                    "instance": c.metric.instance,
                    "name": c.metric.name,
                }
                for c in self.check.constraints
            ],
            "constraint_text string, instance string, name string",
        )
        statuses_df = self.verifications.select("constraint_text", "constraint_status")
        metric_values_df = self.metrics.select(
            "instance", "name", F.col("value").alias("metric")
        )
        parsed_code = F.from_json("constraint_code", "rule string, min double")
        return (
            self.suggestions.join(statuses_df, "constraint_text")
            .join(constraint_metrics_df, "constraint_text")
            .join(metric_values_df, ["instance", "name"], "left")
            .select(
                "table_name",
                "column_name",
                parsed_code["rule"].alias("rule"),
                *(
                    "constraint_text",
                    "constraint_code",
                    "suggestion_hash_key",
                    "table_hash_key",
                ),
                "enable",
                parsed_code["min"].alias("threshold"),
                "metric",
                "constraint_status",
            )
        )


def run_quality(
    df: DataFrame, root: str, run: Run, verify_on: DataFrame | None = None
) -> QualityResult:
    """Suggest constraints for ``df``, verify them as one check and append to the result tables.

    The check is built from the stored suggestions. It runs against ``df``, or against
    ``verify_on`` to validate the constraints on holdout data. A retry with the same run time
    appends new files and reports only on those.
    """
    catalog_df = suggestion_catalog(suggest_constraints(df), run)
    suggestions_df = write_results(catalog_df, root, SUGGESTIONS, run)
    return verify_suggestions(
        df if verify_on is None else verify_on, suggestions_df, root, run
    )


def verify_suggestions(
    df: DataFrame, suggestions_df: DataFrame, root: str, run: Run
) -> QualityResult:
    """Verify stored suggestions against ``df`` and append the verification results and metrics.

    Both are computed in a single scan. The metrics always include the table's row count.
    """
    check = build_check(suggestions_df)
    metrics_df = materialize(
        metrics.compute_metrics(df, [*required_metrics([check]), metrics.size()])
    )
    results = {
        VERIFICATIONS: to_check_results(evaluate(metrics_df, [check])),
        METRICS: to_success_metrics(metrics_df),
    }
    write_jobs = [
        partial(write_results, result_df, root, kind, run)
        for kind, result_df in results.items()
    ]
    return QualityResult(
        check, suggestions_df, *run_concurrently(df.sparkSession, write_jobs)
    )


def run_quality_at(
    spark: SparkSession,
    path: str,
    root: str,
    run: Run,
    format: str = "parquet",
    options: Options = None,
) -> QualityResult:
    """Run the quality job on the table at ``path``, which another tool may have written."""
    return run_quality(read_table(spark, path, format, options), root, run)


def run_quality_jobs(
    spark: SparkSession,
    tables: Sequence[tuple[str, Run]],
    root: str,
    format: str = "parquet",
    options: Options = None,
) -> DataFrame:
    """Run the quality job concurrently for each ``(path, run)`` pair and union the reports."""
    job = partial(run_quality_at, spark, root=root, format=format, options=options)
    results = run_concurrently(
        spark, [partial(job, path, run=run) for path, run in tables]
    )
    return union_all(result.report() for result in results)
