"""Checks: named groups of constraints, each of which sets a minimum threshold for one metric."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewarden.functions.columns import column, literal
from lakewarden.quality.metrics import Metric, deduplicate_metrics, compute_metrics

SUCCESS, FAILURE = "Success", "Failure"
ERROR, WARNING = "Error", "Warning"
DEFAULT_CHECK_NAME = "data constraints"

_CONSTRAINT_SCHEMA = (
    "struct<check_no:int,check_name:string,check_level:string,"
    "constraint_name:string,rule_id:bigint,threshold:double>"
)


@dataclass(frozen=True)
class Constraint:
    """Passes if ``metric`` is at least ``threshold``. ``rule_id`` references a catalog row."""

    name: str
    metric: Metric
    threshold: float = 1.0
    rule_id: int | None = None


@dataclass(frozen=True)
class Check:
    """A group of constraints whose status is ``Success`` if all pass, otherwise ``level``."""

    name: str
    level: str
    constraints: Sequence[Constraint]


def required_metrics(checks: Sequence[Check]) -> list[Metric]:
    """Return the distinct metrics required by the checks."""
    return deduplicate_metrics(c.metric for check in checks for c in check.constraints)


def analyze(
    df: DataFrame, checks: Sequence[Check], group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the checks' metrics; see :func:`lakewarden.quality.metrics.compute_metrics`."""
    return compute_metrics(df, required_metrics(checks), group_by)


def verify(
    df: DataFrame, checks: Sequence[Check], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per constraint and group with its metric, constraint status and check status.

    Failures are reported, never raised. A constraint fails if its metric cannot be computed.
    """
    return evaluate(analyze(df, checks, group_by), checks, group_by)


def evaluate(
    metrics_df: DataFrame, checks: Sequence[Check], group_by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate checks on :func:`analyze` output, so metrics and verification share one scan."""
    constraints_by_metric = {metric: [] for metric in required_metrics(checks)}
    for check_no, check in enumerate(checks):
        for constraint in check.constraints:
            constraints_by_metric[constraint.metric].append(
                {
                    "check_no": check_no,
                    "check_name": check.name,
                    "check_level": check.level,
                    "constraint_name": constraint.name,
                    "rule_id": constraint.rule_id,
                    "threshold": constraint.threshold,
                }
            )
    constraints = F.get(
        literal(
            list(constraints_by_metric.values()), f"array<array<{_CONSTRAINT_SCHEMA}>>"
        ),
        "metric_no",
    )
    group_columns = [column(name) for name in group_by]
    constraints_df = metrics_df.select("*", F.inline(constraints))
    return with_statuses(constraints_df, [*group_columns, F.col("check_no")]).select(
        *group_columns,
        *("constraint_name", "rule_id", "check_name", "check_level", "check_status"),
        *("metric", "threshold", "constraint_status", "constraint_message"),
    )


def with_statuses(constraints_df: DataFrame, one_check: Sequence[Column]) -> DataFrame:
    """Add constraint and check statuses based on ``value``, ``threshold`` and ``check_level``.

    ``one_check`` lists the columns that group constraint rows into a single check.
    """
    metric = F.col("value")
    threshold = F.col("threshold")
    status = constraint_status(metric, threshold)
    all_passed = F.bool_and(status == SUCCESS).over(Window.partitionBy(*one_check))
    message = F.when(metric.isNull(), "The metric could not be computed").when(
        status == FAILURE,
        F.format_string("Value %s is below the required %s", metric, threshold),
    )
    return constraints_df.withColumns(
        {
            "metric": metric,
            "constraint_status": status,
            "constraint_message": message,
            "check_status": F.when(all_passed, SUCCESS).otherwise(F.col("check_level")),
        }
    )


def constraint_status(metric: Column, threshold: Column) -> Column:
    """Return ``Success`` if the metric meets the threshold, or ``Failure`` if lower or null."""
    return F.when(metric >= threshold, SUCCESS).otherwise(FAILURE)


def to_check_results(verification_df: DataFrame) -> DataFrame:
    """Project the output of :func:`verify` to the verification table schema."""
    return verification_df.select(
        F.col("check_name").alias("check"),
        "check_level",
        "check_status",
        F.col("constraint_name").alias("constraint"),
        "constraint_status",
        "constraint_message",
    )


def to_success_metrics(metrics_df: DataFrame) -> DataFrame:
    """Project the non-null metrics to the metrics table schema."""
    return metrics_df.filter(F.col("value").isNotNull()).select(
        "entity", "instance", "name", "value"
    )
