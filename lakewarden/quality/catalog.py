"""Constraint catalog: a table of rules maintained by data stewards, with one row per rule."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from lakewarden.functions.columns import column, literal
from lakewarden.operators.sizing import collect_metadata
from lakewarden.quality import metrics
from lakewarden.quality.checks import Check, Constraint
from lakewarden.quality.row_tests import RowTest
from lakewarden.scratch import materialize

CATALOG_KINDS = ("complete", "integral", "non_negative", "in_set")


@dataclass(frozen=True)
class CatalogRule:
    """A rule requiring the fraction of rows that pass ``test`` to be at least ``threshold``."""

    rule_id: int
    check_name: str
    check_level: str
    test: RowTest
    threshold: float


def load_rules(catalog_df: DataFrame, table_name: str) -> list[CatalogRule]:
    """Load a table's rules whose ``enable`` flag is exactly ``Y``, sorted by ``rule_id``."""
    enabled_df = catalog_df.filter(
        (F.col("table_name") == table_name) & (F.col("enable") == "Y")
    )
    rules = [
        CatalogRule(
            row.rule_id,
            row.check_name,
            row.check_level,
            _build_row_test(row),
            row.threshold,
        )
        for row in collect_metadata(enabled_df, f"rules for {table_name}")
    ]
    return sorted(rules, key=lambda rule: rule.rule_id)


def build_checks(rules: Sequence[CatalogRule]) -> list[Check]:
    """Group rules into one check per name and level."""
    constraints_by_check = defaultdict(list)
    for rule in rules:
        name = f"rule {rule.rule_id}: {rule.test.description}"
        constraints_by_check[rule.check_name, rule.check_level].append(
            Constraint(name, metrics.passing(rule.test), rule.threshold, rule.rule_id)
        )
    return [
        Check(name, level, constraints)
        for (name, level), constraints in constraints_by_check.items()
    ]


def compute_rule_metrics(
    df: DataFrame, rules: Sequence[CatalogRule], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each metric required by the rules, listing the rules that use it in ``rule_ids``."""
    rules_by_metric = defaultdict(list)
    for rule in rules:
        rules_by_metric[metrics.passing(rule.test)].append(rule)
    labels = [
        {
            "column_name": metric_rules[0].test.column,
            "rule_ids": [rule.rule_id for rule in metric_rules],
        }
        for metric_rules in rules_by_metric.values()
    ]
    labels_array = literal(
        labels, "array<struct<column_name:string,rule_ids:array<bigint>>>"
    )
    return metrics.compute_metrics(df, rules_by_metric, by).withColumns(
        {
            name: labels_array[F.col("metric_no")][name]
            for name in ("column_name", "rule_ids")
        }
    )


def failed_rules(df: DataFrame, rules: Sequence[CatalogRule]) -> Column:
    """Return the comma-separated IDs of the rules each row violates, or ``""`` if there are none.

    Rules that do not apply to the table are skipped.
    """
    failed_ids = [
        F.when(~rule.test.passes(df.schema), str(rule.rule_id))
        for rule in rules
        if rule.test.applies_to(df.schema)
    ]
    return F.concat_ws(",", *failed_ids)


def locate_violations(
    df: DataFrame, rules: Sequence[CatalogRule], by: str, top: int = 5
) -> DataFrame:
    """For each rule, return the ``top`` values of column ``by`` with the most failing rows."""
    failure_count = (F.col("row_count") - F.col("tally")).alias("failing_rows")
    failures_df = materialize(
        compute_rule_metrics(df, rules, [by])
        .select(
            column(by),
            failure_count,
            F.col("row_count").alias("group_rows"),
            "rule_ids",
        )
        .filter(F.col("failing_rows") > 0)
        .withColumn("rule_id", F.explode("rule_ids"))
        .drop("rule_ids")
    )
    rank_window = Window.partitionBy("rule_id").orderBy(
        F.desc("failing_rows"), column(by).asc_nulls_last()
    )
    # A ranking-only window lets each task prune to its local top N, so join the totals afterwards.
    top_failures_df = failures_df.withColumn(
        "position", F.row_number().over(rank_window)
    ).filter(F.col("position") <= top)
    totals_df = failures_df.groupBy("rule_id").agg(
        F.sum("failing_rows").alias("all_failures")
    )
    return top_failures_df.join(totals_df, "rule_id").select(
        "rule_id",
        "position",
        column(by),
        "failing_rows",
        "group_rows",
        (F.col("failing_rows") / F.col("all_failures")).alias("share_of_failures"),
    )


def _build_row_test(row: Row) -> RowTest:
    if row.kind not in CATALOG_KINDS:
        return RowTest(row.column_name, f"has a rule of the unknown kind {row.kind!r}")
    has_allowed_values = row.kind == "in_set" and row.allowed is not None
    return RowTest(
        row.column_name, row.kind, tuple(row.allowed) if has_allowed_values else None
    )
