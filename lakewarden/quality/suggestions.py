"""Suggest constraints from a table profile and build checks from stored suggestions.

A rule is an expression over one profile row that evaluates to a suggestion, or null.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewarden.functions.columns import literal
from lakewarden.operators.sizing import collect_metadata
from lakewarden.quality import metrics
from lakewarden.quality.checks import DEFAULT_CHECK_NAME, ERROR, Check, Constraint
from lakewarden.quality.profile import profile
from lakewarden.quality.row_tests import KIND_DESCRIPTIONS, RowTest
from lakewarden.sources.results import Run, suggestion_key, table_key

Rule = Callable[[], Column]

Z_95 = 1.96
"""Z-score for a two-sided 95% confidence interval."""


def suggest_complete() -> Column:
    """Suggest a not-null constraint for columns with no nulls."""
    return _build_suggestion(F.col("completeness") == 1, "complete", kind="complete")


def suggest_completeness_floor(least_completeness: float = 0.2) -> Column:
    """Suggest a minimum completeness for partly null columns above ``least_completeness``."""
    completeness = F.col("completeness")
    condition = (completeness > least_completeness) & (completeness < 1)
    return _build_suggestion(
        condition, "completeness_floor", kind="complete", observed=completeness
    )


def suggest_type() -> Column:
    """Suggest a type constraint for string columns inferred as numeric or boolean."""
    inferred = F.col("inferred_type")
    condition = F.col("is_text") & inferred.isin("Integral", "Fractional", "Boolean")
    return _build_suggestion(condition, "type", kind=F.lower(inferred))


def suggest_value_range(most_singletons: float = 0.1) -> Column:
    """Suggest allowing only the observed values in categorical columns with few singletons."""
    condition = _singleton_ratio() <= most_singletons
    return _build_suggestion(
        condition, "value_range", kind="in_set", allowed=F.col("histogram.value")
    )


def suggest_fractional_range(
    coverage: float = 0.9, most_singletons: float = 0.4
) -> Column:
    """Suggest a coverage constraint on the smallest set of categories that reaches ``coverage``."""

    def compute_coverage(acc: Column) -> Column:
        return F.try_divide(acc["rows"], F.col("row_count"))

    def make_accumulator(value_count: Column, row_count: Column) -> Column:
        return F.struct(
            value_count.alias("values"), row_count.cast("bigint").alias("rows")
        )

    top_k = F.aggregate(
        "histogram",
        make_accumulator(F.lit(0), F.lit(0)),
        lambda acc, entry: F.when(compute_coverage(acc) >= coverage, acc).otherwise(
            make_accumulator(acc["values"] + 1, acc["rows"] + entry["occurrences"])
        ),
    )
    condition = (
        (_singleton_ratio() <= most_singletons)
        & (compute_coverage(top_k) >= coverage)
        & (compute_coverage(top_k) < 1)
    )
    allowed = F.slice("histogram.value", 1, top_k["values"])
    return _build_suggestion(
        condition,
        "fractional_range",
        kind="in_top_set",
        allowed=allowed,
        observed=compute_coverage(top_k),
    )


def suggest_non_negative() -> Column:
    """Suggest a non-negative constraint for numeric columns with no negative values."""
    condition = F.col("inferred_type").isin("Integral", "Fractional") & (
        F.col("negatives") == 0
    )
    return _build_suggestion(condition, "non_negative", kind="non_negative")


DEFAULT_RULES: tuple[Rule, ...] = (
    suggest_complete,
    suggest_completeness_floor,
    suggest_type,
    suggest_value_range,
    suggest_fractional_range,
    suggest_non_negative,
)


def suggest_constraints(
    df: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Profile ``df`` and apply the rules to every column; see :func:`apply_rules`."""
    return apply_rules(profile(df), rules)


def apply_rules(
    profile_df: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Return one suggestion per column and matching rule.

    ``observed`` is the current pass rate, and ``threshold`` the minimum pass rate for future data.
    ``constraint_code`` is the column's constraint as JSON; see :func:`parse_constraint_code`.
    """
    nested_df = profile_df.select(
        "column_name", F.array(*(rule() for rule in rules)).alias("suggestions")
    )
    description = literal(KIND_DESCRIPTIONS, "map<string,string>")[F.col("kind")]
    constraint_struct = F.struct(
        "rule",
        F.col("threshold").alias("min"),
        F.when(F.col("rule") == "type", F.initcap("kind")).alias("type"),
        F.col("allowed").alias("values"),
    )
    return flatten_suggestions(nested_df).withColumns(
        {
            "constraint_text": F.format_string(
                "%s %s in at least %.0f%% of rows",
                "column_name",
                description,
                F.col("threshold") * 100,
            ),
            "constraint_code": F.to_json(constraint_struct),
        }
    )


def flatten_suggestions(nested_df: DataFrame) -> DataFrame:
    """Explode each column's non-null ``suggestions``, with the array index as ``rule_no``."""
    return (
        nested_df.select(
            "column_name", F.posexplode_outer("suggestions").alias("rule_no", "found")
        )
        .filter(F.col("found").isNotNull())
        .select("column_name", "rule_no", "found.*")
    )


def suggestion_catalog(suggestions_df: DataFrame, run: Run) -> DataFrame:
    """Format suggestions for storage: enabled, and numbered by column name and then by rule."""
    # A table has at most one suggestion per column and rule, so they safely fit in one array.
    entry = F.struct("column_name", "rule_no", "constraint_text", "constraint_code")
    numbered_df = (
        suggestions_df.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(F.posexplode("entries").alias("place", "entry"))
        .select("entry.*", (F.col("place") + 1).alias("number"))
    )
    return numbered_df.select(
        F.col("column_name").alias("column"),
        F.col("constraint_text").alias("constraint"),
        "constraint_code",
        suggestion_key(run, F.col("column_name"), F.col("number")).alias(
            "suggestion_hash_key"
        ),
        F.lit("Y").alias("enable"),
        F.lit(table_key(run)).alias("table_hash_key"),
    )


def build_check(
    suggestions_df: DataFrame, level: str = ERROR, name: str = DEFAULT_CHECK_NAME
) -> Check:
    """Build one check from new or stored suggestions, skipping disabled ones."""
    if "enable" in suggestions_df.columns:
        suggestions_df = suggestions_df.filter(F.col("enable") == "Y")
    constraints_df = suggestions_df.select(
        "constraint_text", "column_name", "constraint_code"
    )
    constraints = []
    for description, column_name, code in sorted(
        set(collect_metadata(constraints_df, "suggestions"))
    ):
        test, threshold = parse_constraint_code(column_name, code)
        constraints.append(Constraint(description, metrics.passing(test), threshold))
    return Check(name, level, constraints)


def parse_constraint_code(column_name: str, code: str) -> tuple[RowTest, float]:
    """Parse a stored ``constraint_code`` into a row test and its minimum pass rate.

    The code is a JSON object with a ``rule``, a numeric ``min`` and, depending on the rule, a
    ``type`` or a list of ``values``. Invalid input returns a test that applies to no table, so its
    constraint is reported as failed instead of aborting the job.
    """
    try:
        parsed = json.loads(code, parse_int=float, parse_constant=int)
    except (ValueError, RecursionError):
        parsed = None
    match parsed:
        case {"rule": "complete" | "completeness_floor", "min": float(threshold)}:
            return RowTest(column_name, "complete"), threshold
        case {"rule": "non_negative", "min": float(threshold)}:
            return RowTest(column_name, "non_negative"), threshold
        case {
            "rule": "type",
            "min": float(threshold),
            "type": "Integral" | "Fractional" | "Boolean",
        }:
            return RowTest(column_name, parsed["type"].lower()), threshold
        case {
            "rule": "value_range" | "fractional_range",
            "min": float(threshold),
            "values": [*values],
        }:
            kind = "in_set" if parsed["rule"] == "value_range" else "in_top_set"
            if all(isinstance(value, str) for value in values):
                return RowTest(column_name, kind, tuple(sorted(values))), threshold
    return RowTest(column_name, "has an unreadable constraint"), 1.0


def lower_confidence_bound(proportion: Column, row_count: Column) -> Column:
    """Return a proportion's 95% CI lower bound, rounded down to two decimals and clamped at 0."""
    margin = Z_95 * F.sqrt(F.try_divide(proportion * (1 - proportion), row_count))
    return F.greatest(F.floor(proportion - margin, 2).cast("double"), F.lit(0.0))


def _build_suggestion(
    condition: Column,
    rule: str,
    kind: Column | str,
    allowed: Column | None = None,
    observed: Column | float = 1.0,
) -> Column:
    return F.when(
        condition,
        F.struct(
            F.lit(rule).alias("rule"),
            F.lit(kind).alias("kind"),
            F.lit(allowed).cast("array<string>").alias("allowed"),
            F.lit(observed).alias("observed"),
            lower_confidence_bound(F.lit(observed), F.col("row_count")).alias(
                "threshold"
            ),
        ),
    )


def _singleton_ratio() -> Column:
    """Return the fraction of distinct values that occur once; null for non-categorical columns."""
    singletons = F.filter("histogram", lambda entry: entry["occurrences"] == 1)
    return F.try_divide(F.array_size(singletons), F.array_size("histogram"))
