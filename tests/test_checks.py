import datetime as dt

import pytest

from lakewarden.plans import catalog_runs
from lakewarden.quality import metrics
from lakewarden.quality.catalog import load_rules, locate_violations
from lakewarden.quality.checks import (
    Check,
    Constraint,
    analyze,
    to_success_metrics,
    verify,
)
from lakewarden.quality.row_tests import RowTest
from lakewarden.sources.results import METRICS, VERIFICATIONS, Run, read_results
from lakewarden.sources.tables import read_table
from tests.builders import make_df, physical_plan
from tests.compare import assert_rows

RUN = Run("data", "demo", "t", dt.datetime(2024, 3, 5, 4, 7))
CASES_SCHEMA = "n string, region string, year int, month int, day int"
CATALOG_SCHEMA = (
    "rule_id bigint, column_name string, kind string, allowed array<string>, threshold double, "
    "check_level string, enable string, table_name string, check_name string"
)


def make_rule(
    rule_id, column, kind, allowed=None, threshold=1.0, level="Error", enable="Y"
):
    return rule_id, column, kind, allowed, threshold, level, enable, "t", "checks"


def rules(spark, *rows):
    return load_rules(make_df(spark, CATALOG_SCHEMA, rows), "t")


def make_cases_df(spark, *rows):
    return make_df(
        spark, CASES_SCHEMA, [(n, region, 2024, 1, day) for n, region, day in rows]
    )


ALL_METRICS = [
    metrics.size(),
    metrics.completeness("a.b"),
    metrics.completeness("s", "x"),
    metrics.compliance("positive", "`a.b` > 0"),
    metrics.approx_distinct("a.b"),
    metrics.distinctness("a.b"),
    metrics.distinctness("a.b", "s"),
]
NUMERIC_EDGE_CASE_SCHEMA = "`a.b` double, s struct<x:string>"


def test_computes_each_metric_type(spark):
    nan = float("nan")
    rows = [(0.0, ("",)), (-0.0, (None,)), (nan, None), (nan, None), (None, None)]
    metrics_df = metrics.compute_metrics(
        make_df(spark, NUMERIC_EDGE_CASE_SCHEMA, rows), ALL_METRICS
    )
    expected = [5.0, 0.8, 0.2, 0.4, 2.0, 0.5, 1.0]
    assert_rows(metrics_df.select("metric_no", "value"), enumerate(expected))


def test_ratio_metrics_are_null_for_empty_input(spark):
    metrics_df = metrics.compute_metrics(
        make_df(spark, NUMERIC_EDGE_CASE_SCHEMA, []), ALL_METRICS
    )
    assert_rows(
        to_success_metrics(metrics_df).select("name"),
        [("Size",), ("ApproxCountDistinct",)],
    )
    assert metrics_df.filter("row_count = 0").count() == len(ALL_METRICS)


def test_constraints_share_one_scan_and_deduplicate_metrics(spark):
    completeness_constraints = [
        Constraint(f"filled {i}", metrics.completeness("id"), i / 10) for i in range(3)
    ]
    compliance_constraint = Constraint("big", metrics.compliance("big", "id > 1"))
    checks = [Check("c", "Error", [*completeness_constraints, compliance_constraint])]
    assert physical_plan(verify(spark.range(9), checks)).count("Range (") == 1
    assert analyze(spark.range(9), checks).count() == 2


def test_invalid_metrics_fail_without_blocking_other_constraints(spark):
    invalid_metrics = [
        metrics.completeness("ID"),
        metrics.compliance("unknown column", "missing > 0"),
        metrics.compliance("no predicate", "id >"),
        metrics.distinctness("missing"),
    ]
    checks = [
        Check("good", "Error", [Constraint("rows", metrics.size(), 3)]),
        Check(
            "bad",
            "Warning",
            [Constraint(m.instance, m, 0) for m in [*invalid_metrics, metrics.size()]],
        ),
    ]
    verification_df = verify(spark.range(3), checks).selectExpr(
        "check_name",
        "check_status",
        "metric",
        "constraint_status",
        "constraint_message IS NULL",
    )
    assert_rows(
        verification_df,
        [
            ("good", "Success", 3.0, "Success", True),
            ("bad", "Warning", 3.0, "Success", True),
            *[("bad", "Warning", None, "Failure", False)] * 4,
        ],
    )


@pytest.mark.parametrize(
    ("kind", "passing", "failing"),
    [
        ("complete", [""], [None]),
        ("integral", [None, "+07", "-3"], ["", " 1", "1\n", "1.", "1e3", "１"]),
        ("fractional", [None, "1", "1.", "-.5"], [".", "1e3", "NaN"]),
        ("boolean", [None, "true", "false"], ["TRUE", "truefalse"]),
        (
            "non_negative",
            [None, "-0.0", "-.0", "+1."],
            ["-1", "-0." + "0" * 400 + "1", "n/a"],
        ),
        ("in_set", [None, "it's"], ["", "It's"]),
        ("in_top_set", ["it's"], [None, ""]),
    ],
)
def test_row_tests(spark, kind, passing, failing):
    df = make_df(spark, "v string", [(value,) for value in passing + failing])
    result_df = df.select("v", RowTest("v", kind, ("it's", None)).passes(df.schema))
    assert_rows(result_df, [(value, value in passing) for value in passing + failing])


def test_catalog_values_are_not_executed_as_sql(spark, tmp_path):
    # Synthetic SQL injection payload, used as both a column name and an allowed value.
    sql_injection = "x` OR raise_error('ran') --"
    catalog_rules = rules(
        spark,
        make_rule(1, sql_injection, "complete"),
        make_rule(2, "n", "in_set", [sql_injection, "1"], level="Warning"),
        make_rule(3, "n", "boolean", threshold=0.0),
        make_rule(4, "month", "in_set", ["1"]),
        *(
            make_rule(5 + i, "n", "complete", enable=disabled_flag)
            for i, disabled_flag in enumerate(["N", "y", None])
        ),
    )
    verification_df = catalog_runs.verify_rules(
        make_cases_df(spark, ("1", "r", 1)), catalog_rules, str(tmp_path), RUN
    )
    assert_rows(
        verification_df.select("rule_id", "column_name", "metric", "check_status"),
        [
            (1, sql_injection, None, "Error"),
            (2, "n", 1.0, "Success"),
            (3, "n", None, "Error"),
            (4, "month", 1.0, "Error"),
        ],
    )
    assert read_results(spark, str(tmp_path), VERIFICATIONS).count() == 4


def test_rules_share_a_metric_only_when_row_tests_match(spark, tmp_path):
    allowed_lists = [["1", "2"], ["2", "1"], ["1", "2"], None, [], None]
    catalog_rules = rules(
        spark,
        *(
            make_rule(i, "n", "in_set", allowed)
            for i, allowed in enumerate(allowed_lists)
        ),
        make_rule(7, "n", "integral", ["ignored"]),
        make_rule(8, "n", "integral", threshold=0.5),
        make_rule(9, "missing", "complete"),
    )
    metrics_df = catalog_runs.analyze_rules(
        make_cases_df(spark, ("1", "r", 1)), catalog_rules, str(tmp_path), RUN
    )
    assert_rows(
        metrics_df.select("rule_id", "rule_count", "value"),
        [(0, 2, 1.0), (1, 1, 1.0), (3, 2, 0.0), (4, 1, 0.0), (7, 2, 1.0)],
    )
    assert read_results(spark, str(tmp_path), METRICS).count() == 5


def test_gate_publishes_partitions_idempotently_and_removes_newly_failing_ones(
    spark, tmp_path
):
    catalog_rules = rules(
        spark,
        make_rule(1, "n", "integral"),
        make_rule(2, "region", "complete", level="Notice"),
    )
    published_path = f"{tmp_path}/published"
    log_path = f"{tmp_path}/log"

    def run_gate(*rows):
        decisions_df = catalog_runs.gate_partitions(
            make_cases_df(spark, *rows), catalog_rules, published_path, log_path
        )
        return decisions_df.drop("year", "month")

    decisions_df = run_gate(
        ("1", None, 1), ("2", "r", 2), ("x", "r", 2), ("3", "r", 3), ("4", "r", 4)
    )
    assert_rows(
        decisions_df.filter("day < 3"),
        [(1, 1, 0, 1, "published"), (2, 2, 1, 0, "held")],
    )
    assert_rows(read_table(spark, published_path).select("n"), [("1",), ("3",), ("4",)])

    run_gate(("2", "r", 2), ("bad", "r", 3), ("4", "r", 4))
    assert_rows(read_table(spark, published_path).select("n"), [("1",), ("2",), ("4",)])
    assert_rows(read_table(spark, log_path).select("day", "rule_id"), [(1, 2), (3, 1)])


def test_all_rows_pass_without_rules(spark, tmp_path):
    df = make_cases_df(spark, (None, None, 1))
    decisions_df = catalog_runs.gate_partitions(
        df, [], f"{tmp_path}/out", f"{tmp_path}/log"
    )
    valid_df, quarantined_df = catalog_runs.quarantine_rows(
        df, [], f"{tmp_path}/judged"
    )
    assert_rows(decisions_df, [(2024, 1, 1, 1, 0, 0, "published")])
    assert (valid_df.count(), quarantined_df.count()) == (1, 0)
    assert_rows(locate_violations(df, [], "region"), [])


def test_quarantines_rows_that_fail_rules_in_latest_run(spark, tmp_path):
    catalog_rules = rules(
        spark,
        make_rule(10, "n", "integral"),
        make_rule(9, "region", "complete"),
        make_rule(1, "gone", "complete"),
    )
    df = make_cases_df(
        spark, (None, "r", 1), ("x", None, 1), ("x", None, 1), ("1", None, 2)
    )
    catalog_runs.quarantine_rows(df, [], str(tmp_path))
    valid_df, quarantined_df = catalog_runs.quarantine_rows(
        df, catalog_rules, str(tmp_path)
    )
    assert_rows(valid_df.unionByName(quarantined_df.drop("failed_rules")), df.collect())
    assert_rows(quarantined_df.select("failed_rules"), [("9,10",), ("9,10",), ("9",)])


def test_violations_are_ranked_with_nulls_last(spark):
    regions = ["b", "b", None, "a", "Z"]
    df = make_cases_df(
        spark, *(("x", region, 1) for region in regions), ("1", "a", 1), ("1", "c", 1)
    )
    top_violations_df = locate_violations(
        df, rules(spark, make_rule(1, "n", "integral")), "region", top=3
    )
    assert_rows(
        top_violations_df,
        [(1, 1, "b", 2, 2, 0.4), (1, 2, "Z", 1, 1, 0.2), (1, 3, "a", 1, 2, 0.2)],
    )
    assert (
        "Partial" in physical_plan(top_violations_df).partition("WindowGroupLimit")[2]
    )
