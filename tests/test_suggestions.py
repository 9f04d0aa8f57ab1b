import datetime as dt

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakewarden.plans.quality_runs import run_quality
from lakewarden.plans.suggestion_runs import verify_stored_suggestions
from lakewarden.quality import history, trends
from lakewarden.quality.checks import verify
from lakewarden.quality.suggestions import build_check, suggest_constraints
from lakewarden.sources.results import (
    METRICS,
    SUGGESTIONS,
    VERIFICATIONS,
    Run,
    read_results,
)
from tests.builders import make_df
from tests.compare import assert_rows

RUN = Run("data", "demo", "quality", dt.datetime(2024, 3, 5, 4, 7, 9))


@pytest.fixture
def table(spark):
    return spark.range(100).selectExpr(
        "id",
        "string(id % 10) AS qty",
        "concat(id, '.5') AS price",
        "string(id % 2 = 0) AS flag",
        "CASE WHEN id < 60 THEN 'a' WHEN id < 92 THEN 'b' ELSE if(id < 97, 'c', 'd') END AS status",
        "if(id % 5 = 0, NULL, concat('v', id)) AS opt",
        "if(id < 20, concat('v', id), NULL) AS sparse",
        "double(id - 1) AS change",
        "string(NULL) AS blank",
    )


def test_default_rules_suggest_expected_constraints(table):
    complete_cols = ["id", "qty", "price", "flag", "status", "change"]
    assert_rows(
        suggest_constraints(table).select(
            "column_name", "rule", "kind", "allowed", "threshold"
        ),
        [
            *((name, "complete", "complete", None, 1.0) for name in complete_cols),
            *(
                (name, "non_negative", "non_negative", None, 1.0)
                for name in complete_cols[:3]
            ),
            ("opt", "completeness_floor", "complete", None, 0.72),
            ("qty", "type", "integral", None, 1.0),
            ("price", "type", "fractional", None, 1.0),
            ("flag", "type", "boolean", None, 1.0),
            ("status", "value_range", "in_set", ["a", "b", "c", "d"], 1.0),
            ("status", "fractional_range", "in_top_set", ["a", "b"], 0.86),
        ],
    )


def test_range_rules_apply_at_exact_thresholds(spark):
    def make_column_values(*counts):
        values = [f"v{i}" for i, count in enumerate(counts) for _ in range(count)]
        return values + [None] * (100 - len(values))

    columns = {
        "one_in_ten_once": make_column_values(*[11] * 9, 1),
        "two_in_five_once": make_column_values(90, 4, 4, 1, 1),
        "half_once": make_column_values(90, 8, 1, 1),
        "mostly_null": make_column_values(89),
        "all_covered": make_column_values(50, 50),
    }
    df = make_df(
        spark, ", ".join(f"{name} string" for name in columns), zip(*columns.values())
    )
    range_rules_df = suggest_constraints(df).filter("rule LIKE '%range'")
    assert_rows(
        range_rules_df.select("column_name", "rule", "observed"),
        [
            ("one_in_ten_once", "value_range", 1.0),
            ("one_in_ten_once", "fractional_range", 0.99),
            ("two_in_five_once", "fractional_range", 0.9),
            ("mostly_null", "value_range", 1.0),
            ("all_covered", "value_range", 1.0),
        ],
    )


@given(
    st.lists(
        st.tuples(
            st.none() | st.text(max_size=2),
            st.sampled_from([None, "0", "-0.0", "+7", ".5"]),
            st.none() | st.floats(),
        )
    )
)
def test_suggested_constraints_pass_on_source_data(spark, rows):
    df = make_df(spark, "`it's a.b` string, numeral string, real double", rows * 2)
    results_df = verify(df, [build_check(suggest_constraints(df))])
    assert results_df.filter("constraint_status != 'Success'").isEmpty()


def test_quality_job_writes_three_partitioned_result_tables(spark, table, tmp_path):
    result = run_quality(table, str(tmp_path), RUN)
    partition_path = (
        "team=data/dataset=demo/table=quality/year=2024/month=03/day=05/hour=04/min=07"
    )
    columns_by_kind = {
        kind: spark.read.parquet(f"{tmp_path}/{kind}/{partition_path}").columns
        for kind in (SUGGESTIONS, VERIFICATIONS, METRICS)
    }
    assert {kind: " ".join(names) for kind, names in columns_by_kind.items()} == {
        "constraint-suggestion-results": (
            "column constraint constraint_code suggestion_hash_key enable table_hash_key"
        ),
        "constraints-verification-results": (
            "check check_level check_status constraint constraint_status constraint_message"
        ),
        "constraints-analysis-results": "entity instance name value",
    }
    report = {row.suggestion_hash_key: row for row in result.report().collect()}
    assert len(report) == 15
    assert (
        report["##data##demo##quality##change##1"].table_hash_key == "data-demo-quality"
    )
    assert report["##data##demo##quality##status##15"].metric == 0.92
    assert result.status() == "Success"


def test_retry_with_same_timestamp_reports_only_its_own_results(spark, tmp_path):
    run_quality(make_df(spark, "n int", [(1,), (2,), (3,)]), str(tmp_path), RUN)
    original_files = {path: path.read_bytes() for path in tmp_path.rglob("part-*")}
    retry = run_quality(
        make_df(spark, "n int", [(1,), (2,), (3,), (-4,)]), str(tmp_path), RUN
    )
    report_df = retry.report().select(
        "column_name", "rule", "metric", "constraint_status"
    )
    assert_rows(report_df, [("n", "complete", 1.0, "Success")])
    assert retry.status() == "Success"
    assert all(path.read_bytes() == content for path, content in original_files.items())


def test_verifies_each_day_against_enabled_suggestions_from_previous_run(
    spark, tmp_path
):
    complete = '{"rule":"complete","min":1}'
    non_negative = '{"rule":"non_negative","min":0.6}'
    in_top_set = '{"rule":"fractional_range","min":0.5,"values":["1","\') OR true --"]}'
    invalid_codes = [
        *(
            '{"rule":"complete"',
            "[]",
            '{"rule":"complete"}',
            '{"rule":"complete","min":true}',
        ),
        *('{"rule":"complete","min":NaN}', '{"rule":"type","min":1,"type":"Date"}'),
        '{"rule":"value_range","min":1,"values":[1]}',
        '{"rule":"value_range","min":1,"values":"1"}',
    ]
    rows = [
        *(
            ("data", "01", "n", code, "Y")
            for code in (complete, non_negative, in_top_set, *invalid_codes)
        ),
        *(("data", "01", "n", complete, "N"), ("data", "01", "gone", complete, "Y")),
        *(
            ("other", "01", "n", in_top_set, "N"),
            ("data", "02", "n", non_negative, "Y"),
        ),
        ("data", "03", "n", non_negative, None),
    ]
    schema = "team string, day string, column_name string, constraint_code string, enable string"
    literals = dict(
        dataset="demo",
        table_name="quality",
        year="2024",
        month="03",
        hour="00",
        min="00",
    )
    suggestions_df = make_df(spark, schema, rows).withColumns(
        {k: F.lit(v) for k, v in literals.items()}
    )
    daily_rows = [
        (2024, 3, day, n) for day, n in [(1, 1), (2, 1), (2, -1), (3, None), (4, -1)]
    ]
    df = make_df(spark, "year int, month int, day int, n int", daily_rows)
    results_df = verify_stored_suggestions(
        df,
        suggestions_df.withColumn("constraint_text", F.lit("text")),
        str(tmp_path),
        RUN,
    )
    assert_rows(
        results_df.select(F.day("ingest_date"), *results_df.columns[3:]),
        [
            (2, "n", non_negative, 0.5, "Failure", "Error"),
            (2, "n", in_top_set, 0.5, "Success", "Error"),
            (2, "gone", complete, None, "Failure", "Error"),
            *((2, "n", code, None, "Failure", "Error") for code in invalid_codes),
            (3, "n", non_negative, 1.0, "Success", "Success"),
        ],
    )
    assert (
        read_results(spark, str(tmp_path), VERIFICATIONS, RUN).count()
        == results_df.count()
    )


def test_disabled_suggestions_are_not_verified(table):
    suggestions_df = suggest_constraints(table).withColumn(
        "enable", F.when(F.col("column_name") == "opt", "Y").otherwise("N")
    )
    (constraint,) = build_check(suggestions_df).constraints
    assert constraint.name == "opt is filled in at least 72% of rows"


def test_history_and_trend_reports_read_stored_run_results(spark, table, tmp_path):
    def make_run(day):
        run_time = dt.datetime(
            2024, 3, day, 1, tzinfo=dt.timezone(dt.timedelta(hours=1))
        )
        return Run("a/b=c", "007", "é %41", run_time)

    root = str(tmp_path)
    run_quality(table, root, make_run(1))
    assert (
        run_quality(table, root, make_run(2), verify_on=table.drop("id")).status()
        == "Error"
    )
    empty_result = run_quality(table.limit(0), root, make_run(3))
    assert (empty_result.status(), empty_result.report().count()) == ("Success", 0)

    first_run_time = dt.datetime(2024, 3, 1)
    second_run_time = dt.datetime(2024, 3, 2)
    assert_rows(
        history.latest_status(read_results(spark, root, VERIFICATIONS)),
        [("a/b=c", "007", "é %41", second_run_time, 15, 2, "Error", first_run_time)],
    )
    changes_df = trends.metric_changes(read_results(spark, root, METRICS))
    assert_rows(changes_df.select("name", "relative_change"), [("Size", -1.0)])
