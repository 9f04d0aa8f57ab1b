import datetime as dt
import random
import statistics
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakewarden.quality import distributions, keys, metrics, profile, states
from tests.builders import sigma_clip, finished_stages, make_df
from tests.compare import assert_rows

NAN, INF = float("nan"), float("inf")


def test_type_counts_match_full_untrimmed_strings(spark):
    values = [
        None,
        "+07",
        "-0",
        ".5",
        "1.",
        "true",
        "TRUE",
        "",
        " 17",
        "1e3",
        "17\n",
        "１",
        ".",
    ]
    df = make_df(spark, "`a.b` string, n int", [(value, 1) for value in values])
    assert_rows(profile.type_counts(df), [("a.b", 1, 2, 2, 1, 7, "String")])


def test_numeric_summary_does_not_overflow(spark):
    max_long = 2**63 - 1
    rows = [("1", max_long, NAN), ("-3.", max_long, -INF), ("n/a", None, None)]
    df = make_df(spark, "text string, long bigint, real double", rows)
    assert_rows(
        profile.numeric_summary(df, df.columns),
        [
            ("text", 2, 1, -3.0, 1.0, -1.0, -2.0, 2.0),
            (
                "long",
                2,
                0,
                float(max_long),
                float(max_long),
                float(max_long),
                2.0 * max_long,
                0.0,
            ),
            ("real", 0, 2, None, None, None, None, None),
        ],
    )


def test_stddev_is_numerically_stable_for_large_ids(spark):
    ids = range(320_000_000_000, 320_006_000_000, 100)
    numbers = [n for i, n in enumerate(ids) if i % 17]
    summary_df = profile.numeric_summary(
        make_df(spark, "n string", [(str(n),) for n in numbers]), ["n"]
    )
    assert summary_df.first().stddev == pytest.approx(
        statistics.pstdev(numbers), rel=1e-10
    )


def test_profile_supports_all_types_and_empty_input(spark):
    df = spark.range(2).selectExpr(
        "map(id, 1) AS m",
        "array(id) AS a",
        "named_struct('x', id) AS s",
        "parse_json('1') AS v",
        "timestamp_seconds(id) AS t",
        "X'ff' AS b",
        "id > 0 AS flag",
        "1.5BD AS price",
        "NULL AS nothing",
    )
    expected_types = [*["Other"] * 6, "Boolean", "Fractional", "Unknown"]
    profile_columns = ["column_name", "row_count", "inferred_type"]
    assert_rows(
        profile.profile(df).select(profile_columns),
        zip(df.columns, [2] * 9, expected_types),
    )
    assert_rows(
        profile.profile(df.limit(0)).select(profile_columns),
        [(c, 0, "Unknown") for c in df.columns],
    )


@pytest.mark.parametrize("counted_values", [0, 10_000])
def test_profile_is_consistent_with_and_without_value_counts(
    spark, monkeypatch, counted_values
):
    monkeypatch.setattr(profile, "MAX_COUNTED_VALUES", counted_values)
    numbers = [i * i - 9 for i in range(300)] + [7] * 200
    df = make_df(spark, "n string", [(None,), *((str(n),) for n in numbers)])
    profile_columns = (
        "non_null inferred_type negatives minimum maximum mean stddev histogram".split()
    )
    mean_and_stddev = statistics.fmean(numbers), statistics.pstdev(numbers)
    assert_rows(
        profile.profile(df).select(profile_columns),
        [(500, "Integral", 3, -9.0, float(max(numbers)), *mean_and_stddev, None)],
    )


def test_typed_columns_are_profiled_in_one_scan(spark, tmp_path):
    rows = [(-1, 1e308, True), (-1, 1e308, True), (None, NAN, None), (5, -INF, False)]
    make_df(spark, "n int, `x.y` double, flag boolean", rows).write.parquet(
        f"{tmp_path}/table"
    )
    df = spark.read.parquet(f"{tmp_path}/table")
    profile_columns = (
        "column_name row_count non_null approx_distinct negatives minimum total".split()
    )
    with finished_stages(spark) as stages:
        profile_rows = profile.profile(df).select(profile_columns).collect()
    assert sorted(profile_rows) == [
        ("flag", 4, 3, 2, 0, None, None),
        ("n", 4, 3, 2, 2, -1.0, 3.0),
        ("x.y", 4, 4, 3, 1, 1e308, INF),
    ]
    assert sum(stage.inputRecords() for stage in stages) < 2 * len(rows)


def test_wide_table_is_profiled_in_column_batches(spark):
    df = spark.range(100).selectExpr(
        *(f"if(id < {i}, 'v', NULL) AS c{i}" for i in range(1, 101))
    )
    expected = [(f"c{i}", i) for i in range(1, 101)]
    assert_rows(
        profile.profile(df).selectExpr("column_name", "histogram[0].occurrences"),
        expected,
    )
    assert_rows(
        profile.completeness_profile(df).select("column_name", "non_null"), expected
    )


def test_histogram_cardinality_limit_is_exact(spark):
    df = spark.range(242).selectExpr(
        "nullif(id % 121, 120) AS fits", "id % 121 AS too_many", "string(NULL) AS blank"
    )
    expected = [("fits", value, 2, 2 / 242) for value in [*map(str, range(120)), None]]
    assert_rows(profile.value_histogram(df), expected)


def test_seeded_sample_is_deterministic_and_shared_across_columns(spark):
    df = spark.range(20_000).selectExpr(
        "1 AS full", "nullif(id % 2, 0) AS half", "NULL AS none"
    )
    completeness_rows = profile.sampled_completeness(df, 0.1, seed=7).collect()
    assert completeness_rows == profile.sampled_completeness(df, 0.1, seed=7).collect()
    (sample_size,) = {row.sample_rows for row in completeness_rows}
    assert sample_size == pytest.approx(2000, abs=200)
    assert [row.completeness for row in completeness_rows] == [
        1,
        pytest.approx(0.5, abs=0.05),
        0,
    ]


def test_approx_quantiles_are_within_rank_tolerance(spark):
    rows = [((float(v),), None) for v in [*range(1, 5001), NAN, INF, -INF]]
    df = make_df(spark, "s struct<x:double>, blank double", rows)
    for row in distributions.approx_quantiles(
        df, ["s.x", "blank"], [1, 50, 99]
    ).collect():
        if row.column_name == "blank":
            assert (row.numbers, row.value) == (0, None)
        else:
            assert (row.numbers, row.value) == (
                5000,
                pytest.approx(50 * row.percentile, abs=6),
            )


def test_frequent_values_are_exact_despite_a_long_tail(spark):
    rare_values = [f"rare {i}" for i in range(9301)]
    values = ["a"] * 100 + [""] * 99 + ["A"] * 500 + rare_values + [None] * 999
    df = make_df(spark, "v string, blank string", [(value, None) for value in values])
    expected = [("v", "a", 100, 10_000), ("v", "A", 500, 10_000)]
    assert_rows(distributions.frequent_values(df), expected)


def test_distribution_drift_counts_nulls_and_requires_both_periods(spark):
    rows = [(v, True) for v in ("a", "a", "b", None)] + [
        (v, False) for v in ("a", "c", "c", "d")
    ]
    df = make_df(spark, "v string, old boolean", rows)
    assert_rows(
        distributions.distribution_drift(df, F.col("old")), [("v", 0.75, 2, 3, 1)]
    )
    assert_rows(distributions.distribution_drift(df, F.col("old"), limit=1), [])
    assert_rows(distributions.distribution_drift(df, F.lit(True)), [])
    assert_rows(distributions.distribution_drift(df, F.lit(False)), [])


def test_numeric_bounds_match_reference_sigma_clipping(spark):
    rng = random.Random(3)
    columns = {
        "normal": [rng.gauss(5, 2) for _ in range(997)] + [1e6, NAN, INF],
        "endless": [1.2**i for i in range(1000)],
        "constant": [0.1] * 1000,
        "on_the_bound": [0.0] * 900 + [10.0] * 100,
        "blank": [None] * 1000,
    }
    df = make_df(
        spark, ", ".join(f"{name} double" for name in columns), zip(*columns.values())
    )
    assert_rows(
        distributions.learn_numeric_bounds(df, df.columns),
        [(name, *sigma_clip(values)) for name, values in columns.items()],
    )


def test_composite_keys_are_compared_column_by_column(spark):
    rows = [
        ("a,b", "c", None),
        ("a", "b,c", None),
        ("a", "b,c", None),
        ("", None, None),
    ]
    df = make_df(spark, "x string, y string, z int", rows)
    assert_rows(
        keys.key_distinctness(df, [["x"], ["x", "y"], ["z"]]),
        [
            ("x", 4, 3, 2, 0.75, 0.5),
            ("x,y", 3, 2, 1, 2 / 3, 1 / 3),
            ("z", 0, 0, 0, None, None),
        ],
    )


@pytest.mark.parametrize("sketch_size", [8192, 16])
def test_key_discovery_is_exact_regardless_of_sketch_size(
    spark, monkeypatch, sketch_size
):
    monkeypatch.setattr(keys, "_SKETCH_SIZE", sketch_size)
    rng = random.Random(5)
    cardinalities = {"a": 900, "b": 40, "c": 30, "d": 4, "e": 2}
    rows = [
        [rng.choice([None, *range(n)]) for n in cardinalities.values()]
        for _ in range(400)
    ] * 2
    distinct_counts = {
        key: len(
            {
                tuple(row[list(cardinalities).index(name)] for name in key)
                for row in rows
            }
        )
        for key_size in range(1, 6)
        for key in combinations(cardinalities, key_size)
    }
    distinct_row_count = distinct_counts[tuple(cardinalities)]
    near_unique_keys = [
        key
        for key, count in distinct_counts.items()
        if count >= 0.95 * distinct_row_count
    ]
    minimal_keys = [
        key
        for key in near_unique_keys
        if not any(set(other) < set(key) for other in near_unique_keys)
    ]
    df = make_df(spark, ", ".join(f"{name} int" for name in cardinalities), rows)
    assert_rows(
        keys.discover_keys(df, df.columns),
        [
            (
                ",".join(key),
                len(key),
                distinct_counts[key],
                distinct_counts[key] / distinct_row_count,
            )
            for key in minimal_keys
        ],
    )
    assert_rows(keys.discover_keys(df.limit(0), df.columns), [])


DAILY_SCHEMA = "v string, year int, month int, day int"
TRACKED_METRICS = {
    "filled": metrics.completeness("v"),
    "different": metrics.approx_distinct("v"),
}


@given(
    st.lists(
        st.tuples(
            st.sampled_from([None, "", "a", "b"]),
            st.dates(dt.date(2024, 2, 20), dt.date(2024, 3, 9)),
        )
    )
)
def test_merged_metric_states_match_full_scan(spark, rows):
    def compute_metrics(period_rows):
        values = [value for value, _ in period_rows if value is not None]
        completeness = len(values) / len(period_rows) if period_rows else None
        return (
            len({date for _, date in period_rows}),
            len(period_rows),
            completeness,
            len(set(values)),
        )

    daily_df = make_df(
        spark, DAILY_SCHEMA, [(value, d.year, d.month, d.day) for value, d in rows]
    )
    states_df = states.metric_states(daily_df, TRACKED_METRICS)
    months = {f"{date:%Y-%m}" for _, date in rows}
    expected_monthly = [
        (m, *compute_metrics([row for row in rows if f"{row[1]:%Y-%m}" == m]))
        for m in months
    ]
    assert_rows(
        states.monthly_metrics(states_df, TRACKED_METRICS),
        [*expected_monthly, ("all", *compute_metrics(rows))],
    )
    assert_rows(
        states.rolling_metrics(states_df, TRACKED_METRICS),
        [
            (
                window_end,
                *compute_metrics(
                    [row for row in rows if 0 <= (window_end - row[1]).days < 7]
                ),
            )
            for window_end in {date for _, date in rows}
        ],
    )


def test_recomputing_a_date_overwrites_only_its_state(spark, tmp_path):
    initial_df = make_df(spark, DAILY_SCHEMA, [("a", 2024, 1, 1), ("b", 2024, 1, 2)])
    states.store_metric_states(initial_df, TRACKED_METRICS, str(tmp_path))
    updated_df = make_df(
        spark, DAILY_SCHEMA, [("a", 2024, 1, 2), (None, 2024, 1, 2), (None, 2024, 1, 2)]
    )
    states_df = states.store_metric_states(updated_df, TRACKED_METRICS, str(tmp_path))
    assert_rows(
        states.merge_metric_states(states_df, TRACKED_METRICS), [(2, 4, 0.5, 1)]
    )
    with pytest.raises(ValueError, match="no mergeable state"):
        states.metric_states(initial_df, {"exact": metrics.distinctness("v")})
