import math
import random
from collections import Counter
from itertools import combinations

from lakewarden.quality.dependence import profile_pairs
from tests.builders import finished_stages, make_df
from tests.compare import assert_rows

LN_2 = round(math.log(2), 6)
LN_4 = round(math.log(4), 6)


def entropy(values):
    return sum(
        -n / len(values) * math.log(n / len(values)) for n in Counter(values).values()
    )


def make_reports_df(spark, num_rows, id_expr):
    code_exprs = (
        f"string(id % {cardinality}) AS code_{cardinality}"
        for cardinality in range(2, 10)
    )
    return spark.range(num_rows, numPartitions=2).selectExpr(
        f"{id_expr} AS report", *code_exprs
    )


def test_profiles_dependent_independent_and_all_null_column_pairs(spark):
    rows = zip("1122", ["", "7", "", "7"], ["-2.", "x", "-4", "+.5 "], [None] * 4)
    df = make_df(spark, "a string, B string, `c.d` string, none string", rows)
    assert_rows(
        profile_pairs(df),
        [
            ("B", "a", 4, LN_2, LN_2, 0.0, 2, None),
            ("B", "c.d", 4, LN_2, LN_4, LN_2, 0, None),
            ("a", "c.d", 4, LN_2, LN_4, LN_2, 2, -1.0),
            *(
                (name, "none", 0, None, None, None, 0, None)
                for name in ("B", "a", "c.d")
            ),
        ],
    )


def test_returns_no_pairs_with_fewer_than_two_string_columns(spark):
    assert profile_pairs(spark.range(3)).count() == 0


def test_empty_table_returns_pairs_with_null_metrics(spark):
    df = make_df(spark, "a string, b string", [])
    assert_rows(profile_pairs(df), [("a", "b", 0, None, None, None, 0, None)])


def test_skewed_id_columns_with_nulls_and_duplicates_are_counted_exactly(spark):
    rng = random.Random(0)

    def make_random_id(index):
        return rng.choices([f"id {index}", f"id {index // 2}", "", None], [5, 2, 2, 1])[
            0
        ]

    rows = [
        (make_random_id(i), rng.choice(["x", "X", None]), make_random_id(i))
        for i in range(6000)
    ]
    rows += rows[:500]
    expected = []
    for (i, column_a), (j, column_b) in combinations(enumerate("abc"), 2):
        non_null_pairs = [
            (row[i], row[j]) for row in rows if None not in (row[i], row[j])
        ]
        entropy_a, entropy_b = map(entropy, zip(*non_null_pairs))
        metrics = (
            round(value, 6)
            for value in (
                entropy_a,
                entropy_b,
                entropy_a + entropy_b - entropy(non_null_pairs),
            )
        )
        expected.append((column_a, column_b, len(non_null_pairs), *metrics, 0, None))
    assert_rows(
        profile_pairs(make_df(spark, "a string, b string, c string", rows)), expected
    )


def test_id_column_is_not_shuffled_once_per_pair(spark):
    with finished_stages(spark) as stages:
        assert (
            len(profile_pairs(make_reports_df(spark, 50_000, "string(id)")).collect())
            == 36
        )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 3 * 50_000
    assert sum(stage.shuffleReadRecords() for stage in stages) < 3 * 50_000


def test_hot_key_rows_are_aggregated_before_shuffle(spark):
    with finished_stages(spark) as stages:
        profile_pairs(
            make_reports_df(spark, 50_000, "if(id < 25000, 'unknown', string(id))")
        ).collect()
    assert max(stage.shuffleWriteRecords() for stage in stages) < 26_000
