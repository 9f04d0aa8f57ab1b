import re
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from lakewarden.llm import mixing
from lakewarden.llm.mixing import mix_sources, plan_mix, assign_round_robin_weights
from tests.builders import make_df, physical_plan
from tests.compare import assert_rows
from tests.llm.corpus import collect_sorted_by_id, words_of


def corpus(spark, rng, source_sizes):
    """Build documents of up to 20 words that sum to the given word count for each source."""
    rows = []
    for source, remaining in source_sizes.items():
        rows.append((len(rows), rng.choice([None, " "]), source))
        while remaining:
            size = min(remaining, rng.randint(1, 20))
            rows.append((len(rows), " é" + "\t\nw" * (size - 1) + " ", source))
            remaining -= size
    return make_df(spark, "doc_id bigint, text string, source string", rows)


def weights(spark, rows):
    return make_df(spark, "source string, weight double", rows)


def sum_taken_by_source(plan_df):
    return plan_df.groupBy("source", "source_size", "target").agg(F.sum("taken"))


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark, rng):
    docs = corpus(spark, rng, dict.fromkeys([None, "🧪", "\uffff", "a", "B", ""], 1))
    expected = [("", 1), ("B", 2), ("a", 3), ("\uffff", 1), ("🧪", 2), (None, 3)]
    assert_rows(assign_round_robin_weights(docs, (1, 2, 3)), expected)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, rng):
    docs = corpus(spark, rng, {"a": 4000, "b": 10, "c": 700, "d": 0, None: 1290})
    plan_df = plan_mix(docs, assign_round_robin_weights(docs, (1, 2, 3)))
    # b and d hit their caps immediately, c only after redistribution; a and null split the remaining 3870 words.
    assert_rows(
        sum_taken_by_source(plan_df),
        [
            ("a", 4000, 1290.0, 1290),
            ("b", 10, 30.0, 30),
            ("c", 700, 2100.0, 2100),
            ("d", 0, 0.0, 0),
            (None, 1290, 2580.0, 2580),
        ],
    )
    assert not re.search("Python|Arrow|SinglePartition", physical_plan(plan_df))


def test_excludes_unweighted_sources_and_allows_shortfall_when_capped(spark, rng):
    docs = corpus(spark, rng, {"a": 100, "b": 900, "c": 50})
    plan_df = plan_mix(
        docs, weights(spark, [("a", 1), ("a", 1), ("c", -1), ("z", 5)]), 1, 2.5
    )
    assert_rows(
        sum_taken_by_source(plan_df),
        [("a", 100, 250.0, 250), ("b", 900, 0.0, 0), ("c", 50, 0.0, 0)],
    )


@pytest.mark.parametrize("partitions", [1, 13])
def test_budgets_are_filled_in_key_order_under_any_partitioning(
    spark, configure, rng, partitions
):
    configure("spark.sql.shuffle.partitions", partitions)
    docs = corpus(spark, rng, {"hot": 7000, "cold": 1000}).repartition(partitions)
    plan_df = plan_mix(docs, weights(spark, [("hot", 7), ("cold", 3)]), seed=4)
    sort_key = F.xxhash64(F.lit(4), "doc_id", F.coalesce("text", F.lit("")))
    remaining = {"hot": 5600, "cold": 400}
    full_epochs = {"hot": 0, "cold": 2}
    for row in plan_df.orderBy(sort_key).collect():
        extra_words = min(row.size, remaining[row.source])
        remaining[row.source] -= extra_words
        assert row.taken == full_epochs[row.source] * row.size + extra_words


def test_mix_contains_exactly_the_planned_words(spark, rng):
    docs = corpus(spark, rng, {"a": 1500, "b": 300, "c": 801})
    weights_df = assign_round_robin_weights(docs, (1, 2, 3))
    plan_rows = collect_sorted_by_id(plan_mix(docs, weights_df))
    mixed_rows = mix_sources(docs, weights_df).collect()
    word_counts = Counter(row.doc_id for row in mixed_rows for _ in words_of(row.text))
    assert word_counts == {row.doc_id: row.taken for row in plan_rows if row.taken}
    assert len({(row.doc_id, row.epoch) for row in mixed_rows}) == len(mixed_rows)
    assert all(plan_rows[row.doc_id].text.startswith(row.text) for row in mixed_rows)
    assert 1 <= sum(plan_rows[row.doc_id].text != row.text for row in mixed_rows) <= 3


def test_mix_does_not_shuffle_documents(spark, rng):
    docs = corpus(spark, rng, {"a": 500, None: 300})
    plan = physical_plan(mix_sources(docs, assign_round_robin_weights(docs, (1, 2))))
    assert not re.search("hashpartitioning|rangepartitioning|Sort|Window", plan)


def test_mix_is_unchanged_when_sources_exceed_broadcast_limit(spark, rng, monkeypatch):
    docs = corpus(spark, rng, {"a": 500, "b": 0, None: 300}).withColumn(
        "_salt", F.lit("mine")
    )
    weights_df = weights(spark, [("a", 1), (None, 2)])
    expected = collect_sorted_by_id(plan_mix(docs, weights_df))
    monkeypatch.setattr(
        mixing, "lookup_join", partial(mixing.lookup_join, limit_bytes=0)
    )
    assert collect_sorted_by_id(plan_mix(docs, weights_df)) == expected


def test_budget_cutoff_can_fall_within_duplicate_rows(spark):
    rows = (
        [(None, "one two three", "hot")] * 1000
        + [(7, "a b c d", None)] * 5
        + [(8, "", "blank")]
    )
    docs = make_df(
        spark, "doc_id bigint, text string, source string", rows
    ).repartition(4)
    weights_df = weights(spark, [("hot", 2990), (None, 30)])
    allocation_counts = Counter(
        (row.source, row.taken) for row in plan_mix(docs, weights_df).collect()
    )
    assert allocation_counts == {
        **{("hot", 3): 996, ("hot", 2): 1, ("hot", 0): 3},
        **{(None, 8): 2, (None, 6): 1, (None, 4): 2, ("blank", 0): 1},
    }
    text_counts = Counter(row.text for row in mix_sources(docs, weights_df).collect())
    assert text_counts == {"one two three": 996, "one two": 1, "a b c d": 7, "a b": 1}
