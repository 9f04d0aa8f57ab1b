from fractions import Fraction
from itertools import combinations

import pytest

from lakewarden.llm import jaccard_join
from lakewarden.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    link_documents,
)
from tests.builders import make_df
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    lower,
    prose,
    words_of,
)


def run_link_documents(docs_df, similarity=SimilarityConfig()):
    return link_documents(docs_df, similarity)[
        ["doc_id", "n_shingles", "component_id", "n_links"]
    ]


def brute_force_jaccard_components(texts, similarity):
    shingle_size = similarity.shingle_words
    threshold = Fraction(str(similarity.threshold))
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in (words_of(lower(text)) for text in texts)
    ]
    component_ids, n_links = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and len(a & b) >= threshold * len(a | b):
            n_links[i] += 1
            n_links[j] += 1
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if label == max_id else label for label in component_ids
            ]
    return list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), component_ids, n_links)
    )


def make_near_duplicate_corpus(rng):
    """Generate a shuffled corpus containing near-duplicates.

    Includes clusters near the similarity threshold, a chain of cumulative edits, texts that share
    a passage, and texts with a very small vocabulary.
    """
    texts = [prose(rng, rng.randint(1, 200)) for _ in range(30)]
    for n_words in (30, 60, 120, 300):
        original = prose(rng, n_words)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, n_words // 25))
            for _ in range(30)
        ]
    texts.append(prose(rng, 120))
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    passage = prose(rng, 80)
    unique_words = [f"w{n}" for n in range(60)]
    texts += [f"{prose(rng, rng.randint(1, 25))} {passage}" for _ in range(40)]
    texts += [" ".join(unique_words[:end]) for end in (8, 9, 24, 29, 30, 44, 54, 55)]
    texts += [" ".join(rng.choices("abA", k=rng.randint(1, 60))) for _ in range(60)]
    texts += EDGE_CASE_TEXTS * 2
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(block_size=3),
        SimilarityConfig(2, 0.45, 8),
        SimilarityConfig(1, 1.0),
    ],
    ids=str,
)
def test_components_and_link_counts_match_brute_force(spark, rng, similarity):
    texts = make_near_duplicate_corpus(rng)
    assert_rows(
        run_link_documents(make_documents(spark, texts), similarity),
        brute_force_jaccard_components(texts, similarity),
    )


@pytest.fixture
def spy(monkeypatch):
    """Return a helper that patches a ``jaccard_join`` function to record its return values."""

    def spy_on(name):
        original_func = getattr(jaccard_join, name)
        results = []

        def wrapper(*args):
            results.append(original_func(*args))
            return results[-1]

        monkeypatch.setattr(jaccard_join, name, wrapper)
        return results

    return spy_on


def test_links_large_near_duplicate_cluster_without_pairwise_comparison(
    spark, rng, spy
):
    comparison_dfs = spy("_compared_answers")
    words = prose(rng, 600).split()
    texts = [" ".join(words[n % 25 : 600 - n // 25 % 25]) for n in range(1250)]
    linked_df = run_link_documents(make_documents(spark, texts))
    assert_rows(linked_df.groupBy("component_id", "n_links").count(), [(0, 1249, 1250)])
    assert comparison_dfs[0].count() == 0


def test_joins_templated_pages_once_per_size(spark, rng, spy):
    packed_dfs = spy("_pack")
    template = prose(rng, 84)
    suffixes = [
        " ".join(f"own{n}x{i}" for i in range((9, 11, 15)[n % 3])) for n in range(3000)
    ]
    linked_df = run_link_documents(
        make_documents(spark, [f"{template} {suffix}" for suffix in suffixes])
    )
    # With 80 shared shingles, two pages are linked if their suffixes total at most 20 words.
    expected = [[(89, 0, 1999), (91, 0, 1000), (95, n, 0)][n % 3] for n in range(3000)]
    assert_rows(linked_df, [(n, *row) for n, row in enumerate(expected)])
    assert sum(len(block.sets.set_id) for block in packed_dfs[0].collect()) == 3


def test_links_rows_with_null_or_duplicate_ids_by_text(spark, rng):
    a, b, c = (prose(rng, 100) for _ in range(3))
    rows = [
        (None, a),
        (5, f"{a} more"),
        (9, a),
        (5, b),
        (5, b),
        (None, c),
        (1, None),
        (2, " "),
    ]
    docs_df = make_df(spark, "doc_id bigint, text string", rows)
    assert_rows(
        run_link_documents(docs_df).drop("n_shingles"),
        [
            *((None, 5, 2), (5, 5, 2), (9, 5, 2), (5, 5, 1), (5, 5, 1)),
            *((None, None, 0), (1, 1, 0), (2, 2, 0)),
        ],
    )
    assert_rows(drop_near_duplicates(docs_df), [rows[1], *rows[4:]])


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)
