import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lakewarden.llm.lattice import Vocabulary, read_piece_weights
from lakewarden.llm.lm_scoring import (
    default_vocabulary_path,
    fit_language_model,
    score_texts,
)
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    lower,
    prose,
    words_of,
)

WORDS = ["the", "unbelievable", "école", "🧪x", "a", "\x00"]


@pytest.fixture(scope="module")
def pieces():
    weights = read_piece_weights(default_vocabulary_path())
    total = sum(weights.values())
    return {piece: weight / total for piece, weight in weights.items()}


def enumerate_segmentations(data, pieces):
    if not data:
        yield []
    for end in range(1, len(data) + 1):
        if data[:end] in pieces:
            yield from (
                [data[:end], *rest]
                for rest in enumerate_segmentations(data[end:], pieces)
            )


def get_segmentation_probabilities(word, pieces):
    paths = enumerate_segmentations(f" {word}".encode(), pieces)
    return [(path, math.prod(map(pieces.get, path))) for path in paths]


def test_word_probability_is_sum_over_segmentations(pieces):
    scores = Vocabulary.of(pieces).log10_probs(pa.array([*WORDS, ""]))
    totals = [
        sum(prob for _, prob in get_segmentation_probabilities(word, pieces))
        for word in WORDS
    ]
    assert scores == pytest.approx(np.log10([*totals, pieces[b"\n"]]))


def test_expected_piece_counts_match_brute_force(pieces):
    expected = Counter()
    for count, word in enumerate(WORDS, 1):
        paths = get_segmentation_probabilities(word, pieces)
        total = sum(prob for _, prob in paths)
        for path, prob in paths:
            for piece in path:
                expected[piece] += count * prob / total
    actual = Vocabulary.of(pieces).expected_pieces(pa.array(WORDS), np.arange(1, 7))
    assert actual == pytest.approx([expected[piece] for piece in pieces])


def test_long_word_does_not_underflow(pieces):
    (score,) = Vocabulary.of(pieces).log10_probs(pa.array(["xq" * 40_000]))
    assert -1e6 < score < -1e4


@pytest.mark.parametrize("max_common_words", [1, 50, 1 << 21])
def test_scores_match_reference_for_any_max_common_words(spark, rng, max_common_words):
    train_texts = [prose(rng, 200) for _ in range(20)] + EDGE_CASE_TEXTS
    texts = train_texts + [prose(rng, 200) for _ in range(5)]
    model = fit_language_model(make_documents(spark, train_texts), rounds=1)
    counts = Counter(
        token for text in train_texts for token in [*words_of(lower(text)), ""]
    )

    def compute_expected_scores(text):
        tokens = [*words_of(lower(text)), ""]
        total = counts.total() + len(counts) + 1
        return (
            len(tokens),
            sum(token in counts for token in tokens),
            sum(math.log10((counts[token] + 1) / total) for token in tokens),
            float(model.vocabulary.log10_probs(pa.array(tokens)).sum()),
        )

    docs = make_documents(spark, texts)
    scored_df = score_texts(docs.union(docs), model, max_common_words)
    assert_rows(
        scored_df.select("doc_id", "n_tokens", "n_known", "word_score", "score"),
        [(doc_id, *compute_expected_scores(text)) for doc_id, text in enumerate(texts)]
        * 2,
    )


def test_adaptation_raises_unseen_prose_likelihood_and_margin_over_noise(spark, rng):
    train_df = make_documents(spark, [prose(rng, 500) for _ in range(60)])
    text = prose(rng, 300)
    unseen_df = make_documents(spark, [text, "".join(rng.sample(text, len(text)))])
    models = [fit_language_model(train_df, rounds=rounds) for rounds in (0, 2)]
    (prose_before, noise_before), (prose_after, noise_after) = (
        [row.score for row in collect_sorted_by_id(score_texts(unseen_df, model))]
        for model in models
    )
    assert prose_after > prose_before > noise_before
    assert prose_after - noise_after > prose_before - noise_before
    assert np.exp(models[1].vocabulary.log_probs).sum() == pytest.approx(1)


def test_empty_training_set_yields_no_known_tokens(spark):
    model = fit_language_model(make_documents(spark, []))
    (row,) = score_texts(make_documents(spark, ["two words"]), model).collect()
    assert (row.n_tokens, row.n_known, row.word_score) == (3, 0, 0.0) and row.score < 0
