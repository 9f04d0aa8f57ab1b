import re
from collections import Counter

import numpy as np
import pytest

from lakewarden.llm.quality_rules import (
    BAD,
    LabelingRule,
    apply_label_model,
    fit_label_model,
)
from lakewarden.llm.text_signals import with_text_signals
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    junk,
    prose,
    words_of,
)


def compute_reference_signals(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "n_distinct_words": len(set(words)),
        "word_chars": len("".join(words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_capitals": len(re.findall(r"[A-Z]", text or "")),
        "n_sentence_ends": sum(word[-1] in ".?!" for word in words),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + k
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for k in range(3)
            }
        ),
    }


def fit_and_apply_label_model(spark, texts):
    signals_df = with_text_signals(make_documents(spark, texts))
    return collect_sorted_by_id(
        apply_label_model(signals_df, fit_label_model(signals_df))
    )


def test_signals_match_reference_implementation(spark, rng):
    fragments = ["a", "B.", "é#", "🧪|", " ", " ", " ", "\n", "\r\n"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 200))) for _ in range(500)
    ] + EDGE_CASE_TEXTS
    for text, row in zip(
        texts,
        collect_sorted_by_id(with_text_signals(make_documents(spark, texts))),
        strict=True,
    ):
        assert compute_reference_signals(text).items() <= row.asDict().items()


def test_label_model_recovers_accuracies_unsupervised_and_beats_majority_vote(spark):
    np_rng = np.random.default_rng(0)
    accuracies = [0.97, 0.9, 0.6, 0.6, 0.55]
    true_labels = np_rng.random(200_000) < 0.7
    is_correct = np_rng.random((200_000, 5)) < accuracies
    has_vote = np_rng.random((200_000, 5)) < 0.8
    votes = np.where(has_vote, is_correct == true_labels[:, None], 0.5)
    schema = "id int, a double, b double, c double, d double, e double"
    signals_df = make_df(spark, schema, zip(range(200_000), *votes.T))
    model = fit_label_model(
        signals_df,
        [LabelingRule(name, name, "1", (1, 1), (0.5, 1)) for name in "abcde"],
    )
    assert list(model.accuracies().values()) == pytest.approx(accuracies, abs=0.02)
    assert model.class_shares == pytest.approx([0.3, 0.7], abs=0.02)
    predictions = collect_sorted_by_id(
        apply_label_model(signals_df, model).select("id", "accepted")
    )
    accepted = np.array([row.accepted for row in predictions])
    assert (
        np.mean(accepted == true_labels)
        > 0.93
        > 0.9
        > np.mean((votes.mean(axis=1) >= 0.5) == true_labels)
    )


def test_rejects_junk_and_accepts_prose_that_fails_one_rule(spark, rng):
    single_violation_text = "\n".join([prose(rng, 200), *["Home"] * 3])
    texts = [
        single_violation_text,
        *(prose(rng, rng.randint(50, 500)) for _ in range(299)),
    ]
    rows = fit_and_apply_label_model(spark, texts + [junk(rng, 100) for _ in range(60)])
    assert rows[0].votes.count(BAD) == 1
    assert [row.accepted for row in rows] == [True] * 300 + [False] * 60


def test_accepts_all_documents_in_clean_corpus(spark, rng):
    rows = fit_and_apply_label_model(
        spark, [prose(rng, rng.choice([50, 60, 80, 400])) for _ in range(6000)]
    )
    assert all(row.accepted for row in rows)


def test_rejects_all_documents_in_junk_only_corpus(spark, rng):
    assert not any(
        row.accepted
        for row in fit_and_apply_label_model(
            spark, [junk(rng, 80) for _ in range(3000)]
        )
    )
