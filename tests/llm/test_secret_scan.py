"""Test secret detection and redaction. All credentials in these tests are fake."""

import string
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from lakewarden.llm import crf
from lakewarden.llm.secret_features import extract_token_features
from lakewarden.llm.secret_scan import (
    TAGGED,
    fit_secret_tagger,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    prose,
)


@pytest.fixture(scope="module")
def tagger(spark, lake):
    return fit_secret_tagger(spark.read.parquet(f"{lake}/documents.parquet"))


def get_tagged_spans(spark, tagger, texts):
    rows = collect_sorted_by_id(scan_secrets(make_documents(spark, texts), tagger))
    return [list(map(tuple, row.spans)) for row in rows]


def brute_force_path_scores(model, features):
    emissions = model.emissions(features)
    return {
        path: emissions[np.arange(len(path)), path].sum()
        + model.transitions[(crf.OUTSIDE, *path), (*path, crf.OUTSIDE)].sum()
        for path in product(crf.TAGS, repeat=len(emissions))
    }


def make_random_crf_inputs(lengths):
    np_rng = np.random.default_rng(3)
    model = crf.CrfTagger(np_rng.normal(size=(6, 3)), np_rng.normal(size=(3, 3)))
    features = np_rng.integers(6, size=(2, sum(lengths)))
    return model, features, np.split(features, np.cumsum(lengths)[:-1], axis=1)


def test_viterbi_finds_highest_scoring_path():
    lengths = np.array([3, 0, 1, 7, 6, 2, 5, 7, 4, 0])
    model, features, sequences = make_random_crf_inputs(lengths)
    decoded = np.split(model.decode(features, lengths), np.cumsum(lengths)[:-1])
    for sequence, path in zip(sequences, decoded):
        scores = brute_force_path_scores(model, sequence)
        assert scores[tuple(path)] == pytest.approx(max(scores.values()))


def test_gradient_matches_finite_differences_of_brute_force_loss():
    lengths = np.array([4, 1, 0, 3])
    paths = [(0, 1, 2, 0), (1,), (), (1, 2, 2)]
    model, features, sequences = make_random_crf_inputs(lengths)

    def compute_loss():
        scores = [brute_force_path_scores(model, sequence) for sequence in sequences]
        return np.mean(
            [np.logaddexp.reduce([*s.values()]) - s[p] for s, p in zip(scores, paths)]
        )

    for name, grads in model.gradient(
        features, lengths, np.array(sum(paths, ()))
    ).items():
        for index, grad in np.ndenumerate(grads):
            base_loss = compute_loss()
            getattr(model, name)[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(grad, abs=1e-4)


def test_token_features_are_independent_of_batching():
    texts = ["password=", "= a1b2 private", "", "x", "token: A1", "?", "é-9 Zz"]
    per_text_features = [extract_token_features(pa.array([text]))[1] for text in texts]
    assert np.array_equal(
        extract_token_features(pa.array(texts))[1], np.hstack(per_text_features)
    )


def test_pattern_spans_use_code_point_offsets_and_drop_short_matches(spark, tagger):
    hex_digits = "0123456789abcdef" * 2
    cases = {
        f'é🧪 TOKEN" = "{hex_digits}"': [("assign", 13, 45), ("hex", 13, 45)],
        f"ApiKey:12345678 passwd=1234567 {hex_digits[1:]}": [("assign", 7, 15)],
        "token=secret=ab": [("assign", 6, 15)],
        "token=secret: abcdefghij": [],
        "xAKIA123456789012 AKIA12345678901": [("access", 1, 17)],
        "to\u212aen=12345678 secret=\t12345678": [],
    }
    actual = get_tagged_spans(spark, tagger, cases)
    assert [[span for span in spans if span[0] != TAGGED] for spans in actual] == [
        *cases.values()
    ]


def test_tagger_detects_unseen_secrets_not_covered_by_patterns(spark, tagger, rng):
    templates = (
        "Bearer {}",
        "acme_{}",
        "pwd: {}",
        "postgres://app:{}@db.example.org/x",
        "{}",
    )
    secrets = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=34))
        for _ in range(200)
    ]
    texts = [
        f"{prose(rng, 40)} {rng.choice(templates).format(secret)} {prose(rng, 40)}"
        for secret in secrets
    ]
    detected = [
        any(secret in text[start:end] and end - start < 45 for _, start, end in spans)
        for secret, text, spans in zip(
            secrets, texts, get_tagged_spans(spark, tagger, texts)
        )
    ]
    assert np.mean(detected) >= 0.95


def test_no_false_positives_on_prose_or_secret_like_text(spark, tagger, rng):
    hard_negatives = (
        "Order 4111111111111111 of 2024-03-05T04:07:00Z from 192.0.2.17 runs v3.13.1 on x86.",
        "Keep the password secret, as a token of trust. The key is internationalization.",
        "See https://example.org/docs/2024?page=2 or write to jo.42@mail7.example.com today.",
        "name = getUserName and id: 123e4567-e89b-12d3-a456-426614174000",
    )
    texts = [*hard_negatives, *EDGE_CASE_TEXTS, *(prose(rng, 300) for _ in range(100))]
    assert not any(get_tagged_spans(spark, tagger, texts))


def test_redaction_masks_overlapping_spans_once(spark, tagger):
    docs = make_documents(spark, [f'é token = "{"1a" * 20}" end', None, "plain"])
    redacted = [row.text for row in collect_sorted_by_id(redact_secrets(docs, tagger))]
    assert redacted == ['é token = "[SECRET]" end', None, "plain"]
