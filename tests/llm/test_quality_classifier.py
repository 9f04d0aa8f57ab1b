import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakewarden.llm.attention import AttentionPooling, init_parameters
from lakewarden.llm.quality_classifier import (
    fit_quality_model,
    filter_by_quality,
    score_quality,
)
from tests.builders import make_df, physical_plan
from tests.llm.corpus import collect_sorted_by_id, make_documents, junk, prose


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id bigint, quality int", rows)


def make_labeled_examples(rng, count):
    """Return prose texts and labels; every third text has a junk passage at a random offset and label 0."""
    labels = [int(i % 3 > 0) for i in range(count)]
    passages = [(prose if label else junk)(rng, 70) for label in labels]
    texts = [
        f"{prose(rng, rng.randint(0, 300))} {passage} {prose(rng, rng.randint(0, 300))}"
        for passage in passages
    ]
    return texts, labels


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = make_labeled_examples(random.Random(1), 400)
    return fit_quality_model(
        make_documents(spark, texts), make_labels_df(spark, enumerate(labels))
    )


def test_gradient_matches_finite_differences():
    np_rng = np.random.default_rng(0)
    parameters = init_parameters(4, 0.3, np_rng) | {"output": np_rng.normal(size=32)}
    instances = np_rng.normal(size=(9, 4))
    bag_sizes = np.array([1, 5, 3])
    labels = np.array([1, 0, 1])

    def compute_loss():
        scores = AttentionPooling(parameters, instances, bag_sizes).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, grads in (
        AttentionPooling(parameters, instances, bag_sizes).gradient(labels).items()
    ):
        direction = np_rng.normal(size=grads.shape)
        base_loss = compute_loss()
        parameters[name] += 1e-7 * direction
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            (grads * direction).sum(), rel=1e-3
        )


def test_unseen_documents_are_classified_by_their_worst_passage(spark, model, rng):
    texts, labels = make_labeled_examples(rng, 300)
    docs = make_documents(spark, texts)
    scores = np.array(
        [row.score for row in collect_sorted_by_id(score_quality(docs, model))]
    )
    assert np.mean((scores >= 0.5) == labels) >= 0.98
    filtered_df = filter_by_quality(docs, model, 0.5)
    assert [row.doc_id for row in collect_sorted_by_id(filtered_df)] == np.flatnonzero(
        scores >= 0.5
    ).tolist()
    assert filtered_df.columns == docs.columns and "Exchange" not in physical_plan(
        filtered_df
    )


def test_attention_selects_junk_passage_even_at_end_of_long_text(spark, model, rng):
    junk_passage = " ".join(junk(rng, 64).split()[:64])
    texts = [
        f"{prose(rng, 128)} {junk_passage} {prose(rng, 64)}",
        f"{prose(rng, 64 * 500)} {junk_passage}",
    ]
    rows = collect_sorted_by_id(score_quality(make_documents(spark, texts), model))
    assert [(row.n_passages, row.key_passage) for row in rows] == [(4, 2), (501, 500)]


def test_score_depends_only_on_text(spark, model, rng):
    texts, _ = make_labeled_examples(rng, 20)
    docs = make_documents(spark, [None, *texts, "", *texts])
    scores = [row.score for row in collect_sorted_by_id(score_quality(docs, model))]
    assert scores[:21] == scores[21:]


def test_capped_training_sample_is_independent_of_partitioning(spark, rng):
    texts, labels = make_labeled_examples(rng, 60)
    docs = make_documents(spark, texts)
    labels_df = make_labels_df(spark, enumerate(labels))
    first_model, second_model = (
        fit_quality_model(docs.repartition(n), labels_df.orderBy(F.rand(n)), 20, 2)
        for n in (1, 5)
    )
    assert np.array_equal(
        first_model.parameters["output"], second_model.parameters["output"]
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 0.5),
        ([(0, None), (None, 0), (9, 0), (1, 7)], 0.5),
        ([(0, 1), (0, 1), (1, 1)], 0.75),
    ],
)
def test_scores_fall_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, score
):
    docs = make_documents(spark, ["some text", None])
    scored_df = score_quality(
        docs, fit_quality_model(docs, make_labels_df(spark, labels))
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([score, score])
