"""Combine quality rules by weak supervision rather than requiring all of them to pass.

Each rule votes good or bad, or abstains. Spark counts how often each vote pattern occurs across
the corpus. From those counts alone, without labels, expectation-maximization (EM) estimates how
each rule votes on good and bad documents (Dawid and Skene, 1979). Documents are then accepted based
on their posterior probability of being good, so a single unreliable rule cannot reject one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewarden.operators.sizing import collect_metadata

BAD, ABSTAIN, GOOD = -1, 0, 1
MAX_PATTERNS = 3**12
"""Covers all vote patterns of 12 rules. More rules are allowed, but more patterns fail the fit."""

# Prior pseudo-counts of each vote (bad, abstain, good) on bad and good documents.
# They initialize EM and regularize it when there is little data or no bad documents.
_PRIOR_VOTES = np.array([[8.0, 6.0, 6.0], [0.4, 3.6, 16.0]])
_PRIOR_CLASSES = np.array([4.0, 16.0])


@dataclass(frozen=True)
class LabelingRule:
    """A labeling function that votes on the ratio of two SQL expressions.

    It votes good within ``usual`` and bad outside ``tolerable``, and abstains between the two
    or when the ratio is undefined.
    """

    name: str
    numerator: str
    denominator: str
    usual: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        ratio = F.try_divide(F.expr(self.numerator), F.expr(self.denominator))
        is_good = ratio.between(*self.usual)
        is_bad = ~ratio.between(*self.tolerable)
        return F.when(is_good, GOOD).when(is_bad, BAD).otherwise(ABSTAIN)


PROSE_RULES = (
    LabelingRule("symbols", "n_symbols", "n_words", (0, 0.02), (0, 0.1)),
    LabelingRule("letters", "n_letters", "word_chars", (0.9, 1), (0.85, 1)),
    LabelingRule("capitals", "n_capitals", "n_letters", (0, 0.1), (0, 0.25)),
    LabelingRule("word_length", "word_chars", "n_words", (3.5, 8), (3, 10)),
    LabelingRule("plain_words", "n_plain_words", "n_words", (0.72, 0.98), (0.62, 1)),
    LabelingRule("short_words", "n_short_words", "n_words", (0.2, 0.65), (0.1, 0.8)),
    LabelingRule(
        "sentences", "n_sentence_ends", "n_words", (0.02, 0.22), (0.005, 0.33)
    ),
    LabelingRule(
        "vocabulary",
        "n_distinct_words",
        "pow(n_words, 0.75)",
        (1.5, np.inf),
        (0.9, np.inf),
    ),
    LabelingRule("repeated_phrases", "n_repeat_words", "n_words", (0, 0.15), (0, 0.3)),
    LabelingRule("repeated_lines", "n_dup_lines", "n_lines", (0, 0.1), (0, 0.3)),
)
"""Rules over the columns added by :func:`lakewarden.llm.text_signals.with_text_signals`."""


@dataclass(frozen=True)
class LabelModel:
    """Class priors and each rule's class-conditional vote probabilities.

    ``vote_chances`` is indexed by rule, class (bad, good) and vote (bad, abstain, good).
    """

    rules: Sequence[LabelingRule]
    class_shares: np.ndarray
    vote_chances: np.ndarray

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        joint = self.vote_chances * self.class_shares[:, None]
        p_correct = joint[:, 0, 0] + joint[:, 1, 2]
        p_incorrect = joint[:, 0, 2] + joint[:, 1, 0]
        return dict(
            zip(
                (rule.name for rule in self.rules),
                (p_correct / (p_correct + p_incorrect)).tolist(),
            )
        )

    def log_odds(self) -> tuple[float, np.ndarray]:
        """Return the prior log-odds of good and the log-likelihood ratio per rule and vote."""
        p_bad, p_good = self.class_shares
        return float(np.log(p_good / p_bad)), np.log(
            self.vote_chances[:, 1] / self.vote_chances[:, 0]
        )


def fit_label_model(
    signals: DataFrame,
    rules: Sequence[LabelingRule] = PROSE_RULES,
    max_rounds: int = 500,
    tolerance: float = 1e-9,
) -> LabelModel:
    """Estimate rule reliability from the votes on all rows. Empty input returns the prior."""
    pattern_counts_df = signals.groupBy(_rule_votes(rules).alias("votes")).count()
    patterns = sorted(
        collect_metadata(pattern_counts_df, "vote patterns", MAX_PATTERNS)
    )
    votes = np.array([votes for votes, _ in patterns], int).reshape(-1, len(rules))
    one_hot_votes = np.eye(3)[votes - BAD]
    n_documents = np.array([count for _, count in patterns], float)

    expected_counts = np.zeros((len(patterns), 2))
    for _ in range(max_rounds):
        class_counts = _PRIOR_CLASSES + expected_counts.sum(axis=0)
        vote_counts = _PRIOR_VOTES + np.einsum(
            "pc,prv->rcv", expected_counts, one_hot_votes
        )
        model = LabelModel(
            rules,
            class_counts / class_counts.sum(),
            vote_counts / vote_counts.sum(2, keepdims=True),
        )
        prior_log_odds, log_likelihood_ratios = model.log_odds()
        p_good = 1 / (
            1
            + np.exp(
                -prior_log_odds
                - np.einsum("prv,rv->p", one_hot_votes, log_likelihood_ratios)
            )
        )
        previous_counts = expected_counts
        expected_counts = n_documents[:, None] * np.column_stack([1 - p_good, p_good])
        if (
            np.abs(expected_counts - previous_counts).sum()
            <= tolerance * n_documents.sum()
        ):
            break
    return model


def apply_label_model(
    signals: DataFrame, model: LabelModel, threshold: float = 0.5
) -> DataFrame:
    """Add each row's ``votes``, its posterior probability ``quality``, and an ``accepted`` flag.

    Rules abstain on null signals and on texts without words, so those rows are scored using the
    learned abstention probabilities. Duplicate rows are each scored and each counted in the fit.
    The threshold is inclusive, and empty input yields empty output. Existing columns with the same
    name as an output column are overwritten.
    """
    prior_log_odds, log_likelihood_ratios = model.log_odds()
    log_odds_terms = (
        F.lit(rule_ratios.tolist())[F.col("votes")[index] - BAD]
        for index, rule_ratios in enumerate(log_likelihood_ratios)
    )
    return (
        signals.withColumn("votes", _rule_votes(model.rules))
        .withColumn(
            "quality", 1 / (1 + F.exp(-sum(log_odds_terms, F.lit(prior_log_odds))))
        )
        .withColumn("accepted", F.col("quality") >= threshold)
    )


def _rule_votes(rules: Sequence[LabelingRule]) -> Column:
    return F.array(*(rule.vote() for rule in rules))
