"""A linear-chain conditional random field (CRF) for BIO (begin, inside, outside) span tagging.

Each token has one active feature per feature template. The score of a tag sequence is the sum of
its emission and transition weights. Every sequence is implicitly padded with an OUTSIDE token at
both ends.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from lakewarden.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from lakewarden.llm.descent import Parameters, minimise_with_adam

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)

_LOG_ZERO = -1e9
_OUTSIDE_ONLY_SCORES = np.array([0, _LOG_ZERO, _LOG_ZERO])
_STEPS = 300
_SEQUENCES_PER_STEP = 96
_RATE = 0.1
_PENALTY = 2e-4


@dataclass(frozen=True)
class CrfTagger:
    """A CRF with emission weights per (feature, tag) and transition weights per (tag, next tag)."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return scores per (token, tag). ``features`` has one row of feature ids per template."""
        scores = np.zeros((features.shape[1], len(TAGS)))
        for feature_ids in features:
            scores += self.weights.take(feature_ids, axis=0)
        return scores

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the most likely tags for concatenated sequences of the given lengths."""
        positions = np.arange(features.shape[1]) + lengths_to_segment_ids(lengths)
        chunk_size = math.isqrt(len(positions) + len(lengths)) + 1
        scores = np.tile(_OUTSIDE_ONLY_SCORES, (chunk_size * chunk_size, 1))
        scores[positions] = self.emissions(features)
        return _viterbi(
            scores.reshape(chunk_size, chunk_size, -1), self.transitions
        ).ravel()[positions]

    def gradient(
        self, features: np.ndarray, lengths: np.ndarray, tags: np.ndarray
    ) -> Parameters:
        """Compute the gradient of the mean negative log-likelihood using forward-backward."""
        token_index = concat_ranges(1, lengths), lengths_to_segment_ids(lengths)
        scores = np.tile(_OUTSIDE_ONLY_SCORES, (lengths.max() + 2, len(lengths), 1))
        targets = np.exp(scores)
        scores[token_index], targets[token_index] = (
            self.emissions(features),
            np.eye(len(TAGS))[tags],
        )
        exp_scores = np.exp(scores - scores.max(2, keepdims=True))
        exp_trans = np.exp(self.transitions)

        forward = exp_scores.copy()
        backward = exp_scores.copy()
        for step in range(1, len(scores)):
            forward[step] *= forward[step - 1] @ exp_trans
            forward[step] /= forward[step].sum(1, keepdims=True)
            backward[-step - 1] *= backward[-step] @ exp_trans.T
            backward[-step - 1] /= backward[-step - 1].sum(1, keepdims=True)
        incoming = forward[:-1] @ exp_trans
        scaled_backward = backward[1:] / (incoming * backward[1:]).sum(2, keepdims=True)
        errors = (incoming * scaled_backward - targets[1:])[
            token_index[0] - 1, token_index[1]
        ]

        def count_pairs(prev: np.ndarray, curr: np.ndarray) -> np.ndarray:
            return prev.reshape(-1, len(TAGS)).T @ curr.reshape(-1, len(TAGS))

        weight_grads = [
            np.bincount(
                features.ravel(), np.tile(error, len(features)), len(self.weights)
            )
            for error in errors.T
        ]
        trans_grad = exp_trans * count_pairs(
            forward[:-1], scaled_backward
        ) - count_pairs(targets[:-1], targets[1:])
        grads = {"weights": np.stack(weight_grads, axis=1), "transitions": trans_grad}
        return {name: grad / len(lengths) for name, grad in grads.items()}


def fit_tagger(
    features: np.ndarray,
    lengths: np.ndarray,
    tags: np.ndarray,
    n_features: int,
    seed: int,
) -> CrfTagger:
    """Fit a CRF on short sequences by maximising the L2-regularised conditional likelihood."""
    rng = np.random.default_rng(seed)
    offsets = lengths_to_offsets(lengths)[:-1]

    def compute_batch_gradient(params: Parameters) -> Parameters:
        batch = rng.integers(len(lengths), size=_SEQUENCES_PER_STEP)
        tokens = concat_ranges(offsets[batch], lengths[batch])
        return CrfTagger(**params).gradient(
            features[:, tokens], lengths[batch], tags[tokens]
        )

    initial_params = {
        "weights": np.zeros((n_features, len(TAGS))),
        "transitions": np.zeros((len(TAGS), len(TAGS))),
    }
    return CrfTagger(
        **minimise_with_adam(
            initial_params, compute_batch_gradient, _STEPS, _RATE, _PENALTY
        )
    )


def _viterbi(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the Viterbi path of a sequence that ends in OUTSIDE, shaped as (chunk, step, tag).

    The recurrence is vectorised over all chunks and all possible entry tags. A second pass over
    whole chunks selects the entry tags. The result is exact, and a sequence of n tokens takes
    O(sqrt(n)) array operations.
    """
    n_chunks, n_steps, n_tags = emissions.shape
    best = np.empty((n_steps + 1, n_tags, n_tags, n_chunks))
    best[0] = np.where(np.eye(n_tags), 0, _LOG_ZERO)[:, :, None]
    for step, scores in enumerate(emissions.transpose(1, 2, 0)):
        best[step + 1] = (best[step][:, :, None] + transitions[:, :, None]).max(
            axis=1
        ) + scores

    path_scores = _OUTSIDE_ONLY_SCORES
    backpointers = []
    for chunk_scores in best[-1].transpose(2, 0, 1):
        candidate_scores = path_scores[:, None] + chunk_scores
        path_scores = candidate_scores.max(axis=0)
        backpointers.append(candidate_scores.argmax(axis=0))
    boundary_tags = np.full(n_chunks + 1, OUTSIDE)
    for chunk in reversed(range(n_chunks)):
        boundary_tags[chunk] = backpointers[chunk][boundary_tags[chunk + 1]]

    path = np.empty((n_chunks, n_steps), np.int8)
    tag = boundary_tags[1:]
    for step in reversed(range(n_steps)):
        path[:, step] = tag
        tag = (
            best[step, boundary_tags[:-1], :, np.arange(n_chunks)] + transitions.T[tag]
        ).argmax(1)
    return path
