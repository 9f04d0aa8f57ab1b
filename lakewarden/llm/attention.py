"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A bag has one label and any number of instances. Each instance ``x`` is encoded as
``h = tanh(xE + e)`` and weighted by the softmax, within its bag, of ``(tanh(hV) * sigmoid(hU))w``.
A logistic layer scores the weighted sum of the encodings.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lakewarden.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from lakewarden.llm.descent import Parameters, minimise_with_adam

_ENCODING, _ATTENTION = 32, 16
_STEPS = 800
_BAGS_PER_STEP = 128
_RATE = 0.01
_PENALTY = 2e-3


@dataclass
class AttentionPooling:
    """A forward pass over non-empty bags whose instances are stored contiguously."""

    parameters: Parameters
    instances: np.ndarray
    bag_sizes: np.ndarray

    def __post_init__(self) -> None:
        params = self.parameters
        bag_offsets = lengths_to_offsets(self.bag_sizes)[:-1]
        self._bag = lengths_to_segment_ids(self.bag_sizes)
        self._encoded = np.tanh(
            self.instances @ params["encoder"] + params["encoder_bias"]
        )
        self._content = np.tanh(self._encoded @ params["content"])
        self._gate = _sigmoid(self._encoded @ params["gate"])
        logits = (self._content * self._gate) @ params["attention"]
        exp_logits = np.exp(
            logits - np.maximum.reduceat(logits, bag_offsets)[self._bag]
        )
        self.weights = exp_logits / np.add.reduceat(exp_logits, bag_offsets)[self._bag]
        self._pooled = np.add.reduceat(
            self.weights[:, None] * self._encoded, bag_offsets
        )
        self.scores = _sigmoid(self._pooled @ params["output"] + params["output_bias"])

    def gradient(self, labels: np.ndarray) -> Parameters:
        """Compute the gradient of the mean cross-entropy between the scores and the bag labels."""
        params = self.parameters
        error = (self.scores - labels) / len(labels)
        weighted_error = error[self._bag] * self.weights
        grad_logits = weighted_error * (
            (self._encoded - self._pooled[self._bag]) @ params["output"]
        )
        grad_product = grad_logits[:, None] * params["attention"]
        grad_content = grad_product * self._gate * (1 - self._content**2)
        grad_gate = grad_product * self._content * self._gate * (1 - self._gate)
        grad_encoded = (
            weighted_error[:, None] * params["output"]
            + grad_content @ params["content"].T
            + grad_gate @ params["gate"].T
        ) * (1 - self._encoded**2)
        return {
            "encoder": self.instances.T @ grad_encoded,
            "encoder_bias": grad_encoded.sum(axis=0),
            "content": self._encoded.T @ grad_content,
            "gate": self._encoded.T @ grad_gate,
            "attention": grad_logits @ (self._content * self._gate),
            "output": error @ self._pooled,
            "output_bias": error.sum(keepdims=True),
        }


def init_parameters(
    n_features: int, log_odds: float, rng: np.random.Generator
) -> Parameters:
    """Initialise the network so that it predicts the given log-odds for every bag."""

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.5 / shape[0] ** 0.5, shape)

    return {
        "encoder": init_weights(n_features, _ENCODING),
        "encoder_bias": np.zeros(_ENCODING),
        "content": init_weights(_ENCODING, _ATTENTION),
        "gate": init_weights(_ENCODING, _ATTENTION),
        "attention": init_weights(_ATTENTION),
        "output": np.zeros(_ENCODING),
        "output_bias": np.array([log_odds]),
    }


def fit_attention(
    instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray, seed: int
) -> Parameters:
    """Fit the model to 0/1 labels. If a class is missing, it predicts the smoothed label mean."""
    rng = np.random.default_rng(seed)
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    initial_params = init_parameters(
        instances.shape[1], np.log((n_positive + 1) / (n_negative + 1)), rng
    )
    if not n_positive or not n_negative:
        return initial_params
    bag_offsets = lengths_to_offsets(bag_sizes)[:-1]

    def compute_batch_gradient(params: Parameters) -> Parameters:
        bag_ids = rng.integers(len(labels), size=_BAGS_PER_STEP)
        batch = instances[
            concat_ranges(bag_offsets[bag_ids], bag_sizes[bag_ids])
        ].astype(np.float64)
        return AttentionPooling(params, batch, bag_sizes[bag_ids]).gradient(
            labels[bag_ids]
        )

    return minimise_with_adam(
        initial_params, compute_batch_gradient, _STEPS, _RATE, _PENALTY
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
