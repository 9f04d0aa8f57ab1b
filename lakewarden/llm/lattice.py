"""Word probabilities under a unigram subword model, marginalised over all segmentations.

Each word is encoded as UTF-8 with a leading space, and the empty word marks the end of a text. Its
lattice has a node at each byte boundary and an edge for each matching piece. Every single byte is
a piece, so every word has at least one segmentation.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from lakewarden.llm.arrays import lengths_to_offsets, lengths_to_segment_ids
from lakewarden.llm.words import chunk_bounds

_END_OF_TEXT = "\n"
_ZIPF_SHIFT = 10
_LATTICE_BYTES = 1 << 16
_LOWER_CASE_PIECE_PATTERN = re.compile(rb" ?[^\sA-Z]*|\n")


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces with their natural log-probabilities, indexed by a byte trie.

    ``steps[n]`` is the transition into trie node ``n + 1``, encoded as ``parent * 256 + byte``.
    ``piece_at`` maps each node to the id of the piece that ends there, or -1 if there is none.
    """

    log_probs: np.ndarray
    steps: pd.Index
    piece_at: np.ndarray

    @classmethod
    def of(cls, weights: dict[bytes, float]) -> Vocabulary:
        """Build a vocabulary in the given piece order, normalising the weights to probabilities."""
        transitions, terminal_nodes = {}, []
        for piece in weights:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            terminal_nodes.append(node)
        piece_at = np.full(len(transitions) + 1, -1, np.int32)
        piece_at[terminal_nodes] = np.arange(len(weights))
        values = np.array(list(weights.values()))
        return cls(np.log(values / values.sum()), pd.Index(list(transitions)), piece_at)

    def adapted(self, piece_counts: np.ndarray, prior_strength: float) -> Vocabulary:
        """Re-estimate probabilities from ``piece_counts``, using this vocabulary as a prior.

        ``prior_strength`` is the total number of pseudo-counts the prior contributes.
        """
        weights = piece_counts + prior_strength * np.exp(self.log_probs)
        return replace(self, log_probs=np.log(weights / weights.sum()))

    def log10_probs(self, words: pa.Array) -> np.ndarray:
        """Return the marginal log10 probability of each word."""
        chunks = chunk_bounds(words, _LATTICE_BYTES)
        scores = [_Lattice(self, words[start:end]).log_probs() for start, end in chunks]
        return np.concatenate([[], *scores]) / np.log(10)

    def expected_pieces(self, words: pa.Array, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece in ``words``, weighted by ``word_counts``."""
        piece_counts = np.zeros(len(self.log_probs))
        for start, end in chunk_bounds(words, _LATTICE_BYTES):
            piece_counts += _Lattice(self, words[start:end]).expected_pieces(
                word_counts[start:end]
            )
        return piece_counts


def read_piece_weights(path: str) -> dict[bytes, float]:
    """Load SentencePiece weights for the pieces that can occur in ASCII-lowercased words.

    Unigram scores are log-probabilities and are used directly. BPE scores are only ranks, so they
    are converted to weights using Zipf's law. Missing single-byte pieces are added with the minimum
    weight.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        index
        for index in range(len(model))
        if not any(check(index) for check in special_checks)
    ]
    scores = np.array(model.get_score(ids))
    are_ranks = (scores == scores.round()).all()
    values = 1 / (np.arange(len(ids)) + _ZIPF_SHIFT) if are_ranks else np.exp(scores)
    pieces = [piece.replace("▁", " ").encode() for piece in model.id_to_piece(ids)]
    weights = {bytes([byte]): values.min() for byte in range(256)} | dict(
        zip(pieces, values)
    )
    return {
        piece: value
        for piece, value in weights.items()
        if _LOWER_CASE_PIECE_PATTERN.fullmatch(piece)
    }


class _Lattice:
    """Segmentation lattices for a batch of words, processed together one byte offset at a time."""

    def __init__(self, vocabulary: Vocabulary, words: pa.Array) -> None:
        prefixed = pc.binary_join_element_wise(" ", words.cast(pa.string()), "")
        encoded = pc.if_else(pc.equal(words, ""), _END_OF_TEXT, prefixed)
        lengths = pc.binary_length(encoded).to_numpy()
        bounds = lengths_to_offsets(lengths)
        data = np.frombuffer(encoded.buffers()[2] or b"", np.uint8, bounds[-1])
        starts, ends, piece_ids = _find_pieces(
            vocabulary, np.append(data, np.uint8(ord(" ")))
        )

        word_ids = lengths_to_segment_ids(lengths)[starts]
        offsets = (starts - bounds[word_ids]).astype(
            np.min_scalar_type(lengths.max(initial=0))
        )
        order = np.argsort(offsets, kind="stable")
        self._columns = lengths_to_offsets(np.bincount(offsets)).tolist()
        self._word = word_ids[order]
        self._piece = piece_ids[order]
        self._source, self._target = (
            starts[order] + self._word,
            ends[order] + self._word,
        )
        self._weight = vocabulary.log_probs[self._piece]
        self._first_nodes = bounds[:-1] + np.arange(len(words))
        self._last_nodes = self._first_nodes + lengths
        self._n_nodes = bounds[-1] + len(words)
        self._n_pieces = len(vocabulary.log_probs)

    def log_probs(self) -> np.ndarray:
        """Return the natural log-probability of each word."""
        return self._forward()[self._last_nodes]

    def expected_pieces(self, word_counts: np.ndarray) -> np.ndarray:
        log_alpha = self._forward()
        log_beta = self._backward()
        log_scale = np.log(word_counts) - log_alpha[self._last_nodes]
        edge_scores = log_alpha[self._source] + self._weight + log_beta[self._target]
        return np.bincount(
            self._piece, np.exp(edge_scores + log_scale[self._word]), self._n_pieces
        )

    def _forward(self) -> np.ndarray:
        log_alpha = np.full(self._n_nodes, -np.inf)
        log_alpha[self._first_nodes] = 0
        for start, end in pairwise(self._columns):
            incoming = log_alpha[self._source[start:end]] + self._weight[start:end]
            np.logaddexp.at(log_alpha, self._target[start:end], incoming)
        return log_alpha

    def _backward(self) -> np.ndarray:
        log_beta = np.full(self._n_nodes, -np.inf)
        log_beta[self._last_nodes] = 0
        for end, start in pairwise(reversed(self._columns)):
            outgoing = log_beta[self._target[start:end]] + self._weight[start:end]
            np.logaddexp.at(log_beta, self._source[start:end], outgoing)
        return log_beta


def _find_pieces(vocabulary: Vocabulary, data: np.ndarray) -> list[np.ndarray]:
    """Return the start, end and id of every piece in ``data`` by walking the trie from each byte.

    Matches never cross word boundaries, because whitespace only occurs at the start of a piece.
    """
    starts = np.arange(len(data) - 1)
    nodes, matches = np.zeros_like(starts), []
    for length in count(1):
        nodes = (
            vocabulary.steps.get_indexer(nodes * 256 + data[starts + (length - 1)]) + 1
        )
        active = np.flatnonzero(nodes)
        starts, nodes = starts[active], nodes[active]
        piece_ids = vocabulary.piece_at[nodes]
        terminal = np.flatnonzero(piece_ids >= 0)
        matches.append(
            (starts[terminal], starts[terminal] + length, piece_ids[terminal])
        )
        if not len(starts):
            return [np.concatenate(arrays) for arrays in zip(*matches)]
