"""Vectorized word tokenization over the UTF-8 buffers of Arrow batches."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakewarden.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    lengths_to_segment_ids,
    flag_run_starts,
    concat_ranges,
    segment_sums,
)

SPACE = r"[\x20\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"
ALPHANUMERIC = r"[0-9A-Za-z\x80-\xFF]"
"""Byte class matching ASCII letters, digits and all non-ASCII characters."""
CONTINUATION = r"[\x80-\xBF]"
"""Byte class matching UTF-8 continuation bytes."""

_CHUNK_BYTES = 1 << 19


def chunk_bounds(
    texts: pa.Array, size: int = _CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Return index ranges of whole texts, about ``size`` bytes each, to limit memory usage."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    return pairwise(
        [*np.flatnonzero(flag_run_starts(offsets // size)).tolist(), len(texts)]
    )


def build_byte_mask(byte_class: str) -> np.ndarray:
    """Build a 256-entry boolean lookup table of the bytes matching a regex character class."""
    table = np.zeros(256, bool)
    table[list(b"".join(re.findall(byte_class.encode(), bytes(range(256)))))] = True
    return table


class TokenizedTexts:
    """A batch of non-null texts, tokenized into maximal runs of ``word_bytes``.

    ``data`` holds the concatenated texts, each followed by a newline, with offsets in
    ``text_bounds``. Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains the words
    ``bounds[t]:bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array, word_bytes: str = NON_SPACE) -> None:
        terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        self.text_bounds = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
        self.data = terminated.buffers()[2][: self.text_bounds[-1]].to_pybytes()
        edges = np.flatnonzero(np.diff(self.flag_bytes(word_bytes), prepend=False))
        self.starts = edges[::2].copy()
        self.ends = edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return lengths_to_segment_ids(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.hash_spans(self.starts, self.ends)

    def map_bytes(self, table: np.ndarray) -> np.ndarray:
        """Map each byte through a lookup table of 256 single-byte values."""
        return np.frombuffer(self.data.translate(table.tobytes()), table.dtype)

    def flag_bytes(self, byte_class: str) -> np.ndarray:
        """Return a boolean mask of the bytes matching ``byte_class``."""
        return self.map_bytes(build_byte_mask(byte_class))

    def count_bytes(self, byte_class: str) -> np.ndarray:
        """Count the bytes matching ``byte_class`` in each text, including the appended newline."""
        flags = self.flag_bytes(byte_class)
        return np.add.reduceat(flags, self.text_bounds[:-1], dtype=np.int64)

    def code_point_offsets(self, offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within the containing text."""
        if not len(offsets):
            return offsets
        skipped = np.flatnonzero(self.flag_bytes(CONTINUATION))
        starts = self.text_bounds[
            np.searchsorted(self.text_bounds, offsets, "right") - 1
        ]
        return (
            offsets
            - starts
            - skipped.searchsorted(offsets)
            + skipped.searchsorted(starts)
        )

    def strings(self, selection: np.ndarray | slice = slice(None)) -> pa.Array:
        """Return the selected words (all by default) as an Arrow array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_gaps = pa.StringArray.from_buffers(
            len(offsets) - 1,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        )
        return words_and_gaps.take(np.arange(0, len(offsets) - 1, 2)[selection])

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each non-empty span of ``data``, eight bytes at a time."""
        blocks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))

        def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            shift = (64 - 8 * np.minimum(remaining, 8)).view(np.uint64)
            return mix64(
                (blocks[positions] << shift) + remaining.view(np.uint64) * GOLDEN_GAMMA
            )

        lengths = ends - starts
        hashes = hash_blocks(starts, lengths)
        long_spans = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_spans] - 1) // 8
        spans = np.repeat(long_spans, n_tail_blocks)
        offsets = 8 * concat_ranges(1, n_tail_blocks)
        tail_hashes = hash_blocks(starts[spans] + offsets, lengths[spans] - offsets)
        hashes[long_spans] += segment_sums(
            tail_hashes, lengths_to_offsets(n_tail_blocks)
        )
        return hashes

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``size``-word shingles and the shingle count per text.

        A shorter text produces one shingle of all its words, or none if it has no words.
        """
        gaps = (size - 1) * np.arange(len(self.counts))
        padded = np.zeros(
            len(self.starts) + (size - 1) * (len(self.counts) + 1), np.uint64
        )
        padded[concat_ranges(self.bounds[:-1] + gaps, self.counts)] = self.hashes
        rolling_hashes = np.zeros(len(padded) - size + 1, np.uint64)
        for shift in range(size):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]
        counts = np.maximum(self.counts - size + 1, self.counts > 0)
        return (
            mix64(rolling_hashes[concat_ranges(self.bounds[:-1] + gaps, counts)]),
            counts,
        )
