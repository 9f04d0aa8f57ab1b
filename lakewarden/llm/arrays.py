"""NumPy helpers for hashing and for ragged arrays stored as contiguous segments of a flat array."""

from __future__ import annotations

import numpy as np

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
"""2^64 divided by the golden ratio: an odd multiplier that spreads small integers over 64 bits."""


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment id of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` with the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers, booleans or hashes in each segment. Empty segments sum to 0."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def flag_run_starts(*sorted_keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal keys."""
    is_run_start = np.ones(len(sorted_keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [keys[1:] != keys[:-1] for keys in sorted_keys]
    )
    return is_run_start


def flag_segment_duplicates(
    hashes: np.ndarray, segment_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flag duplicate hashes within each segment.

    Returns two masks: every occurrence of a duplicated hash, and all but one occurrence of each.
    """
    keys = hashes + segment_ids.astype(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(keys)
    duplicate_positions = np.flatnonzero(~flag_run_starts(keys[order]))
    is_redundant = np.zeros(len(keys), bool)
    is_redundant[order[duplicate_positions]] = True
    is_duplicated = is_redundant.copy()
    is_duplicated[order[duplicate_positions - 1]] = True
    return is_duplicated, is_redundant
