"""SimHash of sliding windows, and multi-index Hamming search (Norouzi, Punjani and Fleet, 2012)."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from itertools import combinations

import numpy as np

from lakewarden.llm.arrays import concat_ranges

_BLOCKS, _BLOCK_BITS = 3, 21
_WINDOW_BATCH_SIZE = 1 << 14


def simhash(hashes: np.ndarray, is_boosted: np.ndarray) -> np.uint64:
    """Compute the SimHash of 64-bit ``hashes``, weighted 3 where ``is_boosted`` and 1 elsewhere."""
    votes = 2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).astype(int) - 1
    return np.packbits(np.where(is_boosted, 3, 1) @ votes > 0).view(np.uint64)[0]


def iter_window_fingerprints(
    hashes: np.ndarray, is_boosted: np.ndarray, sizes: Collection[int]
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield each sliding window's :func:`simhash` in batches of (size, start index, fingerprints).

    The votes -3, -1, 1 and 3 are encoded as 0 to 3, and the sum over a window of any size is the
    difference of two prefix sums. Several counters are packed into each machine word: the prefix
    sums overflow into adjacent counters, but their differences do not.
    """
    max_size = max(sizes, default=1)
    counter_dtype = np.min_scalar_type(3 * max_size)
    for start in range(0, len(hashes), _WINDOW_BATCH_SIZE):
        batch = slice(start, start + _WINDOW_BATCH_SIZE + max_size - 1)
        hi_bits = hashes[batch]
        lo_bits = np.where(is_boosted[batch], hashes[batch], ~hashes[batch])
        votes = np.unpackbits(lo_bits.view(np.uint8)) + 2 * np.unpackbits(
            hi_bits.view(np.uint8)
        )
        packed = (
            votes.astype(counter_dtype, copy=False)
            .view(np.uint64)
            .reshape(len(lo_bits), -1)
        )
        prefix_sums = np.zeros((len(lo_bits) + 1, packed.shape[1]), np.uint64)
        np.cumsum(packed, axis=0, out=prefix_sums[1:])
        for size in sizes:
            end_sums = prefix_sums[size : size + _WINDOW_BATCH_SIZE]
            window_sums = (
                (end_sums - prefix_sums[: len(end_sums)]).ravel().view(counter_dtype)
            )
            yield size, start, np.packbits(window_sums > 3 * size // 2).view(np.uint64)


class HammingIndex:
    """Exact search index for all fingerprints within Hamming distance ``radius`` of a query.

    A match differs from the query by at most ``radius // 3`` bits in one of three blocks. Each
    block is indexed with all variants within that distance, so a query needs only three lookups.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._prints = fingerprints
        self._radius = radius
        self._tables = []
        masks = [
            sum(1 << bit for bit in bits)
            for n_bits in range(radius // _BLOCKS + 1)
            for bits in combinations(range(_BLOCK_BITS), n_bits)
        ]
        for block in range(_BLOCKS):
            variants = (
                _extract_bit_block(fingerprints, block)[:, None] ^ np.array(masks)
            ).ravel()
            order = np.argsort(variants)
            bitmap = np.zeros(1 << _BLOCK_BITS, bool)
            bitmap[variants] = True
            keys = variants[order].astype(np.int32)
            entries = (order // len(masks)).astype(np.int32)
            self._tables.append((np.packbits(bitmap, bitorder="little"), keys, entries))

    def search(self, queries: np.ndarray) -> set[tuple[int, int]]:
        """Return all (query index, fingerprint index) pairs within the radius."""
        pairs = set()
        for block, (bitmap, keys, entries) in enumerate(self._tables):
            query_keys = _extract_bit_block(queries, block)
            bits = bitmap.take(query_keys >> 3) >> (query_keys.astype(np.uint8) & 7)
            hits = np.flatnonzero((bits & 1).view(bool))
            hit_keys = query_keys[hits].astype(np.int32)
            starts = keys.searchsorted(hit_keys)
            lengths = keys.searchsorted(hit_keys, "right") - starts
            query_idx = np.repeat(hits, lengths)
            entry_idx = entries[concat_ranges(starts, lengths)]
            matches = (
                np.bitwise_count(queries[query_idx] ^ self._prints[entry_idx])
                <= self._radius
            )
            pairs.update(zip(query_idx[matches].tolist(), entry_idx[matches].tolist()))
        return pairs


def _extract_bit_block(fingerprints: np.ndarray, block: int) -> np.ndarray:
    return (fingerprints.view(np.int64) >> (block * _BLOCK_BITS)) & (
        (1 << _BLOCK_BITS) - 1
    )
