"""Blocks of similar sets, each set delta-encoded against the block's anchor set.

Implements the two steps of the Jaccard join that run on executors: packing a bounded number of sets
into blocks, and comparing pairs of blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from lakewarden.llm.arrays import lengths_to_segment_ids, concat_ranges

_INT64_LIST = pa.list_(pa.int64())
_MEMBER_FIELDS = ("set_id", "copies", "size")
_DELTA_FIELDS = ("anchor", "changed_member", "changed_shingle")
BLOCK_SCHEMA = pa.schema(
    {
        "block_id": pa.int64(),
        "cluster": pa.binary(),
        "tight": pa.bool_(),
        "sets": pa.struct(dict.fromkeys(_MEMBER_FIELDS + _DELTA_FIELDS, _INT64_LIST)),
        "prefix": pa.struct(dict.fromkeys(("shingle", "size", "reach"), _INT64_LIST)),
    }
)
LINK_SCHEMA = pa.schema(dict.fromkeys(("set_id", "partner", "n_links"), pa.int64()))
_SHINGLE_BATCH_SIZE = 2048


def pack_blocks(group: pa.Table, threshold: Fraction) -> pa.Table:
    """Pack sets into at most two blocks. ``shingles`` holds their shared shingles, rarest first.

    The anchor contains the shingles present in a majority of the sets. A set is *tight* if its
    Jaccard distance from the anchor is at most half the allowed distance, so by the triangle
    inequality all tight sets of an anchor match. A *cluster* groups blocks by anchor and tightness.

    A block's ``prefix`` is used for prefix filtering. It lists each shingle that could be the first
    one a member shares with a match, with the minimum ``size`` of such a member and the ``reach``:
    the maximum candidate size for which enough shingles remain from that position on.
    """
    members = {name: group[name].to_numpy() for name in _MEMBER_FIELDS}
    shingle_lists = group["shingles"].combine_chunks()
    lengths = shingle_lists.value_lengths().to_numpy()
    sizes = members["size"]
    shingles, codes, counts = np.unique(
        shingle_lists.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    set_idx = lengths_to_segment_ids(lengths)
    in_anchor = 2 * counts > len(group)
    anchor = shingles[in_anchor]
    anchor_mask = in_anchor[codes]
    membership = np.zeros((len(group), len(anchor)), bool)
    membership[set_idx[anchor_mask], np.cumsum(in_anchor)[codes[anchor_mask]] - 1] = (
        True
    )
    missing_set_idx, missing_anchor_idx = np.nonzero(~membership)
    changed_member = np.concatenate([missing_set_idx, set_idx[~anchor_mask]])
    changed_shingle = np.concatenate(
        [anchor[missing_anchor_idx], shingles[codes[~anchor_mask]]]
    )

    numer, denom = threshold.as_integer_ratio()
    overlap = membership.sum(axis=1)
    is_tight = 2 * denom * overlap >= (denom + numer) * (sizes + len(anchor) - overlap)
    remaining = lengths[set_idx] - concat_ranges(0, lengths)
    in_prefix = denom * remaining >= numer * sizes[set_idx]
    match_size_bound = remaining * (denom + numer) // numer - sizes[set_idx]

    blocks = []
    for tight in set(is_tight.tolist()):
        in_block = is_tight == tight
        delta_mask = in_block[changed_member]
        prefix_mask = in_block[set_idx] & in_prefix
        min_size = np.full(len(shingles), sizes.max())
        max_match_size = np.zeros(len(shingles), np.int64)
        np.minimum.at(min_size, codes[prefix_mask], sizes[set_idx[prefix_mask]])
        np.maximum.at(max_match_size, codes[prefix_mask], match_size_bound[prefix_mask])
        is_indexed = max_match_size > 0
        sets = {
            **{name: values[in_block] for name, values in members.items()},
            "anchor": anchor,
            "changed_member": np.cumsum(in_block)[changed_member[delta_mask]] - 1,
            "changed_shingle": changed_shingle[delta_mask],
        }
        prefix = {
            "shingle": shingles[is_indexed],
            "size": min_size[is_indexed],
            "reach": max_match_size[is_indexed],
        }
        cluster = hashlib.blake2b(
            anchor.tobytes() + bytes([tight]), digest_size=16
        ).digest()
        blocks.append((sets["set_id"].min(), cluster, tight, sets, prefix))
    return pa.Table.from_struct_array(pa.array(blocks, pa.struct(BLOCK_SCHEMA)))


def compare_blocks(
    pairs: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Compare pairs of blocks and emit one row per set that has a match in the other block.

    Each row holds the number of matching documents in that block and a representative set from the
    same connected component. This preserves connectivity without emitting every pair.
    """
    numer, denom = threshold.as_integer_ratio()
    for batch in pairs:
        results = [np.empty((3, 0), np.int64)]
        for left, right in zip(map(_Block, batch["left"]), map(_Block, batch["right"])):
            union_plus_overlap = left.size[:, None] + right.size
            adjacency = (denom + numer) * _intersection_sizes(
                left, right
            ) >= numer * union_plus_overlap
            if left.set_id[0] == right.set_id[0]:
                # Shingles unique to one set are not stored, so self-matches must be set explicitly.
                np.fill_diagonal(adjacency, True)
                labels, _ = _label_components(adjacency, left.set_id)
                results.append(
                    [left.set_id, labels, adjacency @ left.copies - left.copies]
                )
            else:
                left_labels, right_labels = _label_components(adjacency, left.set_id)
                results.append([left.set_id, left_labels, adjacency @ right.copies])
                results.append([right.set_id, right_labels, left.copies @ adjacency])
        columns = np.hstack(results)
        yield pa.record_batch(list(columns[:, columns[-1] > 0]), LINK_SCHEMA)


class _Block:
    def __init__(self, sets: pa.StructScalar) -> None:
        self.set_id, self.copies, self.size, self.anchor, self._member, self.changed = (
            sets[name].values.to_numpy() for name in _MEMBER_FIELDS + _DELTA_FIELDS
        )
        self._sign = np.where(_isin_sorted(self.changed, self.anchor), -1, 1)

    def gains(self, shingles: np.ndarray) -> np.ndarray:
        """Return each member's overlap with the sorted ``shingles``, minus the anchor's overlap."""
        deltas = self._sign * _isin_sorted(self.changed, shingles)
        return np.bincount(self._member, deltas, len(self.size))

    def changes(self, shingles: np.ndarray) -> np.ndarray:
        """Return the delta matrix of members by sorted ``shingles``: 1 if added, -1 if removed."""
        matrix = np.zeros((len(self.size), len(shingles)), np.float32)
        mask = _isin_sorted(self.changed, shingles)
        matrix[self._member[mask], shingles.searchsorted(self.changed[mask])] = (
            self._sign[mask]
        )
        return matrix


def _intersection_sizes(left: _Block, right: _Block) -> np.ndarray:
    """Compute pairwise intersection sizes from the anchors' overlap and the members' deltas.

    With sets as vectors, ``(a + x)(b + y) = ab + xb + ay + xy`` for anchors a, b and deltas x, y.
    """
    anchor_overlap = float(_isin_sorted(left.anchor, right.anchor).sum())
    overlaps = (
        anchor_overlap + left.gains(right.anchor)[:, None] + right.gains(left.anchor)
    )
    both_changed = np.intersect1d(left.changed, right.changed)
    for start in range(0, len(both_changed), _SHINGLE_BATCH_SIZE):
        shingles = both_changed[start : start + _SHINGLE_BATCH_SIZE]
        overlaps += left.changes(shingles) @ right.changes(shingles).T
    return overlaps


def _label_components(
    adjacency: np.ndarray, left_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label rows and columns with a row ID from their connected component, using BFS."""
    row_labels = np.full(adjacency.shape[0], -1)
    col_labels = np.full(adjacency.shape[1], -1)
    for root in np.flatnonzero(adjacency.any(axis=1)):
        frontier = [root] if row_labels[root] < 0 else []
        while len(frontier):
            new_cols = adjacency[frontier].any(axis=0) & (col_labels < 0)
            row_labels[frontier] = col_labels[new_cols] = left_ids[root]
            frontier = np.flatnonzero(
                adjacency[:, new_cols].any(axis=1) & (row_labels < 0)
            )
    return row_labels, col_labels


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return sorted_values.searchsorted(values, "right") > sorted_values.searchsorted(
        values
    )
