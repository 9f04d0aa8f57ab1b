"""Deterministic shuffling into shards using a Feistel permutation of global row numbers.

Rows are numbered in ID order. A keyed Feistel network permutes the integers below the next power of
four, and cycle walking (re-encrypting a value until it is in range) restricts the result to valid
row numbers. Dividing the permuted position by the shard count gives the slot and shard, so readers
can map between row numbers and slots in either direction without an index.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakewarden.functions.columns import column, literal
from lakewarden.llm.arrays import GOLDEN_GAMMA, mix64
from lakewarden.llm.frames import temp_column_name
from lakewarden.llm.ranges import KeyRanges

_ROUNDS = 6


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random permutation of ``0 .. size - 1``, determined by ``seed``."""

    size: int
    seed: int = 0

    def apply(self, row_numbers: np.ndarray) -> np.ndarray:
        """Return the permuted position of each row number."""
        return self._walk(row_numbers, self._round_keys())

    def invert(self, positions: np.ndarray) -> np.ndarray:
        """Return the row number at each position. A position is ``slot * n_shards + shard``."""
        return self._walk(positions, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        base = mix64(np.array([self.seed % 2**64], np.uint64))
        return mix64(base + np.arange(1, _ROUNDS + 1, dtype=np.uint64) * GOLDEN_GAMMA)

    def _walk(self, numbers: np.ndarray, keys: np.ndarray) -> np.ndarray:
        values = np.asarray(numbers).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"numbers must lie between 0 and {self.size - 1}")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._encipher(values[pending], keys)
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _encipher(self, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Apply the Feistel network and swap the halves, so that reversing the keys inverts it."""
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        left, right = values >> half_bits, values & mask
        for key in keys:
            left, right = right, left ^ (mix64(right + key) & mask)
        return (right << half_bits) | left


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add zero-based ``row_number``, ``shard`` and ``slot`` (position within the shard) columns.

    Shard sizes differ by at most one row, and slots are contiguous. The result depends on the rows
    and the seed, but not on how the input is partitioned or ordered.

    Null IDs sort first, and ties are broken by a hash of the text. Every row takes one slot,
    including duplicates and rows with null, empty or very long text. Empty input gives empty
    output. Existing columns with the same names as the outputs are overwritten.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    row_number_col = temp_column_name(docs, "number")
    position_col = temp_column_name(docs, "position")
    numbered, n_rows = _number_rows(docs, row_number_col, id_column, text_column)
    permuted = numbered.withColumn(
        position_col, _make_permutation_udf(Permutation(n_rows, seed))(row_number_col)
    )
    return permuted.withColumns(
        {
            "row_number": F.col(row_number_col),
            "shard": (F.col(position_col) % n_shards).cast("int"),
            "slot": F.call_function("div", F.col(position_col), F.lit(n_shards)),
        }
    ).drop(row_number_col, position_col)


def sort_by_shard(sharded: DataFrame, rows_per_run: int = 512) -> DataFrame:
    """Repartition the result of :func:`assign_shards` into sorted runs of consecutive slots.

    This spreads large shards across tasks and avoids the sampling pass of a global sort.
    """
    run_id = F.call_function("div", F.col("slot"), F.lit(rows_per_run))
    return sharded.repartition("shard", run_id).sortWithinPartitions("shard", "slot")


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 50_000) -> None:
    """Write the result of :func:`assign_shards` as Parquet to a new directory.

    Partition ``shard=<s>/part=<p>`` has one sorted file starting at slot ``p * rows_per_file``.
    """
    with_part = sharded.withColumn(
        "part", F.call_function("div", F.col("slot"), F.lit(rows_per_file))
    )
    partitioned = with_part.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    partitioned.write.partitionBy("shard", "part").parquet(path)


def _number_rows(
    docs: DataFrame, output_column: str, id_column: str, text_column: str
) -> tuple[DataFrame, int]:
    """Return the globally numbered rows and their count, using ID-only scans and one shuffle."""
    block_col = temp_column_name(docs, "block")
    tiebreaker = F.xxhash64(column(text_column))
    ranges = KeyRanges(docs.select(column(id_column)))
    with_block = docs.withColumn(block_col, ranges.block(column(id_column), tiebreaker))
    block_sizes = dict(with_block.groupBy(block_col).count().collect())
    offsets = list(
        accumulate(
            (block_sizes.get(index, 0) for index in range(ranges.n_blocks)), initial=0
        )
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(block_col).orderBy(column(id_column), tiebreaker)
    )
    row_number = (
        literal(offsets, "array<bigint>")[F.col(block_col)] + local_row_number - 1
    )
    return with_block.withColumn(output_column, row_number).drop(block_col), offsets[-1]


def _make_permutation_udf(permutation: Permutation) -> Callable:
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.apply(row_numbers.to_numpy()))

    return F.arrow_udf(permute, "bigint")
