"""Distributed row numbering that never sends a whole table or group to a single task.

Rows are split into ordered blocks of bounded size, numbered within each block, and offset by the
row count of the preceding blocks. The only window over a whole group processes one row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lakewarden.functions.columns import literal
from lakewarden.operators.sizing import broadcast_if_small, collect_metadata
from lakewarden.scratch import materialize

_MAX_BLOCKS = 1_000_000


def number_rows(
    df: DataFrame,
    order_by: Sequence[str] = (),
    partition_by: Sequence[str] = (),
    name: str = "row_num",
) -> DataFrame:
    """Add consecutive bigint row numbers in ascending ``order_by`` order.

    Numbering starts at 1 in each ``partition_by`` group. Without ``order_by``, rows are numbered in
    their stored order.
    """
    keys = [*partition_by, *order_by]
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys) if keys else df
    # Range bounds are sampled, so the blocks must be materialized before they are read twice.
    indexed = materialize(
        ordered.withColumns(
            {
                "_block": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    with_offsets = (
        _with_group_offsets(indexed, partition_by)
        if partition_by
        else _with_block_offsets(indexed)
    )
    return with_offsets.withColumn(name, F.col("_position") + F.col("_offset")).drop(
        "_block", "_position", "_offset"
    )


def exclusive_cumsum(value: Column, window: WindowSpec) -> Column:
    """Sum ``value`` over the preceding rows of an ordered window, returning 0 for the first row."""
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(preceding), F.lit(0))


def _with_block_offsets(df: DataFrame) -> DataFrame:
    """Add the ``_offset`` that converts a position to a row number, one offset per sort task."""
    blocks = df.groupBy("_block").agg(F.count("*"), F.min("_position"))
    offsets, next_number = [], 1
    for block, n_rows, first_position in sorted(
        collect_metadata(blocks, "blocks", _MAX_BLOCKS)
    ):
        offsets += [None] * (block - len(offsets)) + [next_number - first_position]
        next_number += n_rows
    return df.withColumn("_offset", literal(offsets, "array<bigint>")[F.col("_block")])


def _with_group_offsets(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Add ``_offset`` as in :func:`_with_block_offsets`, but for any number of groups."""
    keys = ["_group", "_block"]
    # Wrap the group columns in a struct to make the join null-safe.
    grouped = df.withColumn("_group", F.struct(*partition_by))
    rows_before = exclusive_cumsum(
        F.count("*"), Window.partitionBy("_group").orderBy("_block")
    )
    offsets = materialize(
        grouped.groupBy(*keys).agg(
            (rows_before + 1 - F.min("_position")).alias("_offset")
        )
    )
    # No salting is needed above the broadcast limit, as each join key covers at most one block.
    return grouped.join(broadcast_if_small(offsets), keys).drop("_group")
