"""Upserts into a versioned table that minimize the amount of data rewritten."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewarden.functions.columns import column
from lakewarden.operators.sizing import (
    broadcast_if_small,
    collect_metadata,
    create_empty_df,
)
from lakewarden.scratch import materialize
from lakewarden.sources.versioned import VersionedTable

Combine = Callable[[DataFrame], DataFrame]


def upsert(
    table: VersionedTable,
    updates: DataFrame,
    keys: Sequence[str],
    combine: Combine,
    batch_id: int | None = None,
) -> None:
    """Atomically merge ``updates`` into the table. Replaying a ``batch_id`` is a no-op.

    ``combine`` reduces rows to one per key and must accept its own output. If ``keys`` includes all
    partition columns, every partition in ``updates`` is rewritten. Otherwise only partitions with
    superseded rows are rewritten: new keys are appended, and no-op updates write no rows.
    """
    if table.has_batch(batch_id):
        return
    partition_by = table.manifest.partition_by
    old_folders = table.manifest.folders
    if old_folders and not set(partition_by) <= set(keys):
        output_df, old_folders = _plan_upsert(
            table, materialize(combine(updates)), keys, combine
        )
    else:
        if old_folders and partition_by:
            updates = materialize(combine(updates))
            old_folders = _find_partition_folders(table, updates)
        # Build the plan on the table's session so that adaptive query execution (AQE) sizes the
        # output files. AQE is disabled in a stateful streaming query's session.
        existing_df = (
            table.read(old_folders)
            if old_folders
            else create_empty_df(table.spark, updates.schema)
        )
        output_df = combine(existing_df.unionByName(updates))
    sort_columns = [column(name) for name in dict.fromkeys([*partition_by, *keys])]
    sorted_df = (
        output_df.sortWithinPartitions(*sort_columns) if sort_columns else output_df
    )
    table.commit(output_df.schema, table.stage(sorted_df), old_folders, batch_id)


def _plan_upsert(
    table: VersionedTable, updates: DataFrame, keys: Sequence[str], combine: Combine
) -> tuple[DataFrame, list[str]]:
    """Return the rows to write and the data folders that they replace."""
    # Files are sorted by key, so this filter skips files outside the updates' key range.
    first_key = column(keys[0])
    min_key, max_key = updates.agg(F.min(first_key), F.max(first_key)).first()
    target_df = table.read()
    if isinstance(min_key, (str, int)):
        target_df = target_df.filter(
            first_key.isNull() | first_key.between(min_key, max_key)
        )
    matched_df = materialize(_join_on_keys(target_df, updates, keys, "left_semi"))
    merged_df = combine(matched_df.unionByName(updates)).select(
        *map(column, matched_df.columns)
    )
    changed_df = materialize(merged_df.exceptAll(matched_df))
    old_folders = _find_partition_folders(
        table, _join_on_keys(matched_df, changed_df, keys, "left_semi")
    )
    output_df = _join_on_keys(
        table.read(old_folders), changed_df, keys, "left_anti"
    ).unionByName(changed_df)
    return output_df.hint("rebalance", *table.manifest.partition_by), old_folders


def _join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys``, wrapped in a struct to make the comparison null-safe."""
    join_key = F.struct(*map(column, keys))
    right_keys_df = broadcast_if_small(right.select(join_key.alias("_wanted")))
    return left.join(right_keys_df, join_key == F.col("_wanted"), how)


def _find_partition_folders(table: VersionedTable, df: DataFrame) -> list[str]:
    values_df = df.select(
        *(column(name).cast("string") for name in table.manifest.partition_by)
    )
    return table.folders_of(
        set(map(tuple, collect_metadata(values_df.distinct(), "partitions")))
    )
