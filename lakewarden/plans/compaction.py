"""Small-file compaction for tables with frequent appends."""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.functions.columns import column
from lakewarden.operators.sizing import collect_metadata, create_metadata_df
from lakewarden.sources.manifest import Manifest
from lakewarden.sources.storage import Location
from lakewarden.sources.tables import create_table, read_table
from lakewarden.sources.versioned import VERSIONED, Partition, VersionedTable

TARGET_FILE_BYTES = 128 * 1024 * 1024


class CompactionFailed(RuntimeError):
    """Raised when row counts differ between the compacted files and the originals."""


@dataclass(frozen=True)
class _PartitionStats:
    rows: int
    files: int
    bytes: int


Inventory = dict[Partition, _PartitionStats]


def compact_table(
    spark: SparkSession,
    path: str,
    target_bytes: int = TARGET_FILE_BYTES,
    target: str | None = None,
) -> DataFrame:
    """Compact each partition to the target file size; return its file counts before and after.

    A versioned table is compacted in place. A streaming sink table tracks its files in Spark's
    commit log, which no other job may modify, so it is written to a new table at ``target``.
    In both cases the new files are committed atomically after their row counts are validated,
    so an interrupted run leaves the table unchanged.
    """
    manifest = Manifest.load(Location(spark, path))
    if manifest is None:
        raise ValueError(f"{path} is not a table that this library wrote")
    if target is None and manifest.format != VERSIONED:
        raise ValueError(
            f"{path} is not versioned, so its compacted copy needs a target"
        )
    source_df = read_table(spark, path)
    before = _collect_partition_stats(source_df, manifest)
    file_plan = {
        p: min(math.ceil(stats.bytes / target_bytes), stats.files)
        for p, stats in before.items()
    }
    if target is None:
        file_plan = {
            p: num_files
            for p, num_files in file_plan.items()
            if num_files < before[p].files
        }
    min_files = math.ceil(
        sum(before[partition].bytes for partition in file_plan) / target_bytes
    )
    num_tasks = max(min_files, spark.sparkContext.defaultParallelism)

    def validate_row_counts(compacted_df: DataFrame) -> Inventory:
        new_stats = _collect_partition_stats(compacted_df, manifest)
        if {p: stats.rows for p, stats in new_stats.items()} != {
            p: before[p].rows for p in file_plan
        }:
            raise CompactionFailed(f"row counts changed while compacting {path}")
        return before | new_stats

    after = before
    if target is not None:
        target_dir = Location(spark, target)
        staging_dir = (
            target_dir.parent() / f"{target_dir.name}-draft-{uuid.uuid4().hex}"
        )
        format = "parquet" if manifest.format == VERSIONED else manifest.format
        repartitioned_df = (
            _repartition_by_file_plan(source_df, manifest, file_plan, num_tasks)
            if file_plan
            else source_df
        )
        after = validate_row_counts(
            create_table(
                repartitioned_df, staging_dir.path, manifest.partition_by, format
            )
        )
        staging_dir.move_to(target_dir)
    elif file_plan:
        table = VersionedTable(spark, path)
        old_folders = table.folders_of(file_plan)
        new_folders = table.stage(
            _repartition_by_file_plan(
                table.read(old_folders), manifest, file_plan, num_tasks
            )
        )
        after = validate_row_counts(table.read(new_folders))
        table.commit(manifest.schema, added=new_folders, removed=old_folders)
    return _build_compaction_report(spark, manifest, before, after)


def _build_compaction_report(
    spark: SparkSession, manifest: Manifest, before: Inventory, after: Inventory
) -> DataFrame:
    report_df = create_metadata_df(
        spark,
        [
            {
                "values": partition,
                "files_before": stats.files,
                "files_after": after[partition].files,
            }
            for partition, stats in before.items()
        ],
        "values array<string>, files_before bigint, files_after bigint",
    )
    partition_columns = [
        F.col("values")[i].cast(manifest.schema[name].dataType).alias(name)
        for i, name in enumerate(manifest.partition_by)
    ]
    return report_df.select(*partition_columns, "files_before", "files_after")


def _with_file_metadata(rows: DataFrame, manifest: Manifest) -> DataFrame:
    partition_values = F.array(
        *(column(name).cast("string") for name in manifest.partition_by)
    )
    return rows.withColumns(
        {
            "_partition": partition_values.cast("array<string>"),
            "_file": rows.metadataColumn("_metadata"),
        }
    )


def _collect_partition_stats(table: DataFrame, manifest: Manifest) -> Inventory:
    """Collect row, file and byte counts per partition without reading any data columns."""
    if manifest.format == VERSIONED and not manifest.folders:
        return {}
    df = _with_file_metadata(table, manifest)
    files_df = df.groupBy("_partition", "_file.file_path", "_file.file_size").count()
    partitions_df = files_df.groupBy("_partition").agg(
        F.sum("count"), F.count("*"), F.sum("file_size")
    )
    stats_rows = collect_metadata(partitions_df, "partitions")
    return {tuple(values): _PartitionStats(*counts) for values, *counts in stats_rows}


def _repartition_by_file_plan(
    rows: DataFrame, manifest: Manifest, file_plan: dict[Partition, int], num_tasks: int
) -> DataFrame:
    """Distribute each partition's rows evenly across its planned files, and the files across tasks.

    Large partitions are split across many tasks, while small ones share a task.
    """
    offsets = accumulate(file_plan.values(), initial=0)
    file_ranges = [
        {"_partition": partition, "_first_file": offset, "_files": num_files}
        for (partition, num_files), offset in zip(file_plan.items(), offsets)
    ]
    # Safe to broadcast: one small row per partition, and the count was checked on collection.
    range_schema = "_partition array<string>, _first_file int, _files int"
    file_ranges_df = F.broadcast(
        create_metadata_df(rows.sparkSession, file_ranges, range_schema)
    )
    file_index = F.col("_first_file") + F.pmod(
        F.hash(F.monotonically_increasing_id()), "_files"
    )
    return (
        _with_file_metadata(rows, manifest)
        .join(file_ranges_df, "_partition")
        .select(
            *map(column, manifest.schema.names), (file_index % num_tasks).alias("_task")
        )
        .repartitionById(num_tasks, "_task")
        .drop("_task")
    )
