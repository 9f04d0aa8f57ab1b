"""Streaming table sinks with exactly-once semantics across restarts.

All functions here block. By default they return once the available input has been processed, which
suits scheduled jobs. With a ``trigger`` such as ``"1 minute"`` they run until stopped.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from lakewarden.operators.sizing import create_empty_df
from lakewarden.session import default_settings
from lakewarden.sources.manifest import Manifest, register_schema
from lakewarden.sources.storage import Location
from lakewarden.sources.tables import (
    COMMIT_LOG,
    FILE_FORMATS,
    Options,
    listing_settings,
    read_table,
)
from lakewarden.sources.upserts import upsert
from lakewarden.sources.versioned import VERSIONED, VersionedTable

_WRITER_FILE = "_writer"
# Use RocksDB because state that never expires can outgrow the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class CheckpointMismatch(ValueError):
    """Raised when a checkpoint does not belong to the target table."""


def append_stream(
    stream_df: DataFrame,
    path: str,
    checkpoint: str,
    format: str = "parquet",
    partition_by: Sequence[str] = (),
    trigger: str | None = None,
    options: Options = None,
) -> DataFrame:
    """Append a stream to the table at ``path`` and return the table.

    ``format`` and ``options`` are the standard streaming sink settings. Use the ``versioned``
    format for a table that also needs in-place backfills or compaction.
    """
    spark = stream_df.sparkSession
    if format == VERSIONED:

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            table = VersionedTable(spark, path, partition_by)
            if table.has_batch(batch_id):
                _consume(batch_df)
            table.append(batch_df, batch_id)

        for_each_batch(stream_df, append_batch, [path], checkpoint, trigger)
    else:
        table_dir = Location(spark, path)
        has_commit_log = (table_dir / COMMIT_LOG).exists()
        if format in FILE_FORMATS and not has_commit_log and table_dir.has_data():
            raise ValueError(
                f"{path} holds files that a stream's commit log would hide"
            )
        bind_checkpoint(spark, [path], checkpoint)
        register_schema(
            table_dir, Manifest(format, stream_df.schema, list(partition_by))
        )
        writer = (
            stream_df.writeStream.format(format)
            .partitionBy(*partition_by)
            .option("path", path)
        )
        _run_query(spark, writer.options(**options or {}), checkpoint, trigger)
    return read_table(spark, path)


def upsert_stream(
    stream_df: DataFrame,
    path: str,
    checkpoint: str,
    *,
    summarise: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
    partition_by: Sequence[str] = (),
    trigger: str | None = None,
) -> DataFrame:
    """Upsert a stream into a versioned table and return the table.

    ``summarise`` transforms a micro-batch into table rows, and ``combine`` merges those with the
    existing rows into one row per key. There is no watermark, so late records are never dropped.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = VersionedTable(stream_df.sparkSession, path, partition_by)
        if table.has_batch(batch_id):
            _consume(batch_df)
        else:
            upsert(table, summarise(batch_df), keys, combine, batch_id)

    for_each_batch(stream_df, upsert_batch, [path], checkpoint, trigger)
    return read_table(stream_df.sparkSession, path)


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    targets: Sequence[str],
    checkpoint: str,
    trigger: str | None = None,
) -> None:
    """Call ``process_batch`` on each micro-batch; its writes to ``targets`` must be idempotent.

    If the stream has never had a record, an empty batch with ID -1 is passed to create the targets.
    """
    spark = stream_df.sparkSession
    bind_checkpoint(spark, targets, checkpoint)
    _run_query(
        spark, stream_df.writeStream.foreachBatch(process_batch), checkpoint, trigger
    )
    if not _has_started(Location(spark, checkpoint)):
        process_batch(create_empty_df(spark, stream_df.schema), -1)


def bind_checkpoint(
    spark: SparkSession, targets: Sequence[str], checkpoint: str
) -> str:
    """Bind a checkpoint to its target tables on first use, and reject any other pairing later.

    Sinks identify committed batches by batch ID. With a new checkpoint, an existing table would
    silently skip the first batches; with an existing checkpoint, a new table would miss all earlier
    records. Returns the checkpoint's writer ID.
    """
    checkpoint_dir = Location(spark, checkpoint)
    writer_id = (checkpoint_dir / _WRITER_FILE).read_text()
    unbound_dirs = []
    for target in targets:
        table_dir = Location(spark, target)
        table_writer_id = (table_dir / _WRITER_FILE).read_text()
        is_unbound = table_writer_id is None and not (table_dir / COMMIT_LOG).exists()
        if is_unbound and not _has_started(checkpoint_dir):
            unbound_dirs.append(table_dir)
        elif table_writer_id is None or table_writer_id != writer_id:
            raise CheckpointMismatch(
                f"checkpoint {checkpoint} does not belong to {target}"
            )
    if writer_id is None:
        writer_id = uuid.uuid4().hex
        (checkpoint_dir / _WRITER_FILE).create(writer_id)
    for table_dir in unbound_dirs:
        (table_dir / _WRITER_FILE).create(writer_id)
    return writer_id


def _has_started(checkpoint: Location) -> bool:
    return (checkpoint / "offsets").last_name("[0-9]*") is not None


def _consume(batch_df: DataFrame) -> None:
    """Run an already committed batch through the no-op sink so the streaming state catches up."""
    batch_df.write.format("noop").mode("append").save()


def _run_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, trigger: str | None
) -> None:
    trigger_options = {"processingTime": trigger} if trigger else {"availableNow": True}
    # The file source re-lists each batch's files, by default with one task per file.
    with default_settings(
        spark, {**_ROCKSDB_STATE_SETTINGS, **listing_settings(spark)}
    ):
        query = (
            writer.option("checkpointLocation", checkpoint)
            .trigger(**trigger_options)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
