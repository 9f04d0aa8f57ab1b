"""Publish files and tables to the record stream."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.operators.payloads import row_as_json
from lakewarden.operators.records import partition_key, with_partition_key
from lakewarden.sources.feeds import (
    MARKER_FILE_PATTERNS,
    extract_feed_name,
    file_payloads,
    small_file_settings,
    infer_format_from_glob,
    scan_files,
)
from lakewarden.sources.record_stream import publish_records, read_records
from lakewarden.sources.tables import Options
from lakewarden.streaming.sinks import for_each_batch, bind_checkpoint


def publish_feed(
    spark: SparkSession,
    path: str,
    target: str,
    sent_at: dt.datetime | None = None,
    *,
    feed: str | None = None,
    ignore: Sequence[str] = MARKER_FILE_PATTERNS,
    format: str = "parquet",
    options: Options = None,
) -> DataFrame:
    """Publish a file or directory with random partition keys and return all stream records.

    CSV rows are serialized as JSON objects with string values. Other lines are sent unchanged.

    Args:
        feed: Feed name for all files. If omitted, ``path`` is treated as the drop directory and
            each file's feed name is taken from its top-level subdirectory.
        ignore: Glob patterns for hidden, non-data names; see :func:`scan_files`.
        format: Storage format of the stream, configured by ``options``.
    """
    records_df = _build_file_records(scan_files(spark, path, ignore=ignore), feed)
    publish_records(records_df, target, format, sent_at=sent_at, **options or {})
    return read_records(spark, target, format, **options or {})


def publish_new_files(
    spark: SparkSession,
    source_dir: str,
    target: str,
    checkpoint: str,
    sent_at: dt.datetime | None = None,
    *,
    feed: str | None = None,
    name_pattern: str = "*",
    ignore: Sequence[str] = MARKER_FILE_PATTERNS,
    format: str = "parquet",
    options: Options = None,
) -> DataFrame:
    """Incrementally publish new files that match ``name_pattern``; see :func:`publish_feed`.

    The checkpoint tracks published files across runs. Delivery names include the batch ID, so a
    failure between publishing and committing the checkpoint does not create duplicates.
    """
    publisher_id = bind_checkpoint(spark, [], checkpoint)
    # Filters cannot prune files in a micro-batch, so each candidate format scans all of them.
    file_format = infer_format_from_glob(name_pattern)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        records_df = _build_file_records(batch_df, feed, file_format)
        delivery = f"{publisher_id}-{batch_id}"
        publish_records(records_df, target, format, delivery, sent_at, **options or {})

    new_files_df = scan_files(
        spark, source_dir, name_pattern, streaming=True, ignore=ignore
    )
    with small_file_settings(spark):
        for_each_batch(new_files_df, publish_batch, [], checkpoint)
    return read_records(spark, target, format, **options or {})


def publish_table(
    df: DataFrame,
    target: str,
    key_columns: Sequence[str] = (),
    *,
    feed: str | None = None,
    delivery: str | None = None,
    format: str = "parquet",
    options: Options = None,
) -> DataFrame:
    """Publish each row as a JSON record of ``feed`` without a shuffle; return all stream records.

    Partition keys are derived from ``key_columns``, or are random if none are given. Passing a
    ``delivery`` name makes publishing idempotent.
    """
    records_df = df.select(
        partition_key(key_columns).alias("partition_key"),
        row_as_json(df).alias("data"),
        F.lit(feed).alias("feed"),
    )
    publish_records(records_df, target, format, delivery, **options or {})
    return read_records(df.sparkSession, target, format, **options or {})


def _build_file_records(
    files_df: DataFrame, feed: str | None, file_format: str | None = None
) -> DataFrame:
    feed_name = F.lit(feed) if feed else extract_feed_name(F.col("source"))
    return with_partition_key(file_payloads(files_df, file_format)).withColumn(
        "feed", feed_name
    )
