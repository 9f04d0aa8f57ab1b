"""Incrementally promote a feed from the raw zone to a bronze table."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import suppress
from dataclasses import replace
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakewarden.functions.dates import DATE_PARTS, IngestDate, with_ingest_date
from lakewarden.functions.schemas import merge_schemas
from lakewarden.operators.bronze import bronze_rows, with_rejection_reason
from lakewarden.operators.payload_schema import (
    NoPayloadSchemaError,
    infer_payload_schema,
)
from lakewarden.operators.payloads import MEMBERS_COLUMN, get_payload_schema
from lakewarden.operators.sizing import collect_metadata, create_empty_df
from lakewarden.session import run_concurrently
from lakewarden.sources.manifest import Manifest
from lakewarden.sources.raw_zone import read_raw, select_feed, stream_raw
from lakewarden.sources.storage import Location
from lakewarden.sources.tables import Options, read_table, stored_schema
from lakewarden.sources.versioned import VersionedTable
from lakewarden.streaming.sinks import append_stream, for_each_batch

Inference = Callable[[DataFrame], StructType]
PayloadSchema = StructType | Inference
"""An explicit schema, or a function that infers one from a feed's raw rows."""

UNPARSED_COLUMN = "unparsed_data"


def feed_folder(root: str, feed: str) -> str:
    """Return the path of a feed's table or checkpoint under the shared ``root``."""
    return f"{root}/feed={quote(feed, safe='')}"


def write_bronze(
    stream_df: DataFrame,
    path: str,
    checkpoint: str,
    format: str = "parquet",
    trigger: str | None = None,
    options: Options = None,
) -> DataFrame:
    """Append a stream to a columnar table partitioned by year, month and day."""
    return append_stream(
        stream_df, path, checkpoint, format, DATE_PARTS, trigger, options
    )


def promote_bronze(
    spark: SparkSession,
    raw_zone: str,
    feed: str,
    target: str,
    checkpoint: str,
    date: IngestDate = None,
    *,
    schema: PayloadSchema = infer_payload_schema,
    corrupt_column: str | None = None,
    format: str = "parquet",
    options: Options = None,
    trigger: str | None = None,
    read_options: Options = None,
) -> DataFrame:
    """Parse and flatten a feed's new raw files without a shuffle, and return the bronze table.

    An inferred schema is pinned to the table, so restarts parse exactly as the first run did and
    fields added later are dropped. Use :func:`promote_widening` for schema evolution.
    """
    payload_schema = _resolve_schema(spark, raw_zone, feed, target, schema)
    raw_df = select_feed(stream_raw(spark, raw_zone, **(read_options or {})), feed)
    bronze_df = bronze_rows(raw_df, payload_schema, date, corrupt_column)
    return write_bronze(bronze_df, target, checkpoint, format, trigger, options)


def promote_widening(
    spark: SparkSession,
    raw_zone: str,
    feed: str,
    target: str,
    checkpoint: str,
    date: IngestDate = None,
    *,
    schema: Inference = infer_payload_schema,
    format: str = "parquet",
    options: Options = None,
    read_options: Options = None,
) -> DataFrame:
    """Promote a feed's new raw files with lossless schema evolution, and return the bronze table.

    Each run infers a schema from the new files only and adds any new fields, including nested ones,
    without rewriting the table. Existing types never change. A payload that fails to parse, or has
    a value that does not fit the schema, is also stored in full in ``unparsed_data``.
    """
    raw_df = select_feed(stream_raw(spark, raw_zone, **(read_options or {})), feed)
    payload_schema = _infer_schema_incrementally(
        raw_df, target, f"{checkpoint}/payload-schema", schema
    )
    bronze_df = bronze_rows(
        raw_df, payload_schema, date, UNPARSED_COLUMN, lossless=True
    )
    return write_bronze(bronze_df, target, checkpoint, format, options=options)


def promote_with_quarantine(
    spark: SparkSession,
    raw_zone: str,
    feed: str,
    target: str,
    quarantine: str,
    checkpoint: str,
    date: IngestDate = None,
    *,
    id_field: str,
    schema: PayloadSchema = infer_payload_schema,
    trigger: str | None = None,
    read_options: Options = None,
) -> tuple[DataFrame, DataFrame]:
    """Promote valid payloads, quarantine the rest with a rejection reason, and return both tables.

    Each batch is parsed once for both outputs. Each table tracks its last committed batch, so a
    restart between the two writes completes the second without repeating the first.
    """
    payload_schema = _resolve_schema(spark, raw_zone, feed, target, schema)

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_rejected = F.col("reason").isNotNull()
        checked_df = with_rejection_reason(batch_df, id_field)
        # Keep the raw payload only for rejected rows; valid rows need just the parsed form.
        checked_df = checked_df.withColumn(
            "data", F.when(is_rejected, F.col("data"))
        ).persist()
        try:
            valid_df = checked_df.filter(~is_rejected).drop("reason")
            rejected_df = checked_df.filter(is_rejected).drop(MEMBERS_COLUMN)
            for path, output_df in (
                (target, bronze_rows(valid_df, payload_schema, date)),
                (quarantine, with_ingest_date(rejected_df, date)),
            ):
                VersionedTable(spark, path, DATE_PARTS).append(output_df, batch_id)
        finally:
            checked_df.unpersist()

    raw_df = select_feed(stream_raw(spark, raw_zone, **(read_options or {})), feed)
    for_each_batch(raw_df, route_batch, [target, quarantine], checkpoint, trigger)
    return read_table(spark, target), read_table(spark, quarantine)


def promote_all_feeds(
    spark: SparkSession,
    raw_zone: str,
    bronze_root: str,
    checkpoint_root: str,
    date: IngestDate = None,
    *,
    maps: Mapping[str, list[str]] | None = None,
    format: str = "parquet",
    options: Options = None,
    read_options: Options = None,
) -> dict[str, DataFrame]:
    """Run :func:`promote_widening` for every feed, writing each to its own table.

    ``maps`` lists, per feed, the paths of objects keyed by ID. If one feed fails, the others finish
    before the error is raised. Payloads of a plain-text feed are stored in ``unparsed_data``.
    """
    feed_rows = collect_metadata(
        read_raw(spark, raw_zone).select("feed").distinct(), "feeds"
    )
    feeds = sorted(feed for (feed,) in feed_rows)
    jobs = [
        partial(
            promote_widening,
            spark,
            raw_zone,
            feed,
            feed_folder(bronze_root, feed),
            feed_folder(checkpoint_root, feed),
            date,
            schema=partial(
                infer_payload_schema, allow_empty=True, maps=(maps or {}).get(feed, ())
            ),
            format=format,
            options=options,
            read_options=read_options,
        )
        for feed in feeds
    ]
    return dict(zip(feeds, run_concurrently(spark, jobs)))


def _resolve_schema(
    spark: SparkSession, raw_zone: str, feed: str, target: str, schema: PayloadSchema
) -> StructType:
    if isinstance(schema, StructType):
        return schema
    table_schema = stored_schema(spark, target)
    return (
        get_payload_schema(table_schema)
        if table_schema
        else schema(select_feed(read_raw(spark, raw_zone), feed))
    )


def _infer_schema_incrementally(
    raw_df: DataFrame, target: str, checkpoint: str, infer_schema: Inference
) -> StructType:
    """Infer the schema with a second stream that stores the merged schema in its checkpoint."""
    spark = raw_df.sparkSession
    checkpoint_dir = Location(spark, checkpoint)
    initial_manifest = Manifest(
        "payload", get_payload_schema(stored_schema(spark, target) or StructType())
    )

    def update_schema(batch_df: DataFrame, _: int) -> None:
        manifest = Manifest.load(checkpoint_dir) or initial_manifest
        with suppress(NoPayloadSchemaError):
            merged_schema = merge_schemas(manifest.schema, infer_schema(batch_df))
            if merged_schema != manifest.schema:
                replace(
                    manifest, schema=merged_schema, version=manifest.version + 1
                ).save(checkpoint_dir)

    for_each_batch(raw_df, update_schema, [], checkpoint)
    # If no fields have been seen yet, let the inference function decide whether that is an error.
    return (Manifest.load(checkpoint_dir) or initial_manifest).schema or infer_schema(
        create_empty_df(spark, raw_df.schema)
    )
