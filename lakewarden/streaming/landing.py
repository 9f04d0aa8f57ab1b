"""Ingest the record stream into the raw zone, with payloads decoded but otherwise unmodified."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.functions.dates import IngestDate, with_ingest_date
from lakewarden.operators.payloads import decode_payload
from lakewarden.sources.raw_zone import RAW_PARTITIONS, read_raw, tag_feed
from lakewarden.sources.record_stream import read_record_stream
from lakewarden.sources.tables import Options
from lakewarden.streaming.sinks import append_stream


def write_raw(
    stream: DataFrame, path: str, checkpoint: str, trigger: str | None = None
) -> DataFrame:
    """Append JSON files partitioned by feed, year, month and day. A zone supports one writer."""
    append_stream(stream, path, checkpoint, "json", RAW_PARTITIONS, trigger)
    return read_raw(stream.sparkSession, path)


def ingest_raw(
    stream: DataFrame,
    feed: str | None,
    target: str,
    checkpoint: str,
    date: IngestDate = None,
    keep: Sequence[str] = (),
    trigger: str | None = None,
) -> DataFrame:
    """Ingest records by processing date, without a shuffle, and return the zone's contents.

    Args:
        feed: The feed to select from the stream. Records with a null feed are also assigned to it.
            If None, every feed is written to its own partition.
        keep: Envelope columns to store alongside the payload.
    """
    if feed is not None:
        if "feed" in stream.columns:
            stream = stream.filter(F.col("feed").isNull() | (F.col("feed") == feed))
        stream = tag_feed(stream, feed)
    decoded_df = decode_payload(
        with_ingest_date(stream, date), keep=[*RAW_PARTITIONS, *keep]
    )
    return write_raw(decoded_df, target, checkpoint, trigger)


def land_stream(
    spark: SparkSession,
    source: str | None,
    feed: str | None,
    target: str,
    checkpoint: str,
    date: IngestDate = None,
    *,
    format: str = "parquet",
    options: Options = None,
    trigger: str | None = None,
) -> DataFrame:
    """Read a stream of any format from its earliest record and run :func:`ingest_raw` on it."""
    stream = read_record_stream(spark, source, format, **options or {})
    return ingest_raw(stream, feed, target, checkpoint, date, trigger=trigger)


def ingest_by_send_date(
    stream: DataFrame, target: str, checkpoint: str, trigger: str | None = None
) -> DataFrame:
    """Ingest all feeds, partitioning records by send date regardless of how late they arrive."""
    sent_date = F.col("sent_at").cast("date")
    return ingest_raw(
        stream, None, target, checkpoint, sent_date, ["sequence_no"], trigger
    )
