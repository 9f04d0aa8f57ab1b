"""Readers for the raw zone: unmodified payloads in JSON, partitioned by feed, year, month and day.

The zone is always read from its root, because only there does Spark use the commit log to exclude
files from uncommitted batches. Filters on feed and date still benefit from partition pruning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakewarden.functions.columns import column
from lakewarden.functions.dates import DATE_PARTS, ingest_date
from lakewarden.operators.payloads import classify_payloads, content_aggregates
from lakewarden.sources.storage import Location
from lakewarden.sources.tables import file_stream_options, stored_schema

RAW_PARTITIONS = ("feed", *DATE_PARTS)
RECOVERED_SUBPATH = "_recovered/records"
"""Subpath for records that a recovery job lands and promotes itself. Not visible to streams."""


def tag_feed(df: DataFrame, feed: str) -> DataFrame:
    """Set the ``feed`` column to the given feed on every row."""
    return df.withColumn("feed", F.lit(feed))


def select_feed(df: DataFrame, feed: str) -> DataFrame:
    """Filter to rows whose feed exactly matches ``feed``."""
    return df.filter(F.col("feed") == feed)


def select_dates(df: DataFrame, start_date: dt.date, end_date: dt.date) -> DataFrame:
    """Filter to rows with an ingest date between ``start_date`` and ``end_date``, inclusive."""
    return df.filter(
        ingest_date().between(start_date.isoformat(), end_date.isoformat())
    )


def raw_schema(spark: SparkSession, path: str) -> StructType:
    """Return the zone's stored schema, or infer it if the zone was written by another tool."""
    return stored_schema(spark, path) or spark.read.json(path).schema


def read_raw(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Batch-read the zone, including recovered records, with feed and date partition columns."""
    reader = spark.read.schema(schema or raw_schema(spark, path))
    df = _normalize_partition_columns(reader.json(path))
    recovered_dir = Location(spark, path) / RECOVERED_SUBPATH
    return (
        df.union(_normalize_partition_columns(reader.json(recovered_dir.path)))
        if recovered_dir.exists()
        else df
    )


def stream_raw(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Stream the zone's files as they land. ``maxBytesPerTrigger`` sets the micro-batch size."""
    reader = spark.readStream.options(**file_stream_options(spark, options))
    return _normalize_partition_columns(
        reader.schema(schema or raw_schema(spark, path)).json(path)
    )


def raw_inventory(raw_df: DataFrame) -> DataFrame:
    """Summarize payload volume and parseability per feed and ingest date."""
    return (
        classify_payloads(raw_df)
        .groupBy(*RAW_PARTITIONS)
        .agg(*content_aggregates(), F.max("payload_bytes").alias("max_payload_bytes"))
    )


def _normalize_partition_columns(df: DataFrame) -> DataFrame:
    """Put partition columns first and restore empty feed names, which Spark reads back as null."""
    data_columns = [column(name) for name in df.columns if name not in RAW_PARTITIONS]
    return df.select(
        F.coalesce("feed", F.lit("")).alias("feed"), *DATE_PARTS, *data_columns
    )
