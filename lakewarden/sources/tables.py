"""Read, create and append to path-based tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakewarden.functions.columns import column
from lakewarden.sources.manifest import Manifest, register_schema
from lakewarden.sources.storage import Location
from lakewarden.sources.versioned import VERSIONED, VersionedTable

FILE_FORMATS = ("parquet", "orc", "json")
"""Formats stored as plain files in a directory. Other formats are delegated to their connectors."""

COMMIT_LOG = "_spark_metadata"
"""The commit log of Spark's streaming file sink. Readers ignore files that it does not list."""

Options = Mapping[str, str] | None
"""Options for a Spark reader or writer."""

_SPLITS_PER_CORE = 8


def read_table(
    spark: SparkSession, path: str, format: str = "parquet", options: Options = None
) -> DataFrame:
    """Read the table at ``path``. ``format`` is needed only for tables written by other tools."""
    manifest = Manifest.load(Location(spark, path))
    reader = spark.read.options(**options or {})
    if manifest is None:
        return reader.format(format).load(path)
    if manifest.format == VERSIONED:
        return VersionedTable(spark, path).read()
    if manifest.format in FILE_FORMATS:
        reader = reader.schema(manifest.schema)
    return (
        reader.format(manifest.format)
        .load(path)
        .select(*map(column, manifest.schema.names))
    )


def stored_schema(spark: SparkSession, path: str) -> StructType | None:
    """Return the schema from the table's manifest, or None if ``path`` has no manifest."""
    manifest = Manifest.load(Location(spark, path))
    return manifest.schema if manifest else None


def create_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), format: str = "parquet"
) -> DataFrame:
    """Write a new table and return its contents. Fails if ``path`` exists."""
    df.write.format(format).partitionBy(*partition_by).save(path)
    Manifest(format, df.schema, list(partition_by)).save(
        Location(df.sparkSession, path)
    )
    return read_table(df.sparkSession, path)


def append_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), format: str = "parquet"
) -> None:
    """Append rows to a file-based table, creating it or adding fields to its schema as needed."""
    table = Location(df.sparkSession, path)
    if (table / COMMIT_LOG).exists():
        raise ValueError(
            f"{path} belongs to a stream, whose commit log would hide these rows"
        )
    register_schema(table, Manifest(format, df.schema, list(partition_by)))
    df.write.format(format).mode("append").partitionBy(*partition_by).save(path)


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings that limit file listing to a few tasks per core, not one per path."""
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)}


def file_stream_options(spark: SparkSession, options: Options = None) -> dict[str, str]:
    """Return ``options`` with defaults that make a stream read every file in bounded micro-batches.

    Otherwise Spark skips files with a timestamp over a week older than the newest, which can affect
    restored or copied files, and processes a backlog as one batch that reruns in full on failure.
    """
    defaults = {"maxFileAge": "36500d"}
    if "maxfilespertrigger" not in map(str.lower, options or ()):
        split_bytes = (
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        num_splits = _SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
        defaults["maxBytesPerTrigger"] = str(num_splits * split_bytes)
    return {**defaults, **(options or {})}
