"""A Parquet table whose partitions can be replaced atomically, for upserts and rewrites.

Each write goes to its own folder and becomes visible only when a new manifest lists it. A job that
fails before committing leaves the table unchanged, and readers of earlier versions are unaffected.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterable, Sequence
from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakewarden.functions.columns import column
from lakewarden.operators.sizing import create_empty_df
from lakewarden.sources.manifest import Manifest, widened
from lakewarden.sources.storage import Location

VERSIONED = "versioned"

Partition = tuple[str | None, ...]
"""The values of a table's partition columns, as strings."""

# Partition discovery reads this directory level as a column, so it must not match a table column.
_WRITE = "lakewarden_write"
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def partition_of(folder: str) -> Partition:
    """Parse the partition values from a data folder path such as ``<write>/year=2024/month=3``."""
    values = (unquote(segment.partition("=")[2]) for segment in folder.split("/")[1:])
    return tuple(None if value == _NULL_PARTITION_VALUE else value for value in values)


class VersionedTable:
    """A snapshot of the table at ``path`` that advances with each commit made by this instance.

    ``partition_by`` applies only when the table does not exist yet. If another writer commits
    first, a commit raises ``FileExistsError`` and leaves the table unchanged.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self._root = Location(spark, path)
        self._data = self._root / "_data"
        empty_manifest = Manifest(
            VERSIONED, StructType(), list(partition_by), version=-1
        )
        self.manifest = Manifest.load(self._root) or empty_manifest
        has_untracked_data = self.manifest is empty_manifest and self._root.has_data()
        if self.manifest.format != VERSIONED or has_untracked_data:
            raise ValueError(f"{path} is not a versioned table")

    def read(self, folders: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given data folders."""
        schema = self.manifest.schema
        folders = self.manifest.folders if folders is None else folders
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self._data.path)
        df = reader.parquet(*(f"{self._data.path}/{folder}" for folder in folders))
        return df.select(*map(column, schema.names))

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether this micro-batch of the table's stream has already been committed."""
        last_batch_id = self.manifest.last_batch
        return (
            batch_id is not None
            and last_batch_id is not None
            and batch_id <= last_batch_id
        )

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows, adding new columns to the schema. Replaying a ``batch_id`` is a no-op."""
        if not self.has_batch(batch_id):
            self.commit(df.schema, added=self.stage(df), batch_id=batch_id)

    def replace_partitions(
        self, df: DataFrame, also: Iterable[Sequence[object]] = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` and clear any others listed in ``also``."""
        added = self.stage(df)
        partitions = {
            *map(partition_of, added),
            *(tuple(map(str, values)) for values in also),
        }
        self.commit(df.schema, added, removed=self.folders_of(partitions))

    def partitions(self) -> set[Partition]:
        """Return the non-empty partitions."""
        return set(map(partition_of, self.manifest.folders))

    def folders_of(self, partitions: Collection[Partition]) -> list[str]:
        """Return the current data folders for the given partitions."""
        return [
            folder
            for folder in self.manifest.folders
            if partition_of(folder) in partitions
        ]

    def unused_folders(self) -> list[str]:
        """Return paths not referenced by this version, for later cleanup by a retention policy."""
        referenced = set(self.manifest.folders)
        all_folders = self._data.glob(
            f"{_WRITE}=*" + "/*=*" * len(self.manifest.partition_by)
        )
        return [
            f"{self._data.path}/{folder}"
            for folder in all_folders
            if folder not in referenced
        ]

    def stage(self, df: DataFrame) -> list[str]:
        """Write ``df`` and return its data folders, which readers do not see until committed."""
        write_dir = f"{_WRITE}=w{uuid.uuid4().hex}"
        partition_by = self.manifest.partition_by
        df.write.partitionBy(*partition_by).parquet(f"{self._data.path}/{write_dir}")
        return self._data.glob(write_dir + "/*=*" * len(partition_by))

    def commit(
        self,
        schema: StructType,
        added: Sequence[str],
        removed: Collection[str] = (),
        batch_id: int | None = None,
    ) -> None:
        """Atomically commit a new version that adds and removes the given data folders."""
        current = self.manifest
        next_manifest = replace(
            current,
            version=current.version + 1,
            schema=widened(current.schema, schema),
            folders=[*sorted(set(current.folders).difference(removed)), *added],
            last_batch=current.last_batch if batch_id is None else batch_id,
        )
        next_manifest.save(self._root)
        self.manifest = next_manifest
