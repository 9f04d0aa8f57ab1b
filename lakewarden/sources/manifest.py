"""The manifest stored in every table that this library writes.

It lets a table be read without schema inference, even when it is empty or has gained columns, and
lets a restarted job recover its original schema. Manifests are versioned; the highest is current.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql.types import StructType

from lakewarden.functions.schemas import is_type_compatible, merge_schemas
from lakewarden.sources.storage import Location

_FOLDER = "_manifests"


@dataclass(frozen=True)
class Manifest:
    """A table's format and schema and, for a versioned table, its current data folders."""

    format: str
    schema: StructType
    partition_by: list[str] = field(default_factory=list)
    version: int = 0
    folders: list[str] = field(default_factory=list)
    last_batch: int | None = None

    @classmethod
    def load(cls, table: Location) -> Manifest | None:
        """Load the table's latest manifest, or return None if it has none."""
        manifest_dir = table / _FOLDER
        file_name = manifest_dir.last_name("[0-9]*.json")
        if file_name is None:
            return None
        values = json.loads((manifest_dir / file_name).read_text())
        return cls(**{**values, "schema": StructType.fromJson(values["schema"])})

    def save(self, table: Location) -> None:
        """Write this version. Raises ``FileExistsError`` if another writer committed it first."""
        text = json.dumps({**vars(self), "schema": self.schema.jsonValue()})
        (table / f"{_FOLDER}/{self.version:012d}.json").create(text)


def widened(stored: StructType, incoming: StructType) -> StructType:
    """Merge new columns and fields from ``incoming`` into ``stored``, rejecting type changes."""
    schema = merge_schemas(stored, incoming)
    for f in incoming:
        merged_type = schema[f.name].dataType
        if not is_type_compatible(merged_type, f.dataType):
            stored_type = merged_type.simpleString()
            incoming_type = f.dataType.simpleString()
            raise ValueError(
                f"column {f.name} is stored as {stored_type}, not {incoming_type}"
            )
    return schema


def register_schema(table: Location, incoming: Manifest) -> None:
    """Create the manifest for a new table, or evolve an existing schema, before an append."""
    stored = Manifest.load(table)
    if stored is None:
        incoming.save(table)
        return
    if (stored.format, stored.partition_by) != (incoming.format, incoming.partition_by):
        raise ValueError(
            f"{table.path} is {stored.format}, partitioned by {stored.partition_by}"
        )
    schema = widened(stored.schema, incoming.schema)
    if schema != stored.schema:
        Manifest(stored.format, schema, stored.partition_by, stored.version + 1).save(
            table
        )
