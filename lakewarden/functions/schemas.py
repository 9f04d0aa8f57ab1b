"""Additive schema evolution, which keeps previously written files readable."""

from __future__ import annotations

from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType


def merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Recursively append new fields from ``incoming`` to ``existing``.

    On a type conflict, the existing type is kept. A nested field is skipped if its name differs
    from an existing one only in case, since Spark could not store both.
    """
    incoming_types = {f.name: f.dataType for f in incoming}
    merged_fields = [
        StructField(
            f.name,
            _merge_types(f.dataType, incoming_types.pop(f.name, None)),
            f.nullable,
            f.metadata,
        )
        for f in existing
    ]
    return StructType(
        [*merged_fields, *(f for f in incoming if f.name in incoming_types)]
    )


def is_type_compatible(stored: DataType, incoming: DataType) -> bool:
    """Return whether values of type ``incoming`` can be read as ``stored`` without data loss."""
    match stored, incoming:
        case StructType(), StructType():
            stored_types = {f.name: f.dataType for f in stored}
            return all(
                f.name in stored_types
                and is_type_compatible(stored_types[f.name], f.dataType)
                for f in incoming
            )
        case ArrayType(), ArrayType():
            return is_type_compatible(stored.elementType, incoming.elementType)
        case MapType(), MapType():
            return stored.keyType == incoming.keyType and is_type_compatible(
                stored.valueType, incoming.valueType
            )
    return stored == incoming


def _merge_types(existing: DataType, incoming: DataType | None) -> DataType:
    match existing, incoming:
        case StructType(), StructType():
            canonical_names = {name.lower(): name for name in existing.names}
            valid_fields = [
                f
                for f in incoming
                if canonical_names.get(f.name.lower(), f.name) == f.name
            ]
            return merge_schemas(existing, StructType(valid_fields))
        case ArrayType(), ArrayType():
            return ArrayType(
                _merge_types(existing.elementType, incoming.elementType),
                existing.containsNull,
            )
        case MapType(), MapType():
            value_type = _merge_types(existing.valueType, incoming.valueType)
            return MapType(existing.keyType, value_type, existing.valueContainsNull)
    return existing
