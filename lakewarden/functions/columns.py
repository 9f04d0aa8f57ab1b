"""Helpers for building expressions over tables whose columns are not known in advance."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)


def quote_identifier(*path: str) -> str:
    """Quote a column name or nested field path so that dots and backticks are treated literally."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in path)


def column(*path: str) -> Column:
    """Reference a column or nested struct field by its literal name."""
    return F.col(quote_identifier(*path))


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns in ``df``."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def is_scalar(data_type: DataType) -> bool:
    """Return whether the type is scalar, i.e. not an array, map, struct or variant."""
    return not isinstance(data_type, (ArrayType, MapType, StructType, VariantType))


def literal(value: Any, data_type: str) -> Column:
    """Build a literal from lists and dicts, sent to the JVM in one call regardless of size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def finite_or_null(number: Column) -> Column:
    """Cast ``number`` to double, replacing NaN and infinite values with null."""
    value = number.cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def sketch_hash(value: Column) -> Column:
    """Compute a 64-bit hash for distinct-count sketches, which accept few types and skip ``""``.

    Nulls are preserved. All NaN values share a hash, as do 0.0 and -0.0.
    """
    return F.when(value.isNotNull(), F.xxhash64(value))


def digest(value: Column) -> Column:
    """Compute a 32-byte SHA-256 digest to replace long text in shuffles and streaming state."""
    return F.unhex(F.sha2(value, 256))


def byte_length(value: Column | str) -> Column:
    """Return the length in bytes as a bigint, or 0 for null."""
    return F.coalesce(F.octet_length(value), F.lit(0)).cast("bigint")
