"""Payload schema inference, profiling and drift detection.

Only well-formed JSON objects are considered. Every function reads each payload once and
aggregates by field or by shape before shuffling.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from lakewarden.functions import json_paths, strict_json
from lakewarden.functions.dates import ingest_date
from lakewarden.operators.payloads import (
    MEMBERS_COLUMN,
    explode_payload_fields,
    with_members,
)
from lakewarden.operators.sizing import collect_metadata
from lakewarden.scratch import materialize

# Wildcard path segments for any array element and any map value.
_ELEMENT, _MAP_VALUE = b"[]", b"{}"
_LEADING_ROWS = 100
_NUMBER_TYPES = ("bigint", "decimal", "double")
_SCALAR_TYPES = {
    "string": StringType(),
    "boolean": BooleanType(),
    "bigint": LongType(),
    "decimal": DecimalType(38),
    "double": DoubleType(),
}


class NoPayloadSchemaError(ValueError):
    """Raised when no payload is a JSON object with at least one field."""


def sample_payload(df: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first row, ordered by ``order_by``, whose payload is a non-empty JSON object."""
    is_usable = F.size(strict_json.parse_object(F.col("data").cast("string"))) > 0
    if not order_by:
        return df.filter(is_usable).limit(1)
    # A match is nearly always in the first few rows, so only parse all payloads as a fallback.
    head_df = materialize(df.orderBy(*order_by).limit(_LEADING_ROWS).filter(is_usable))
    return (
        (df.filter(is_usable) if head_df.isEmpty() else head_df)
        .orderBy(*order_by)
        .limit(1)
    )


def infer_payload_schema(
    df: DataFrame,
    mode: str = "all",
    order_by: Sequence[str] = (),
    as_text: bool = False,
    allow_empty: bool = False,
    maps: Sequence[str] = (),
) -> StructType:
    """Infer a fully nested schema, with fields sorted by name.

    Args:
        mode: ``all`` merges the types of every payload; ``first`` uses only :func:`sample_payload`.
        order_by: Sort columns that determine the first payload.
        as_text: Infer only the top-level names and type every field as a string, so that later
            values cannot cause a type mismatch.
        allow_empty: Return an empty schema instead of raising :class:`NoPayloadSchemaError`.
        maps: Paths, like ``/visits[]/scores``, of objects with dynamic keys, such as ids. These
            are inferred as maps rather than as structs with one field per key.
    """
    if mode not in ("all", "first"):
        raise ValueError(f"mode must be 'all' or 'first', not {mode!r}")
    payloads_df = sample_payload(df, order_by) if mode == "first" else df
    if as_text:
        schema = build_string_schema(collect_field_names(payloads_df))
    else:
        error_hint = "payload paths; declare objects that are keyed by ids as maps"
        schema = _build_schema(
            collect_metadata(_infer_path_types(payloads_df, maps), error_hint)
        )
    if not schema.fields and not allow_empty:
        raise NoPayloadSchemaError(
            "cannot infer a schema: no payload is a JSON object with a field"
        )
    return schema


def collect_field_names(df: DataFrame) -> list[str]:
    """Return the distinct top-level field names in the payloads, sorted."""
    fields_df = explode_payload_fields(df).select("field").distinct()
    return sorted(name for (name,) in collect_metadata(fields_df, "payload fields"))


def feed_fields(raw: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``feed`` and top-level payload ``field``."""
    return explode_payload_fields(raw, keep=["feed"]).select("feed", "field").distinct()


def build_string_schema(names: Iterable[str]) -> StructType:
    """Build a payload schema in which every field is a string."""
    return StructType([StructField(name, StringType()) for name in names])


def profile_field_types(raw: DataFrame) -> DataFrame:
    """Return ``merged_type`` and the present and non-null counts per feed and top-level field."""
    return (
        explode_payload_fields(raw, keep=["feed"])
        .groupBy(
            "feed", "field", strict_json.infer_value_type(F.col("token")).alias("type")
        )
        .count()
        .groupBy("feed", "field")
        .agg(
            _merged_type(F.col("type")).alias("merged_type"),
            F.sum("count").alias("present"),
            _count_where(F.col("type") != "null").alias("non_null"),
        )
    )


def profile_payload_paths(raw: DataFrame) -> DataFrame:
    """Count values, and the payloads containing them, per feed, nested path and JSON kind.

    Paths have the form ``/targets[]/gene``.
    """
    typed_paths = F.transform(
        json_paths.extract_path_values(F.col(MEMBERS_COLUMN)),
        lambda node: F.concat_ws(" ", strict_json.kind(node["token"]), node["path"]),
    )
    paths_df = _count_payload_shapes(raw, by=["feed"]).select(
        "feed", "count", typed_paths.alias("found")
    )
    # Append a deduplicated copy of each shape's typed paths to avoid a distinct count.
    exploded_df = paths_df.select(
        "feed",
        "count",
        F.size("found").alias("values"),
        F.posexplode(F.concat("found", F.array_distinct("found"))).alias(
            "place", "finding"
        ),
    )
    is_occurrence = F.col("place") < F.col("values")
    parts = F.split("finding", " ", 2)
    return (
        exploded_df.groupBy("feed", "finding")
        .agg(
            _count_where(is_occurrence).alias("occurrences"),
            _count_where(~is_occurrence).alias("payloads"),
        )
        .select(
            "feed",
            parts[1].alias("path"),
            parts[0].alias("kind"),
            "occurrences",
            "payloads",
        )
    )


def measure_frozen_schema_loss(raw: DataFrame, order_by: str) -> DataFrame:
    """Per feed and field, count the values lost by inferring the schema from the first payload.

    ``order_by`` must be unique. A feed's first payload needs no separate scan: its fields are those
    whose ``first_seen`` equals the minimum for that feed.
    """
    value_type = F.col("type")
    frozen_type = F.col("frozen_type")
    type_counts_df = materialize(
        explode_payload_fields(raw, keep=["feed", order_by])
        .groupBy(
            "feed", "field", strict_json.infer_value_type(F.col("token")).alias("type")
        )
        .agg(F.count("*").alias("count"), F.min(order_by).alias("first_seen"))
    )
    first_seen_df = type_counts_df.groupBy("feed").agg(
        F.min("first_seen").alias("first_seen")
    )
    frozen_types_df = type_counts_df.join(first_seen_df, ["feed", "first_seen"]).select(
        "feed",
        "field",
        F.when(value_type == "null", "string")
        .otherwise(value_type)
        .alias("frozen_type"),
    )
    is_compatible = frozen_type.isNotNull() & (
        (frozen_type == "string")
        | (frozen_type == value_type)
        | (frozen_type.isin("decimal", "double") & value_type.isin(*_NUMBER_TYPES))
    )
    return (
        type_counts_df.join(frozen_types_df, ["feed", "field"], "left")
        .groupBy("feed", "field", "frozen_type")
        .agg(
            _count_where(value_type != "null").alias("non_null"),
            _count_where((value_type != "null") & ~is_compatible).alias("lost"),
        )
    )


def detect_schema_drift(raw: DataFrame) -> DataFrame:
    """Return the fields that were added, removed or changed type, per feed and landing date.

    Each date is compared with the feed's most recent earlier date that has a JSON object payload.
    A field whose values are all null on a date is treated as absent on that date.
    """
    objects_df = with_members(raw).filter(F.col(MEMBERS_COLUMN).isNotNull())
    # explode_outer preserves dates that contain only empty objects.
    field_kinds_df = materialize(
        objects_df.select(
            "feed",
            ingest_date().alias("date"),
            F.explode_outer(MEMBERS_COLUMN).alias("key", "token"),
        )
        .select("feed", "date", "key", strict_json.kind(F.col("token")).alias("kind"))
        .distinct()
    )
    date_window = Window.partitionBy("feed").orderBy("date")
    dates_df = (
        field_kinds_df.select("feed", "date")
        .distinct()
        .withColumn("earlier", F.lag("date").over(date_window))
        .withColumn("later", F.lead("date").over(date_window))
    )
    # Each kind is compared twice: as "before" on the next date and as "after" on its own date.
    comparison_dates = F.array(
        "later", F.when(F.col("earlier").isNotNull(), F.col("date"))
    )
    comparisons_df = (
        field_kinds_df.filter(F.col("kind") != "null")
        .join(dates_df, ["feed", "date"])
        .select(
            "feed",
            "key",
            "kind",
            F.posexplode(comparison_dates).alias("side", "landing_date"),
        )
        .filter(F.col("landing_date").isNotNull())
    )

    def aggregate_kinds(side: int) -> Column:
        kinds = F.sort_array(
            F.collect_set(F.when(F.col("side") == side, F.col("kind")))
        )
        return F.nullif(F.array_join(kinds, ","), F.lit(""))

    before = F.col("kinds_before")
    after = F.col("kinds_after")
    change = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("retyped")
    )
    return (
        comparisons_df.groupBy(
            "feed",
            "landing_date",
            strict_json.decode_member_name(F.col("key")).alias("field"),
        )
        .agg(
            aggregate_kinds(0).alias("kinds_before"),
            aggregate_kinds(1).alias("kinds_after"),
        )
        .filter(~before.eqNullSafe(after))
        .select("feed", "landing_date", "field", change.alias("change"), before, after)
    )


def _count_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")).otherwise(0))


def _merged_type(value_type: Column) -> Column:
    """Return the values' common type, the widest type if all are numeric, or otherwise string."""
    non_null_type = F.nullif(value_type, F.lit("null"))
    # The numeric type names happen to sort from narrowest to widest, so max picks the widest.
    is_compatible = (F.min(non_null_type) == F.max(non_null_type)) | F.bool_and(
        non_null_type.isin(*_NUMBER_TYPES)
    )
    return F.when(is_compatible, F.max(non_null_type)).otherwise("string")


def _count_payload_shapes(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count and parse the distinct payload shapes, so that each is traversed only once."""
    text = F.col("data").cast("string")
    candidates_df = df.filter(strict_json.looks_like_object(text))
    return with_members(
        candidates_df.groupBy(*by, json_paths.shape(text).alias("data")).count()
    )


def _infer_path_types(df: DataFrame, maps: Sequence[str]) -> DataFrame:
    # Hex-encode field names so that they cannot be mistaken for path syntax.
    path_values = json_paths.extract_path_values(F.col(MEMBERS_COLUMN), spell=F.hex)
    path = F.col("path")
    for map_path in sorted(maps, key=len):
        encoded_path = re.sub(
            r"[^/\[\]{}]+", lambda m: m[0].encode().hex().upper(), map_path
        )
        path = F.regexp_replace(path, rf"\A(\Q{encoded_path}\E)/[0-9A-F]*", "$1{}")
    return (
        _count_payload_shapes(df, by=[])
        .select(F.inline(path_values))
        .groupBy(path.alias("path"))
        .agg(_merged_type(strict_json.infer_value_type(F.col("token"))).alias("type"))
    )


def _parse_path(path: str) -> tuple[str | bytes, ...]:
    matches = re.finditer(r"/([0-9A-F]*)|\[\]|\{\}", path)
    return tuple(
        m[0].encode() if m[1] is None else bytes.fromhex(m[1]).decode() for m in matches
    )


def _build_schema(path_rows: Iterable[Row]) -> StructType:
    types_by_path = {_parse_path(row.path): row.type for row in path_rows}
    child_names = defaultdict(list)
    for *parent, name in types_by_path:
        if isinstance(name, str):
            child_names[tuple(parent)].append(name)

    def build_struct(path: tuple) -> StructType:
        return StructType(
            [
                StructField(n, resolve_type((*path, n)))
                for n in sorted(child_names[path])
            ]
        )

    def resolve_type(path: tuple) -> DataType:
        merged_type = types_by_path.get(path)
        if merged_type == "array":
            return ArrayType(resolve_type((*path, _ELEMENT)))
        if merged_type == "struct" and (*path, _MAP_VALUE) in types_by_path:
            return MapType(StringType(), resolve_type((*path, _MAP_VALUE)))
        if merged_type == "struct" and _are_valid_field_names(child_names[path]):
            return build_struct(path)
        # Other non-scalar types, and elements of always-empty arrays, fall back to JSON strings.
        return _SCALAR_TYPES.get(merged_type, StringType())

    return build_struct(())


def _are_valid_field_names(names: Sequence[str]) -> bool:
    """Check that a struct is writable: it needs one or more non-empty names, unique ignoring case."""
    return 0 < len(names) == len({name.lower() for name in names if name})
