"""Serialise rows to JSON payloads and parse payloads into columns, in batch or streaming jobs.

A payload is the text in a column named ``data``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lakewarden.functions import strict_json
from lakewarden.functions.columns import byte_length, column
from lakewarden.functions.dates import DATE_PARTS
from lakewarden.session import default_settings

MEMBERS_COLUMN = "_members"
COLLISION_PREFIX = "payload_"
FIELD_NAME_METADATA_KEY = "payload_field"
"""Column metadata key that stores the original payload field name."""

# Spark map lookups are linear scans, so looking up every field of a wide payload is quadratic.
_MAX_LINEAR_SEARCH_FIELDS = 100
_TOKENS_COLUMN = "_tokens"
# Spark's analyzer resolves one nested function per iteration, with a default limit of 100.
_ANALYZER_CONF = {"spark.sql.analyzer.maxIterations": "10000"}
# By default Spark omits null fields from JSON and truncates timestamps to milliseconds.
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def row_as_json(df: DataFrame) -> Column:
    """Serialise the whole row as a compact JSON object, preserving column order and nulls."""
    return F.to_json(F.struct(*map(column, df.columns)), _LOSSLESS_JSON_OPTIONS)


def rows_to_json(df: DataFrame) -> DataFrame:
    """Serialise each row to a JSON payload."""
    return df.select(row_as_json(df).alias("data"))


def rows_from_json(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse :func:`rows_to_json` output, including NaN and infinities. Fails on malformed JSON."""
    row = F.from_json("data", schema, {**_LOSSLESS_JSON_OPTIONS, "mode": "FAILFAST"})
    return df.select(row.alias("row")).select("row.*")


def decode_payload(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode ``data`` as UTF-8 and drop all other envelope columns except those in ``keep``."""
    return df.select(*keep, F.col("data").cast("string"))


def with_members(df: DataFrame) -> DataFrame:
    """Add ``MEMBERS_COLUMN``, which is null unless the payload is a well-formed JSON object."""
    members = strict_json.parse_object(F.col("data").cast("string"))
    # The generator blocks predicate pushdown, so downstream filters do not re-parse the payload.
    return df.select("*", F.explode(F.array(members)).alias(MEMBERS_COLUMN))


def field_token(name: str) -> Column:
    """Return the JSON token of a top-level field. Requires :func:`with_members`."""
    return strict_json.get_member(F.col(MEMBERS_COLUMN), name)


def field_text(name: str) -> Column:
    """Return a top-level field as text. Requires :func:`with_members`."""
    return strict_json.as_text(field_token(name))


def explode_payload_fields(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode each well-formed object into one ``keep, field, token`` row per top-level field."""
    members = strict_json.parse_object(F.col("data").cast("string"))
    return df.select(*keep, F.explode(members).alias("field", "token")).withColumn(
        "field", strict_json.decode_member_name(F.col("field"))
    )


def classify_payloads(df: DataFrame) -> DataFrame:
    """Replace ``data`` with ``payload_bytes`` and a ``content`` type: empty, object or other."""
    text = F.col("data").cast("string")
    content = (
        F.when(strict_json.is_blank(text), "empty")
        .when(strict_json.parse_object(text).isNotNull(), "object")
        .otherwise("other")
    )
    return df.withColumns(
        {"content": content, "payload_bytes": byte_length("data")}
    ).drop("data")


def content_aggregates() -> list[Column]:
    """Return record, content type and byte count aggregates for :func:`classify_payloads` output."""
    content = F.col("content")
    return [
        F.count("*").alias("records"),
        F.count_if(content == "empty").alias("empty_payloads"),
        F.count_if(content == "object").alias("json_objects"),
        F.count_if(content == "other").alias("other_payloads"),
        F.sum("payload_bytes").alias("payload_bytes"),
    ]


def parse_payload(
    df: DataFrame,
    schema: StructType,
    corrupt_column: str | None = None,
    lossless: bool = False,
) -> DataFrame:
    """Parse the JSON text in ``data`` into a struct with the given ``schema``.

    Names are case-sensitive and unknown fields are dropped. A missing or type-mismatched value
    becomes null without affecting other fields. If ``corrupt_column`` is given, it stores the raw
    text of payloads that lost a top-level value, or that are neither blank nor an object. With
    ``lossless``, it also stores payloads with an unknown field or a type mismatch at any depth.
    """
    parsed_df = df if MEMBERS_COLUMN in df.columns else with_members(df)
    if len(schema) <= _MAX_LINEAR_SEARCH_FIELDS:
        tokens = {
            f"_value_{i}": field_token(name) for i, name in enumerate(schema.names)
        }
    else:
        ordered_tokens = strict_json.get_members_in_order(
            F.col(MEMBERS_COLUMN), schema.names
        )
        parsed_df = parsed_df.withColumn(_TOKENS_COLUMN, ordered_tokens)
        tokens = {f"_value_{i}": F.get(_TOKENS_COLUMN, i) for i in range(len(schema))}
    typed_values = {
        col_name: strict_json.cast_token(token, field.dataType)
        for (col_name, token), field in zip(tokens.items(), schema)
    }
    columns = {
        "data": F.struct(
            *(F.col(col_name).alias(f.name) for col_name, f in zip(tokens, schema))
        )
    }
    if corrupt_column:
        text = F.col("data").cast("string")
        corrupt_flags = [F.col(MEMBERS_COLUMN).isNull() & ~strict_json.is_blank(text)]
        if lossless:
            corrupt_flags.append(
                strict_json.has_data_loss(F.col(MEMBERS_COLUMN), schema)
            )
        else:
            corrupt_flags += [
                token.isNotNull() & F.isnull(col_name)
                for col_name, token in tokens.items()
            ]
        columns[corrupt_column] = F.when(
            F.array_contains(F.array(*corrupt_flags), True), text
        )
    with default_settings(df.sparkSession, _ANALYZER_CONF):
        return (
            parsed_df.withColumns(typed_values)
            .withColumns(columns)
            .drop(MEMBERS_COLUMN, _TOKENS_COLUMN, *tokens)
        )


def flatten_payload(df: DataFrame, reserved: Iterable[str] = DATE_PARTS) -> DataFrame:
    """Flatten the top-level fields of the ``data`` struct into columns, after the other columns.

    A field is prefixed with ``payload_`` if its name collides, ignoring case, with another column,
    a ``reserved`` name or an earlier field. The original name is stored in the column metadata.
    """
    other_columns = [name for name in df.columns if name != "data"]
    fields = df.schema["data"].dataType.fields
    names = _resolve_name_collisions(
        [field.name for field in fields], taken=[*other_columns, *reserved]
    )
    renamed_schema = StructType(
        [StructField(name, f.dataType) for name, f in zip(names, fields)]
    )
    return df.withColumn("data", F.col("data").cast(renamed_schema)).select(
        *map(column, other_columns),
        *(
            column("data", name).alias(
                name, metadata={FIELD_NAME_METADATA_KEY: field.name}
            )
            for name, field in zip(names, fields)
        ),
    )


def get_payload_columns(table_schema: StructType) -> dict[str, StructField]:
    """Return a bronze table's payload columns, keyed by their original payload field name."""
    return {
        f.metadata[FIELD_NAME_METADATA_KEY]: f
        for f in table_schema
        if FIELD_NAME_METADATA_KEY in f.metadata
    }


def get_payload_schema(table_schema: StructType) -> StructType:
    """Return the payload schema that a bronze table was written with."""
    columns = get_payload_columns(table_schema)
    return StructType(
        [StructField(name, field.dataType) for name, field in columns.items()]
    )


def _resolve_name_collisions(names: Iterable[str], taken: Iterable[str]) -> list[str]:
    """Prefix colliding or empty names, as Spark ignores case and cannot reference an empty name."""
    used_names = {"", *(name.lower() for name in taken)}
    resolved_names = []
    for name in names:
        while name.lower() in used_names:
            name = COLLISION_PREFIX + name
        used_names.add(name.lower())
        resolved_names.append(name)
    return resolved_names
