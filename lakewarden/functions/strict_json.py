"""Strict, schemaless parsing of JSON objects with Spark's built-in ``from_json``.

By default, ``from_json`` ignores trailing content after the first value, and with a
``map<string,string>`` schema it cannot distinguish ``"7"`` from ``7``. One preprocessing step
solves both: a marker space is inserted after every quote that delimits a string. After a closing
quote it is insignificant whitespace; after an opening quote it becomes the string's first
character. As a result, in the parsed map

* a value that starts with a space was a string, and any other value is JSON text, and
* no payload key can collide with an unmarked key, which can therefore serve as an end sentinel.

A value in this encoding is called a *token*, and a map of marked keys to tokens holds the *members*
of an object. JSON null is a null token. The parser would reformat fractions, exponents and ``-0``,
so a second step quotes them without a marker to preserve the exact text of every number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from lakewarden.functions.columns import evaluate_once, literal
from lakewarden.functions.text import INTEGER_PATTERN, full_match

_STRING_MARKER = " "
_END_SENTINEL = "end"
_WHITESPACE = " \t\r\n"
_STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_OR_QUOTED_NUMBER_PATTERN = (
    rf'("){_STRING_MARKER}((?:[^"\\]++|\\.)*+")|"([^"]*+)"'
)
# Skips strings and plain integers. Quoting stops at a malformed number, so it remains malformed.
_NEXT_LOSSY_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"[^"]*+"|(?!-0)-?\d{1,99}+(?![\d.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,}\]])"
)
_MAX_DECIMAL_DIGITS = 38
_STORABLE_INTEGER_PATTERN = f"-?[0-9]{{1,{_MAX_DECIMAL_DIGITS}}}"


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is null, empty or only JSON whitespace."""
    return text.isNull() | (F.btrim(text, F.lit(_WHITESPACE)) == "")


def looks_like_object(text: Column) -> Column:
    """Return whether ``text`` starts like a JSON object, as a cheap check to exclude plain text."""
    return F.btrim(text, F.lit(_WHITESPACE)).startswith("{")


def parse_object(text: Column) -> Column:
    """Parse ``text`` into a members map, or null unless it is exactly one well-formed JSON object.

    For duplicate keys, the last value is kept.
    """
    wrapped_json = F.concat(
        F.lit("["), _mark_tokens(text), F.lit(f',{{"{_END_SENTINEL}":null}}]')
    )
    # Skip plain text up front, because it makes the parser throw an expensive exception.
    parsed = F.when(
        looks_like_object(text),
        F.from_json(wrapped_json, "array<map<string,string>>", _STRICT_OPTIONS),
    )
    return evaluate_once(
        parsed,
        lambda objects: F.when(
            F.array_contains(F.map_keys(F.get(objects, 1)), _END_SENTINEL),
            _deduplicate_keys(objects[0]),
        ),
    )


def get_member(members: Column, name: str) -> Column:
    """Look up a member's token by exact name."""
    return members[_STRING_MARKER + name]


def get_members_in_order(members: Column, names: Sequence[str]) -> Column:
    """Return an array starting with the tokens for ``names``, hashing to avoid a scan per key."""
    requested_keys = literal(
        {_STRING_MARKER + name: None for name in names}, "map<string,string>"
    )
    return F.map_values(
        F.map_zip_with(requested_keys, members, lambda _name, _null, token: token)
    )


def decode_member_name(key: Column) -> Column:
    """Strip the marker from a members map key to recover the original field name."""
    return F.substr(key, F.lit(2))


def parse_nested_object(token: Column) -> Column:
    """Parse an object token into a members map. Return null for other tokens."""
    parsed = F.from_json(token, "map<string,string>")
    return F.when(token.startswith("{"), evaluate_once(parsed, _deduplicate_keys))


def parse_array(token: Column) -> Column:
    """Parse an array token into its element tokens. Return null for other tokens."""
    return F.when(token.startswith("["), F.from_json(token, "array<string>"))


def kind(token: Column) -> Column:
    """Return the JSON type of a token: null, string, object, array, boolean or number."""
    return _classify_token(token, object_name="object", number_name=F.lit("number"))


def infer_value_type(token: Column) -> Column:
    """Infer the Spark column type of a token.

    Returns null, string, struct, array, boolean, bigint (an integer that fits in 64 bits), decimal
    (a larger integer of up to 38 digits) or double (any other number).
    """
    fits_64_bits = token.try_cast(DecimalType(_MAX_DECIMAL_DIGITS)).between(
        -(2**63), 2**63 - 1
    )
    number_name = (
        F.when(
            token.contains(".") | ~full_match(token, _STORABLE_INTEGER_PATTERN),
            "double",
        )
        .when((F.octet_length(token) <= 18) | fits_64_bits, "bigint")
        .otherwise("decimal")
    )
    return _classify_token(token, object_name="struct", number_name=number_name)


def as_text(token: Column) -> Column:
    """Return the unescaped content of a string token, or the JSON text of any other token."""
    is_nested = token.startswith("{") | token.startswith("[")
    return (
        F.when(token.startswith(_STRING_MARKER), decode_member_name(token))
        .when(
            is_nested,
            F.regexp_replace(token, _STRING_OR_QUOTED_NUMBER_PATTERN, "$1$2$3"),
        )
        .otherwise(token)
    )


def cast_token(token: Column, data_type: DataType) -> Column:
    """Cast a token to ``data_type``, returning null if it is incompatible.

    Strings accept any value. Integer types accept only integer literals, booleans only true and
    false, and numeric types reject quoted numbers. Dates and timestamps are parsed from strings.
    Within structs, arrays and maps, a failed cast does not affect sibling values.
    """
    match data_type:
        case StringType():
            return as_text(token)
        case BooleanType():
            return F.when(token.isin("true", "false"), token == "true")
        case IntegralType() | DecimalType(scale=0):
            return F.when(full_match(token, INTEGER_PATTERN), token.try_cast(data_type))
        case NumericType():
            return F.when(~token.startswith(_STRING_MARKER), token.try_cast(data_type))
        case ArrayType():
            return F.transform(
                parse_array(token), lambda item: cast_token(item, data_type.elementType)
            )
        case StructType():
            return evaluate_once(
                parse_nested_object(token),
                lambda members: _as_struct(members, data_type),
            )
        case MapType():
            decoded_map = F.transform_keys(
                parse_nested_object(token), lambda key, _: decode_member_name(key)
            )
            return F.transform_values(
                decoded_map, lambda _, item: cast_token(item, data_type.valueType)
            )
        case _:
            return F.when(
                token.startswith(_STRING_MARKER),
                decode_member_name(token).try_cast(data_type),
            )


def has_data_loss(members: Column, schema: StructType) -> Column:
    """Return whether a non-null value at any depth has no field in ``schema`` or fails to cast."""
    schema_keys = literal(
        [_STRING_MARKER + name for name in schema.names], "array<string>"
    )
    non_null_keys = F.map_keys(
        F.map_filter(members, lambda _, token: token.isNotNull())
    )
    has_unknown_keys = F.array_size(F.array_except(non_null_keys, schema_keys)) > 0
    lossy_casts = (
        _is_lossy_cast(get_member(members, f.name), f.dataType) for f in schema
    )
    return F.array_max(F.array(has_unknown_keys, *lossy_casts))


def _mark_tokens(text: Column) -> Column:
    # Convert escaped backslashes and quotes to Unicode escapes so remaining quotes are delimiters.
    escaped = F.replace(text, F.lit(r"\\"), F.lit(r"\u005c"))
    escaped = F.replace(escaped, F.lit(r"\""), F.lit(r"\u0022"))
    normalised = F.when(text.contains(r"\""), escaped).otherwise(text)
    marked = F.replace(normalised, F.lit('"'), F.lit('"' + _STRING_MARKER))
    return F.regexp_replace(marked, _NEXT_LOSSY_NUMBER_PATTERN, '$1"$2"')


def _is_lossy_cast(token: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType():
            return F.lit(False)
        case ArrayType():
            is_lossy = F.exists(
                parse_array(token),
                lambda item: _is_lossy_cast(item, data_type.elementType),
            )
        case StructType():
            is_lossy = evaluate_once(
                parse_nested_object(token),
                lambda members: has_data_loss(members, data_type),
            )
        case MapType():
            values = F.map_values(parse_nested_object(token))
            is_lossy = F.exists(
                values, lambda item: _is_lossy_cast(item, data_type.valueType)
            )
        case _:
            is_lossy = cast_token(token, data_type).isNull()
    return token.isNotNull() & F.coalesce(is_lossy, F.lit(True))


def _as_struct(members: Column, schema: StructType) -> Column:
    fields = [
        cast_token(get_member(members, f.name), f.dataType).alias(f.name)
        for f in schema
    ]
    return F.when(members.isNotNull(), F.struct(*fields))


def _classify_token(token: Column, object_name: str, number_name: Column) -> Column:
    return (
        F.when(token.isNull(), "null")
        .when(token.startswith(_STRING_MARKER), "string")
        .when(token.startswith("{"), object_name)
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .otherwise(number_name)
    )


def _deduplicate_keys(members: Column) -> Column:
    """Keep the last value for each key, since ``from_json`` leaves duplicate keys in its map."""

    def with_index(entry: Column, index: Column) -> Column:
        return F.struct(
            entry["key"].alias("name"), index.alias("place"), entry.alias("entry")
        )

    def keep_last_per_key(sorted_entries: Column) -> Column:
        def is_last(entry: Column, index: Column) -> Column:
            return ~entry["name"].eqNullSafe(F.get(sorted_entries, index + 1)["name"])

        return F.filter(sorted_entries, is_last)

    deduplicated = evaluate_once(
        F.sort_array(F.transform(F.map_entries(members), with_index)), keep_last_per_key
    )
    has_unique_keys = F.size(F.array_distinct(F.map_keys(members))) == F.size(members)
    return F.when(has_unique_keys, members).otherwise(
        F.map_from_entries(deduplicated["entry"])
    )
