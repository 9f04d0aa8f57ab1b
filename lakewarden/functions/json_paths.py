"""Extract the structure of a JSON payload: its shape and the path of every value.

Paths have the form ``/targets[]/gene``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakewarden.functions import strict_json

NameFormatter = Callable[[Column], Column]

_NODES_SCHEMA = "array<struct<path:string,token:string>>"

_STRING_BODY_PATTERN = (
    r'[^"\\\x00-\x1f]*(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*)*+'
)
_KEY_PATTERN = rf'"(?>{_STRING_BODY_PATTERN})"\s*+:'
_DIGITS_PATTERN = "|".join(
    [
        r"(?<=[.eE+]|[eE]-)\d++",  # fractional part or exponent
        r"(?<=\d)\d",  # subsequent digit of a long integer, whose length determines its type
        r"(?:0|[1-9]\d{0,17}+)(?!\d)",  # integer guaranteed to fit in 64 bits
        r"[1-8]|9(?=\d{19})",  # first digit of a long integer, unless its value determines its type
    ]
)
_NON_BRACKET_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[^"{}\[\]]++'
_NEXT_VALUE_PATTERN = rf'\G((?:[^"\d]+|{_KEY_PATTERN})*+)(?:(")(?>{_STRING_BODY_PATTERN})"|{_DIGITS_PATTERN})'


def shape(text: Column) -> Column:
    """Normalise JSON text by masking string values and digit sequences with ``1``.

    Keys, nesting and value types are preserved, so millions of payloads reduce to a few shapes.
    Masking stops at the first invalid JSON token, so malformed input remains malformed.
    """
    return F.regexp_replace(text, _NEXT_VALUE_PATTERN, r"$1$2\1$2")


def extract_path_values(
    members: Column, spell: NameFormatter = lambda name: name
) -> Column:
    """Flatten an object into an array of ``(path, token)`` structs, one per value at any depth.

    The traversal is breadth-first within each row. ``spell`` formats the field names in a path.
    """

    def make_state(visited: Column, frontier: Column) -> Column:
        return F.struct(visited.alias("done"), frontier.alias("level"))

    def collect_nodes(state: Column) -> Column:
        return F.concat(state["done"], state["level"])

    def expand_frontier(state: Column, _: Column) -> Column:
        children = F.flatten(
            F.transform(state["level"], lambda node: _child_nodes(node, spell))
        )
        return F.when(F.size(state["level"]) == 0, state).otherwise(
            make_state(collect_nodes(state), children)
        )

    initial_state = make_state(
        F.array().cast(_NODES_SCHEMA),
        _member_nodes(F.lit(""), members, spell).cast(_NODES_SCHEMA),
    )
    return F.aggregate(
        F.array_repeat(F.lit(0), _nesting_depth(members)),
        initial_state,
        expand_frontier,
        collect_nodes,
    )


def _nesting_depth(members: Column) -> Column:
    """Return the maximum depth of the objects and arrays nested in an object."""
    nested = F.filter(
        F.map_values(members), lambda token: F.left(token, F.lit(1)).isin("{", "[")
    )
    brackets = F.split(
        F.regexp_replace(F.array_join(nested, ""), _NON_BRACKET_PATTERN, ""), ""
    )

    def make_state(depth: Column, max_depth: Column) -> Column:
        return F.struct(
            depth.alias("current"), F.greatest(depth, max_depth).alias("deepest")
        )

    def update_depth(state: Column, bracket: Column) -> Column:
        delta = F.when(bracket.isin("{", "["), 1).otherwise(-1)
        return make_state(state["current"] + delta, state["deepest"])

    return F.aggregate(brackets, make_state(F.lit(0), F.lit(0)), update_depth)[
        "deepest"
    ]


def _child_nodes(node: Column, spell: NameFormatter) -> Column:
    path, token = node["path"], node["token"]
    element_path = F.concat(path, F.lit("[]"))
    return F.coalesce(
        _member_nodes(path, strict_json.parse_nested_object(token), spell),
        F.transform(
            strict_json.parse_array(token),
            lambda element: _make_node(element_path, element),
        ),
        F.array().cast(_NODES_SCHEMA),
    )


def _member_nodes(path: Column, members: Column, spell: NameFormatter) -> Column:
    def entry_to_node(entry: Column) -> Column:
        name = spell(strict_json.decode_member_name(entry["key"]))
        return _make_node(F.concat(path, F.lit("/"), name), entry["value"])

    return F.transform(F.map_entries(members), entry_to_node)


def _make_node(path: Column, token: Column) -> Column:
    return F.struct(path.alias("path"), token.alias("token"))
