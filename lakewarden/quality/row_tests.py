"""Declarative row-level tests, defined as data so they can be stored and never executed as code."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.types import NumericType, StringType, StructType

from lakewarden.functions import text
from lakewarden.functions.columns import column

KIND_DESCRIPTIONS = {
    "complete": "is filled",
    "integral": "is an integer",
    "fractional": "is a number",
    "boolean": "is true or false",
    "non_negative": "is not negative",
    "in_set": "is a known value",
    "in_top_set": "is a common value",
}
"""Supported test kinds, mapped to the descriptions shown in results."""

_PATTERNS = {
    "integral": text.INTEGER_PATTERN,
    "fractional": text.NUMBER_PATTERN,
    "boolean": text.BOOLEAN_PATTERN,
    "non_negative": text.NON_NEGATIVE_NUMBER_PATTERN,
}


@dataclass(frozen=True)
class RowTest:
    """A row-level test on a single column.

    Null fails ``complete`` and ``in_top_set`` and passes every other kind. ``allowed`` lists the
    accepted values for ``in_set`` and ``in_top_set``, matched as exact strings.
    """

    column: str
    kind: str
    allowed: tuple[str | None, ...] | None = None

    @property
    def is_known(self) -> bool:
        return self.kind in KIND_DESCRIPTIONS

    @property
    def description(self) -> str:
        return f"{self.column} {KIND_DESCRIPTIONS.get(self.kind, self.kind)}"

    def applies_to(self, schema: StructType) -> bool:
        """Return whether the kind is supported and the schema has the column (case-sensitive)."""
        return self.is_known and self.column in schema.names

    def passes(self, schema: StructType) -> Column:
        """Whether a row of a table with this schema passes. Never null; NaN is not negative."""
        value = column(self.column)
        data_type = schema[self.column].dataType
        if self.kind == "non_negative" and isinstance(data_type, NumericType):
            return value.isNull() | (value >= 0)
        needs_cast = self.kind != "complete" and not isinstance(data_type, StringType)
        return self.passes_text(value.cast("string") if needs_cast else value)

    def passes_text(self, value: Column) -> Column:
        """Build the test's predicate for a string column. Never null."""
        if self.kind == "complete":
            return value.isNotNull()
        if self.kind in _PATTERNS:
            return value.isNull() | text.full_match(value, _PATTERNS[self.kind])
        is_allowed = value.isin(
            [item for item in self.allowed or () if item is not None]
        )
        if self.kind == "in_top_set":
            return value.isNotNull() & is_allowed
        return value.isNull() | is_allowed
