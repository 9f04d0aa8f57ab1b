"""Detect numbers, booleans and dates stored as strings.

The entire value must match. Matching is case-sensitive, does not trim whitespace and accepts only
ASCII digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"[+-]?[0-9]+"
NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
BOOLEAN_PATTERN = r"true|false"
# A number with a minus sign is negative only if it contains a non-zero digit.
NON_NEGATIVE_NUMBER_PATTERN = rf"(?!-[0.]*[1-9]){NUMBER_PATTERN}"
ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def full_match(text: Column, pattern: str) -> Column:
    """Return whether all of ``text`` matches. Unlike ``$``, this doesn't ignore a final newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def infer_type_class(text: Column) -> Column:
    """Classify a value as Integral, Fractional, Boolean or String, preserving nulls."""
    numeric_class = F.when(text.contains("."), "Fractional").otherwise("Integral")
    # Signs, the decimal point and digits sort before ":", so most non-numeric text skips the regex.
    return (
        F.when((text < ":") & full_match(text, NUMBER_PATTERN), numeric_class)
        .when(text.isin("true", "false"), "Boolean")
        .when(text.isNotNull(), "String")
    )


def parse_iso_date(text: Column) -> Column:
    """Parse ``text`` as YYYY-MM-DD, returning null if it is not a valid date."""
    return F.when(full_match(text, ISO_DATE_PATTERN), text.try_cast("date"))
