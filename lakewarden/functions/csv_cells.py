"""Split an RFC 4180 CSV row into cells.

``from_csv`` needs the number of cells in advance and cannot distinguish empty from missing cells.
Both limitations matter when each file has its own header.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CELL_PATTERN = r'"(?:[^"]++|"")*+"'
_CELL_PATTERN = rf",({_QUOTED_CELL_PATTERN}(?=,|\z)|[^,]*+)"


def split_cells(row: Column) -> Column:
    """Split ``row`` into unquoted cells without trimming whitespace."""
    quoted_cells = F.regexp_extract_all(F.concat(F.lit(","), row), F.lit(_CELL_PATTERN))
    return F.when(row.contains('"'), F.transform(quoted_cells, _unquote)).otherwise(
        F.split(row, ",")
    )


def has_odd_quotes(line: Column) -> Column:
    """Return whether ``line`` has an odd quote count, i.e. opens or closes a multiline cell."""
    n_quotes = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    return n_quotes.bitwiseAND(1) == 1


def strip_trailing_cr(line: Column) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _unquote(cell: Column) -> Column:
    is_quoted = cell.startswith('"') & cell.endswith('"') & (cell != '"')
    inner = F.substring(cell, 2, F.length(cell) - 2)
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(cell)
