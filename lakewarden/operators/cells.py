"""Column-wise operations with query plans that scale to very wide tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewarden.functions.columns import literal, quote_identifier

T = TypeVar("T")

Aggregates = Mapping[str, str]
"""SQL aggregate templates keyed by alias, with ``{0}`` as the column placeholder."""

# Code generated for many columns at once is too large for the JVM to compile, and runs several
# times slower. Scanning columns in batches does not read any more data from columnar files.
COLUMNS_PER_SCAN = 32
_AGGREGATES_PER_SCAN = 64


def batch_columns(
    columns: Sequence[T], size: int = COLUMNS_PER_SCAN
) -> Iterator[Sequence[T]]:
    """Split columns into batches of at most ``size``, one batch per scan."""
    return (columns[start : start + size] for start in range(0, len(columns), size))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def unpivot_as_text(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``keep, column_name, value`` rows, casting values to string and keeping nulls."""

    def unpivot(names: Sequence[str]) -> DataFrame:
        values = ", ".join(f"string({quote_identifier(name)})" for name in names)
        cells = df.select(
            *keep, F.posexplode(F.expr(f"array({values})")).alias("_place", "_value")
        )
        value = F.col("_value").cast("string").alias("value")
        return cells.select(*keep, _column_name_at(names, "_place"), value)

    return (
        union_all(map(unpivot, batch_columns(columns)))
        if columns
        else unpivot([]).limit(0)
    )


def aggregate_columns(
    df: DataFrame,
    columns: Sequence[str],
    aggregates: Aggregates,
    extra: Mapping[str, Aggregates] | None = None,
) -> DataFrame:
    """Return one row per column with its ``column_name`` and aggregates.

    ``extra`` maps column names to additional aggregates, which are null for the other columns.
    """
    aggs_by_col = {
        name: {**aggregates, **(extra or {}).get(name, {})} for name in columns
    }
    nulls = {alias: "NULL" for aggs in aggs_by_col.values() for alias in aggs}

    def build_struct(column_sql: str, aggs: Aggregates) -> str:
        template = ", ".join(
            f"{sql} AS {alias}" for alias, sql in {**nulls, **aggs}.items()
        )
        return f"struct({template.format(column_sql)})"

    def aggregate_batch(names: Sequence[str]) -> DataFrame:
        structs = ", ".join(
            build_struct(quote_identifier(name), aggs_by_col[name]) for name in names
        )
        return (
            df.agg(
                F.expr(f"array({structs or build_struct('0', aggregates)})").alias(
                    "summaries"
                )
            )
            .select(F.posexplode("summaries").alias("place", "summary"))
            .select(_column_name_at(names, "place"), "summary.*")
        )

    if not columns:
        return aggregate_batch([]).limit(0)
    batches = [[columns[0]]]
    for name in columns[1:]:
        if (
            sum(len(aggs_by_col[col]) for col in (*batches[-1], name))
            > _AGGREGATES_PER_SCAN
        ):
            batches.append([])
        batches[-1].append(name)
    return union_all(map(aggregate_batch, batches))


def _column_name_at(names: Sequence[str], index_column: str) -> Column:
    return literal(list(names), "array<string>")[F.col(index_column)].alias(
        "column_name"
    )
