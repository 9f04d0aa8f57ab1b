"""Column profiles for tables of any schema and width.

Profiling takes two scans. The first estimates each scalar column's cardinality and computes all
statistics for the non-string ones. In the second, low-cardinality string columns are grouped by
value and classified once per distinct value, while identifiers and free text are classified row by
row, so their values are never shuffled.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from lakewarden.functions import text
from lakewarden.functions.columns import is_scalar, literal, get_string_columns
from lakewarden.operators.cells import (
    Aggregates,
    aggregate_columns,
    unpivot_as_text,
    union_all,
)
from lakewarden.operators.payloads import get_payload_columns
from lakewarden.operators.sizing import collect_metadata, create_metadata_df
from lakewarden.quality import metrics

MAX_CATEGORIES = 120
"""Maximum cardinality for a column to get a histogram."""

MAX_COUNTED_VALUES = 20_000
"""Maximum cardinality at which grouping by value is cheaper than classifying every row."""

_CLASS_COUNTS = {
    "Integral": "integral_count",
    "Fractional": "fractional_count",
    "Boolean": "boolean_count",
    "String": "string_count",
}
# HLL estimates stay within a factor of two; the exact limit is applied later to exact counts.
_SHORTLIST_MARGIN = 2

# Schema of a partial aggregate over values of one column and type class. Merged into a profile.
_PART = (
    "column_name string, value string, type_class string, cells bigint, filled bigint, "
    "negatives bigint, oversized bigint, numbers bigint, minimum double, maximum double, "
    "total double, variance double"
)
_FINITE = "if(abs(double({0})) < double('inf'), double({0}), NULL)"
_ANY_COLUMN_PART = {"cells": "count(*)", "filled": "count({0})"}
_NUMERIC_COLUMN_PART = {
    **_ANY_COLUMN_PART,
    "negatives": "count_if({0} < 0)",
    "numbers": f"count({_FINITE})",
    "minimum": f"min({_FINITE})",
    "maximum": f"max({_FINITE})",
    "total": f"sum({_FINITE})",
    "variance": f"var_pop({_FINITE})",
}


def completeness_profile(df: DataFrame, nested: bool = False) -> DataFrame:
    """Return ``row_count, non_null, completeness`` per column (and struct field if ``nested``)."""
    types = {
        path: dtype
        for path, dtype in _typed_paths(df.schema)
        if nested or len(path) == 1
    }
    return metrics.compute_metrics(
        df, [metrics.completeness(*path) for path in types]
    ).select(
        F.col("instance").alias("column_name"),
        literal(list(types.values()), "array<string>")[F.col("metric_no")].alias(
            "data_type"
        ),
        "row_count",
        F.col("tally").alias("non_null"),
        F.col("value").alias("completeness"),
    )


def describe_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the nested :func:`completeness_profile` of each table, tagged with ``table_name``."""
    empty_fallback = {"": spark.range(0).drop("id")}
    return union_all(
        completeness_profile(df, nested=True).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, df in (tables or empty_fallback).items()
    )


def field_counts(bronze_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``row_count`` and ``non_null`` per payload ``field``, using its original name."""
    columns = get_payload_columns(bronze_df.schema)
    completeness_metrics = [
        metrics.completeness(field.name) for field in columns.values()
    ]
    field_name = literal(list(columns), "array<string>")[F.col("metric_no")]
    return metrics.compute_metrics(bronze_df, completeness_metrics, by).select(
        *by, field_name.alias("field"), "row_count", F.col("tally").alias("non_null")
    )


def sampled_completeness(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Estimate each column's completeness from one repeatable Bernoulli sample of the rows."""
    return completeness_profile(df.sample(fraction=fraction, seed=seed)).select(
        "column_name", F.col("row_count").alias("sample_rows"), "completeness"
    )


def cardinalities(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    extra: Mapping[str, Aggregates] | None = None,
) -> DataFrame:
    """Return ``non_null`` and ``approx_distinct`` per column (all scalar columns by default).

    ``extra`` maps column names to additional aggregates to compute in the same scan.
    """
    if columns is None:
        columns = [field.name for field in df.schema if is_scalar(field.dataType)]
    estimate_sql = (
        "hll_sketch_estimate(hll_sketch_agg(if({0} IS NULL, NULL, xxhash64({0}))))"
    )
    aggregates = {"non_null": "count({0})", "approx_distinct": estimate_sql}
    return aggregate_columns(df, columns, aggregates, extra)


def low_cardinality_candidates(
    df: DataFrame, columns: Sequence[str] | None = None, limit: int = MAX_CATEGORIES
) -> list[str]:
    """Return columns that may have 1 to ``limit`` distinct values, based on HLL estimates."""
    return _filter_by_cardinality(
        _collect_cardinality_estimates(df, columns), _SHORTLIST_MARGIN * limit
    )


def column_statistics(
    df: DataFrame, columns: Collection[str] | None = None
) -> DataFrame:
    """Compute one row of statistics per column in one scan, shuffling only partial aggregates.

    Includes completeness, counts per type class, the ``inferred_type`` and numeric statistics.
    Strings count as numeric if they are plain numerals, and typed numbers only if they are finite.
    """
    fields = [field for field in df.schema if columns is None or field.name in columns]
    return _merge_partial_stats(
        _compute_partial_stats(df, fields, counted=(), listed=()), fields
    ).drop("histogram")


def profile(df: DataFrame, limit: int = MAX_CATEGORIES) -> DataFrame:
    """Return :func:`column_statistics` plus ``approx_distinct`` and a ``histogram`` if categorical.

    A column is categorical if its inferred type is String and it has at most ``limit`` distinct
    values. The histogram lists ``value`` and ``occurrences`` by descending frequency, with ties in
    code point order.
    """
    fields = df.schema.fields
    typed_aggs = {
        f.name: (
            _NUMERIC_COLUMN_PART
            if isinstance(f.dataType, NumericType)
            else _ANY_COLUMN_PART
        )
        for f in fields
        if is_scalar(f.dataType) and not isinstance(f.dataType, StringType)
    }
    estimates = _collect_cardinality_estimates(df, extra=typed_aggs)
    typed_stats_df = create_metadata_df(
        df.sparkSession, [estimates[name].asDict() for name in typed_aggs], _PART
    )
    histogram_cols = _filter_by_cardinality(estimates, _SHORTLIST_MARGIN * limit)
    value_count_cols = {
        *histogram_cols,
        *_filter_by_cardinality(estimates, MAX_COUNTED_VALUES),
    }
    is_categorical = (F.col("inferred_type") == "String") & F.size("histogram").between(
        1, limit
    )
    other_stats_df = _compute_partial_stats(
        df,
        [f for f in fields if f.name not in typed_aggs],
        value_count_cols,
        histogram_cols,
    )
    distinct_counts = {name: row.approx_distinct for name, row in estimates.items()}
    return _merge_partial_stats(
        other_stats_df.unionByName(typed_stats_df), fields
    ).withColumns(
        {
            "approx_distinct": literal(distinct_counts, "map<string,bigint>")[
                F.col("column_name")
            ],
            "histogram": F.when(is_categorical, F.col("histogram")),
        }
    )


def type_counts(df: DataFrame) -> DataFrame:
    """Return the null count, counts per type class and inferred type of each string column."""
    return column_statistics(df, get_string_columns(df)).select(
        "column_name",
        (F.col("row_count") - F.col("non_null")).alias("unknown_count"),
        *_CLASS_COUNTS.values(),
        "inferred_type",
    )


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return numeric statistics per column; ``skipped`` counts the non-null values excluded."""
    return column_statistics(df, columns).select(
        "column_name",
        "numbers",
        (F.col("non_null") - F.col("numbers")).alias("skipped"),
        *("minimum", "maximum", "mean", "total", "stddev"),
    )


def value_histogram(
    df: DataFrame, columns: Sequence[str] | None = None, limit: int = MAX_CATEGORIES
) -> DataFrame:
    """Return value counts and shares, including nulls, for columns of cardinality 1 to ``limit``."""
    column_window = Window.partitionBy("column_name")
    return (
        unpivot_as_text(df, low_cardinality_candidates(df, columns, limit))
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("occurrences"))
        .withColumns(
            {
                "share": F.col("occurrences")
                / F.sum("occurrences").over(column_window),
                "values": F.count("value").over(column_window),
            }
        )
        .filter(F.col("values") <= limit)
        .drop("values")
    )


def storable_types(df: DataFrame) -> dict[str, str]:
    """Map each string column to a type that fits all values: bigint, double, boolean or string."""
    inferred = F.col("inferred_type")
    storage_type = (
        F.when((inferred == "Integral") & (F.col("oversized_integers") == 0), "bigint")
        .when(inferred == "Fractional", "double")
        .when(inferred == "Boolean", "boolean")
        .otherwise("string")
    )
    stats_df = column_statistics(df, get_string_columns(df))
    return dict(
        collect_metadata(stats_df.select("column_name", storage_type), "columns")
    )


def _typed_paths(
    schema: StructType, *parent: str
) -> Iterator[tuple[tuple[str, ...], str]]:
    for field in schema:
        yield (*parent, field.name), field.dataType.simpleString()
        if isinstance(field.dataType, StructType):
            yield from _typed_paths(field.dataType, *parent, field.name)


def _collect_cardinality_estimates(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    extra: Mapping[str, Aggregates] | None = None,
) -> dict[str, Row]:
    estimates_df = cardinalities(df, columns, extra).drop("non_null")
    return {row.column_name: row for row in collect_metadata(estimates_df, "columns")}


def _filter_by_cardinality(estimates: Mapping[str, Row], values: int) -> list[str]:
    return sorted(
        name for name, row in estimates.items() if 1 <= row.approx_distinct <= values
    )


def _compute_partial_stats(
    df: DataFrame,
    fields: Sequence[StructField],
    counted: Collection[str],
    listed: Sequence[str],
) -> DataFrame:
    """Compute partial aggregates for each column according to its type.

    String columns in ``counted`` are grouped by value. Those also in ``listed`` retain their values
    for the histogram.
    """
    string_cols = [f.name for f in fields if isinstance(f.dataType, StringType)]
    numeric_cols = [f.name for f in fields if isinstance(f.dataType, NumericType)]
    other_cols = [f.name for f in fields if f.name not in {*string_cols, *numeric_cols}]
    # Placeholders give every column an output row, even if the table is empty.
    placeholders = [{"column_name": field.name} for field in fields]
    partial_dfs = [create_metadata_df(df.sparkSession, placeholders, _PART)]
    if low_cardinality_cols := [name for name in string_cols if name in counted]:
        partial_dfs.append(
            _partial_stats_by_value(unpivot_as_text(df, low_cardinality_cols), listed)
        )
    if high_cardinality_cols := [name for name in string_cols if name not in counted]:
        partial_dfs.append(
            _partial_stats_by_type_class(unpivot_as_text(df, high_cardinality_cols))
        )
    if numeric_cols:
        partial_dfs.append(aggregate_columns(df, numeric_cols, _NUMERIC_COLUMN_PART))
    if other_cols:
        partial_dfs.append(aggregate_columns(df, other_cols, _ANY_COLUMN_PART))
    return union_all(partial_dfs)


def _classify_values(cells: DataFrame) -> DataFrame:
    value = F.col("value")
    type_class = F.col("type_class")
    is_number = type_class.isin("Integral", "Fractional")
    is_negative = value.startswith("-") & ~text.full_match(
        value, text.NON_NEGATIVE_NUMBER_PATTERN
    )
    may_overflow = (F.octet_length(value) > 18) & (type_class == "Integral")
    return cells.withColumn("type_class", text.infer_type_class(value)).withColumns(
        {
            "number": F.when(is_number, value.try_cast("double")),
            "is_negative": is_number & is_negative,
            "is_oversized": may_overflow & value.try_cast("bigint").isNull(),
        }
    )


def _partial_stats_by_value(cells: DataFrame, listed: Sequence[str]) -> DataFrame:
    count, number = F.col("count"), F.col("number")
    needs_histogram = F.array_contains(
        literal(list(listed), "array<string>"), F.col("column_name")
    )
    return _classify_values(cells.groupBy("column_name", "value").count()).select(
        "column_name",
        F.when(needs_histogram, F.col("value")).alias("value"),
        "type_class",
        count.alias("cells"),
        F.when(F.col("type_class").isNotNull(), count).alias("filled"),
        F.when(F.col("is_negative"), count).alias("negatives"),
        F.when(F.col("is_oversized"), count).alias("oversized"),
        F.when(number.isNotNull(), count).alias("numbers"),
        number.alias("minimum"),
        number.alias("maximum"),
        (number * count).alias("total"),
        F.lit(0.0).alias("variance"),
    )


def _partial_stats_by_type_class(cells: DataFrame) -> DataFrame:
    # Variance loses precision for large, closely spaced values such as identifiers. For numerical
    # stability, compute it on offsets from an anchor: the value rounded to eight significant bits.
    number = F.col("number")
    bin_width = F.pow(2.0, F.floor(F.log2(F.abs(number))) - 7)
    return (
        _classify_values(cells)
        .withColumn(
            "anchor",
            F.coalesce(F.rint(F.try_divide(number, bin_width)) * bin_width, F.lit(0.0)),
        )
        .groupBy("column_name", "type_class", "anchor")
        .agg(
            F.count("*").alias("cells"),
            F.count("type_class").alias("filled"),
            F.count_if("is_negative").alias("negatives"),
            F.count_if("is_oversized").alias("oversized"),
            F.count("number").alias("numbers"),
            F.min("number").alias("minimum"),
            F.max("number").alias("maximum"),
            F.sum("number").alias("total"),
            F.var_pop(number - F.col("anchor")).alias("variance"),
        )
        .drop("anchor")
    )


def _merge_partial_stats(
    partials_df: DataFrame, fields: Sequence[StructField]
) -> DataFrame:
    def sum_or_zero(count: Column | str) -> Column:
        return F.coalesce(F.sum(count), F.lit(0))

    typed_fields = [
        field for field in fields if not isinstance(field.dataType, StringType)
    ]
    class_map = literal(
        {f.name: _declared_type_class(f.dataType) for f in typed_fields},
        "map<string,string>",
    )
    declared_class = class_map[F.col("column_name")]
    type_class = F.col("type_class")
    non_null = F.col("filled")
    numeric_count = F.col("numbers")

    column_window = Window.partitionBy("column_name")
    mean = F.try_divide(
        F.sum("total").over(column_window), F.sum(numeric_count).over(column_window)
    )
    # Each partial contributes its own variance plus its mean's squared offset from the column mean.
    sum_squares = numeric_count * (
        F.col("variance") + (F.try_divide("total", numeric_count) - F.col("mean")) ** 2
    )

    entry = F.struct((-non_null).alias("rank"), "value", non_null.alias("occurrences"))
    sorted_entries = F.sort_array(
        F.collect_list(F.when(F.col("value").isNotNull(), entry))
    )
    return (
        partials_df.withColumns(
            {"type_class": F.coalesce(type_class, declared_class), "mean": mean}
        )
        .groupBy("column_name")
        .agg(
            sum_or_zero("cells").alias("row_count"),
            sum_or_zero(non_null).alias("non_null"),
            *(
                sum_or_zero(F.when(type_class == c, non_null)).alias(n)
                for c, n in _CLASS_COUNTS.items()
            ),
            sum_or_zero("negatives").alias("negatives"),
            sum_or_zero("oversized").alias("oversized_integers"),
            sum_or_zero(numeric_count).alias("numbers"),
            F.min("minimum").alias("minimum"),
            F.max("maximum").alias("maximum"),
            F.max("mean").alias("mean"),
            F.sum("total").alias("total"),
            F.sqrt(F.try_divide(F.sum(sum_squares), F.sum(numeric_count))).alias(
                "stddev"
            ),
            F.transform(sorted_entries, lambda e: e.dropFields("rank")).alias(
                "histogram"
            ),
        )
        .withColumns(
            {
                "is_text": declared_class.isNull(),
                "completeness": F.try_divide("non_null", "row_count"),
                "inferred_type": _inferred_type(),
            }
        )
    )


def _declared_type_class(data_type: DataType) -> str:
    match data_type:
        case IntegralType() | DecimalType(scale=0):
            return "Integral"
        case NumericType():
            return "Fractional"
        case BooleanType():
            return "Boolean"
        case _:
            return "Other"


def _inferred_type() -> Column:
    non_null = F.col("non_null")
    integral_count = F.col("integral_count")
    numeric_count = integral_count + F.col("fractional_count")
    return (
        F.when(non_null == 0, "Unknown")
        .when(integral_count == non_null, "Integral")
        .when(numeric_count == non_null, "Fractional")
        .when(F.col("boolean_count") == non_null, "Boolean")
        .when(numeric_count + F.col("string_count") == 0, "Other")
        .otherwise("String")
    )
