"""Data quality metric definitions and their computation in shared table scans.

The model follows Schelter et al., "Automating Large-Scale Data Quality Verification" (PVLDB 2018):
a metric is computed from a small state, and the states of disjoint sets of rows can be merged.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass, field
from enum import Enum

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakewarden.functions.columns import column, sketch_hash, literal, quote_identifier
from lakewarden.operators.cells import batch_columns, union_all
from lakewarden.quality.row_tests import RowTest

METRICS_PER_SCAN = 48


class StateKind(Enum):
    """The kind of aggregation state a metric accumulates during a scan."""

    COUNT = "a count, which is the value"
    SHARE = "a count, to be divided by the rows"
    SKETCH = "a sketch of the distinct values"
    FREQUENCIES = "a count per distinct value, which is neither small nor stored"


@dataclass(frozen=True)
class Metric:
    """A numeric data quality metric for a table. Equal metrics are computed only once.

    Create instances with the factory functions below. ``aggregate`` returns the state's aggregate
    expression for a DataFrame, or None if the DataFrame lacks the required columns.
    """

    entity: str
    instance: str
    name: str
    state: StateKind
    definition: Hashable
    aggregate: Callable[[DataFrame], Column | None] = field(compare=False, repr=False)


def size() -> Metric:
    """Return a metric for the row count."""
    return Metric(
        "Dataset", "*", "Size", StateKind.COUNT, None, lambda df: F.count("*")
    )


def completeness(*path: str) -> Metric:
    """Return a metric for the fraction of rows where a column or nested field is non-null."""

    def count_non_null(df: DataFrame) -> Column | None:
        return F.count(quote_identifier(*path)) if _has_path(df.schema, path) else None

    return Metric(
        "Column", ".".join(path), "Completeness", StateKind.SHARE, path, count_non_null
    )


def compliance(name: str, predicate: str) -> Metric:
    """Return a metric for the fraction of rows matching a SQL predicate. Null counts as false."""

    def count_matching(df: DataFrame) -> Column | None:
        match_count = F.count_if(F.expr(predicate))
        try:
            df.agg(match_count)
        except AnalysisException:
            return None
        return match_count

    return Metric(
        "Column", name, "Compliance", StateKind.SHARE, predicate, count_matching
    )


def passing(test: RowTest) -> Metric:
    """Return a metric for the fraction of rows that pass a stored row test."""
    if test.kind == "complete":
        return completeness(test.column)

    def count_passing(df: DataFrame) -> Column | None:
        return (
            F.count_if(test.passes(df.schema)) if test.applies_to(df.schema) else None
        )

    return Metric(
        "Column", test.description, "Compliance", StateKind.SHARE, test, count_passing
    )


def approx_distinct(name: str) -> Metric:
    """Return a metric for a column's count of distinct non-null values, accurate to about 2%."""

    def build_sketch(df: DataFrame) -> Column | None:
        return (
            F.hll_sketch_agg(sketch_hash(column(name))) if name in df.columns else None
        )

    return Metric(
        "Column", name, "ApproxCountDistinct", StateKind.SKETCH, name, build_sketch
    )


def distinctness(*columns: str) -> Metric:
    """Return a metric for the ratio of distinct value combinations to rows.

    Rows with a null in any of the columns are excluded.
    """
    entity = "Column" if len(columns) == 1 else "Multicolumn"
    return Metric(
        entity,
        ",".join(columns),
        "Distinctness",
        StateKind.FREQUENCIES,
        columns,
        lambda df: None,
    )


def deduplicate_metrics(metrics: Iterable[Metric]) -> list[Metric]:
    """Deduplicate metrics, preserving order. A metric's index in the list is its ``metric_no``."""
    return list(dict.fromkeys(metrics))


def compute_metrics(
    df: DataFrame, metrics: Iterable[Metric], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each distinct metric for the whole table, or for each group of the ``by`` columns.

    Consecutive metrics are batched into one aggregation that reads only their columns; each
    distinctness metric requires its own shuffle. Returns ``by, metric_no, entity, instance, name,
    row_count, tally, value``, where ``tally`` is the count that ``value`` is derived from. Both are
    null if the metric cannot be computed, and ``value`` is also null if its denominator is zero.
    """
    metrics = deduplicate_metrics(metrics)
    distinctness_keys = {
        metric_no: metric.definition
        for metric_no, metric in enumerate(metrics)
        if metric.state is StateKind.FREQUENCIES
        and set(metric.definition) <= set(df.columns)
    }
    shared_df = _aggregate_shared_metrics(df, metrics, by).filter(
        ~F.col("metric_no").isin(list(distinctness_keys))
    )
    counts_df = union_all(
        [
            shared_df,
            *(
                _aggregate_distinctness(df, metric_no, keys, by)
                for metric_no, keys in distinctness_keys.items()
            ),
        ]
    )
    labels = [
        {"entity": m.entity, "instance": m.instance, "name": m.name} for m in metrics
    ]
    label_lookup = literal(
        labels, "array<struct<entity:string,instance:string,name:string>>"
    )
    return counts_df.withColumn("_label", label_lookup[F.col("metric_no")]).select(
        *map(column, by),
        "metric_no",
        "_label.*",
        "row_count",
        "tally",
        F.try_divide("tally", "base").alias("value"),
    )


def _aggregate_shared_metrics(
    df: DataFrame, metrics: Sequence[Metric], by: Sequence[str]
) -> DataFrame:
    def build_count_expr(metric: Metric) -> Column:
        state = metric.aggregate(df)
        if state is None:
            return F.lit(None)
        return (
            F.hll_sketch_estimate(state) if metric.state is StateKind.SKETCH else state
        )

    def aggregate_batch(indices: Sequence[int]) -> DataFrame:
        counts = F.array(*(build_count_expr(metrics[i]) for i in indices)).cast(
            "array<bigint>"
        )
        return (
            df.groupBy(*group_columns)
            .agg(F.count("*").alias("row_count"), counts.alias("_tallies"))
            .select(
                *group_columns,
                "row_count",
                F.posexplode("_tallies").alias("metric_no", "tally"),
            )
            .withColumn("metric_no", F.col("metric_no") + min(indices, default=0))
        )

    group_columns = [column(name) for name in by]
    batches = list(batch_columns(range(len(metrics)), METRICS_PER_SCAN)) or [[]]
    is_ratio = literal(
        [metric.state is StateKind.SHARE for metric in metrics], "array<boolean>"
    )
    denominator = F.when(is_ratio[F.col("metric_no")], F.col("row_count")).otherwise(1)
    return union_all(map(aggregate_batch, batches)).withColumn("base", denominator)


def _aggregate_distinctness(
    df: DataFrame, metric_no: int, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    group_columns = [column(name) for name in by]
    has_null = F.array_contains(
        F.array(*(column(name).isNull() for name in columns)), True
    )
    key = F.when(~has_null, F.struct(*map(column, columns))).alias("_key")
    return (
        df.groupBy(*group_columns, key)
        .agg(F.count("*").alias("_rows"))
        .groupBy(*group_columns)
        .agg(
            F.sum("_rows").alias("row_count"),
            F.lit(metric_no).alias("metric_no"),
            F.count("_key").alias("tally"),
            F.sum(F.when(F.col("_key").isNotNull(), F.col("_rows"))).alias("base"),
        )
        .fillna({"row_count": 0})
    )


def _has_path(schema: StructType, path: Sequence[str]) -> bool:
    data_type = schema
    for name in path:
        if not isinstance(data_type, StructType) or name not in data_type.names:
            return False
        data_type = data_type[name].dataType
    return True
