"""Mergeable metric states per ingest date, for metrics over any date range without a rescan.

``metrics`` maps each output column name to its metric.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewarden.functions.dates import ingest_date, format_month
from lakewarden.quality.metrics import Metric, StateKind
from lakewarden.sources.versioned import VersionedTable


def metric_states(df: DataFrame, metrics: Mapping[str, Metric]) -> DataFrame:
    """Aggregate by ``ingest_date`` into a ``row_count`` and one count or sketch per metric."""
    states = {name: metric.aggregate(df) for name, metric in metrics.items()}
    unsupported = [name for name, state in states.items() if state is None]
    if unsupported:
        raise ValueError(
            f"no mergeable state can be computed for {', '.join(unsupported)}"
        )
    return df.groupBy(ingest_date().alias("ingest_date")).agg(
        F.count("*").alias("row_count"),
        *(state.alias(name) for name, state in states.items()),
    )


def store_metric_states(
    df: DataFrame, metrics: Mapping[str, Metric], path: str
) -> DataFrame:
    """Overwrite only the state partitions for the dates in ``df`` and return all stored states."""
    table = VersionedTable(df.sparkSession, path, partition_by=["ingest_date"])
    table.replace_partitions(metric_states(df, metrics))
    return table.read()


def merge_metric_states(
    states_df: DataFrame, metrics: Mapping[str, Metric], *by: Column | str
) -> DataFrame:
    """Merge states into metric values, per group or overall, with the number of ``days`` merged."""
    row_count = F.coalesce(F.sum("row_count"), F.lit(0))

    def merge_metric(name: str, metric: Metric) -> Column:
        if metric.state is StateKind.SKETCH:
            return F.hll_sketch_estimate(F.hll_union_agg(name))
        total = F.coalesce(F.sum(name), F.lit(0))
        return (
            F.try_divide(total, row_count) if metric.state is StateKind.SHARE else total
        )

    return states_df.groupBy(*by).agg(
        F.count("*").cast("int").alias("days"),
        row_count.alias("row_count"),
        *(merge_metric(name, metric).alias(name) for name, metric in metrics.items()),
    )


def monthly_metrics(states_df: DataFrame, metrics: Mapping[str, Metric]) -> DataFrame:
    """Compute metrics for each month (``period`` YYYY-MM) and for the whole table (``all``)."""
    monthly_df = merge_metric_states(
        states_df, metrics, format_month(F.col("ingest_date")).alias("period")
    )
    overall_df = merge_metric_states(states_df, metrics).withColumn(
        "period", F.lit("all")
    )
    return monthly_df.unionByName(overall_df)


def rolling_metrics(
    states_df: DataFrame, metrics: Mapping[str, Metric], days: int = 7
) -> DataFrame:
    """Compute metrics over the trailing ``days`` days for each date with data (``window_end``)."""
    date = F.col("ingest_date")
    exploded_df = states_df.withColumn(
        "_offset", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    )
    windows_df = merge_metric_states(
        exploded_df, metrics, F.date_add(date, "_offset").alias("window_end")
    )
    return windows_df.join(
        states_df.select(date.alias("window_end")), "window_end", "left_semi"
    )
