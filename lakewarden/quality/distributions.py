"""Column distribution statistics: quantiles, frequent values, drift and outlier bounds."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from lakewarden.functions.columns import finite_or_null, get_string_columns
from lakewarden.operators.cells import unpivot_as_text
from lakewarden.operators.sizing import create_metadata_df
from lakewarden.quality.profile import MAX_CATEGORIES, low_cardinality_candidates

_HASH_BUCKETS = 2**14
# Prevents floating-point error from excluding a value that lies exactly on a bound.
_BOUND_TOLERANCE = 1e-12


def approx_quantiles(
    df: DataFrame,
    paths: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate percentiles of numeric columns, with one row per column and percentile.

    ``paths`` may use dot notation for struct fields. Each result is a finite value from the column
    whose rank is within ``rank_error`` of the percentile. All columns share one scan.
    """
    probabilities = [percentile / 100 for percentile in percentiles]

    def summarize_column(path: str) -> Column:
        finite_value = finite_or_null(F.col(path))
        return F.struct(
            F.lit(path).alias("column_name"),
            F.count(finite_value).alias("numbers"),
            F.percentile_approx(
                finite_value, probabilities, math.ceil(1 / rank_error)
            ).alias("values"),
        )

    return (
        df.agg(F.array(*map(summarize_column, paths)).alias("summaries"))
        .select(F.inline("summaries"))
        .select(
            "*", F.posexplode(F.lit(list(percentiles))).alias("place", "percentile")
        )
        .select(
            "column_name",
            "percentile",
            "numbers",
            F.get("values", "place").alias("value"),
        )
    )


def frequent_values(df: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Return the frequent values of each string column, with exact counts.

    A value is frequent if its fraction of the column's non-null values is at least ``min_support``.
    The first scan counts by hash bucket. A frequent value can only fall in a frequent bucket, so
    the second scan filters out the long tail before the shuffle.
    """
    unpivoted_df = (
        unpivot_as_text(df, get_string_columns(df))
        .filter(F.col("value").isNotNull())
        .withColumn("bucket", F.pmod(F.xxhash64("value"), F.lit(_HASH_BUCKETS)))
    )
    is_frequent = F.col("occurrences") / F.col("non_null") >= min_support
    occurrences = F.count("*").alias("occurrences")
    frequent_buckets = (
        unpivoted_df.groupBy("column_name", "bucket")
        .agg(occurrences)
        .withColumn(
            "non_null", F.sum("occurrences").over(Window.partitionBy("column_name"))
        )
        .filter(is_frequent)
        .drop("occurrences")
    )
    # Safe to broadcast: a column has at most 1 / min_support frequent buckets at any table size.
    return (
        unpivoted_df.join(F.broadcast(frequent_buckets), ["column_name", "bucket"])
        .groupBy("column_name", "value", "non_null")
        .agg(occurrences)
        .filter(is_frequent)
        .select("column_name", "value", "occurrences", "non_null")
    )


def distribution_drift(
    df: DataFrame, is_baseline: Column, limit: int = MAX_CATEGORIES
) -> DataFrame:
    """Measure drift between the baseline rows and the remaining rows for each categorical column.

    Covers string columns with at most ``limit`` distinct baseline values. ``distance`` is the total
    variation distance, treating null as its own category. The result is empty unless there are both
    baseline and non-baseline rows.
    """
    candidates = low_cardinality_candidates(
        df.filter(is_baseline), get_string_columns(df), limit
    )
    flagged_df = df.withColumn("_is_baseline", is_baseline.eqNullSafe(True))
    count_exprs = [
        F.count_if("_is_baseline").alias("before"),
        F.count_if(~F.col("_is_baseline")).alias("after"),
    ]
    rows_before, rows_after = flagged_df.agg(*count_exprs).first()
    unpivoted_df = unpivot_as_text(
        flagged_df, candidates if rows_after else [], keep=["_is_baseline"]
    )
    before = F.col("before")
    after = F.col("after")
    has_value = F.col("value").isNotNull()
    frequency_diff = F.try_divide(before, F.lit(rows_before)) - F.try_divide(
        after, F.lit(rows_after)
    )
    is_new = has_value & (before == 0)
    return (
        unpivoted_df.groupBy("column_name", "value")
        .agg(*count_exprs)
        .groupBy("column_name")
        .agg(
            (F.sum(F.abs(frequency_diff)) / 2).alias("distance"),
            F.count_if(is_new).alias("new_values"),
            F.sum(F.when(is_new, after).otherwise(0)).alias("new_value_rows"),
            F.count_if(has_value & (after == 0)).alias("vanished_values"),
            F.count_if(has_value & (before > 0)).alias("baseline_values"),
        )
        .filter(F.col("baseline_values") <= limit)
        .drop("baseline_values")
    )


@dataclass
class _ClippingState:
    """Per-column sigma clipping state for :func:`learn_numeric_bounds`."""

    column_name: str
    passes: int = 0
    converged: bool = False
    lower_bound: float | None = None
    upper_bound: float | None = None
    numbers: int = 0
    kept: int = 0
    keep_from: float = -math.inf
    keep_to: float = math.inf

    def kept_summary(self) -> Column:
        finite_value = finite_or_null(F.col(self.column_name))
        inlier = F.when(
            finite_value.between(self.keep_from, self.keep_to), finite_value
        )
        return F.struct(
            F.count(inlier),
            F.avg(inlier),
            F.stddev_pop(inlier),
            F.min(inlier),
            F.max(inlier),
        )

    def advance(self, summary: Row, num_stddevs: float, max_passes: int) -> None:
        self.kept, mean, stddev, min_value, max_value = summary
        self.numbers = max(self.numbers, self.kept)
        if self.kept == 0:
            self.converged = True
        elif self.passes < max_passes:
            self.passes += 1
            mean = min(max(mean, min_value), max_value)
            margin = num_stddevs * stddev
            self.lower_bound, self.upper_bound = mean - margin, mean + margin
            self.keep_from = max(
                self.keep_from, self.lower_bound - margin * _BOUND_TOLERANCE
            )
            self.keep_to = min(
                self.keep_to, self.upper_bound + margin * _BOUND_TOLERANCE
            )
            self.converged = self.keep_from <= min_value and max_value <= self.keep_to


def learn_numeric_bounds(
    df: DataFrame, paths: Sequence[str], num_stddevs: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Estimate each column's expected range using iterative sigma clipping.

    Each pass permanently excludes values more than ``num_stddevs`` standard deviations from the
    mean of the remaining values, until convergence or ``max_passes``. The remaining values always
    form a single interval, so a pass is one filtered aggregation over the unconverged columns, and
    nothing is shuffled or persisted between passes.
    """
    states = [_ClippingState(path) for path in paths]
    # The extra scan only counts the values remaining after the last pass.
    for _ in range(max_passes + 1):
        active_states = [state for state in states if not state.converged]
        if not active_states:
            break
        summaries = df.agg(*(state.kept_summary() for state in active_states)).first()
        for state, summary in zip(active_states, summaries):
            state.advance(summary, num_stddevs, max_passes)
    return create_metadata_df(
        df.sparkSession,
        [{**asdict(state), "removed": state.numbers - state.kept} for state in states],
        "column_name string, passes int, converged boolean, lower_bound double, "
        "upper_bound double, kept bigint, removed bigint",
    )
