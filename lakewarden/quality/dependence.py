"""Pairwise column dependence statistics, which single-column profiles do not capture."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lakewarden.functions.columns import (
    column,
    sketch_hash,
    literal,
    get_string_columns,
)
from lakewarden.functions.text import NUMBER_PATTERN, full_match
from lakewarden.operators.cells import union_all
from lakewarden.operators.sizing import collect_metadata, create_metadata_df
from lakewarden.scratch import materialize

_VALUE_BUCKETS = 4096
# A pre-aggregated pair is shuffled as four numbers and a raw cell as one, so map-side aggregation
# only pays off for values that occur more often than this.
_RARE_ROWS_PER_VALUE = 3
# Ratio of rare-value rows to the largest non-null count of any column. Below this, a separate
# scan is not worth its cost.
_MIN_RARE_RATIO = 0.25
_CELLS_PER_TASK = 1_000_000


def profile_pairs(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute dependence statistics for each pair of ``columns`` (default: all string columns).

    Returns one row per pair, with ``column_a`` sorting before ``column_b``. Entropies and mutual
    information, in nats, are computed over the ``counted_rows`` where both values are non-null.
    Pearson ``correlation`` is computed over the ``numeric_rows`` where both values are numeric.
    Statistics are rounded to six decimal places, or null if undefined.

    Values are counted by their 64-bit hashes and frequent values are aggregated before each
    shuffle, so neither long strings nor data skew overload a task. ``df`` is scanned three times,
    plus once per identifier column. The cost is quadratic in the number of columns.
    """
    names = sorted(get_string_columns(df) if columns is None else columns)
    pairs = enumerate(combinations(names, 2))
    pair_rows = [
        {"pair": pair_id, "column_a": a, "column_b": b} for pair_id, (a, b) in pairs
    ]
    profile = create_metadata_df(
        df.sparkSession, pair_rows, "pair int, column_a string, column_b string"
    )

    hashed_df = df.select(
        *(sketch_hash(column(name)).alias(f"_{i}") for i, name in enumerate(names))
    )
    marginals = materialize(_compute_marginals(hashed_df))
    index = F.col("place")
    other_index = F.col("other")
    marginal_stats = marginals.groupBy(
        _pair_number(index, other_index, len(names)).alias("pair")
    ).agg(
        F.max(F.when(index < other_index, F.col("entropy"))).alias("entropy_a"),
        F.max(F.when(index > other_index, F.col("entropy"))).alias("entropy_b"),
    )
    joint_stats = (
        union_all(_compute_joint_counts(hashed_df, _find_identifier_columns(marginals)))
        .groupBy("pair")
        .agg(F.sum("count").alias("counted_rows"), _entropy().alias("entropy_ab"))
    )

    numeric_values = [
        F.when(full_match(column(name), NUMBER_PATTERN), column(name)) for name in names
    ]
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    numeric_stats = (
        _explode_value_pairs(df, numeric_values, "double")
        .groupBy("pair")
        .agg(
            F.count("*").alias("numeric_rows"),
            F.when(both_vary, pearson).alias("correlation"),
        )
    )
    for stats in (marginal_stats, joint_stats, numeric_stats):
        profile = profile.join(stats, "pair", "left")
    # Mutual information is non-negative, but floating-point error can push it just below zero.
    mutual_information = F.abs(
        F.col("entropy_a") + F.col("entropy_b") - F.col("entropy_ab")
    )
    return profile.select(
        "column_a",
        "column_b",
        "counted_rows",
        F.round("entropy_a", 6).alias("entropy_a"),
        F.round("entropy_b", 6).alias("entropy_b"),
        F.round(mutual_information, 6).alias("mutual_information"),
        "numeric_rows",
        F.round("correlation", 6).alias("correlation"),
    ).fillna(0, ["counted_rows", "numeric_rows"])


def _compute_marginals(hashed_df: DataFrame) -> DataFrame:
    """Compute ``rows, values, entropy`` for column ``place`` where column ``other`` is non-null.

    Each value is shuffled once for all its pairs, with one count per other column. When ``other``
    equals ``place``, the result has one row per hash ``bucket`` of the column's values.
    """
    cells = F.array(*hashed_df.columns).cast("array<bigint>")
    non_null_counts = F.array(*map(F.count, hashed_df.columns)).cast("array<bigint>")
    bucket = F.when(F.col("place") == F.col("other"), _bucket("value"))
    return (
        hashed_df.select("*", F.posexplode(cells).alias("place", "value"))
        .filter("value IS NOT NULL")
        .groupBy("place", "value")
        .agg(non_null_counts.alias("filled"))
        .select("place", "value", F.posexplode("filled").alias("other", "count"))
        .filter("count > 0")
        .groupBy("place", "other", bucket.alias("bucket"))
        .agg(
            F.sum("count").alias("rows"),
            F.count("*").alias("values"),
            _entropy().alias("entropy"),
        )
    )


def _find_identifier_columns(marginals: DataFrame) -> list[Row]:
    """Return the columns with many ``rare_rows``, and the ``rare_buckets`` containing those rows.

    Buckets containing a frequent value are excluded, which limits skew: a value treated as rare
    never accounts for more than a few buckets' share of the column's rows.
    """
    is_rare = F.col("rows") <= _RARE_ROWS_PER_VALUE * F.col("values")
    summary_df = (
        marginals.filter("place = other")
        .groupBy("place")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum(F.when(is_rare, F.col("rows")).otherwise(0)).alias("rare_rows"),
            F.collect_list(F.when(is_rare, F.col("bucket"))).alias("rare_buckets"),
        )
    )
    summaries = sorted(collect_metadata(summary_df, "columns"))
    max_rows = max((summary.rows for summary in summaries), default=0)
    return [
        summary
        for summary in summaries
        if summary.rare_rows > _MIN_RARE_RATIO * max_rows
    ]


def _compute_joint_counts(
    hashed_df: DataFrame, identifiers: Sequence[Row]
) -> Iterator[DataFrame]:
    """Yield ``pair, count`` DataFrames whose union has one row per distinct value pair.

    Pairs involving a rare value seldom repeat, so those rows are repartitioned once by that value
    and exploded into pairs after the shuffle. All other pairs are aggregated before the shuffle.
    """
    names = hashed_df.columns
    min_partitions = int(
        hashed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    for identifier in identifiers:
        name, rare_buckets = names[identifier.place], set(identifier.rare_buckets)
        rare_mask = literal(
            [bucket in rare_buckets for bucket in range(_VALUE_BUCKETS)],
            "array<boolean>",
        )
        is_rare = rare_mask[_bucket(name)]
        # Spark would size these partitions by input rows, not by the far larger number of pairs.
        num_partitions = max(
            min_partitions, identifier.rare_rows * len(names) // _CELLS_PER_TASK
        )
        pair_id = _pair_number(F.lit(identifier.place), F.col("other"), len(names))
        yield (
            hashed_df.filter(is_rare)
            .repartition(num_partitions, name)
            .select(name, F.posexplode(F.array(*names)).alias("other", "value"))
            .filter(F.col("value").isNotNull() & (F.col("other") != identifier.place))
            .groupBy(name, "other", "value")
            .count()
            .select(pair_id.alias("pair"), "count")
        )
        # All pairs with these values are now counted. Null them out to avoid double counting.
        hashed_df = hashed_df.withColumn(name, F.when(~is_rare, F.col(name)))
    remaining_pairs = _explode_value_pairs(
        hashed_df, [F.col(name) for name in names], "bigint"
    )
    yield remaining_pairs.groupBy("pair", "a", "b").count().select("pair", "count")


def _entropy() -> Column:
    """Return the entropy aggregate for a group with one ``count`` row per distinct value."""
    count = F.col("count")
    return F.abs(F.log(F.sum(count)) - F.sum(count * F.log(count)) / F.sum(count))


def _bucket(hash_column: str) -> Column:
    return F.pmod(hash_column, F.lit(_VALUE_BUCKETS)).cast("int")


def _pair_number(index: Column, other_index: Column, num_columns: int) -> Column:
    """Return the ``pair`` ID for two column indices in either order, or null if they are equal."""
    pair_ids = [[None] * num_columns for _ in range(num_columns)]
    for pair_id, (a, b) in enumerate(combinations(range(num_columns), 2)):
        pair_ids[a][b] = pair_ids[b][a] = pair_id
    return literal(pair_ids, "array<array<int>>")[index][other_index]


def _explode_value_pairs(
    df: DataFrame, values: Sequence[Column], value_type: str
) -> DataFrame:
    """Explode each row into one ``pair, a, b`` row per pair of non-null ``values``."""
    index_pairs = literal(
        list(combinations(range(len(values)), 2)), "array<array<int>>"
    )
    a, b = (F.get("values", F.col("places")[side]) for side in (0, 1))
    return (
        df.select(F.array(*values).cast(f"array<{value_type}>").alias("values"))
        .select("values", F.posexplode(index_pairs).alias("pair", "places"))
        .select("pair", a.alias("a"), b.alias("b"))
        .filter("a IS NOT NULL AND b IS NOT NULL")
    )
