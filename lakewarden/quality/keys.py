"""Candidate key metrics and discovery of near-unique column sets."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewarden.functions.columns import column
from lakewarden.operators.sizing import collect_metadata, create_metadata_df

ColumnSet = frozenset[str]

_SKETCH_SIZE = 8192
MAX_CANDIDATES = 12
"""Every row is hashed once per subset of the candidates, and 12 columns have 4,095 subsets."""


def key_distinctness(df: DataFrame, column_sets: Sequence[Sequence[str]]) -> DataFrame:
    """Count each column set's distinct value combinations and those that occur exactly once.

    Rows with a null in any of the set's columns are excluded. All sets share one scan.
    """
    counts = (
        _count_combinations(df, column_sets)
        .filter(~F.col("has_null"))
        .groupBy("set_no")
        .agg(
            F.sum("rows").alias("counted_rows"),
            F.count("*").alias("distinct_values"),
            F.count_if(F.col("rows") == 1).alias("unique_values"),
        )
    )
    labels = [
        {"set_no": i, "instance": ",".join(names)}
        for i, names in enumerate(column_sets)
    ]
    return (
        create_metadata_df(df.sparkSession, labels, "set_no int, instance string")
        .join(counts, "set_no", "left")
        .drop("set_no")
        .fillna(0)
        .withColumns(
            {
                "distinctness": F.try_divide("distinct_values", "counted_rows"),
                "uniqueness": F.try_divide("unique_values", "counted_rows"),
            }
        )
    )


def discover_keys(
    df: DataFrame, candidates: Sequence[str], min_coverage: float = 0.95
) -> DataFrame:
    """Find the minimal subsets of ``candidates`` that are near keys.

    A near key's distinct count is at least ``min_coverage`` times that of all candidates combined,
    treating null as a value. Counting every subset exactly would shuffle the table once per subset,
    so sketches first estimate which sets qualify. Adding a column never lowers a distinct count, so
    exact counts of just the minimal near keys and maximal non-keys verify the whole classification.
    If they contradict it, the boundary is updated and counted again, so the result is exact.
    """
    if len(candidates) > MAX_CANDIDATES:
        raise ValueError(
            f"at most {MAX_CANDIDATES} candidate columns can be searched at once"
        )
    full_set = frozenset(candidates)
    counts = _estimate_all_subsets(df, candidates)
    verified: set[ColumnSet] = set()
    while True:
        near_keys = {
            s for s, n in counts.items() if n / max(counts[full_set], 1) >= min_coverage
        }
        non_keys = counts.keys() - near_keys
        minimal_keys = [
            s for s in near_keys if not any(other < s for other in near_keys)
        ]
        maximal_non_keys = [
            s for s in non_keys if not any(other > s for other in non_keys)
        ]
        unverified = list({full_set, *minimal_keys, *maximal_non_keys} - verified)
        if not unverified:
            break
        counts_df = _count_combinations(df, unverified).groupBy("set_no").count()
        exact_counts = dict(collect_metadata(counts_df, "column sets"))
        counts.update(
            {
                names: exact_counts.get(set_no, 0)
                for set_no, names in enumerate(unverified)
            }
        )
        verified.update(unverified)
    key_rows = [
        {
            "key_columns": ",".join(name for name in candidates if name in key),
            "column_count": len(key),
            "distinct_values": counts[key],
            "coverage": counts[key] / counts[full_set],
        }
        for key in minimal_keys
    ]
    schema = (
        "key_columns string, column_count int, distinct_values bigint, coverage double"
    )
    return create_metadata_df(df.sparkSession, key_rows, schema)


def _count_combinations(
    df: DataFrame, column_sets: Sequence[Collection[str]]
) -> DataFrame:
    """Return ``set_no, has_null, rows`` for each distinct value combination of each column set."""
    names = sorted(set().union(*column_sets))
    # Replicate each row once per column set, then null out the columns outside that set.
    exploded_df = df.select(
        F.explode(F.sequence(F.lit(0), F.lit(len(column_sets) - 1))).alias("_set_no"),
        *map(column, names),
    )
    values, has_null = [], F.lit(False)
    for index, name in enumerate(names):
        in_set = F.col("_set_no").isin(
            [i for i, column_set in enumerate(column_sets) if name in column_set]
        )
        values.append(F.when(in_set, column(name)).alias(f"value_{index}"))
        has_null |= in_set & column(name).isNull()
    keys_df = exploded_df.select(
        F.col("_set_no").alias("set_no"), has_null.alias("has_null"), *values
    )
    return keys_df.groupBy(*keys_df.columns).agg(F.count("*").alias("rows"))


def _estimate_all_subsets(
    df: DataFrame, candidates: Sequence[str]
) -> dict[ColumnSet, int]:
    """Estimate each subset's distinct count by sampling the hashes with enough leading zeros.

    A subset's hash is the XOR of its columns' hashes, so all subsets cost little more than one.
    """
    max_cardinality = df.agg(
        F.approx_count_distinct(F.xxhash64(*map(column, candidates)))
    ).first()[0]
    leading_zeros = (max_cardinality // _SKETCH_SIZE).bit_length()
    indices = range(len(candidates))
    subsets = [subset for size in indices for subset in combinations(indices, size + 1)]
    hashed_df = df.select(
        *(
            F.xxhash64(F.lit(i), column(name)).alias(f"h{i}")
            for i, name in enumerate(candidates)
        )
    )
    subset_hashes = ", ".join(" ^ ".join(f"h{i}" for i in subset) for subset in subsets)
    sketches = (
        hashed_df.selectExpr(f"posexplode(array({subset_hashes})) AS (set_no, hash)")
        .filter(F.shiftrightunsigned("hash", 1) <= (2**63 - 1) >> leading_zeros)
        .groupBy("set_no")
        .agg(F.count_distinct("hash"))
    )
    sample_counts = dict(collect_metadata(sketches, "column sets"))
    return {
        frozenset(candidates[i] for i in subset): sample_counts.get(set_no, 0)
        << leading_zeros
        for set_no, subset in enumerate(subsets)
    }
