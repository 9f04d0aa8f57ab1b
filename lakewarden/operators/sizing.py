"""Size-sensitive operations, such as collects and broadcasts, guarded by explicit size checks."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakewarden.functions.columns import column, literal

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
METADATA_LIMIT_ROWS = 100_000
_SALTS = 256
_KEY_BUCKETS = 4096


def collect_metadata(
    df: DataFrame, description: str, limit: int = METADATA_LIMIT_ROWS
) -> list[Row]:
    """Collect metadata rows, such as columns, rules or partitions, to the driver.

    Raises ``ValueError`` if there are more than ``limit`` rows, so the result is never truncated.
    """
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"found more than {limit} {description}")
    return rows


def create_metadata_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame of literals that can be read without a Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(literal(list(rows), f"array<struct<{schema}>>"))
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimiser prune it from the plan."""
    return spark.createDataFrame([], schema).limit(0)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive per-row work, but only if most cores would be idle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() < num_cores else df
    )


def fits_broadcast(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Check whether ``df`` is within the broadcast limit. It should be cheap to read twice."""
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= limit_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` passes :func:`fits_broadcast`, to avoid a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df) else df


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[Column | str],
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Inner-join the large, possibly skewed ``rows`` table to a much smaller ``lookup`` table.

    A lookup within the limit is broadcast. Otherwise a salted shuffle join is used, which takes an
    extra pass over the join keys of ``rows``. Only hot keys are replicated across salts, and their
    rows are assigned a salt by hashing ``spread_by``.
    """
    if fits_broadcast(lookup, limit_bytes):
        return rows.join(F.broadcast(lookup), list(on))
    salt_count = _salt_count_for_key(rows, lookup, on)
    salted_df = rows.withColumn("_salt", F.pmod(F.hash(*spread_by), salt_count))
    replicated_df = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    # Without a hint, Spark estimates size from the compressed files and may broadcast either side.
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"]).drop("_salt")


def _salt_count_for_key(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> Column:
    """Return a key's salt count for either join side: one, plus more in proportion to its frequency.

    Rows are counted per hash bucket, so the collected counts are bounded at any key cardinality.
    """
    join_keys = [column(name) for name in on]
    # Cast the keys to a common type so that equal values hash the same on both sides.
    common_schema = rows.select(*join_keys).union(lookup.select(*join_keys)).schema
    key_hash = F.hash(
        *(key.cast(field.dataType) for key, field in zip(join_keys, common_schema))
    )
    bucket = F.pmod(key_hash, F.lit(_KEY_BUCKETS))
    bucket_counts = Counter(
        dict(collect_metadata(rows.groupBy(bucket).count(), "key buckets"))
    )
    total_rows = max(bucket_counts.total(), 1)
    salt_counts = [
        1 + _SALTS * bucket_counts[i] // total_rows for i in range(_KEY_BUCKETS)
    ]
    return literal(salt_counts, "array<int>")[bucket]
