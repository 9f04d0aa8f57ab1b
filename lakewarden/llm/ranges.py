"""Range partitioning into similarly sized blocks, so a global sort runs as many small windows.

Unlike ``repartitionByRange``, the boundaries are literals in the query plan. Every scan and task
retry therefore assigns a row to the same block, without needing a checkpoint.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.functions.columns import literal

LOWEST_HASH, HIGHEST_HASH = -(2**63), 2**63 - 1
_BLOCKS_PER_TASK = 4
_SAMPLES_PER_BLOCK = 16


def block_count(spark: SparkSession) -> int:
    """Return a block count large enough to hash evenly across the session's shuffle partitions."""
    return _BLOCKS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))


def bisect_array(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count items satisfying ``predicate`` by binary search. Matching items must come first."""
    top_bit = (F.length(F.bin(F.size(items))) - 1).cast("int")

    def advance(acc: Column, bit: Column) -> Column:
        candidate = acc + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(predicate(F.get(items, candidate - 1)), candidate).otherwise(acc)

    return F.aggregate(F.sequence(top_bit, F.lit(0)), F.lit(0), advance)


class KeyRanges:
    """Range partition boundaries for the single-column DataFrame ``keys``.

    Boundaries are estimated from a fixed-size sample, which affects only block balance.
    """

    def __init__(self, keys: DataFrame) -> None:
        sample_size = block_count(keys.sparkSession) * _SAMPLES_PER_BLOCK
        sample = keys.toDF("key").sample(
            min(1.0, sample_size / max(keys.count(), 1)), seed=0
        )
        sorted_keys = (
            sample.orderBy("key")
            .limit(2 * sample_size)
            .select(F.to_json(F.struct("key")))
            .collect()
        )
        bounds = []
        for (key,), group in groupby(
            sorted_keys[_SAMPLES_PER_BLOCK::_SAMPLES_PER_BLOCK]
        ):
            tiebreakers = range(
                LOWEST_HASH, HIGHEST_HASH, 2**64 // len(list(group)) + 1
            )
            bounds += [
                {**json.loads(key), "tie": tiebreaker} for tiebreaker in tiebreakers
            ]
        key_type = keys.schema[0].dataType.simpleString()
        self._cuts = literal(bounds, f"array<struct<key: {key_type}, tie: bigint>>")
        self._has_hot_key = any(bound["tie"] != LOWEST_HASH for bound in bounds)
        self.n_blocks = len(bounds) + 1

    def block(self, key: Column, tiebreaker: Column) -> Column:
        """Return a block index that is non-decreasing in ``(key, tiebreaker)``.

        The tiebreaker is a 64-bit hash that splits hot keys. It is unused if there are none.
        """
        tiebreaker = tiebreaker if self._has_hot_key else F.lit(LOWEST_HASH)
        sort_key = F.struct(key.alias("key"), tiebreaker.alias("tie"))
        return bisect_array(self._cuts, lambda bound: bound <= sort_key)
