"""Joins and group aggregates that tolerate arbitrary key skew."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lakewarden.scratch import materialize

MAX_HOT_KEYS = 65_536
MIN_ROWS_PER_SALT = 128


@dataclass(frozen=True)
class SkewedJoinLookup:
    """A checkpointed lookup table of unique keys, with each key's join row count in ``n_rows``."""

    table: DataFrame
    facts: dict[str, Any]

    @classmethod
    def of(cls, table: DataFrame, **metrics: Column) -> SkewedJoinLookup:
        """Checkpoint ``table``, observing row count statistics and ``metrics`` in the same pass."""
        metrics |= {"total": F.sum("n_rows"), "largest": F.max("n_rows")}
        observation = Observation()
        lookup = materialize(
            table.observe(observation, *(m.alias(n) for n, m in metrics.items()))
        )
        return cls(lookup, observation.get)

    def join(self, df: DataFrame, key: str, salt_by: str) -> DataFrame:
        """Inner-join ``df`` to the lookup table, salting hot keys with a hash of ``salt_by``.

        The number of salts is proportional to a key's row count. Only hot keys are broadcast. There
        are fewer than ``MAX_HOT_KEYS``, as each holds more than ``1 / MAX_HOT_KEYS`` of all rows.
        """
        rows_per_salt = max(
            (self.facts["total"] or 0) / MAX_HOT_KEYS, MIN_ROWS_PER_SALT
        )
        if (self.facts["largest"] or 0) <= rows_per_salt:
            return df.join(self.table.drop("n_rows"), key)
        n_salts = F.ceil(F.col("n_rows") / rows_per_salt)
        hot_keys = F.broadcast(
            self.table.filter(n_salts > 1).select(key, n_salts.alias("_salts"))
        )
        salt = F.pmod(F.xxhash64(salt_by), F.coalesce("_salts", F.lit(1)))
        salted = df.join(hot_keys, key, "left").withColumn("_salt", salt)
        replicated = self.table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return salted.join(replicated.drop("n_rows"), [key, "_salt"]).drop(
            "_salt", "_salts"
        )


def with_group_totals(
    df: DataFrame, key: str, salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add per-key aggregates to each row, like a window but without sending a group to one task."""
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    groups = SkewedJoinLookup.of(
        df.groupBy(key).agg(F.count("*").alias("n_rows"), *agg_exprs)
    )
    return groups.join(df, key, salt_by)
