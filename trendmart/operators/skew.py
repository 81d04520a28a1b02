"""Salted joins for skewed join keys.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle and the next step
does not rely on the join's partitioning. Joins that may not meet those conditions are salted here.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS = 100_000

# Salt buckets are much smaller than a task's input, so that they distribute evenly across tasks.
ROWS_PER_SLICE = 5000

# Keys outside the top 1,000 each hold less than 0.1% of the rows and are joined unsalted.
MAX_HOT_KEYS = 1000
MAX_SALT_BUCKETS = 4096


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the key values too frequent for one task, and the number of salt buckets (``slices``) for each."""

    key: Sequence[str]
    hashes: Sequence[int] = ()
    slices: int = 1

    @classmethod
    def find(
        cls, df: DataFrame, key: Sequence[str], at_most: float = math.inf
    ) -> HotKeys:
        """Detect hot keys by counting rows per key, unless ``at_most``, a known bound on that count, rules them out."""
        if at_most <= HOT_KEY_ROWS:
            return cls(key)
        return cls._hottest(key, df.groupBy(F.xxhash64(*key)).count())

    @classmethod
    def among(cls, key_counts: DataFrame, key: Sequence[str]) -> HotKeys:
        """Like :meth:`find`, but for pre-aggregated input with one row per key value and a ``count`` column."""
        return cls._hottest(key, key_counts.select(F.xxhash64(*key), "count"))

    @classmethod
    def _hottest(cls, key: Sequence[str], counts: DataFrame) -> HotKeys:
        hot = dict(
            counts.filter(F.col("count") > HOT_KEY_ROWS)
            .orderBy(F.desc("count"))
            .limit(MAX_HOT_KEYS)
            .collect()
        )
        num_buckets = math.ceil(max(hot.values(), default=1) / ROWS_PER_SLICE)
        return cls(key, list(hot), min(num_buckets, MAX_SALT_BUCKETS))

    def join(
        self, df: DataFrame, lookup: DataFrame, spread_by: Sequence[str], how: str
    ) -> DataFrame:
        """Join on the key, salting hot keys by ``spread_by`` and replicating their lookup rows to every salt bucket.

        ``how`` must not preserve unmatched right-side rows: use inner, left, left_semi or left_anti. The join key
        must have the same types on both sides.
        """
        if not self.hashes:
            return df.join(lookup, list(self.key), how)
        num_buckets = F.when(
            F.xxhash64(*self.key).isin(*self.hashes), self.slices
        ).otherwise(1)
        salted = df.withColumn("_slice", F.pmod(F.hash(*spread_by), num_buckets))
        replicated = lookup.withColumn(
            "_slice", F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        return salted.join(replicated, [*self.key, "_slice"], how).drop("_slice")
