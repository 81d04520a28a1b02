"""Lookup joins that choose a join strategy from the measured size of a computed table.

Spark can only estimate the size of an aggregate, and adaptive query execution corrects the estimate only after the
large side has been shuffled. The small side is therefore materialized and measured first.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from trendmart.operators.skew import HotKeys
from trendmart.runtime import materialize_with_metrics

MAX_BROADCAST_BYTES = 32 * 2**20

# A hash join avoids sorting the large side but cannot spill. This is a safe in-memory size per task.
MAX_HASHED_BYTES = 64 * 2**20

_ROW_OVERHEAD_BYTES = 32

# This many hashes per 64-bit Bloom filter word gives a false positive rate of about 1 in 30.
_HASHES_PER_WORD = 8


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with few ``rows`` per join key value, and its ``size`` in bytes."""

    rows: DataFrame
    size: int

    @classmethod
    def pin(cls, df: DataFrame) -> Lookup:
        materialized, metrics = materialize_with_metrics(
            df, size=estimate_size_bytes(df.schema)
        )
        return cls(materialized, **metrics)

    @property
    def is_small(self) -> bool:
        return self.size <= MAX_BROADCAST_BYTES

    def hinted(self) -> DataFrame:
        """Return the rows with a hint for the cheapest join strategy that their size allows."""
        return (
            F.broadcast(self.rows)
            if self.is_small
            else with_shuffle_join_hint(self.rows, self.size)
        )

    def attach_to(
        self,
        df: DataFrame,
        key: Sequence[str],
        spread_by: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join ``df`` to the lookup on ``key``. If a shuffle is needed, hot keys are salted by ``spread_by``."""
        hot_keys = HotKeys(key) if self.is_small else HotKeys.find(df, key)
        return hot_keys.join(df, self.hinted(), spread_by, how)


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with a join hint. Meant for tables that stay small at scale, such as one row per category."""
    return Lookup.pin(df).hinted()


def prefilter_by_hash(
    df: DataFrame, hashes: DataFrame, hash_col: str, hash_count: int
) -> DataFrame:
    """Keep the rows of ``df`` whose 64-bit ``hash_col`` appears in ``hashes``, plus some false positives.

    Use this to drop wide rows before an exact step shuffles them. The Bloom filter is sized for ``hash_count``
    entries but capped so that it can always be broadcast, which avoids shuffling ``df``. Beyond that cap, the
    false positive rate rises.
    """
    num_words = (
        min(
            hash_count // _HASHES_PER_WORD,
            MAX_BROADCAST_BYTES // (_ROW_OVERHEAD_BYTES + 16),
        )
        + 1
    )
    word_index = F.pmod(F.shiftright(hash_col, 24), F.lit(num_words))
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(`{hash_col}`, {shift}) & 63))"
            for shift in (0, 6, 12, 18)
        )
    )
    bloom_filter = hashes.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def with_shuffle_join_hint(df: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a shuffle hash join if each task's share of ``size_bytes`` fits in memory, otherwise a sort-merge join."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.hint(
        "shuffle_hash" if size_bytes <= num_partitions * MAX_HASHED_BYTES else "merge"
    )


def estimate_size_bytes(schema: StructType) -> Column:
    """Return an aggregate expression that estimates the total memory that rows of ``schema`` use in a join."""
    size_exprs = [str(_ROW_OVERHEAD_BYTES + 8 * len(schema))]
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)) or not isinstance(
            field.dataType, AtomicType
        ):
            size_exprs.append(f"zeroifnull(octet_length(string(`{field.name}`)))")
    return F.expr(f"zeroifnull(sum({' + '.join(size_exprs)}))")
