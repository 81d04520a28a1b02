"""Select the first, last or top N rows per group. The ordering must have no ties within a group.

All of these reduce map-side before the shuffle, so even a heavily skewed group sends only a few rows per input
partition to its final task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``key`` and ``columns`` from each key's first row by ``order``, preserving that row's nulls."""
    return _deduplicate_by_key(F.min_by, df, key, order, columns)


def last_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``key`` and ``columns`` from each key's last row by ``order``, preserving that row's nulls."""
    return _deduplicate_by_key(F.max_by, df, key, order, columns)


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group by ``order``, with their 1-based rank in ``place``."""
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("place", rank).filter(F.col("place") <= limit)


def _deduplicate_by_key(
    agg_func: Callable[..., Column],
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    value_cols = [name for name in columns if name not in key]
    if not value_cols:
        return df.select(*key).distinct()
    if len(order) == 1:
        # Avoiding structs lets Spark use hash aggregation for numeric columns, which needs no sort.
        return df.groupBy(*key).agg(
            *(agg_func(name, order[0]).alias(name) for name in value_cols)
        )
    selected_row = agg_func(F.struct(*value_cols), F.struct(*order))
    return df.groupBy(*key).agg(selected_row.alias("picked")).select(*key, "picked.*")
