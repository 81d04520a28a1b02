"""Exact medians for groups of any size.

Spark's exact percentile collects all of a group's values in one task. This module first builds a fine-grained
histogram to find the buckets that contain each group's median, then sorts only those buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Each bucket is 0.1% wider than the previous one, so fewer than 90,000 buckets cover all 64-bit integers.
_BUCKETS_PER_LOG_UNIT = 1000


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's ``median`` of the non-null integers in ``value_col``, as a double."""
    value = F.col(value_col).cast("double")
    bucket = F.signum(value) * F.floor(F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    value_counts = (
        df.dropna(subset=[value_col])
        .groupBy(*group_cols, value_col)
        .count()
        .withColumn("range", bucket)
    )

    group_window = Window.partitionBy(*group_cols)
    group_size = F.sum("size").over(group_window)
    median_buckets = (
        value_counts.groupBy(*group_cols, "range")
        .agg(F.sum("count").alias("size"))
        .withColumn(
            "before", F.sum("size").over(group_window.orderBy("range")) - F.col("size")
        )
        .withColumns(
            {
                "lower": F.shiftright(group_size + 1, 1),
                "upper": F.shiftright(group_size, 1) + 1,
            }
        )
        .filter("before < upper AND before + size >= lower")
    )
    bucket_window = Window.partitionBy(*group_cols, "range").orderBy(value_col)
    ranked = value_counts.join(median_buckets, [*group_cols, "range"]).withColumn(
        "reached", F.col("before") + F.sum("count").over(bucket_window)
    )
    lower, upper = (
        F.min(F.when(F.col("reached") >= F.col(rank), value))
        for rank in ("lower", "upper")
    )
    return ranked.groupBy(*group_cols).agg(((lower + upper) / 2).alias("median"))
