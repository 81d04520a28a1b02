"""Globally ordered, consecutive row numbers without shuffling all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmart.runtime import materialize_with_metrics

# monotonically_increasing_id() stores the row's position in this many low bits and the partition ID above them.
_POSITION_BITS = 33


def assign_row_numbers(
    df: DataFrame, order: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Add 1-based row numbers in ``output_col``, and return the result and its row count.

    ``order`` must have no ties. The rows are sorted into range partitions and materialized, so that partition
    boundaries cannot change between the two passes. A row's number is its position in its partition plus the
    sizes of all preceding partitions; only those sizes, one per partition, are collected to the driver.
    """
    partition_id = F.shiftright(output_col, _POSITION_BITS).cast("int")
    position = F.col(output_col).bitwiseAND((1 << _POSITION_BITS) - 1)
    sorted_df, metrics = materialize_with_metrics(
        df.orderBy(*order).withColumn(output_col, F.monotonically_increasing_id()),
        rows=F.count("*"),
        last_range=F.zeroifnull(F.max(partition_id)),
    )
    preceding_partitions = range(metrics["last_range"])
    partition_sizes = (
        dict(sorted_df.groupBy(partition_id).count().collect())
        if preceding_partitions
        else {}
    )
    offsets = accumulate(
        (partition_sizes.get(index, 0) for index in preceding_partitions), initial=1
    )
    offset_array = F.split(F.lit(",".join(map(str, offsets))), ",").cast(
        "array<bigint>"
    )
    return (
        sorted_df.withColumn(output_col, F.get(offset_array, partition_id) + position),
        metrics["rows"],
    )
