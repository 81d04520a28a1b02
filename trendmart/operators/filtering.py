"""Filter on expensive columns without recomputing them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows by ``condition`` after their columns are computed, blocking predicate pushdown.

    Spark pushes a plain filter below a projection by inlining the projected expressions, so they are evaluated
    once for the filter and again for the output. The explode acts as a pushdown barrier.
    """
    return (
        df.withColumn("_keep", F.explode(F.array(condition)))
        .filter("_keep")
        .drop("_keep")
    )
