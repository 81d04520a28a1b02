"""Exact co-occurrence counts for the items of an array column.

Pairs are generated within each row's array without a self-join, so very common items do not cause skew.
Three lossless optimizations run first: items below the minimum support are pruned (the Apriori principle),
items are encoded as integers, and identical arrays are deduplicated before being exploded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmart.operators.lookups import Lookup

# Longer arrays are split across several rows, each generating the pairs for at most this many left-hand items.
LEADS_PER_ROW = 128


@dataclass(frozen=True)
class Cooccurrence:
    """Frequent ``items`` (``item_id``, ``item``, ``support``) and ``pairs`` (``id_a``, ``id_b``, ``together``)."""

    items: DataFrame
    pairs: DataFrame


def frequent_pairs(
    df: DataFrame, id_col: str, items_col: str, min_support: int
) -> Cooccurrence:
    """Find all item pairs that co-occur in at least ``min_support`` rows. Arrays must not contain duplicates."""
    exploded = df.select(id_col, F.explode_outer(items_col).alias("item")).filter(
        "item IS NOT NULL"
    )
    support = (
        exploded.groupBy("item")
        .agg(F.count("*").alias("support"))
        .filter(F.col("support") >= min_support)
    )
    items = Lookup.pin(support.withColumn("item_id", F.monotonically_increasing_id()))
    baskets = (
        items.attach_to(exploded, ["item"], spread_by=[id_col])
        .groupBy(id_col)
        .agg(F.sort_array(F.collect_list("item_id")).alias("ids"))
        .filter(F.size("ids") > 1)
    )
    suffixes = (
        baskets.select(
            "ids",
            F.explode(F.sequence(F.lit(1), F.size("ids"), F.lit(LEADS_PER_ROW))).alias(
                "start"
            ),
        )
        .groupBy(F.slice("ids", "start", F.size("ids")).alias("tail"))
        .agg(F.count("*").alias("copies"))
    )
    pairs = (
        suffixes.select(
            "*", F.posexplode(F.slice("tail", 1, LEADS_PER_ROW)).alias("lead", "id_a")
        )
        .select(
            "copies",
            "id_a",
            F.explode(F.slice("tail", F.col("lead") + 2, F.size("tail"))).alias("id_b"),
        )
        .groupBy("id_a", "id_b")
        .agg(F.sum("copies").alias("together"))
        .filter(F.col("together") >= min_support)
    )
    return Cooccurrence(items.rows, pairs)
