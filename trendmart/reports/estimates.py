"""Estimates over all staged rows using mergeable sketches and counts. Only partial aggregates are shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmart.functions.text import tag_set
from trendmart.operators.lookups import materialize_lookup
from trendmart.sources.staging import parse_trending_date

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
HLL_REGISTER_BITS = 14

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 10_000


def distinct_reach(staged: DataFrame) -> DataFrame:
    """Estimate distinct video and channel counts per country and month. A null country or month marks a total.

    Each row updates one pair of HyperLogLog sketches; totals are computed by merging those sketches.
    """

    def build_sketch(name: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
        return F.hll_sketch_agg(
            F.when(F.col(name).isNotNull(), F.xxhash64(name)), HLL_REGISTER_BITS
        )

    sketches = (
        parse_trending_date(staged)
        .filter("trending_date IS NOT NULL")
        .groupBy("country_code", F.trunc("trending_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("rows"),
            build_sketch("video_id").alias("videos"),
            build_sketch("channel_title").alias("channels"),
        )
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("videos", "channels")
    )
    return sketches.cube("country_code", "month_start").agg(
        F.sum("rows").alias("row_count"), *estimates
    )


def view_quantiles(
    staged: DataFrame, percents: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Return approximate view count percentiles, with one row per country and ``percent``."""
    quantiles = F.percentile_approx(
        "views", [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    return (
        staged.filter("views IS NOT NULL")
        .groupBy("country_code")
        .agg(
            F.count("*").alias("row_count"),
            F.map_from_arrays(F.lit(list(percents)), quantiles).alias("quantiles"),
        )
        .select("*", F.explode("quantiles").alias("percent", "views"))
        .select("country_code", "percent", "row_count", "views")
    )


def frequent_tags(staged: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Return the tags that appear on at least ``min_share`` of a country's rows, with their ``frequency``.

    Tag counts are aggregated map-side before the shuffle. This is exact and, unlike a sketch, needs no bound on
    the number of tags per row.
    """
    tags = staged.select(
        "country_code", F.explode_outer(tag_set(F.col("tags"))).alias("tag")
    ).filter("tag IS NOT NULL")
    totals = materialize_lookup(
        staged.groupBy("country_code").agg(F.count("*").alias("country_rows"))
    )
    tag_counts = (
        tags.groupBy("country_code", "tag")
        .agg(F.count("*").alias("frequency"))
        .join(totals, "country_code")
    )
    frequent = tag_counts.filter(
        F.col("frequency") / F.col("country_rows") >= min_share
    )
    return frequent.select("country_code", "tag", "country_rows", "frequency")
