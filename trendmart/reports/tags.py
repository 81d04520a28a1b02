"""Tag reports: top tags per category, weekly growth, co-occurrence and centrality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmart.functions.dates import week_start
from trendmart.functions.text import tag_set
from trendmart.operators.cooccurrence import frequent_pairs
from trendmart.operators.graphs import weighted_pagerank
from trendmart.operators.picking import top_per_group
from trendmart.runtime import pin
from trendmart.sources.warehouse import Warehouse


def top_by_category(warehouse: Warehouse, places: int = 20) -> DataFrame:
    """Return the most frequent tags per category, with each tag's ``share`` of the category's videos."""
    videos = warehouse.videos.read()
    video_tags = videos.select(
        "category_id", F.explode(tag_set(F.col("tags"))).alias("tag")
    )
    tag_counts = video_tags.groupBy("category_id", "tag").agg(
        F.count("*").alias("videos")
    )
    top_tags = top_per_group(
        tag_counts, ["category_id"], [F.desc("videos"), F.asc("tag")], places
    )
    return top_tags.join(videos.groupBy("category_id").count(), "category_id").select(
        "category_id",
        "place",
        "tag",
        "videos",
        (F.col("videos") / F.col("count")).alias("share"),
    )


def rising(warehouse: Warehouse, places: int = 10) -> DataFrame:
    """Return each week's top tags by week-over-week gain in trending videos, excluding the first week."""
    video_weeks = warehouse.daily_facts().select(
        "video_sk", week_start(F.col("trending_date")).alias("week_start")
    )
    weekly_counts = (
        video_weeks.groupBy("video_sk")
        .agg(F.collect_set("week_start").alias("weeks"))
        .join(_tag_sets(warehouse).hint("merge"), "video_sk")
        .select("weeks", F.explode_outer("tags").alias("tag"))
        .filter("tag IS NOT NULL")
        .select("tag", F.explode("weeks").alias("week_start"))
        .groupBy("tag", "week_start")
        .agg(F.count("*").alias("videos"))
    )
    previous_week_window = (
        Window.partitionBy("tag")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    gains = (
        weekly_counts.withColumn(
            "videos_before", F.zeroifnull(F.max("videos").over(previous_week_window))
        )
        .withColumn("gain", F.col("videos") - F.col("videos_before"))
        .filter(
            (F.col("gain") > 0)
            & (F.col("week_start") > video_weeks.select(F.min("week_start")).scalar())
        )
    )
    top_tags = top_per_group(
        gains, ["week_start"], [F.desc("gain"), F.asc("tag")], places
    )
    return top_tags.select(
        "week_start", "place", "tag", "videos", "videos_before", "gain"
    )


def pairs(warehouse: Warehouse, min_videos: int = 3) -> DataFrame:
    """Return the tag pairs that co-occur in at least ``min_videos`` videos, with their ``lift``."""
    video_tags = pin(_tag_sets(warehouse))
    cooccurrence = frequent_pairs(video_tags, "video_sk", "tags", min_videos)
    tag_pairs = cooccurrence.pairs
    for side in ("a", "b"):
        tags = cooccurrence.items.select(
            F.col("item_id").alias(f"id_{side}"),
            F.struct("item", "support").alias(side),
        )
        tag_pairs = tag_pairs.join(tags, f"id_{side}")
    tag_a = F.least("a", "b")
    tag_b = F.greatest("a", "b")
    tagged_video_count = video_tags.select(F.count_if(F.size("tags") > 0)).scalar()
    return tag_pairs.select(
        tag_a["item"].alias("tag_a"),
        tag_b["item"].alias("tag_b"),
        F.col("together").alias("videos"),
        tag_a["support"].alias("videos_a"),
        tag_b["support"].alias("videos_b"),
        (
            F.expr("double(together)")
            * tagged_video_count
            / F.expr("double(a.support) * b.support")
        ).alias("lift"),
    )


def centrality(
    warehouse: Warehouse,
    min_videos: int = 2,
    iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Compute PageRank over tags that co-occur in at least ``min_videos`` videos, weighted by co-occurrence count."""
    cooccurrence = frequent_pairs(
        pin(_tag_sets(warehouse)), "video_sk", "tags", min_videos
    )
    scores = weighted_pagerank(cooccurrence.pairs, iterations, damping)
    tag_names = cooccurrence.items.select(
        F.col("item_id").alias("node"), F.col("item").alias("tag")
    )
    return scores.join(tag_names, "node").select("tag", "neighbours", "score")


def _tag_sets(warehouse: Warehouse) -> DataFrame:
    return warehouse.videos.read().select(
        "video_sk", tag_set(F.col("tags")).alias("tags")
    )
