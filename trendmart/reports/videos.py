"""Reports on the performance of individual trending videos.

These reports read one fact row per video and day, so per-video window partitions are bounded by the number of days.
Counts are cumulative: a video's total is its maximum ``views``, and counts must not be summed across days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmart.functions.dates import utc_date, utc_hour
from trendmart.operators.lookups import Lookup, materialize_lookup
from trendmart.operators.order_statistics import exact_median
from trendmart.operators.picking import last_per_key, top_per_group
from trendmart.runtime import pin
from trendmart.schemas import COUNT_COLUMNS
from trendmart.sources.warehouse import Warehouse


def most_viewed(warehouse: Warehouse, places: int) -> DataFrame:
    """Return each day's top fact rows by views, with their rank in ``place``."""
    return top_per_group(
        warehouse.daily_facts(),
        ["trending_date"],
        [F.desc("views"), F.asc("video_sk")],
        places,
    )


def daily_top(warehouse: Warehouse, places: int = 10) -> DataFrame:
    """Return each day's most viewed videos. Large dimensions are filtered to those videos before any shuffle."""
    top_facts = Lookup.pin(most_viewed(warehouse, places))
    top_videos = warehouse.videos.read().join(
        top_facts.hinted(), "video_sk", "left_semi"
    )
    video_lookup = materialize_lookup(
        top_videos.select("video_sk", "video_id", "title", "channel_id", "category_id")
    )
    enriched = (
        top_facts.rows.join(video_lookup, "video_sk", "left")
        .join(
            warehouse.channels.read().join(video_lookup, "channel_id", "left_semi"),
            "channel_id",
            "left",
        )
        .join(warehouse.categories.read(), "category_id", "left")
    )
    fact_columns = ["trending_date", "place", "video_sk", "views", "country_code"]
    return enriched.select(
        *fact_columns, "video_id", "title", "channel_title", "category_name"
    )


def view_gains(warehouse: Warehouse) -> DataFrame:
    """Compute each fact row's change in views and likes since the video's previous trending date in any country."""
    video_window = Window.partitionBy("video_sk").orderBy("trending_date")
    gains = warehouse.daily_facts().select(
        "video_sk",
        "trending_date",
        "views",
        F.datediff("trending_date", F.lag("trending_date").over(video_window)).alias(
            "gap_days"
        ),
        (F.col("views") - F.lag("views").over(video_window)).alias("views_gain"),
        (F.col("likes") - F.lag("likes").over(video_window)).alias("likes_gain"),
    )
    return gains.withColumn("views_per_day", F.try_divide("views_gain", "gap_days"))


def filled_views(warehouse: Warehouse, max_missing_days: int = 7) -> DataFrame:
    """Return daily views per video, linearly interpolating gaps of up to ``max_missing_days``.

    Short gaps come from missing deliveries and would appear as drops in a chart. A longer gap means
    that the video stopped trending, so it is not filled.
    """
    video_window = Window.partitionBy("video_sk").orderBy("trending_date")
    days_to_next = F.col("span")
    day_offset = F.col("step")
    max_offset = F.when(
        days_to_next.between(1, max_missing_days + 1), days_to_next - 1
    ).otherwise(0)
    return (
        warehouse.daily_facts()
        .withColumn(
            "span",
            F.datediff(F.lead("trending_date").over(video_window), "trending_date"),
        )
        .withColumn(
            "slope",
            F.try_divide(
                F.lead("views").over(video_window) - F.col("views"), days_to_next
            ),
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), max_offset)))
        .select(
            "video_sk",
            F.date_add("trending_date", day_offset).alias("trending_date"),
            (F.col("views") + day_offset * F.zeroifnull("slope")).alias("views"),
            (day_offset > 0).alias("is_estimate"),
        )
    )


def streaks(warehouse: Warehouse) -> DataFrame:
    """Return each video's streaks of consecutive trending days, with the gap since the previous streak."""
    video_window = Window.partitionBy("video_sk")
    # Gaps and islands: the date minus its row number is constant within a streak.
    streak_key = F.date_sub(
        "trending_date", F.row_number().over(video_window.orderBy("trending_date"))
    )
    video_streaks = (
        warehouse.daily_facts()
        .withColumn("anchor", streak_key)
        .groupBy("video_sk", "anchor")
        .agg(
            F.min("trending_date").alias("first_day"),
            F.max("trending_date").alias("last_day"),
            F.count("*").cast("int").alias("days"),
            (
                F.max_by("views", "trending_date") - F.min_by("views", "trending_date")
            ).alias("views_gain"),
        )
    )
    streak_window = video_window.orderBy("first_day")
    return video_streaks.select(
        "video_sk",
        F.row_number().over(streak_window).alias("streak_no"),
        "first_day",
        "last_day",
        "days",
        "views_gain",
        (F.datediff("first_day", F.lag("last_day").over(streak_window)) - 1).alias(
            "days_away"
        ),
    )


def publish_heatmap(warehouse: Warehouse) -> DataFrame:
    """Compute trending video count, mean trending days and median peak views by UTC publish weekday and hour."""
    keys = ["day_of_week", "hour_of_day"]
    published_at = F.col("publish_time")
    time_buckets = (
        warehouse.videos.read()
        .filter(published_at.isNotNull())
        .select(
            "video_sk",
            F.dayname(utc_date(published_at)).alias("day_of_week"),
            utc_hour(published_at).alias("hour_of_day"),
        )
    )
    stats = (
        warehouse.daily_facts()
        .groupBy("video_sk")
        .agg(F.count("*").alias("days"), F.max("views").alias("peak"))
    )
    videos = pin(stats.join(time_buckets, "video_sk").drop("video_sk"))
    medians = exact_median(videos, keys, "peak").withColumnRenamed(
        "median", "median_peak_views"
    )
    return (
        videos.groupBy(*keys)
        .agg(F.count("*").alias("videos"), F.avg("days").alias("mean_days"))
        .join(medians, keys)
    )


def latest_counts(warehouse: Warehouse) -> DataFrame:
    """Return each video's attributes and latest counts, keeping only videos whose latest view count is positive."""
    latest_facts = last_per_key(
        warehouse.daily_facts(), ["video_sk"], ["trending_date"], COUNT_COLUMNS
    )
    return latest_facts.filter("views > 0").join(warehouse.videos.read(), "video_sk")
