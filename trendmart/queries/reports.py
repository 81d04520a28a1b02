"""Report queries for videos, categories, channels, countries and tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendmart.reports import categories, channels, countries, estimates, tags, videos
from trendmart.sources.data_folder import DataFolder


def daily_top_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed videos for each day."""
    return videos.daily_top(DataFolder(spark, data_dir).warehouse)


def daily_view_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the views and likes gained between each video's successive trending dates."""
    return videos.view_gains(DataFolder(spark, data_dir).warehouse)


def fill_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's views as a daily time series, with short gaps interpolated."""
    return videos.filled_views(DataFolder(spark, data_dir).warehouse)


def trending_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's streaks of consecutive trending days."""
    return videos.streaks(DataFolder(spark, data_dir).warehouse)


def publish_time_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return video performance by weekday and hour of publication."""
    return videos.publish_heatmap(DataFolder(spark, data_dir).warehouse)


def category_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume per category by month, quarter and year, with totals."""
    return categories.calendar_rollup(DataFolder(spark, data_dir).warehouse)


def time_to_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the days from publication to first trending date for each category."""
    return categories.time_to_trend(DataFolder(spark, data_dir).warehouse)


def engagement_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likes, dislikes and comments per view for each category."""
    return categories.engagement(DataFolder(spark, data_dir).warehouse)


def channel_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channels by how often their videos trended."""
    return channels.leaderboard(DataFolder(spark, data_dir).warehouse)


def channel_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's trending activity over a trailing seven-day window."""
    return channels.rolling_week(DataFolder(spark, data_dir).warehouse)


def channel_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the channels in each weekly cohort that trend again in later weeks."""
    return channels.cohort_retention(DataFolder(spark, data_dir).warehouse)


def channel_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the titles that belong to the same renamed channel."""
    return channels.alias_groups(DataFolder(spark, data_dir).staged)


def country_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's share of trending listings per country."""
    return countries.category_share(DataFolder(spark, data_dir).staged)


def country_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the videos shared by each pair of countries."""
    return countries.overlap(DataFolder(spark, data_dir).staged)


def cross_country_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where videos trend first and which countries they spread to."""
    return countries.spread(DataFolder(spark, data_dir).staged)


def list_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the videos that enter, stay on and leave each country's trending list day over day."""
    return countries.turnover(DataFolder(spark, data_dir).staged)


def top_tags_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most used tags in each category."""
    return tags.top_by_category(DataFolder(spark, data_dir).warehouse)


def rising_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten tags with the largest increase in trending videos for each week."""
    return tags.rising(DataFolder(spark, data_dir).warehouse)


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag pairs that co-occur on at least three videos, with their lift."""
    return tags.pairs(DataFolder(spark, data_dir).warehouse)


def tag_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's centrality in the tag co-occurrence graph."""
    return tags.centrality(DataFolder(spark, data_dir).warehouse)


def approx_distinct_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct video and channel counts per country and month, with totals."""
    return estimates.distinct_reach(DataFolder(spark, data_dir).staged)


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate view count percentiles for each country."""
    return estimates.view_quantiles(DataFolder(spark, data_dir).staged)


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's most frequent tags with their frequencies."""
    return estimates.frequent_tags(DataFolder(spark, data_dir).staged)
