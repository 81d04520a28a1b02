"""Prediction, segmentation, topic modelling and anomaly detection queries. Accuracy and error metrics are logged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendmart.models.anomalies import flag_inflated
from trendmart.models.categories import suggest_categories
from trendmart.models.forecasts import forecast_next_day_views, forecast_trending_days
from trendmart.models.segments import segment_channels
from trendmart.models.topics import discover_topics
from trendmart.sources.data_folder import DataFolder


def predict_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each staged video not in the warehouse, training on the stored videos' text."""
    data = DataFolder(spark, data_dir)
    return suggest_categories(data.staged, data.warehouse).rows


def predict_trending_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict how many of its first fourteen days each recent video will spend trending."""
    return forecast_trending_days(DataFolder(spark, data_dir).warehouse).rows


def predict_next_day_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the video's next-day views for each recent fact."""
    return forecast_next_day_views(DataFolder(spark, data_dir).warehouse).rows


def channel_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group channels into five segments by reach, likes and comments."""
    return segment_channels(DataFolder(spark, data_dir).warehouse)


def discover_video_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover topics within each category and return the closest topics for each video."""
    return discover_topics(DataFolder(spark, data_dir).warehouse)


def flag_inflated_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each trending video for artificially inflated counts, with reasons for those flagged."""
    return flag_inflated(DataFolder(spark, data_dir).warehouse)
