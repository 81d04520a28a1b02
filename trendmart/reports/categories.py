"""Volume, time-to-trend and engagement reports per category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmart.functions.dates import utc_date
from trendmart.reports.videos import latest_counts
from trendmart.sources.warehouse import Warehouse


def calendar_rollup(warehouse: Warehouse) -> DataFrame:
    """Roll up fact counts, distinct videos and summed peak views by month, quarter, year and overall.

    Each period has one row per category and a total row with a null category. Periods are pre-aggregated
    per video, which turns the distinct count and the sum of peaks into simple aggregates.
    """
    period_cols = ["year", "quarter", "month"]
    category_cols = ["category_id", "category_name"]
    video_totals = (
        warehouse.daily_facts()
        .join(warehouse.dates.read(), "trending_date")
        .groupingSets(
            [["video_sk", *period_cols[:n]] for n in range(len(period_cols) + 1)],
            "video_sk",
            *period_cols,
        )
        .agg(F.count("*").alias("facts"), F.max("views").alias("peak"))
    )
    video_categories = warehouse.videos.read().join(
        warehouse.categories.read(), "category_id"
    )
    totals = (
        video_totals.join(video_categories, "video_sk")
        .groupingSets(
            [period_cols + category_cols, period_cols], *period_cols, *category_cols
        )
        .agg(
            F.sum("facts").alias("facts"),
            F.count("*").alias("videos"),
            F.sum("peak").alias("peak_views_sum"),
        )
    )
    grain_labels = (
        F.when(F.col(name).isNotNull(), name) for name in reversed(period_cols)
    )
    return totals.select(F.coalesce(*grain_labels, F.lit("all")).alias("grain"), "*")


def time_to_trend(warehouse: Warehouse) -> DataFrame:
    """Return the mean, median and 90th percentile of days from publication to first trending date per category.

    Videos that trend before their publication date are counted separately. The percentiles are exact and are
    computed from a histogram with one row per category and number of days.
    """
    first_dates = (
        warehouse.daily_facts()
        .groupBy("video_sk")
        .agg(F.min("trending_date").alias("first_day"))
    )
    delay_days = F.col("wait")
    category_window = Window.partitionBy("category_id")
    histogram = (
        first_dates.join(
            warehouse.videos.read().filter("publish_time IS NOT NULL"), "video_sk"
        )
        .groupBy(
            "category_id",
            F.datediff("first_day", utc_date(F.col("publish_time"))).alias("wait"),
        )
        .count()
        .withColumn("counted", F.when(delay_days >= 0, F.col("count")).otherwise(0))
        .withColumn("reached", F.sum("counted").over(category_window.orderBy("wait")))
        .withColumn("total", F.sum("counted").over(category_window))
    )

    def compute_percentile(percent: int) -> Column:
        return F.min(
            F.when(
                (delay_days >= 0)
                & (F.col("reached") * 100 >= F.col("total") * percent),
                delay_days,
            )
        )

    return histogram.groupBy("category_id").agg(
        F.sum("counted").alias("videos"),
        F.sum(F.col("count") - F.col("counted")).alias("listed_early"),
        F.try_divide(F.sum(delay_days * F.col("counted")), F.sum("counted")).alias(
            "mean_days"
        ),
        compute_percentile(50).alias("median_days"),
        compute_percentile(90).alias("p90_days"),
    )


def engagement(warehouse: Warehouse) -> DataFrame:
    """Return likes, dislikes and comments per view by category, skipping videos with that metric null or disabled."""

    def compute_rate(count_col: str, disabled_col: str) -> Column:
        is_eligible = F.col(count_col).isNotNull() & ~F.col(disabled_col).eqNullSafe(
            True
        )
        return F.try_divide(
            *(
                F.sum(F.when(is_eligible, F.col(name).cast("double")))
                for name in (count_col, "views")
            )
        )

    return (
        latest_counts(warehouse)
        .groupBy("category_id")
        .agg(
            F.count("*").alias("videos"),
            compute_rate("likes", "ratings_disabled").alias("like_rate"),
            compute_rate("dislikes", "ratings_disabled").alias("dislike_rate"),
            compute_rate("comment_count", "comments_disabled").alias("comment_rate"),
        )
    )
