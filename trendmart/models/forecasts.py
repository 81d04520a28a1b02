"""Forecast a video's trending duration and next-day views, using a time-based train/holdout split."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmart.functions.counts import log_count, log_rate
from trendmart.models.regression import RobustRidge
from trendmart.runtime import materialize_with_metrics
from trendmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Trending days are counted within a window of this length, starting on the video's first trending date.
HORIZON_DAYS = 14

# Number of most recent days held out of training; doubled when the label spans a look-ahead window.
HOLDOUT_DAYS = 28


@dataclass(frozen=True)
class Forecast:
    """Predictions with the mean absolute error of the model and a naive baseline; None if no rows can be scored."""

    rows: DataFrame
    error: float | None
    naive_error: float | None


def forecast_trending_days(warehouse: Warehouse) -> Forecast:
    """Predict on how many of its first 14 days each recent video will trend, based on its first fact row.

    The target is log-transformed so that predictions lie near the median, which minimizes absolute error.
    The naive baseline is the training set median.
    """
    video_window = Window.partitionBy("video_sk").orderBy(F.unix_date("trending_date"))
    numeric_features = {
        "reach": log_count(F.col("views")),
        "reach_squared": log_count(F.col("views")) ** 2,
        "liking": log_rate(F.col("likes"), F.col("views")),
        "disliking": log_rate(F.col("dislikes"), F.col("views")),
        "talk": log_rate(F.col("comment_count"), F.col("views")),
    }
    categorical_cols = ["category_id", "country_code"]
    first_facts, metrics = materialize_with_metrics(
        warehouse.daily_facts()
        .withColumn(
            "days",
            F.count("*")
            .over(video_window.rangeBetween(0, HORIZON_DAYS - 1))
            .cast("int"),
        )
        .withColumn(
            "last_day", F.max("trending_date").over(Window.partitionBy("video_sk"))
        )
        .withColumn("is_first", F.row_number().over(video_window) == 1)
        .filter("is_first")
        .join(warehouse.videos.read(), "video_sk", "left")
        .withColumns(
            {
                **numeric_features,
                "first_day": F.col("trending_date"),
                "label": F.log("days"),
            }
        )
        .select(
            "video_sk",
            "first_day",
            "last_day",
            "days",
            "label",
            *numeric_features,
            *categorical_cols,
        ),
        newest=F.max("last_day"),
    )
    age_days = F.datediff(F.lit(metrics["newest"]), "first_day")
    train_df = first_facts.filter(age_days >= 2 * HOLDOUT_DAYS)
    scored = RobustRidge.fit(
        train_df, list(numeric_features), categorical_cols
    ).predict(first_facts.filter(age_days < 2 * HOLDOUT_DAYS))
    predictions = scored.select(
        "video_sk",
        "first_day",
        F.when(age_days >= HOLDOUT_DAYS, F.col("days")).alias("actual_days"),
        F.least(F.exp("prediction"), F.lit(HORIZON_DAYS)).alias("predicted_days"),
    )
    median_days = train_df.select(F.median("days")).first()[0]
    actual = F.col("actual_days")
    return _evaluate_forecast(
        "days on the lists",
        predictions,
        F.col("predicted_days") - actual,
        F.lit(median_days) - actual,
    )


def forecast_next_day_views(warehouse: Warehouse) -> Forecast:
    """Predict next-day views for each recent fact row with a positive view count.

    The target is daily log growth, which decays with the days since the video's first fact row and correlates
    with its previous growth. Errors are also on a log scale; the naive baseline predicts no change.
    """
    video_window = Window.partitionBy("video_sk").orderBy("trending_date")
    day = F.col("trending_date")
    views = F.col("views")
    decay = F.col("fading")
    tenure = F.datediff(day, F.first(day).over(video_window))
    interaction_features = {
        "fading_growth": F.col("last_growth") * decay,
        "fading_reach": F.log(views) * decay,
    }
    facts, metrics = materialize_with_metrics(
        warehouse.daily_facts()
        .filter(views > 0)
        .select(
            "video_sk",
            day,
            views,
            F.when(
                F.datediff(F.lead(day).over(video_window), day) == 1,
                F.lead(views).over(video_window),
            ).alias("next_views"),
            F.least(tenure, F.lit(HORIZON_DAYS)).alias("tenure"),
            (1 / (tenure + 1)).alias("fading"),
            F.zeroifnull(
                F.log(views / F.lag(views).over(video_window))
                / F.datediff(day, F.lag(day).over(video_window))
            ).alias("last_growth"),
        )
        .withColumns(
            {**interaction_features, "label": F.log(F.col("next_views") / views)}
        ),
        newest=F.max(day),
    )
    age_days = F.datediff(F.lit(metrics["newest"]), day)
    # Also exclude the last day before the holdout to avoid leakage: its label falls inside the holdout period.
    train_df = facts.filter((age_days > HOLDOUT_DAYS) & F.col("label").isNotNull())
    model = RobustRidge.fit(
        train_df, ["fading", "last_growth", *interaction_features], ["tenure"]
    )
    predictions = model.predict(facts.filter(age_days < HOLDOUT_DAYS)).select(
        "video_sk",
        day,
        views,
        "next_views",
        (views * F.exp("prediction")).alias("predicted_views"),
    )
    actual = F.col("next_views")
    return _evaluate_forecast(
        "next day's views",
        predictions,
        F.log(F.col("predicted_views") / actual),
        F.log(views / actual),
    )


def _evaluate_forecast(
    target_name: str, df: DataFrame, residual: Column, naive_residual: Column
) -> Forecast:
    df, errors = materialize_with_metrics(
        df, error=F.avg(F.abs(residual)), naive_error=F.avg(F.abs(naive_residual))
    )
    log.info(
        "Forecast of %s: error %s, against %s for the naive guess",
        target_name,
        *errors.values(),
    )
    return Forecast(df, **errors)
