"""Detect videos with artificially inflated or misreported counts.

Organic growth slows the longer a video trends, and likes and comments grow in line with views. Each fact row is
compared with its peer group using robust z-scores, because the median and interquartile range are insensitive
to the outliers being detected.

An impossible fact row, such as one with no views but thousands of likes, is a reporting error. It is excluded
from the growth metrics, where the return to normal would look like purchased views.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmart.functions.counts import log_count, log_rate
from trendmart.operators.lookups import materialize_lookup
from trendmart.runtime import pin
from trendmart.sources.warehouse import Warehouse

# Videos trending for at least this many days grow similarly enough to share one peer group.
MATURE_DAYS = 14

# Minimum peer group size for a baseline, and minimum like or comment count for a growth rate.
MIN_PEERS = 20
MIN_REACTIONS = 50

# Floor on a peer group's log-scale spread, so differences of a few percent are never flagged.
MIN_SPREAD = 0.05

# The interquartile range of the standard normal distribution.
_NORMAL_IQR = 1.349


def flag_inflated(warehouse: Warehouse, threshold: float = 4.0) -> DataFrame:
    """Label each trending video ``inflated``, ``misreported`` or ``organic``, with its max ``score`` and ``reasons``.

    A video is inflated if any of these signals scores at least ``threshold``:

    ``view_spike``: views grew much faster than for videos with the same trending tenure.
    ``views_without_reactions``: views grew without matching growth in likes and comments.
    ``reactions_without_views``: likes and comments grew much faster than views, and views did not decrease.
    ``views_fell``: cumulative views decreased, as happens when purchased views are removed.
    ``few_reactions``, ``many_reactions``: likes per view are far from the category median.

    Otherwise it is misreported if it has ``impossible_facts``: no views, or fewer views than likes or comments.
    """
    facts = pin(_compute_metrics(warehouse))
    with_baselines = facts
    for peer_key, measures in (
        ("tenure", ["growth", "lead"]),
        ("category_id", ["liking"]),
    ):
        with_baselines = with_baselines.join(
            materialize_lookup(facts.groupBy(peer_key).agg(*map(_quartiles, measures))),
            peer_key,
            "left",
        )
    signals = _anomaly_signals()
    video_scores = (
        with_baselines.withColumns(signals)
        .withColumn("score", F.greatest(*signals, F.lit(0.0)))
        .groupBy("video_sk")
        .agg(
            F.count("*").alias("facts"),
            F.count_if("is_impossible").alias("impossible_facts"),
            F.max_by("trending_date", F.struct("score", "trending_date")).alias(
                "worst_day"
            ),
            *(F.max(name).alias(name) for name in ("score", *signals)),
        )
    )
    is_inflated = F.col("score") >= threshold
    is_misreported = F.col("impossible_facts") > 0
    return video_scores.join(warehouse.videos.read(), "video_sk", "left").select(
        "video_sk",
        "video_id",
        "channel_id",
        "facts",
        "impossible_facts",
        (is_inflated | is_misreported).alias("flagged"),
        F.when(is_inflated, "inflated")
        .when(is_misreported, "misreported")
        .otherwise("organic")
        .alias("verdict"),
        "score",
        F.when(is_inflated, F.col("worst_day")).alias("worst_day"),
        F.concat_ws(
            ",", *(F.when(F.col(name) >= threshold, name) for name in signals)
        ).alias("reasons"),
    )


def _compute_metrics(warehouse: Warehouse) -> DataFrame:
    """Compute log-scale metrics per fact row, null if ``is_impossible``: ``change`` in views, daily ``growth``,
    ``lead`` (view change minus the change in likes, falling back to comments) and ``liking`` (likes per view).
    """
    video_window = Window.partitionBy("video_sk", "is_impossible").orderBy(
        "trending_date"
    )
    day = F.col("trending_date")
    views = F.col("views")
    previous_day = F.lag(day).over(video_window)

    def diff_from_previous(column: Column) -> Column:
        return column - F.lag(column).over(video_window)

    log_views_delta = diff_from_previous(log_count(views))
    log_reactions = (
        F.when(F.col(name) >= MIN_REACTIONS, log_count(F.col(name)))
        for name in ("likes", "comment_count")
    )
    metrics_df = (
        warehouse.daily_facts()
        .withColumn(
            "is_impossible", views < F.greatest("likes", "comment_count", F.lit(1))
        )
        .withColumn("views", F.when(~F.col("is_impossible"), views))
        .select(
            "video_sk",
            day,
            "is_impossible",
            F.least(
                F.datediff(previous_day, F.first(day).over(video_window)),
                F.lit(MATURE_DAYS),
            ).alias("tenure"),
            log_views_delta.alias("change"),
            (log_views_delta / F.datediff(day, previous_day)).alias("growth"),
            (
                log_views_delta - F.coalesce(*map(diff_from_previous, log_reactions))
            ).alias("lead"),
            log_rate(F.col("likes"), views).alias("liking"),
        )
    )
    return metrics_df.join(
        warehouse.videos.read().select("video_sk", "category_id"), "video_sk", "left"
    )


def _anomaly_signals() -> dict[str, Column]:
    log_views_delta = F.col("change")
    return {
        "view_spike": _z_score("growth"),
        "views_without_reactions": F.when(log_views_delta > 0, _z_score("lead")),
        "reactions_without_views": F.when(log_views_delta >= 0, -_z_score("lead")),
        "views_fell": -log_views_delta / MIN_SPREAD,
        "few_reactions": -_z_score("liking"),
        "many_reactions": _z_score("liking"),
    }


def _quartiles(measure: str) -> Column:
    quartiles = F.percentile_approx(measure, [0.25, 0.5, 0.75])
    return F.when(F.count(measure) >= MIN_PEERS, quartiles).alias(
        f"{measure}_quartiles"
    )


def _z_score(measure: str) -> Column:
    q1, median, q3 = (F.col(f"{measure}_quartiles")[index] for index in range(3))
    return (F.col(measure) - median) / F.greatest(
        (q3 - q1) / _NORMAL_IQR, F.lit(MIN_SPREAD)
    )
