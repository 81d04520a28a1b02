"""Segment channels by reach and audience engagement."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmart.reports.videos import latest_counts
from trendmart.runtime import materialize_with_metrics, run_concurrently
from trendmart.sources.warehouse import Warehouse

CHANNEL_FEATURES = ("reach", "liking", "talk")

# k-means can converge to a poor local optimum, so run it with several seeds and keep the best fit.
SEEDS = (1, 2, 3)

# Convergence tolerance for centroid movement, in standard deviations.
TOLERANCE = 0.02


def segment_channels(warehouse: Warehouse, segments: int = 5) -> DataFrame:
    """Return :func:`build_channel_features` with a k-means ``segment``, numbered from 1 by ascending mean reach."""
    channels, feature_stats = materialize_with_metrics(
        build_channel_features(warehouse),
        **{name: F.array(F.avg(name), F.stddev_pop(name)) for name in CHANNEL_FEATURES},
    )
    if not any(stddev for _, stddev in feature_stats.values()):
        return channels.withColumn("segment", F.lit(1))
    scaled_cols = (
        (F.col(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in feature_stats.items()
    )
    features_df = channels.withColumn(
        "features", array_to_vector(F.array(*scaled_cols))
    )
    fit_jobs = (
        partial(KMeans(k=segments, seed=seed, tol=TOLERANCE).fit, features_df)
        for seed in SEEDS
    )
    best_model = min(
        run_concurrently(warehouse.spark, *fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
    clustered = best_model.transform(features_df)
    mean_reach = dict(clustered.groupBy("prediction").avg("reach").collect())
    segment = F.array_position(
        F.lit(sorted(mean_reach, key=mean_reach.get)), F.col("prediction")
    )
    return clustered.select(*channels.columns, segment.cast("int").alias("segment"))


def build_channel_features(warehouse: Warehouse) -> DataFrame:
    """Build log-scale features per channel from its videos' latest fact rows: mean views (``reach``), and
    likes (``liking``) and comments (``talk``) per thousand views."""

    def per_thousand_views(count_col: str) -> Column:
        return (
            1000
            * F.sum(F.greatest(count_col, F.lit(0.0)))
            / F.sum(F.col("views").cast("double"))
        )

    return (
        latest_counts(warehouse)
        .filter("channel_id IS NOT NULL")
        .groupBy("channel_id")
        .agg(
            F.log1p(F.avg("views")).alias("reach"),
            F.log1p(per_thousand_views("likes")).alias("liking"),
            F.log1p(per_thousand_views("comment_count")).alias("talk"),
        )
    )
