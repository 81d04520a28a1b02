"""Suggest categories for new videos from their text, especially for videos that a load would drop."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmart.functions.text import words
from trendmart.operators.picking import first_per_key
from trendmart.runtime import materialize_with_metrics
from trendmart.schemas import ARRIVAL_ORDER, VIDEO_TEXT_COLUMNS
from trendmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Feature hashing keeps the model size fixed regardless of vocabulary size.
NUM_HASH_FEATURES = 2**16
SMOOTHING = 0.5


@dataclass(frozen=True)
class CategorySuggestions:
    """Predicted categories, and their accuracy on videos whose given category appears in the training data."""

    rows: DataFrame
    accuracy: float | None


def suggest_categories(
    staged: DataFrame, warehouse: Warehouse, hashed_words: int = NUM_HASH_FEATURES
) -> CategorySuggestions:
    """Train on the warehouse's videos and classify each new staged video using the text of its first row.

    The model is complement naive Bayes (Rennie et al., 2003), which trains in one pass and is robust to
    class imbalance. Staged categories are used only to measure accuracy.
    """
    videos = warehouse.videos.read()
    categories = sorted(videos.select(F.collect_set("category_id")).first()[0])
    if not categories:
        raise ValueError(
            f"{warehouse.videos.path} has no videos to learn categories from."
        )
    category_array = F.lit(categories).cast("array<bigint>")
    hasher = HashingTF(
        inputCol="words", outputCol="features", numFeatures=hashed_words, binary=True
    )

    def with_features(df: DataFrame) -> DataFrame:
        return hasher.transform(
            df.withColumn("words", words(F.concat_ws(" ", *VIDEO_TEXT_COLUMNS)))
        )

    train_df = with_features(videos).withColumn(
        "label", F.array_position(category_array, F.col("category_id")) - 1
    )
    model = NaiveBayes(
        modelType="complement", smoothing=SMOOTHING, probabilityCol=""
    ).fit(train_df)
    new_videos = first_per_key(
        staged.filter("video_id IS NOT NULL"),
        ["video_id"],
        ARRIVAL_ORDER,
        ["category_id", *VIDEO_TEXT_COLUMNS],
    ).join(videos, "video_id", "left_anti")
    actual = F.col("given_category_id")
    predicted = F.col("predicted_category_id")
    predictions, metrics = materialize_with_metrics(
        model.transform(with_features(new_videos)).select(
            "video_id",
            F.col("category_id").alias("given_category_id"),
            F.get(category_array, F.col("prediction").cast("int")).alias(
                "predicted_category_id"
            ),
        ),
        accuracy=F.avg(
            F.when(actual.isin(categories), (actual == predicted).cast("int"))
        ),
    )
    log.info(
        "Suggested categories with an accuracy of %s on the new videos",
        metrics["accuracy"],
    )
    return CategorySuggestions(predictions, **metrics)
