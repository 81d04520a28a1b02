"""Discover topics within each category from video titles, tags and descriptions.

Implements spherical k-means (Dhillon and Modha, 2001) for all categories at once using joins and aggregations.
Clustering uses only high-lift terms, which are much more frequent in a category than outside it. This removes stop
words in any language without a stop word list, and keeps the topics from simply separating languages.

Centroids keep all their terms; only topic labels are truncated. A video that matches no topic on high-lift terms
falls back to all terms it shares with its category. Videos that share terms only with each other form an extra topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmart.functions.text import words
from trendmart.operators.lookups import Lookup, materialize_lookup
from trendmart.operators.picking import first_per_key, last_per_key, top_per_group
from trendmart.runtime import pin, materialize_with_metrics
from trendmart.schemas import VIDEO_TEXT_COLUMNS
from trendmart.sources.warehouse import Warehouse

TERMS_PER_LABEL = 6

# Minimum document frequency within a category, and minimum lift over other categories, for a term to be typical.
MIN_TERM_VIDEOS = 3
MIN_TERM_LIFT = 3

# Default topic for videos that share no term with any other video in their category.
GENERAL_TOPIC = 0

_TOPIC_KEY = ["category_id", "topic_no"]
_TERM_KEY = ["category_id", "term"]
_VIDEO_KEY = ["video_sk", "category_id"]


def discover_topics(
    warehouse: Warehouse,
    topics_per_category: int = 5,
    topics_per_video: int = 2,
    iterations: int = 3,
) -> DataFrame:
    """Return each video's closest topics with their rank (``place``), ``weight`` (summing to 1) and label ``terms``.

    A topic is identified by ``category_id`` and ``topic_no``.
    """
    videos = warehouse.videos.read()
    term_weights = compute_term_weights(videos)
    vectors = pin(_l2_normalize(term_weights.filter("is_typical"), _VIDEO_KEY))
    centroids = Lookup.pin(_seed_topics(vectors, topics_per_category))
    for _ in range(iterations):
        centroids = _compute_centroids(_with_closest_topic(vectors, vectors, centroids))
    primary_matches = pin(_closest_topics(vectors, centroids, topics_per_video))
    fallback_vectors = pin(
        _l2_normalize(
            term_weights.join(primary_matches, _VIDEO_KEY, "left_anti"), _VIDEO_KEY
        )
    )
    fallback_matches = pin(
        _closest_topics(
            fallback_vectors,
            _compute_centroids(_with_closest_topic(term_weights, vectors, centroids)),
            topics_per_video,
        )
    )
    unmatched = fallback_vectors.join(fallback_matches, _VIDEO_KEY, "left_anti")
    extra_centroids = _compute_centroids(
        unmatched.withColumn("topic_no", F.lit(topics_per_category + 1))
    )
    weight = F.col("similarity") / F.sum("similarity").over(
        Window.partitionBy(*_VIDEO_KEY)
    )
    assignments = (
        primary_matches.union(fallback_matches)
        .union(_closest_topics(unmatched, extra_centroids, 1))
        .withColumn("weight", weight)
    )
    return (
        videos.join(
            assignments.join(
                _label_topics(centroids.rows.union(extra_centroids.rows)),
                _TOPIC_KEY,
                "left",
            ),
            _VIDEO_KEY,
            "left",
        )
        .select("video_sk", "video_id", *_TOPIC_KEY, "place", "weight", "terms")
        .fillna({"topic_no": GENERAL_TOPIC, "place": 1, "weight": 1.0, "terms": ""})
    )


def compute_term_weights(videos: DataFrame) -> DataFrame:
    """Return one row per video and ``term`` shared with another video in its category, weighted by category IDF."""
    tokenized, metrics = materialize_with_metrics(
        videos.select(
            *_VIDEO_KEY,
            F.array_distinct(words(F.concat_ws(" ", *VIDEO_TEXT_COLUMNS))).alias(
                "words"
            ),
        ),
        videos=F.count("*"),
    )
    video_terms = tokenized.select(*_VIDEO_KEY, F.explode("words").alias("term"))
    doc_freq = F.col("users")
    category_size = F.col("size")
    background_rate = F.try_divide(
        F.sum(doc_freq).over(Window.partitionBy("term")) - doc_freq,
        metrics["videos"] - category_size,
    )
    is_frequent = (doc_freq >= MIN_TERM_VIDEOS) & (doc_freq < category_size)
    term_stats = (
        video_terms.groupBy(*_TERM_KEY)
        .agg(F.count("*").alias("users"))
        .join(
            materialize_lookup(
                videos.groupBy("category_id").agg(F.count("*").alias("size"))
            ),
            "category_id",
        )
        .withColumn(
            "is_typical",
            is_frequent
            & (
                doc_freq / category_size
                >= MIN_TERM_LIFT * F.zeroifnull(background_rate)
            ),
        )
        .filter(doc_freq > 1)
        .select(
            *_TERM_KEY,
            F.log((category_size + 1) / doc_freq).alias("weight"),
            "is_typical",
        )
    )
    return pin(
        Lookup.pin(term_stats).attach_to(video_terms, _TERM_KEY, spread_by=["video_sk"])
    )


def _seed_topics(vectors: DataFrame, topics_per_category: int) -> DataFrame:
    """Initialize centroids from the terms that most often rank as a video's most common term.

    A term that usually co-occurs with a more common one rarely ranks first, so seeds tend to cover distinct subjects.
    """
    top_term_counts = (
        first_per_key(vectors, _VIDEO_KEY, ["weight", "term"], ["term"])
        .groupBy(*_TERM_KEY)
        .count()
    )
    seeds = top_per_group(
        top_term_counts,
        ["category_id"],
        [F.desc("count"), F.asc("term")],
        topics_per_category,
    )
    return seeds.selectExpr(
        "category_id", "place AS topic_no", "term", "double(1) AS topic_weight"
    )


def _closest_topics(vectors: DataFrame, centroids: Lookup, top_k: int) -> DataFrame:
    # Round so that floating-point summation order across partitions cannot break ties between topics.
    cosine = F.greatest(
        F.round(F.sum(F.col("weight") * F.col("topic_weight")), 12), F.lit(1e-12)
    ).alias("similarity")
    similarities = (
        centroids.attach_to(vectors, _TERM_KEY, spread_by=["video_sk"])
        .groupBy(*_VIDEO_KEY, "topic_no")
        .agg(cosine)
    )
    return top_per_group(
        similarities, _VIDEO_KEY, [F.desc("similarity"), F.asc("topic_no")], top_k
    )


def _with_closest_topic(
    terms: DataFrame, vectors: DataFrame, centroids: Lookup
) -> DataFrame:
    return terms.join(
        _closest_topics(vectors, centroids, 1)
        .select(*_VIDEO_KEY, "topic_no")
        .hint("merge"),
        _VIDEO_KEY,
    )


def _compute_centroids(assigned_terms: DataFrame) -> Lookup:
    weight_sums = assigned_terms.groupBy(*_TOPIC_KEY, "term").agg(
        F.round(F.sum("weight"), 9).alias("weight")
    )
    norms = weight_sums.groupBy(*_TOPIC_KEY).agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("length")
    )
    return Lookup.pin(
        weight_sums.join(norms, _TOPIC_KEY).selectExpr(
            *_TOPIC_KEY, "term", "weight / length AS topic_weight"
        )
    )


def _label_topics(centroids: DataFrame) -> DataFrame:
    """Label each topic with its top ``terms``, excluding those weighted higher by another topic in the category."""
    exclusive_terms = last_per_key(
        centroids, _TERM_KEY, ["topic_weight", "topic_no"], ["topic_no", "topic_weight"]
    )
    top_terms = top_per_group(
        exclusive_terms,
        _TOPIC_KEY,
        [F.desc("topic_weight"), F.asc("term")],
        TERMS_PER_LABEL,
    )
    ranked_terms = F.sort_array(F.collect_list(F.struct("place", "term")))
    return top_terms.groupBy(*_TOPIC_KEY).agg(
        F.array_join(ranked_terms["term"], ", ").alias("terms")
    )


def _l2_normalize(df: DataFrame, key_cols: list[str]) -> DataFrame:
    weight = F.col("weight")
    return df.withColumn(
        "weight",
        weight / F.sqrt(F.sum(weight * weight).over(Window.partitionBy(*key_cols))),
    )
