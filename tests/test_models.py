"""Tests that the models beat naive baselines on held-out rows, avoid data leakage and detect injected patterns."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import plain_reading as plain
from tests.builders import make_staged_row
from tests.compare import assert_rows_equal, collect_sorted_rows
from trendmart.models.anomalies import flag_inflated
from trendmart.models.categories import suggest_categories
from trendmart.models.forecasts import forecast_next_day_views, forecast_trending_days
from trendmart.models.segments import CHANNEL_FEATURES, build_channel_features
from trendmart.models.topics import GENERAL_TOPIC, discover_topics
from trendmart.queries import models
from trendmart.schemas import COUNT_COLUMNS, FACT_VIEWS
from trendmart.sources.data_folder import DataFolder


def views_by_video(data_dir):
    videos = defaultdict(dict)
    for fact in plain.read_table_rows(data_dir, "stored_views"):
        videos[fact["video_sk"]][fact["trending_date"]] = fact["views"]
    return videos


def test_category_suggestions_meet_accuracy_threshold_without_label_leakage(
    spark, sample_dir
):
    data = DataFolder(spark, sample_dir)
    training_labels = {
        video["category_id"]
        for video in plain.read_table_rows(sample_dir, "stored_videos")
    }

    suggestions = suggest_categories(data.staged, data.warehouse)
    masked_suggestions = suggest_categories(
        data.staged.withColumn("category_id", F.lit(-1)), data.warehouse
    )

    rows = collect_sorted_rows(suggestions.rows)
    accuracy = mean(
        actual == predicted
        for _, actual, predicted in rows
        if actual in training_labels
    )
    assert accuracy > 0.5 and suggestions.accuracy == pytest.approx(accuracy)
    assert {predicted for *_, predicted in rows} <= training_labels
    assert collect_sorted_rows(masked_suggestions.rows) == [
        (video_id, -1, predicted) for video_id, _, predicted in rows
    ]


def test_trending_days_forecast_beats_training_median_baseline(spark, sample_dir):
    videos = views_by_video(sample_dir)
    latest_date = max(max(days) for days in videos.values())
    age = {key: (latest_date - min(days)).days for key, days in videos.items()}
    trending_days = {
        key: sum((day - min(days)).days < 14 for day in days)
        for key, days in videos.items()
    }
    baseline = median(trending_days[key] for key in videos if age[key] >= 56)

    forecast = forecast_trending_days(DataFolder(spark, sample_dir).warehouse)

    expected = (
        (key, min(videos[key]), trending_days[key] if age[key] >= 28 else None)
        for key in videos
        if age[key] < 56
    )
    assert_rows_equal(forecast.rows.drop("predicted_days"), expected)
    scored = [
        (actual, predicted)
        for *_, actual, predicted in collect_sorted_rows(forecast.rows)
        if actual
    ]
    assert forecast.error == pytest.approx(
        mean(abs(actual - predicted) for actual, predicted in scored)
    )
    assert forecast.naive_error == pytest.approx(
        mean(abs(actual - baseline) for actual, _ in scored)
    )
    assert forecast.error <= 0.9 * forecast.naive_error


def test_next_day_views_forecast_beats_persistence_baseline(spark, sample_dir):
    videos = views_by_video(sample_dir)
    counts = {
        (key, day): views
        for key, days in videos.items()
        for day, views in days.items()
        if views > 0
    }
    latest_date = max(day for _, day in counts)

    forecast = forecast_next_day_views(DataFolder(spark, sample_dir).warehouse)

    recent = (
        (key, day, views)
        for (key, day), views in counts.items()
        if (latest_date - day).days < 28
    )
    expected = (
        (key, day, views, counts.get((key, day + dt.timedelta(days=1))))
        for key, day, views in recent
    )
    assert_rows_equal(forecast.rows.drop("predicted_views"), expected)
    scored = [row[2:] for row in collect_sorted_rows(forecast.rows.dropna())]
    assert forecast.error == pytest.approx(
        mean(abs(math.log(predicted / actual)) for _, actual, predicted in scored)
    )
    assert forecast.error <= 0.65 * mean(
        abs(math.log(views / actual)) for views, actual, _ in scored
    )


def test_views_forecast_is_unaffected_by_future_facts(spark, sample_dir):
    data = DataFolder(spark, sample_dir)
    facts_df = data.warehouse.facts.read()
    modified_warehouse = data.warehouse_copy([FACT_VIEWS])
    is_later = (
        F.datediff(
            F.lit(facts_df.select(F.max("trending_date")).first()[0]), "trending_date"
        )
        < 20
    )
    modified_warehouse.facts.replace(
        facts_df.withColumn("views", F.col("views") * F.when(is_later, 9).otherwise(1))
    )
    original_df, modified_df = (
        forecast_next_day_views(warehouse).rows.filter(~is_later)
        for warehouse in (data.warehouse, modified_warehouse)
    )
    assert_rows_equal(
        original_df.drop("next_views"),
        collect_sorted_rows(modified_df.drop("next_views")),
    )


def test_trending_days_forecast_uses_only_first_fact(spark, sample_dir):
    data = DataFolder(spark, sample_dir)
    videos = views_by_video(sample_dir)
    latest_date = max(max(days) for days in videos.values())
    modified_warehouse = data.warehouse_copy()
    first_day = F.expr("min(trending_date) OVER (PARTITION BY video_sk)")
    is_later = (F.col("trending_date") > first_day) & (
        F.datediff(F.lit(latest_date), first_day) < 56
    )
    inflated_counts = {
        name: F.col(name) * F.when(is_later, 9).otherwise(1) for name in COUNT_COLUMNS
    }
    modified_warehouse.facts.replace(
        data.warehouse.facts.read().withColumns(inflated_counts)
    )
    assert_rows_equal(
        forecast_trending_days(modified_warehouse).rows,
        collect_sorted_rows(forecast_trending_days(data.warehouse).rows),
    )


def test_channel_features_use_latest_facts(site):
    warehouse = site.warehouse(
        make_staged_row(
            video_id="a", trending_date="24.01.01", views=5, likes=5, comment_count=5
        ),
        make_staged_row(video_id="a", views=1000, likes=30, comment_count=None),
        make_staged_row(video_id="b", views=3000, likes=10, comment_count=8),
    )
    assert_rows_equal(
        build_channel_features(warehouse).select(*CHANNEL_FEATURES),
        [tuple(map(math.log1p, (2000, 10, 2)))],
    )


def test_segments_have_low_within_cluster_variance_and_are_ordered_by_views(
    spark, sample_dir
):
    rows = np.array(collect_sorted_rows(models.channel_segments(spark, sample_dir)))
    scaled_features = (rows[:, 1:4] - rows[:, 1:4].mean(axis=0)) / rows[:, 1:4].std(
        axis=0
    )
    segments = rows[:, 4]
    clusters = [scaled_features[segments == segment] for segment in range(1, 6)]
    assert all(map(len, clusters))
    assert (
        sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)
        <= 0.5 * (scaled_features**2).sum()
    )
    assert np.all(np.diff([cluster[:, 0].mean() for cluster in clusters]) > 0)


def test_models_score_every_row_of_edge_case_tables(spark, odd_dir):
    videos, staged = (
        plain.read_table_rows(odd_dir, name)
        for name in ("stored_videos", "staged_rows")
    )
    unseen_ids = (
        {row["video_id"] for row in staged}
        - {video["video_id"] for video in videos}
        - {None}
    )
    assert [
        key
        for key, *_ in collect_sorted_rows(
            models.predict_missing_category(spark, odd_dir)
        )
    ] == sorted(unseen_ids)
    assert all(
        1 <= days <= 14
        for *_, days in collect_sorted_rows(
            models.predict_trending_days(spark, odd_dir)
        )
    )
    assert all(
        0 < views < math.inf
        for *_, views in collect_sorted_rows(
            models.predict_next_day_views(spark, odd_dir)
        )
    )
    assert all(
        1 <= segment <= 5
        for *_, segment in collect_sorted_rows(models.channel_segments(spark, odd_dir))
    )
    assert models.flag_inflated_counts(spark, odd_dir).count() == len(
        views_by_video(odd_dir)
    )
    weights_df = (
        models.discover_video_topics(spark, odd_dir).groupBy("video_sk").sum("weight")
    )
    assert_rows_equal(weights_df, ((video["video_sk"], 1.0) for video in videos))


def test_topics_group_videos_by_subject_not_language(site):
    rng = random.Random(6)
    category_by_subject = {"rock": 1, "jazz": 1, "chess": 2, "tennis": 2}

    def make_video_row(subject, index):
        language = "xy"[index % 2]
        words = [f"{subject}{word_id}" for word_id in rng.sample(range(8), 4)] + [
            f"{language}{word_id}" for word_id in range(9)
        ]
        return make_staged_row(
            video_id=f"{subject} {index}",
            title=" ".join(words),
            category_id=category_by_subject[subject],
        )

    warehouse = site.warehouse(
        *(
            make_video_row(subject, i)
            for subject in category_by_subject
            for i in range(30)
        )
    )
    topics_df = discover_topics(warehouse, topics_per_category=2).filter("place = 1")

    topic_counts = Counter(
        (video_id.split()[0], terms)
        for video_id, terms in collect_sorted_rows(
            topics_df.select("video_id", "terms")
        )
    )
    assert sorted(topic_counts.values()) == [30] * 4
    assert all(
        term.startswith(subject)
        for subject, terms in topic_counts
        for term in terms.split(", ")
    )


def test_only_videos_sharing_no_terms_with_their_category_get_general_topic(site):
    titles = {f"rock {i}": "rock guitar the" for i in range(5)}
    titles |= {"filler": "the", "pair 1": "kazoo", "pair 2": "kazoo", "loner": "zither"}
    other_category_rows = [
        make_staged_row(video_id=f"other {i}", title="the", category_id=2)
        for i in range(5)
    ]
    warehouse = site.warehouse(
        *(make_staged_row(video_id=key, title=title) for key, title in titles.items()),
        *other_category_rows,
    )
    topics = dict(
        collect_sorted_rows(
            discover_topics(warehouse, iterations=1).select("video_id", "topic_no")
        )
    )
    assert [key for key, topic in topics.items() if topic == GENERAL_TOPIC] == ["loner"]
    assert topics["filler"] == topics["rock 0"] != topics["pair 1"] == topics["pair 2"]


def test_flags_injected_anomalies_but_not_organic_videos(site):
    rng = random.Random(7)

    def generate_history(video_id, views_factor=1.0, likes_factor=1.0):
        organic_views = rng.randrange(50_000, 900_000)
        for day in range(1, 7):
            organic_views *= 1 + rng.uniform(0.4, 0.6) / day
            views, likes = (
                organic_views * (factor if day >= 4 else 1)
                for factor in (views_factor, likes_factor)
            )
            yield make_staged_row(
                video_id=video_id,
                trending_date=f"24.{day:02}.01",
                views=int(views),
                likes=int(likes / 30),
            )

    histories = [generate_history(f"organic {i}") for i in range(60)]
    histories += [
        generate_history("bought views", 5),
        generate_history("bought likes", 1, 5),
        generate_history("taken back", 0.3),
    ]
    histories += [
        generate_history("glitch"),
        [
            make_staged_row(
                video_id="glitch", trending_date="24.03.01", views=0, country_code="AR"
            )
        ],
    ]
    flagged_df = flag_inflated(
        site.warehouse(*(row for history in histories for row in history))
    ).filter("flagged")

    verdicts, reasons = (
        dict(collect_sorted_rows(flagged_df.select("video_id", name)))
        for name in ("verdict", "reasons")
    )
    expected_inflated = dict.fromkeys(
        ["bought views", "bought likes", "taken back"], "inflated"
    )
    assert verdicts == expected_inflated | {"glitch": "misreported"}
    assert "views_without_reactions" in reasons["bought views"]
    assert "reactions_without_views" in reasons["bought likes"]
    assert "views_fell" in reasons["taken back"]
