"""Test the label model on votes of known accuracy, and the classifier against held-out labels."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    words,
)
from trendmart.llm import queries
from trendmart.llm.quality import classifier
from trendmart.llm.quality.classifier import fit_classifier
from trendmart.llm.quality.label_model import LabelModel
from trendmart.llm.quality.logistic import fit_logistic, sigmoid


def generate_low_quality_text(seed):
    """Generate one of four kinds of deliberately low-quality text, selected by the seed."""
    sampled_words = words(seed, 60 + seed % 50)
    return [
        " ".join(f"{word.upper()}!!" for word in sampled_words[:20] * 4),
        " ".join(f"{word}###" for word in sampled_words),
        " | ".join(word for word in sampled_words if len(word) > 4),
        f"{sampled_words[0].title()} " * len(sampled_words),
    ][seed % 4]


def make_corpus(doc_ids):
    return [
        (
            doc_id,
            (
                generate_prose(doc_id, 40 + doc_id % 200)
                if doc_id % 5
                else generate_low_quality_text(doc_id)
            ),
        )
        for doc_id in doc_ids
    ]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.99, 0.95, 0.9, 0.87, 0.97])
    accuracy_on_bad = np.array([0.9, 0.4, 0.8, 0.3, 0.7])
    is_good = rng.random((200_000, 1)) < 0.7
    is_correct = rng.random((len(is_good), 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (
        rng.random(is_correct.shape) < 0.8
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.01)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.01)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)
    assert np.mean((model.posterior(votes) > 0.5) == is_good[:, 0]) > np.mean(
        (votes.sum(axis=1) >= 0) == is_good[:, 0]
    )


def test_fit_logistic_recovers_weights_from_soft_labels():
    features = np.random.default_rng(0).normal(size=(500, 4))
    weights = np.array([2, -1, 0, 0.5])
    assert fit_logistic(features, sigmoid(features @ weights), 1e-9) == pytest.approx(
        weights, abs=1e-3
    )


def test_filters_unseen_low_quality_documents_after_training_on_bounded_sample(
    spark, monkeypatch
):
    training_sizes = []

    def fit_logistic_spy(features, targets, penalty):
        training_sizes.append(len(features))
        return fit_logistic(features, targets, penalty)

    monkeypatch.setattr(classifier, "fit_logistic", fit_logistic_spy)
    model = fit_classifier(
        documents(spark, make_corpus(range(1000))), max_training_rows=400
    )
    holdout_rows = make_corpus(range(5000, 5200))
    assert_rows_equal(
        model.keep_good(documents(spark, holdout_rows)),
        [(*row, *CONFLICTING_COLUMNS) for row in holdout_rows if row[0] % 5],
    )
    assert 300 < training_sizes[
        0
    ] <= 400 and model.label_model.good_share == pytest.approx(0.8, abs=0.01)


def test_training_keeps_one_copy_of_sample_in_memory(spark):
    docs_df = documents(spark, make_corpus(range(2000)))
    tracemalloc.start()
    try:
        model = fit_classifier(docs_df)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.25 * 2000 * model.weights.nbytes


def test_keeps_all_documents_in_clean_corpus(spark):
    clean_df = documents(
        spark, [(doc_id, generate_prose(doc_id, 5 + doc_id)) for doc_id in range(300)]
    )
    assert fit_classifier(clean_df).keep_good(clean_df).count() == 300


def test_scores_all_edge_case_rows(spark):
    docs_df = documents(spark, make_corpus(range(200)) + EDGE_CASE_ROWS)
    scored = collect_sorted_rows(fit_classifier(docs_df).score(docs_df))
    assert len(scored) == 200 + len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score, _ in scored
    )
    assert [row for row in scored if row[0] in (9001, 9002, 9003)] == [
        (n, 0.0, False) for n in (9001, 9002, 9003)
    ]
    assert [
        kept for doc_id, _, kept in scored if doc_id in (None, 9006, 9008, 9009)
    ] == [True] * 6


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_training_data_gives_neutral_score(spark, rows):
    model = fit_classifier(documents(spark, rows))
    assert model.keep_good(documents(spark, rows)).count() == 0
    assert_rows_equal(
        model.score(documents(spark, [(1, "some words")])), [(1, 0.5, True)]
    )


def test_predictions_match_labels_on_sample_data(spark, sample_dir):
    labeled_df = queries.quality_scores(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    keep_rate_by_label = dict(
        labeled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] >= 0.99 and keep_rate_by_label[0] <= 0.05
