"""A linear classifier over hashed features, trained on soft labels that the label model infers from heuristic votes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmart.llm.documents import get_id_column, get_text_column
from trendmart.llm.quality.label_model import LabelModel
from trendmart.llm.quality.labellers import LABELLERS, Labeller, apply_labellers
from trendmart.llm.quality.logistic import fit_logistic, sigmoid
from trendmart.llm.quality.signals import Signals
from trendmart.llm.text.chunks import iter_text_chunks

# Vote patterns are collected to the driver, and there can be up to 3 ** len(labellers) of them.
MAX_LABELLERS = 13

_HASH_RANGE = 2**62

# Approximate batch size for fetching examples. Spark and Python each make several copies of the fetched data.
_FETCH_BATCH_BYTES = 2**19


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted label model and one classifier weight per feature bucket."""

    label_model: LabelModel
    weights: np.ndarray

    def score(self, documents: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``score`` (probability that the full text is good) and ``kept`` (``score >= min_score``).

        Runs in one pass without a shuffle. Returns one row per input row, including rows with null or duplicate
        ids. Null or blank texts score 0.
        """
        scored = documents.select(
            get_id_column(documents), self._score_of(documents).alias("score")
        )
        return scored.withColumn("kept", F.col("score") >= min_score)

    def keep_good(self, documents: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return the documents that score at least ``min_score``, unchanged."""
        return documents.filter(self._score_of(documents) >= min_score)

    def _score_of(self, documents: DataFrame) -> Column:
        weights = self.weights

        @F.arrow_udf("double")
        def quality_score(column: pa.Array) -> pa.Array:
            scores = [
                _predict_scores(Signals(texts), weights)
                for _, texts in iter_text_chunks([pa.record_batch({"text": column})])
            ]
            return pa.array(np.concatenate([np.empty(0), *scores]))

        return quality_score(get_text_column(documents))


def fit_classifier(
    documents: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    max_training_rows: int = 8000,
    feature_buckets: int = 2048,
    l2_penalty: float = 1e-4,
) -> QualityClassifier:
    """Train a classifier on unlabelled documents to detect well-formed prose.

    The label model is fitted to the votes on all documents. The classifier is fitted in memory to at most
    ``max_training_rows`` of them, sampled by a hash of id and text, using four bytes per row per feature bucket.
    With no training documents, every text that contains words scores 0.5.
    """
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"Between 1 and {MAX_LABELLERS} labellers are needed.")
    texts = documents.select(get_id_column(documents), get_text_column(documents))
    patterns, counts = _count_vote_patterns(texts, labellers)
    label_model = LabelModel.fit(patterns, counts)
    sample_fraction = min(max_training_rows / max(counts.sum(), 1), 1)
    hashed_texts = texts.withColumn(
        "lot", F.pmod(F.xxhash64("doc_id", "text"), F.lit(_HASH_RANGE))
    )
    examples = _build_training_examples(
        hashed_texts.filter(F.col("lot") <= int(sample_fraction * _HASH_RANGE)),
        labellers,
        feature_buckets,
    )
    votes, features = _collect_training_sample(
        examples,
        min(max_training_rows, int(counts.sum())),
        len(labellers),
        feature_buckets,
    )
    return QualityClassifier(
        label_model, fit_logistic(features, label_model.posterior(votes), l2_penalty)
    )


def _predict_scores(signals: Signals, weights: np.ndarray) -> np.ndarray:
    logits = (signals.features(len(weights)) * weights).sum(axis=1, dtype=np.float64)
    return np.where(signals.n_words > 0, sigmoid(logits), 0.0)


def _count_vote_patterns(
    texts: DataFrame, labellers: Sequence[Labeller]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct vote patterns and their counts, ignoring texts without words."""

    def label_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunk in iter_text_chunks(batches):
            signals = Signals(chunk)
            yield pa.record_batch(
                {
                    "votes": _serialise_matrix(
                        apply_labellers(signals, labellers)[signals.n_words > 0]
                    )
                }
            )

    pattern_counts = (
        texts.select("text")
        .mapInArrow(label_batches, "votes binary")
        .groupBy("votes")
        .count()
        .toArrow()
        .sort_by("votes")
    )
    return (
        _deserialise_matrix(pattern_counts["votes"], np.int8, len(labellers)),
        pattern_counts["count"].to_numpy(),
    )


def _build_training_examples(
    sample: DataFrame, labellers: Sequence[Labeller], n_buckets: int
) -> DataFrame:
    def featurise_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, chunk in iter_text_chunks(batches):
            signals = Signals(chunk)
            votes = apply_labellers(signals, labellers)
            features = signals.features(n_buckets).astype(np.float16)
            examples = pa.record_batch(
                {
                    "lot": rows["lot"],
                    "votes": _serialise_matrix(votes),
                    "features": _serialise_matrix(features),
                }
            )
            yield examples.filter(signals.n_words > 0)

    return sample.mapInArrow(
        featurise_batches, "lot long, votes binary, features binary"
    )


def _collect_training_sample(
    examples: DataFrame, max_rows: int, n_labellers: int, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Stream the ``max_rows`` examples with the lowest sampling hash (``lot``) into vote and feature matrices."""
    votes = np.empty((max_rows, n_labellers), np.int8)
    features = np.empty((max_rows, n_buckets), np.float32)
    n_partitions = features.size * np.float16().nbytes // _FETCH_BATCH_BYTES + 1
    count = 0
    sample = (
        examples.orderBy("lot")
        .limit(max_rows)
        .repartitionByRange(n_partitions, "lot")
        .sortWithinPartitions("lot")
    )
    for example in sample.toLocalIterator(prefetchPartitions=True):
        votes[count] = np.frombuffer(example.votes, np.int8)
        features[count] = np.frombuffer(example.features, np.float16)
        count += 1
    return votes[:count], features[:count]


def _serialise_matrix(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def _deserialise_matrix(packed: pa.ChunkedArray, dtype: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype).reshape(-1, width)
