"""Tests for near-duplicate detection, checked against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    words,
)
from trendmart.llm import queries
from trendmart.llm.duplicates import linking
from trendmart.llm.duplicates.groups import drop_near_duplicates, find_near_duplicates
from trendmart.llm.duplicates.hamming import MultiIndex
from trendmart.llm.duplicates.linking import Linker
from trendmart.llm.duplicates.minhash import signatures
from trendmart.llm.sql import get_statement
from trendmart.operators.lookups import Lookup


def apply_random_edits(original_words, seed, num_edits):
    edited_words = list(original_words)
    for pos in random.Random(seed).sample(range(len(edited_words)), num_edits):
        edited_words[pos] = f"new{seed}x{pos}"
    return " ".join(edited_words)


def generate_similar_texts():
    yield from (
        apply_random_edits(words("original", 150), seed, seed % 8) for seed in range(30)
    )
    # A transitive chain of near duplicates whose first and last texts do not overlap.
    yield from (
        " ".join(words("chain", 300)[offset : offset + 100])
        for offset in range(0, 120, 8)
    )
    yield from (
        " ".join(words("boilerplate", 100) + words(seed, seed * 2))
        for seed in range(20)
    )
    # With four-word shingles, these pairs have Jaccard similarities of 0.80 and 0.79.
    for prefix, short_length in (("at", 83), ("below", 82)):
        yield from (
            " ".join(f"{prefix}{pos}" for pos in range(length))
            for length in (103, short_length)
        )
    yield from (
        "Two words",
        "two\x0bWORDS ",
        "words two",
        "É",
        "é",
        "",
        generate_prose("no id"),
        generate_prose("twice") + " more",
    )


TEXTS = list(generate_similar_texts())
ROWS = [
    *zip(random.Random(0).sample(range(1000), len(TEXTS)), TEXTS),
    *EDGE_CASE_ROWS,
    (9002, ""),
    (None, "alone"),
]


def reference_groups(rows, size):
    """Return each row's shingle set and the indices of the rows in its near-duplicate group."""
    tokenised_docs = [(text or "").encode().lower().split() for _, text in rows]
    shingles = [
        {tuple(doc[i : i + size]) for i in range(max(len(doc) - size + 1, 1)) if doc}
        for doc in tokenised_docs
    ]
    groups = [{idx} for idx in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        num_shared = len(shingles[left] & shingles[right])
        if num_shared and 100 * num_shared >= 80 * (
            len(shingles[left]) + len(shingles[right]) - num_shared
        ):
            merged = groups[left] | groups[right]
            groups = [
                merged if idx in merged else group for idx, group in enumerate(groups)
            ]
    return shingles, groups


def min_doc_id(rows, group):
    return min(
        (rows[idx][0] for idx in group if rows[idx][0] is not None), default=None
    )


def assert_groups_are_exact(spark, rows):
    shingle_sets, groups = reference_groups(rows, 4)
    min_ids = [min_doc_id(rows, group) for group in groups]
    expected = [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for (doc_id, _), shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]
    assert_rows_equal(
        find_near_duplicates(documents(spark, rows), shingle_words=4), expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_groups_are_exact_with_salted_and_shuffled_joins(spark):
    assert_groups_are_exact(spark, ROWS)


def test_groups_are_exact_when_all_documents_share_one_bucket(spark, monkeypatch):
    monkeypatch.setattr(linking, "PROBES_PER_TURN", (1, 3, 100))
    monkeypatch.setattr(
        MultiIndex,
        "postings",
        lambda _, df: df.select(F.lit(0).alias("bucket"), "node"),
    )
    assert_groups_are_exact(spark, ROWS)


def test_keeps_exactly_one_row_per_group(spark):
    _, groups = reference_groups(ROWS, 5)
    expected = {
        (*row, *CONFLICTING_COLUMNS)
        for row, group in zip(ROWS, groups)
        if row[0] == min_doc_id(ROWS, group)
    }
    assert_rows_equal(drop_near_duplicates(documents(spark, ROWS)), expected)


def test_comparison_count_is_bounded_for_large_group_and_shared_boilerplate(
    spark, monkeypatch
):
    texts = [
        apply_random_edits(words("hot", 130), seed, seed % 6) for seed in range(400)
    ]
    texts += [
        " ".join(words("boilerplate", 100) + words(seed, 20)) for seed in range(200)
    ]
    candidate_counts = []
    original_confirmed = Linker._confirmed

    def spy_confirmed(linker, candidates_df):
        candidate_counts.append(candidates_df.count())
        return original_confirmed(linker, candidates_df)

    monkeypatch.setattr(Linker, "_confirmed", spy_confirmed)
    assert_groups_are_exact(spark, list(enumerate(texts)))
    assert sum(candidate_counts) < 8 * len(texts)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("errors", [0, 1, 2])
def test_join_finds_all_pairs_within_hamming_radius(spark, errors):
    index = MultiIndex(chunks=3, chunk_symbols=5, errors=errors, bits=1)
    codes = np.random.default_rng(errors).integers(2, size=(80, index.symbols))
    signatures_df = spark.createDataFrame(
        list(enumerate(codes.tolist())), "node long, signature array<short>"
    )
    postings_df, hot_buckets = index.shared_postings(signatures_df)
    probes_df = postings_df.withColumnRenamed("node", "probe")
    pairs_df = index.join(
        postings_df,
        probes_df,
        Lookup.pin(signatures_df),
        hot_buckets,
        F.col("node") < F.col("probe"),
    )
    expected = [
        pair
        for pair in combinations(range(80), 2)
        if (codes[pair[0]] != codes[pair[1]]).sum() <= index.radius
    ]
    assert expected
    assert_rows_equal(pairs_df, expected)


def test_signature_distances_are_consistent_with_independent_permutations():
    index = MultiIndex.for_similarity(80)
    unions = (
        np.random.default_rng(0).integers(2**63, size=(4000, 100)).astype(np.uint64)
    )
    left, right = (
        signatures(list(subset), index.symbols, index.bits)
        for subset in (unions[:, :90], unions[:, 10:])
    )
    distances = (left != right).sum(axis=1)
    assert distances.mean() == pytest.approx(0.2 * index.symbols, rel=0.02)
    assert distances.var() == pytest.approx(0.16 * index.symbols, rel=0.1)
    assert distances.max() <= index.radius and index.miss_probability(0.8) < 1e-6


def test_sample_data_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, sample_dir),
        get_statement("near_duplicate_groups"),
        sample_dir,
    )
