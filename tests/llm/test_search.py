"""Test top-k search against brute-force scoring."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_rows_equal
from trendmart.llm import queries
from trendmart.llm.search.neighbours import ImpactIndex, to_fixed_point
from trendmart.llm.search.shard import Searcher, Shard
from trendmart.llm.sql import get_statement

RNG = np.random.default_rng(0)
MATRICES = {
    "dense": RNG.normal(0, 128, (2000, 32)),
    "heavy tails": RNG.standard_cauchy((2000, 32)) * 20,
    "ties": RNG.integers(-1, 2, (500, 3)),
    "copies": np.tile([5, -7], (300, 1)),
    "zeros": np.zeros((50, 4)),
    "no dimensions": np.zeros((50, 0)),
    "beyond doubles": 2**29 + RNG.integers(0, 3, (300, 16)),
    "few": RNG.normal(0, 128, (6, 4)),
}


@pytest.mark.parametrize("name", MATRICES)
@pytest.mark.parametrize("levels", [1, 24])
def test_shard_search_returns_exact_top_k(name, levels):
    vectors = MATRICES[name].astype(np.int64)
    ids = np.random.default_rng(1).permutation(len(vectors))
    searcher = Searcher(Shard.build(ids, vectors, levels))
    for query_id, query in zip(ids[:40], vectors):
        expected = sorted(
            (-score, vec_id)
            for vec_id, score in zip(ids, vectors @ query)
            if vec_id != query_id
        )[:10]
        assert [
            (-score, vec_id)
            for vec_id, score in zip(*searcher.top(query, 10, query_id))
        ] == expected


def test_search_terminates_early():
    vectors = (MATRICES["dense"] * 0.8 ** np.arange(32) * 100).astype(np.int64)
    shard = Shard.build(np.arange(len(vectors)), vectors, 24)
    searcher = Searcher(shard)
    for query in vectors[:20]:
        searcher.top(query, 10)
    assert 0 < searcher.postings_read < 0.4 * 20 * len(shard.postings)


def make_vectors_df(spark, rows):
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    conflicting_columns = {
        name: F.lit("x") for name in ("shard", "block", "norm", "score")
    }
    return embeddings_df.withColumns(
        {"vector": to_fixed_point(F.col("embedding")), **conflicting_columns}
    )


@pytest.mark.usefixtures("uncoalesced")
def test_returns_exact_top_k_of_valid_rows_across_shards_and_blocks(spark):
    valid_embeddings = dict(
        enumerate(
            np.float32(np.random.default_rng(2).normal(size=(120, 6))).tolist(), -10
        )
    )
    valid_embeddings |= {
        200: valid_embeddings[0],
        201: valid_embeddings[0],
        202: [],
        203: [9.0],
        204: [0.5] * 9,
    }
    invalid_rows = [
        (300, None),
        (301, [1.0, None]),
        (302, [math.nan]),
        (303, [-math.inf]),
        (None, [1.0]),
        (203, [10.0]),
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_embeddings.items(), *invalid_rows, (5, valid_embeddings[5])]
    )
    quantized = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in valid_embeddings.items()
    }
    expected = []
    for query_id, query in quantized.items():
        scores = [
            (-sum(x * y for x, y in zip(query, quantized[vec_id])), vec_id)
            for vec_id in quantized
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:3], 1)
        ]
    assert_rows_equal(
        ImpactIndex.build(vectors_df, shard_rows=40).search(
            vectors_df, k=3, block_rows=50
        ),
        expected,
    )


def test_search_handles_small_inputs_and_rejects_overflow(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(0, [1.0])])
    index = ImpactIndex.build(single_row_df)
    assert (
        ImpactIndex.build(empty_df).search(single_row_df).count()
        == index.search(empty_df).count()
        == index.search(single_row_df).count()
        == 0
    )
    assert_rows_equal(
        index.search(single_row_df, exclude_own=False), [(0, 1, 0, 1024**2)]
    )
    with pytest.raises(ValueError, match="64 bits"):
        index.search(make_vectors_df(spark, [(0, [1e30])]))


def test_nearest_neighbours_match_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(
        queries.nearest_neighbours(spark, sample_dir),
        get_statement("nearest_neighbours"),
        sample_dir,
    )
