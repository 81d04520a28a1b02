"""Tests for benchmark overlap detection, checked against a brute-force n-gram search."""

import random
import re
from itertools import groupby

import numpy as np
import pytest

from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, documents, words
from trendmart.llm import queries
from trendmart.llm.contamination import sieve
from trendmart.llm.contamination.overlap import decontaminate, find_overlap
from trendmart.llm.contamination.winnowing import Winnowing
from trendmart.llm.sql import get_statement

QUESTION = words("question", 40)
BENCHMARK_ITEMS = [
    (1, " ".join(QUESTION)),
    (2, " ".join(QUESTION[20:] + words("other ending", 10))),
    (10, "Zip, ZAP!"),
    (11, "K\u212aİ"),
    (12, " ".join(words("eleven", 11))),
    (12, " ".join(words("same id", 13))),
    (13, " ".join(words("long", 40_000)[-13:])),
    (14, "la " * 20),
    (15, None),
    (16, "?!"),
    (None, " ".join(words("twice", 120)[:13])),
]


def generate_overlapping_rows():
    rng = random.Random(3)
    for doc_id in range(80):
        start = rng.randrange(30)
        excerpt = QUESTION[start : start + rng.randrange(11, 18)]
        yield doc_id, " ".join(words(doc_id, doc_id * 4)) + " " + ", ".join(
            excerpt
        ) + " qq"
    yield 100, "zip-zap zip zip zap"
    yield 101, " ".join(words("eleven", 11))
    yield 102, " ".join(words("eleven", 11)[1:] + words("same id", 13))
    yield 103, "LA " * 12 + "x " + "la " * 30
    # A benchmark n-gram is split across these two documents, so neither should match.
    yield 104, " ".join(QUESTION[:7])
    yield 105, " ".join(QUESTION[7:14])


ROWS = [*generate_overlapping_rows(), *EDGE_CASE_ROWS]


def reference_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_overlap(doc_id, text):
    doc_words = reference_words(text)
    covered = set()
    item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item = reference_words(item)
        n = min(len(item), 13)
        ngrams = {
            tuple(item[start : start + n]) for start in range(len(item) - n + 1) if n
        }
        for start in range(len(doc_words) - n + 1):
            if tuple(doc_words[start : start + n]) in ngrams:
                covered.update(range(start, start + n))
                item_ids.add(item_id)
    runs = (
        [pos for _, pos in run]
        for _, run in groupby(
            enumerate(sorted(covered)), lambda pair: pair[1] - pair[0]
        )
    )
    spans = [(run[0], run[-1] + 1) for run in runs]
    return (
        doc_id,
        len(doc_words),
        len(covered),
        spans,
        sorted(item_ids - {None}),
        bool(covered) and 20 * len(covered) >= len(doc_words),
    )


EXPECTED = [reference_overlap(*row) for row in ROWS]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


def assert_overlap_is_exact(spark):
    overlap_rows = find_overlap(
        documents(spark, ROWS), make_benchmark_df(spark)
    ).collect()
    actual = [
        (*row[:3], [tuple(span) for span in row.spans], *row[4:])
        for row in overlap_rows
    ]
    assert sorted(map(repr, actual)) == sorted(map(repr, EXPECTED))


def test_overlap_matches_brute_force(spark):
    assert {(row[2] > 0, row[5]) for row in EXPECTED} == {
        (False, False),
        (True, False),
        (True, True),
    }
    assert_overlap_is_exact(spark)


@pytest.mark.usefixtures("as_if_large")
def test_overlap_is_exact_when_benchmark_exceeds_prefilter_and_broadcast_limits(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "MAX_WORDS", 1)
    assert_overlap_is_exact(spark)


def test_drops_only_contaminated_rows(spark):
    expected = [
        (*row, *CONFLICTING_COLUMNS)
        for row, overlap in zip(ROWS, EXPECTED)
        if not overlap[5]
    ]
    assert_rows_equal(
        decontaminate(documents(spark, ROWS), make_benchmark_df(spark)), expected
    )


def test_empty_inputs_have_no_overlap(spark):
    assert find_overlap(documents(spark, []), make_benchmark_df(spark)).count() == 0
    assert_rows_equal(
        find_overlap(documents(spark, [(1, "a b")]), make_benchmark_df(spark, [])),
        [(1, 2, 0, [], [], False)],
    )


def test_winnowing_density_is_two_over_window_plus_one():
    hashes = np.random.default_rng(0).integers(2**63, size=50_000).astype(np.uint64)
    positions, _ = Winnowing(span=13, gram=8).choose(hashes)
    assert np.diff(positions).max() <= 6
    assert len(set(positions)) / len(positions) == pytest.approx(2 / 7, abs=0.01)


def test_sample_data_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.benchmark_overlap(spark, sample_dir),
        get_statement("benchmark_overlap"),
        sample_dir,
    )
