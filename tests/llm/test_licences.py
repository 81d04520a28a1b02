"""Tests for licence notice detection, checked against a brute-force match of every template at every position."""

import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    documents,
    generate_prose,
)
from trendmart.llm import queries
from trendmart.llm.licences.scan import scan_licences
from trendmart.llm.licences.templates import TEMPLATES, Template

GPL = "under the terms of the GNU General Public License as published by the Free Software Foundation, either"
LABELLED_DOCUMENTS = {
    1: ("Released UNDER THE\nMIT-License; under the mit license again.", {"mit"}),
    2: ("cc by nc cc by nc-by sa, cc cc by", {"cc-by-nc"}),
    3: ("mit license under the Apache version 2 license", set()),
    4: (f"{GPL} version 3 of the License", {"gpl-3"}),
    5: (
        f"{GPL.replace('Foundation', 'Foundation Inc. Boston')} version 2 of the Licence",
        {"gpl-2"},
    ),
    6: (f"{GPL} version 4 of the License", set()),
    7: ("GNU General Public License " + "filler " * 8 + "version 3", set()),
    8: (
        "free and unencumbered software released into the public domain",
        {"unlicense"},
    ),
    9: ("under the mİt license, under the mit licensé", set()),
    10: (generate_prose("long", 40_000) + " Apache License, Version 2.0", {"apache-2"}),
}
ROWS = [
    (doc_id, text) for doc_id, (text, _) in LABELLED_DOCUMENTS.items()
] + EDGE_CASE_ROWS
ROWS += [
    (100 + n, f"{generate_prose(n, n)} {template.wording} {generate_prose(n, 20)}")
    for n, template in enumerate(TEMPLATES)
]


def reference_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_phrase_positions(words, phrase):
    return [
        pos
        for pos, word in enumerate(words)
        if word == phrase[0] and words[pos : pos + len(phrase)] == phrase
    ]


def reference_notices(words, template, idf):
    """Return the best score for each position of the first key phrase, omitting scores below 0.7."""
    template_words = template.words
    drift = template.drift
    best_scores = {}
    phrases = [
        (offset, find_phrase_positions(words, phrase))
        for offset, phrase in template.key_phrases
    ]
    for start in (
        range(-len(template_words), len(words))
        if all(positions for _, positions in phrases)
        else ()
    ):
        aligned = [
            [pos for pos in positions if abs(pos - start - offset) <= drift]
            for offset, positions in phrases
        ]
        if all(aligned):
            windows = (
                words[max(pos - drift, 0) : max(pos + drift + 1, 0)]
                for pos in range(start, start + len(template_words))
            )
            matched = (
                word for word, window in zip(template_words, windows) if word in window
            )
            best_scores[aligned[0][0]] = max(
                best_scores.get(aligned[0][0], 0),
                sum(map(idf, matched)) / sum(map(idf, template_words)),
            )
    return {pos: score for pos, score in best_scores.items() if score >= 0.7}


def test_indexed_scan_matches_brute_force(spark, capsys):
    tokenised_docs = [(doc_id, reference_words(text)) for doc_id, text in ROWS]
    doc_frequencies = Counter(
        word for _, words in tokenised_docs for word in set(words)
    )

    def idf(word):
        return 1 + math.log((1 + len(ROWS)) / (1 + doc_frequencies[word]))

    expected = [
        (doc_id, pos, idx, template.label, score)
        for doc_id, words in tokenised_docs
        for idx, template in enumerate(TEMPLATES)
        for pos, score in reference_notices(words, template, idf).items()
    ]
    scanned_df = scan_licences(documents(spark, ROWS))
    assert_rows_equal(scanned_df.select("doc_id", F.inline("notices")), expected)
    assert_rows_equal(
        scanned_df.select("doc_id", "n_words"),
        [(doc_id, len(words)) for doc_id, words in tokenised_docs],
    )
    for doc_id, (_, labels) in LABELLED_DOCUMENTS.items():
        assert {notice[3] for notice in expected if notice[0] == doc_id} == labels
    assert {(100 + idx, idx) for idx in range(len(TEMPLATES))} <= {
        notice[:3:2] for notice in expected
    }
    assert_no_python_udfs(scanned_df, capsys)


def test_custom_templates_require_at_least_one_word(spark):
    scanned_df = scan_licences(
        documents(spark, [(1, "a WTFPL b")]), [Template("wtfpl", "wtfpl")]
    )
    assert_rows_equal(scanned_df.select(F.inline("notices")), [(1, 0, "wtfpl", 1.0)])
    with pytest.raises(ValueError, match="no words"):
        Template("none", "some {?} words")


def test_empty_input_returns_no_notices(spark):
    assert scan_licences(documents(spark, [])).count() == 0


def test_sample_data_matches_base_phrases_and_extra_labels(spark, sample_dir):
    base_phrases = {
        "mit": "under the mit license",
        "apache-2": "apache license version 2",
        "cc-by-nc": "cc by nc",
    }
    extra_phrases = {
        "gpl-3": "gnu general public license version 3",
        "all-rights-reserved": "all rights reserved",
    }
    expected = []
    for row in (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        words = reference_words(row["text"])
        matches = {
            pos: label
            for label, phrase in base_phrases.items()
            for pos in find_phrase_positions(words, phrase.split())
        }
        base_labels = set(matches.values())
        all_labels = base_labels | {
            label
            for label, phrase in extra_phrases.items()
            if find_phrase_positions(words, phrase.split())
        }
        match_stats = (
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
        )
        label_strings = (
            ",".join(sorted(labels)) for labels in (base_labels, all_labels)
        )
        expected.append(
            (
                row["doc_id"],
                len(words),
                *match_stats,
                *label_strings,
                float(bool(all_labels)),
            )
        )
    assert collect_sorted_rows(queries.licence_notices(spark, sample_dir)) == expected
