"""Tests for detecting and masking PII and revealing terms. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    documents,
    generate_prose,
)
from trendmart.llm import queries
from trendmart.llm.privacy.disclosure import PrivacyPolicy, find_revealing_terms
from trendmart.llm.privacy.entities import make_deny_list_recogniser
from trendmart.llm.privacy.sanitiser import find_private_spans, sanitise


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_terms = [
        sum(divmod(digit * (1 + pos % 2), 10))
        for pos, digit in enumerate(extract_digits(value)[::-1])
    ]
    return 12 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = [*"@.-+ _(é😀\n7", "a@b.c", "x.y", "1.2", "255.", "256."]
FRAGMENTS += ["0000000000000001.", "4111 1111-1111 1111", "+1 555 0100"]


def reference_spans(text):
    matches = [
        (match.start(), priority, match.end(), kind)
        for priority, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(matches)]


def reference_masking(text):
    masked, last_end = "", 0
    for start, end, kind in reference_spans(text):
        if end > last_end:
            masked = f"{masked}{text[last_end:start]}[{kind.upper()}]"
            last_end = end
    return masked + text[last_end:]


def test_pii_spans_match_reference_regexes(spark, capsys):
    rng = random.Random(0)
    texts = ["\ufeff" + "".join(rng.choices(FRAGMENTS, k=14)) for _ in range(600)] + [
        "a@b.c 1 " * 3000
    ]
    spans_df = find_private_spans(
        documents(spark, enumerate(texts)), PrivacyPolicy(max_disclosure=math.inf)
    )
    for doc_id, spans, text in spans_df.collect():
        assert [(span.start, span.end, span.kind) for span in spans] == reference_spans(
            texts[doc_id]
        )
        assert text == reference_masking(texts[doc_id])
    assert {kind for text in texts for *_, kind in reference_spans(text)} == set(
        REFERENCE_RULES
    )
    assert_no_python_udfs(spans_df, capsys)


# Two surnames co-occur with one email address. Kowalczyk shares a prefix with a frequent word; Zyxel does not.
PII_ROWS = [
    (1, "Write to the Kowalczyk at anna@mail.test, says Zyxel."),
    (2, "ANNA@mail.test is for Zyxel and KOWALCZYK."),
    (3, f"Zyxel was anna@mail.test with kowalczyk. {generate_prose(3, 60)} Kowalczyk"),
    (4, "Kowalczyk is in."),
    *((5 + i, "Only Quixby has solo@mail.test.") for i in range(5)),
]
FILLER_ROWS = [
    (100 + i, f"{generate_prose(i, 30)} Kowloon, write, says") for i in range(291)
]


def test_disclosure_is_fraction_of_information_revealed(spark):
    disclosure = math.log(300 * 3 / (3 * 4)) / math.log(300 / 3)
    expected = [("kowalczyk", disclosure, "kow*"), ("zyxel", 1.0, None)]
    assert_rows_equal(
        find_revealing_terms(documents(spark, PII_ROWS + FILLER_ROWS)), expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_masks_revealing_terms_only_in_documents_with_pii(spark):
    unchanged = [
        PII_ROWS[3],
        *FILLER_ROWS,
        *EDGE_CASE_ROWS,
        (20, "1" * 100_000),
        (21, "a" * 100_000 + " @"),
        (22, "1-" * 50_000),
    ]
    expected = [
        (1, "Write to the kow* at [EMAIL], says [REMOVED]."),
        (2, "[EMAIL] is for [REMOVED] and kow*."),
        (3, f"[REMOVED] was [EMAIL] with kow*. {generate_prose(3, 60)} kow*"),
        *((5 + i, "Only Quixby has [EMAIL].") for i in range(5)),
    ]
    sanitised_df = sanitise(
        documents(spark, [*PII_ROWS[:3], *PII_ROWS[4:], PII_ROWS[0], *unchanged])
    )
    assert_rows_equal(
        sanitised_df,
        [(*row, *CONFLICTING_COLUMNS) for row in [*expected, expected[0], *unchanged]],
    )


def test_masks_deny_list_entries_and_revealing_terms_in_all_documents(spark):
    rows = [
        (1, "For Dragon Pox, Zyxel."),
        (2, "Zyxel is for dragon pox."),
        (3, "Zyxel, and dragon poxes."),
    ]
    policy = PrivacyPolicy(
        recognisers=[make_deny_list_recogniser("illness", ["dragon pox"])]
    )
    spans_df = find_private_spans(
        documents(spark, rows + FILLER_ROWS), policy, everywhere=True
    ).filter("doc_id < 100")
    expected = [
        "For [ILLNESS], [REMOVED].",
        "[REMOVED] is for [ILLNESS].",
        "[REMOVED], and dragon poxes.",
    ]
    assert_rows_equal(spans_df.select("doc_id", "text"), enumerate(expected, 1))


def test_query_masks_revealing_terms_in_documents_without_pii(spark, tmp_path):
    documents(spark, PII_ROWS + FILLER_ROWS).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    no_email_df = (
        queries.personal_data(spark, str(tmp_path))
        .filter("n_email = 0")
        .select("doc_id", "spans", "text")
    )
    assert_rows_equal(
        no_email_df,
        [
            (4, "generalised:0:9", "kow* is in."),
            *((doc_id, "", text) for doc_id, text in FILLER_ROWS),
        ],
    )


def test_entity_present_in_every_document_has_no_revealing_terms(spark):
    assert find_revealing_terms(documents(spark, PII_ROWS[:3])).count() == 0
    assert sanitise(documents(spark, [])).count() == 0


def test_sample_data_spans_match_reference_regexes(spark, sample_dir):
    rows = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    revealing_terms = {
        term
        for term, *_ in collect_sorted_rows(
            find_revealing_terms(queries.read_table(spark, sample_dir, "documents"))
        )
    }
    for row, (doc_id, *counts, digest, spans, text) in zip(
        rows, collect_sorted_rows(queries.personal_data(spark, sample_dir))
    ):
        base_spans = [
            f"{kind}:{start}:{end}" for start, end, kind in reference_spans(row["text"])
        ]
        assert (doc_id, digest) == (
            row["doc_id"],
            hashlib.sha256(",".join(base_spans).encode()).hexdigest(),
        )
        assert counts == [
            sum(span.startswith(kind) for span in base_spans)
            for kind in REFERENCE_RULES
        ]
        is_clean = not base_spans and revealing_terms.isdisjoint(
            re.findall(r"[^\W_]+", (row["text"] or "").lower())
        )
        assert (
            set(base_spans) <= set(spans.split(","))
            and (text == row["text"]) == (not spans) == is_clean
        )
