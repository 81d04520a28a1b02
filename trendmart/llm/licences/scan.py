"""Look up a text's rare licence words, intersect their postings by relative position, and verify key phrases."""

from __future__ import annotations

import math
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmart.llm.documents import get_id_column, get_text_column
from trendmart.llm.licences.index import TemplateIndex
from trendmart.llm.licences.templates import SEPARATORS, TEMPLATES, Template
from trendmart.llm.text.expressions import bind


def scan_licences(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.7,
) -> DataFrame:
    """Scan each document's full text and return ``doc_id``, ``n_words`` and its ``notices`` ordered by position.

    A notice has ``word`` (the zero-based offset of its first key phrase), the ``template`` index, that template's
    ``label``, and a ``score``: the fraction of template words found at their expected positions, weighted by inverse
    document frequency. A match must contain all key phrases and score at least ``min_score``. Words are runs of
    ASCII letters (case-insensitive), digits and non-ASCII characters.

    The corpus is read twice, once for document frequencies and once for the scan, and no text is shuffled. Null
    texts have no words. Returns one row per input row, even for null or duplicate ids.
    """
    lowercase_text = F.translate(
        get_text_column(documents), string.ascii_uppercase, string.ascii_lowercase
    )
    words = F.regexp_extract_all(lowercase_text, F.lit(f"[^{SEPARATORS}]+"), 0)
    vocabulary = sorted({word for template in templates for word in template.words})
    index = TemplateIndex.build(
        templates, _compute_idf(documents, words, vocabulary), min_score
    )

    def build_result(tokens: Column) -> Column:
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            _find_notices(tokens, index, min_score).alias("notices"),
        )

    return documents.select(
        get_id_column(documents), F.inline(F.array(bind(words, build_result)))
    )


def _compute_idf(
    documents: DataFrame, words: Column, vocabulary: Sequence[str]
) -> dict[str, float]:
    """Compute the corpus-wide IDF of each vocabulary word. An empty-string sentinel counts the total documents."""
    terms = F.array_append(
        F.array_distinct(F.filter(words, lambda word: word.isin(vocabulary))), ""
    )
    doc_freqs = dict(
        documents.select(F.explode(terms).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + doc_freqs.get("", 0)) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def _find_notices(words: Column, index: TemplateIndex, min_score: float) -> Column:
    def verify(alignment: Column) -> Column:
        template_id = F.pmod(alignment, index.size).cast("int")
        start = F.floor(alignment / index.size).cast("int")
        return bind(
            F.get(index.templates, template_id),
            lambda template: _match_notice(words, template, template_id, start),
        )

    notices = F.filter(
        F.transform(_find_candidate_alignments(words, index), verify),
        lambda notice: notice.score >= min_score,
    )
    return bind(F.sort_array(notices), _deduplicate_notices)


def _find_candidate_alignments(words: Column, index: TemplateIndex) -> Column:
    """Return the distinct (template, start) pairs implied by the text's rare words, each encoded as one long."""

    def lookup_alignments(word: Column, position: Column) -> Column:
        def encode_alignment(posting: Column) -> Column:
            return (position - posting.position).cast(
                "long"
            ) * index.size + posting.template

        return F.when(
            word.isin(index.rare_words),
            F.transform(F.element_at(index.postings, word), encode_alignment),
        )

    return F.array_distinct(
        F.flatten(
            F.filter(
                F.transform(words, lookup_alignments), lambda hits: hits.isNotNull()
            )
        )
    )


def _match_notice(
    words: Column, template: Column, template_id: Column, start: Column
) -> Column:
    """Return the notice that begins near ``start``, or null if too few rare words match or a key phrase is missing."""

    def get_allowed_positions(position: Column) -> Column:
        return F.sequence(
            start + position - template.drift, start + position + template.drift
        )

    def word_matches(entry: Column) -> Column:
        return F.exists(
            get_allowed_positions(entry.position),
            lambda pos: F.get(words, pos).eqNullSafe(entry.word),
        )

    def find_phrase_start(phrase: Column) -> Column:
        def matches_at(pos: Column) -> Column:
            return (
                F.transform(phrase.words, lambda _, i: F.get(words, pos + i))
                == phrase.words
            )

        return F.get(F.filter(get_allowed_positions(phrase.position), matches_at), 0)

    has_enough_rare_words = (
        F.size(F.filter(template.rare, word_matches)) >= template.quorum
    )
    has_all_key_phrases = F.forall(
        template.key_phrases, lambda phrase: find_phrase_start(phrase).isNotNull()
    )
    missing_words = F.filter(template.words, lambda entry: ~word_matches(entry))
    notice = F.struct(
        find_phrase_start(F.get(template.key_phrases, 0)).cast("long").alias("word"),
        template_id.alias("template"),
        template.label.alias("label"),
        F.aggregate(
            missing_words, F.lit(1.0), lambda score, entry: score - entry.weight
        ).alias("score"),
    )
    return F.when(has_enough_rare_words & has_all_key_phrases, notice)


def _deduplicate_notices(ordered: Column) -> Column:
    """Keep the highest-scoring notice for each ``(word, template)`` pair, which is the last in sort order.

    Duplicates occur because a notice with inserted words matches from several start positions.
    """

    def is_last(notice: Column, i: Column) -> Column:
        next_notice = F.get(ordered, i + 1)
        return ~(
            next_notice.word.eqNullSafe(notice.word)
            & next_notice.template.eqNullSafe(notice.template)
        )

    return F.filter(ordered, is_last)
