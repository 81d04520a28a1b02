"""Text sanitisation: mask protected entities, and generalise or remove the terms that could reveal them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmart.llm.documents import get_id_column, row_key, get_text_column
from trendmart.llm.privacy.disclosure import (
    TERM_PATTERN,
    PrivacyPolicy,
    find_revealing_terms,
    extract_terms,
)
from trendmart.llm.privacy.entities import find_mentions
from trendmart.llm.text.expressions import (
    SubstringFn,
    bind,
    find_match_spans,
    prefix_scan,
    with_substrings,
)
from trendmart.operators.lookups import Lookup

GENERALISED, REMOVED = "generalised", "removed"


def find_private_spans(
    documents: DataFrame,
    policy: PrivacyPolicy = PrivacyPolicy(),
    everywhere: bool = False,
) -> DataFrame:
    """Return ``doc_id``, the ``spans`` to redact and the sanitised ``text`` for each document.

    A span has ``start`` and ``end`` offsets in code points, a ``kind`` and a ``replacement``. Spans are sorted by
    start, then by the policy's recogniser order. A mention is replaced with a placeholder such as ``[EMAIL]``. A
    revealing term is replaced with its generalisation (kind ``generalised``), or ``[REMOVED]`` if it has none. By
    default, terms are only redacted in documents that mention a protected entity, where they could re-identify it.
    Set ``everywhere`` to redact them in all documents.

    Returns one row per input row, including rows with null or duplicate ids. Texts are searched in full regardless
    of length. Texts without spans, including null texts, are returned unchanged.
    """
    joined, spans = _with_spans(documents, policy, everywhere)

    def build_result(bound_spans: Column) -> Column:
        return F.struct(
            bound_spans.alias("spans"),
            _redact_text(documents, bound_spans).alias("text"),
        )

    return joined.select(
        get_id_column(documents), F.inline(F.array(bind(spans, build_result)))
    )


def sanitise(
    documents: DataFrame,
    policy: PrivacyPolicy = PrivacyPolicy(),
    everywhere: bool = False,
    length_column: str | None = None,
) -> DataFrame:
    """Sanitise ``text`` as in :func:`find_private_spans`, keeping all rows and columns.

    If ``length_column`` exists, it is set to the new length in code points wherever the text changes.
    """
    joined, spans = _with_spans(documents, policy, everywhere)
    text = bind(spans, lambda bound_spans: _redact_text(documents, bound_spans))
    # Explode a single-element array so Spark does not re-evaluate the text expression for each reference.
    with_sanitised = joined.select(
        F.struct(documents["*"]).alias("row"),
        F.explode(F.array(text)).alias("sanitised"),
    )
    row, sanitised = F.col("row"), F.col("sanitised")
    columns = {name: row[name] for name in documents.columns} | {"text": sanitised}
    if length_column in columns:
        columns[length_column] = F.when(
            sanitised != row["text"], F.length(sanitised)
        ).otherwise(row[length_column])
    return with_sanitised.select(
        *(value.alias(name) for name, value in columns.items())
    )


def _with_spans(
    documents: DataFrame, policy: PrivacyPolicy, everywhere: bool
) -> tuple[DataFrame, Column]:
    """Join each document to its revealing terms, and return the result with an expression for its spans."""
    texts = documents.select(row_key(documents), get_text_column(documents))
    if not everywhere:
        texts = texts.filter(
            F.size(find_mentions(F.col("text"), policy.recognisers)) > 0
        )
    document_terms = texts.select(
        "key", F.explode(extract_terms(F.col("text"))).alias("term")
    )
    matched_terms = Lookup.pin(find_revealing_terms(documents, policy)).attach_to(
        document_terms, ["term"], spread_by=["key"]
    )
    replacement_map = F.map_from_entries(
        F.collect_set(F.struct("term", "generalisation"))
    ).alias("stand_ins")
    replacements_by_key = Lookup.pin(
        matched_terms.groupBy("key").agg(replacement_map)
    ).hinted()

    def build_spans(text: Column) -> Column:
        mention_spans = F.transform(
            find_mentions(text, policy.recognisers), _mask_mention
        )
        term_spans = bind(
            replacements_by_key["stand_ins"],
            lambda replacements: _find_term_spans(
                text, replacements, len(policy.recognisers)
            ),
        )
        all_spans = F.concat(
            mention_spans,
            F.when(replacements_by_key["stand_ins"].isNotNull(), term_spans).otherwise(
                F.array()
            ),
        )
        return bind(F.sort_array(all_spans), _drop_covered_term_spans)

    return documents.join(
        replacements_by_key, row_key(documents) == replacements_by_key["key"], "left"
    ), bind(get_text_column(documents), build_spans)


def _make_span(
    match: Column, rank: Column, kind: Column, replacement: Column
) -> Column:
    return F.struct(
        match.start.alias("start"),
        rank.alias("rank"),
        match.end.alias("end"),
        kind.alias("kind"),
        replacement.alias("replacement"),
    )


def _mask_mention(mention: Column) -> Column:
    return _make_span(
        mention,
        mention.rank,
        mention.kind,
        F.concat(F.lit("["), F.upper(mention.kind), F.lit("]")),
    )


def _find_term_spans(text: Column, replacements: Column, rank: int) -> Column:
    def make_term_span(match: Column) -> Column:
        generalisation = F.try_element_at(replacements, F.lower(match.value))
        kind = F.when(generalisation.isNull(), REMOVED).otherwise(GENERALISED)
        return _make_span(
            match,
            F.lit(rank),
            kind,
            F.coalesce(generalisation, F.lit(f"[{REMOVED.upper()}]")),
        )

    matches = F.filter(
        find_match_spans(text, TERM_PATTERN),
        lambda match: F.map_contains_key(replacements, F.lower(match.value)),
    )
    return F.transform(matches, make_term_span)


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum end offset before each span and after the last one."""
    return prefix_scan(
        F.concat(F.array(F.lit(0)), F.transform(spans, lambda span: span.end)),
        F.greatest,
    )


def _drop_covered_term_spans(spans: Column) -> Column:
    def null_if_covered_term(span: Column, max_end: Column) -> Column:
        return F.when(
            (span.end > max_end) | ~span.kind.isin(GENERALISED, REMOVED),
            span.dropFields("rank"),
        )

    return F.filter(
        F.zip_with(spans, _running_max_end(spans), null_if_covered_term),
        lambda span: span.isNotNull(),
    )


def _redact_text(documents: DataFrame, spans: Column) -> Column:
    text = get_text_column(documents)

    def apply_replacements(substring: SubstringFn) -> Column:
        def build_segment(span: Column, max_end: Column) -> Column:
            replaced = F.concat(
                substring(max_end, F.greatest(max_end, span.start)), span.replacement
            )
            return F.when(span.isNull(), substring(max_end, F.length(text))).when(
                span.end > max_end, replaced
            )

        return F.array_join(
            F.zip_with(spans, _running_max_end(spans), build_segment), ""
        )

    return F.when(
        F.size(spans) > 0, with_substrings(text, apply_replacements)
    ).otherwise(documents["text"])
