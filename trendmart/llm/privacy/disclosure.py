"""Disclosure risk of terms for protected entities, based on Sánchez and Batet's C-sanitisation (2016).

An entity c has information content IC(c) = -log p(c). Its pointwise mutual information with a term t is
PMI(c; t) = log p(c, t) / (p(c) p(t)). The term's disclosure is PMI / IC: 0 if the two are independent, 1 if the term
only occurs near the entity. Probabilities are fractions of all documents, and p(c, t) counts the documents in which
t occurs near a mention of c.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmart.llm.documents import get_text_column
from trendmart.llm.privacy.entities import (
    PII_RECOGNISERS,
    TERM_CHARS,
    Recogniser,
    find_mentions,
)
from trendmart.llm.text.expressions import SubstringFn, bind, with_substrings
from trendmart.operators.lookups import Lookup
from trendmart.runtime import pin, materialize_with_metrics

TERM_PATTERN = f"[{TERM_CHARS}]+"


def stem(term: Column) -> Column:
    """Generalise a term to its three-character prefix (``kow*``, ``198*``), or null if it is no longer than that."""
    return F.when(F.length(term) > 3, F.concat(F.substring(term, 1, 3), F.lit("*")))


@dataclass(frozen=True)
class PrivacyPolicy:
    """Configuration for which entities to protect and when to redact related terms.

    A term is revealing if its disclosure exceeds ``max_disclosure``. It co-occurs with a mention if it is within
    ``context_chars`` code points, and must do so in at least ``min_contexts`` distinct contexts, so that chance
    matches and duplicate texts do not count as evidence. ``generalise`` maps a lowercase term to a broader one, or
    to null if there is none.
    """

    recognisers: Sequence[Recogniser] = PII_RECOGNISERS
    max_disclosure: float = 0.8
    context_chars: int = 100
    min_contexts: int = 2
    generalise: Callable[[Column], Column] = stem


def extract_terms(text: Column) -> Column:
    """Extract the distinct lowercase alphanumeric terms from a text."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0))


def find_revealing_terms(
    documents: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()
) -> DataFrame:
    """Return each revealing ``term`` with its maximum ``disclosure`` and a safe ``generalisation``.

    A generalisation is scored like a term, across all terms it covers, and is null if it also exceeds the
    threshold. Every row counts as a document. An entity mentioned in every document has no information content.
    """
    texts = documents.select(get_text_column(documents))
    # Documents without mentions keep one placeholder row each, so the same pass can count all documents.
    contexts, metrics = materialize_with_metrics(
        _extract_mention_contexts(texts, policy),
        documents=F.count_if(F.zeroifnull("place") == 0),
    )
    contexts = contexts.filter("entity IS NOT NULL")
    cooccurrences = pin(_count_cooccurrences(contexts, policy))
    entity_counts = contexts.groupBy("entity").agg(
        F.count_distinct("document").alias("with_entity")
    )
    form_counts = _count_document_frequencies(
        texts, cooccurrences.select("form").distinct(), policy
    )
    pair_counts = Lookup.pin(entity_counts).attach_to(
        cooccurrences, ["entity"], spread_by=["form"]
    )
    pair_counts = Lookup.pin(form_counts).attach_to(
        pair_counts, ["form"], spread_by=["entity"]
    )

    information_content = F.log(metrics["documents"] / F.col("with_entity"))
    pmi = information_content + F.log(F.col("together") / F.col("with_form"))
    disclosures = pair_counts.groupBy("form").agg(
        F.max(F.try_divide(pmi, information_content)).alias("disclosure")
    )
    revealing_forms = Lookup.pin(
        disclosures.filter(F.col("disclosure") > policy.max_disclosure)
    )
    return _with_safe_generalisations(revealing_forms, policy)


def _extract_mention_contexts(texts: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Return each mention's ``document``, index (``place``), ``entity`` hash and ``context`` of complete terms."""
    text = F.col("text")
    window_chars = policy.context_chars + 1

    def extract_context(mention: Column, substring: SubstringFn) -> Column:
        # Read one extra character on each side and drop any term that includes it, to avoid truncated terms.
        before = substring(
            F.greatest(mention.start - window_chars, F.lit(0)), mention.start
        )
        after = substring(mention.end, mention.end + window_chars)
        padded = F.concat_ws(
            " ", F.lpad(before, window_chars, " "), F.rpad(after, window_chars, " ")
        )
        context = F.regexp_replace(
            padded, rf"\A{TERM_PATTERN}|(?<![{TERM_CHARS}]){TERM_PATTERN}+\z", ""
        )
        return F.struct(
            F.xxhash64(mention.entity).alias("entity"), context.alias("context")
        )

    def extract_all_contexts(mentions: Column) -> Column:
        contexts = with_substrings(
            text,
            lambda substring: F.transform(
                mentions, lambda mention: extract_context(mention, substring)
            ),
        )
        return F.when(F.size(mentions) > 0, contexts)

    contexts = bind(find_mentions(text, policy.recognisers), extract_all_contexts)
    document_contexts = texts.select(
        F.monotonically_increasing_id().alias("document"), contexts.alias("found")
    )
    mentions = document_contexts.select(
        "document", F.posexplode_outer("found").alias("place", "mention")
    )
    return mentions.select("document", "place", "mention.*")


def _extract_term_forms(text: Column, policy: PrivacyPolicy) -> Column:
    """Extract the distinct terms of a text together with their generalisations."""

    def add_generalisations(terms: Column) -> Column:
        return F.array_union(
            terms,
            F.transform(terms, lambda term: F.coalesce(policy.generalise(term), term)),
        )

    return bind(extract_terms(text), add_generalisations)


def _count_cooccurrences(contexts: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Count the documents where each ``form`` occurs near each ``entity``. Fan-out per mention is bounded."""
    forms = F.explode(_extract_term_forms(F.col("context"), policy)).alias("form")
    return (
        contexts.select(
            "document", "entity", F.xxhash64("context").alias("context_hash"), forms
        )
        .groupBy("entity", "form")
        .agg(
            F.count_distinct("document").alias("together"),
            F.count_distinct("context_hash").alias("contexts"),
        )
        .filter(F.col("contexts") >= policy.min_contexts)
    )


def _count_document_frequencies(
    texts: DataFrame, candidate_forms: DataFrame, policy: PrivacyPolicy
) -> DataFrame:
    """Count the documents containing each candidate form. Frequent forms are aggregated before any shuffle."""
    occurrences = texts.select(
        F.explode(_extract_term_forms(F.col("text"), policy)).alias("form")
    )
    candidates = Lookup.pin(candidate_forms)
    if candidates.is_small:
        occurrences = occurrences.join(candidates.hinted(), "form", "left_semi")
    return (
        occurrences.groupBy("form")
        .agg(F.count("*").alias("with_form"))
        .join(candidates.hinted(), "form")
    )


def _with_safe_generalisations(
    revealing_forms: Lookup, policy: PrivacyPolicy
) -> DataFrame:
    terms = revealing_forms.rows.filter(
        F.col("form").rlike(rf"\A{TERM_PATTERN}\z")
    ).select(
        F.col("form").alias("term"),
        "disclosure",
        policy.generalise(F.col("form")).alias("broader"),
    )
    unsafe_generalisations = Lookup(
        revealing_forms.rows.toDF("broader", "broader_disclosure"), revealing_forms.size
    )
    return unsafe_generalisations.attach_to(
        terms, ["broader"], spread_by=["term"], how="left"
    ).select(
        "term",
        "disclosure",
        F.when(F.col("broader_disclosure").isNull(), F.col("broader")).alias(
            "generalisation"
        ),
    )
