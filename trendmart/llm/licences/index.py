"""A positional inverted index of each template's rarest words. Its size depends only on the templates."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendmart.llm.licences.templates import Template

# Minimum number of a template's rare words that must match at a candidate start position before it is verified.
MIN_RARE_WORD_MATCHES = 2

_WORDS_TYPE = "array<struct<word: string, position: int, weight: double>>"
_TEMPLATES_TYPE = (
    f"array<struct<label: string, drift: int, quorum: int, rare: {_WORDS_TYPE}, words: {_WORDS_TYPE}, "
    "key_phrases: array<struct<position: int, words: array<string>>>>>"
)
_POSTINGS_TYPE = "map<string, array<struct<template: int, position: int>>>"


@dataclass(frozen=True)
class TemplateIndex:
    """An index whose ``postings`` map ``rare_words`` to their positions in ``templates``. Both columns are literals."""

    size: int
    rare_words: Sequence[str]
    postings: Column
    templates: Column

    @classmethod
    def build(
        cls, templates: Sequence[Template], idf: Mapping[str, float], min_score: float
    ) -> TemplateIndex:
        entries = [
            _build_index_entry(template, idf, min_score) for template in templates
        ]
        postings = defaultdict(list)
        for template_id, entry in enumerate(entries):
            for rare_word in entry["rare"]:
                postings[rare_word["word"]].append(
                    {"template": template_id, "position": rare_word["position"]}
                )
        return cls(
            len(entries),
            list(postings),
            _typed_literal(postings, _POSTINGS_TYPE),
            _typed_literal(entries, _TEMPLATES_TYPE),
        )


def _build_index_entry(
    template: Template, idf: Mapping[str, float], min_score: float
) -> dict:
    total_idf = sum(idf[word] for word in template.words)
    words = [
        {"word": word, "position": i, "weight": idf[word] / total_idf}
        for i, word in enumerate(template.words)
    ]
    min_matches = min(MIN_RARE_WORD_MATCHES, len(words))
    return {
        "label": template.label,
        "drift": template.drift,
        "quorum": (
            min_matches if max(word["weight"] for word in words) < min_score else 1
        ),
        "rare": _select_rare_words(words, min_matches, min_score),
        "words": words,
        "key_phrases": [
            {"position": position, "words": phrase}
            for position, phrase in template.key_phrases
        ],
    }


def _select_rare_words(
    words: list[dict], min_matches: int, min_score: float
) -> list[dict]:
    """Select the fewest top-weighted words such that reaching ``min_score`` requires ``min_matches`` of them."""
    ranked = sorted(words, key=lambda word: -word["weight"])
    for count in range(min_matches, len(ranked)):
        if (
            sum(word["weight"] for word in ranked[min_matches - 1 : count])
            > 1 - min_score
        ):
            return ranked[:count]
    return ranked


def _typed_literal(value: object, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)
