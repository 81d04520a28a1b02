"""Tag parsing, tokenization and JSON validation for text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder used in list files for a video with no tags.
NO_TAGS = "[none]"

_TAG_PATTERN = r'[^| "](?:[^|]*[^| "])?'
_URL_PATTERN = r"https?://\S+"
_WORD_PATTERN = r"\p{L}[\p{L}\p{M}\p{N}]+"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def tag_set(tags: Column) -> Column:
    """Parse a ``|``-separated list into distinct lowercase tags, trimming surrounding spaces and quotes."""
    parsed_tags = F.regexp_extract_all(
        F.lower(F.coalesce(tags, F.lit(""))), F.lit(_TAG_PATTERN), 0
    )
    return F.array_except(parsed_tags, F.array(F.lit(NO_TAGS)))


def words(text: Column) -> Column:
    """Tokenize text in any script into lowercase words, preserving order and excluding URLs."""
    cleaned_text = F.regexp_replace(
        F.lower(F.coalesce(text, F.lit(""))), _URL_PATTERN, " "
    )
    return F.regexp_extract_all(cleaned_text, F.lit(_WORD_PATTERN), 0)


def is_json(text: Column) -> Column:
    """Check whether the entire text is valid JSON.

    ``from_json`` returns partial results for malformed documents and ignores trailing content. The text is
    therefore wrapped in an object and followed by a sentinel field, which the parser only reaches if the text
    parses cleanly. An object would still accept trailing members, and an array trailing elements, so the text
    must parse in both contexts.
    """

    def parses_when_wrapped(prefix: str, suffix: str, sentinel: str) -> Column:
        wrapped = F.concat(
            F.lit(f'{{"value":{prefix}'), text, F.lit(f'{suffix},"{sentinel}":true}}')
        )
        return F.from_json(wrapped, f"{sentinel} boolean", _STRICT_JSON_OPTIONS)[
            sentinel
        ].isNotNull()

    return parses_when_wrapped("", "", "after_member") & parses_when_wrapped(
        "[", "]", "after_element"
    )
