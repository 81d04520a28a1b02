"""Recognisers for protected entities: email and IP addresses, card and phone numbers, and deny-listed names."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendmart.llm.text.expressions import literally, find_match_spans

TERM_CHARS = r"\p{L}\p{M}\p{N}"


@dataclass(frozen=True)
class Recogniser:
    """Detects one ``kind`` of entity as the leftmost non-overlapping matches of ``pattern`` that pass ``is_valid``.

    ``identity`` normalises different spellings of an entity to one value. Texts that lack ``cue`` are skipped.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] = lambda value: F.lit(True)
    identity: Callable[[Column], Column] = F.lower
    cue: str = ""


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    reversed_digits = F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0)).cast(
        "array<int>"
    )
    checksum = F.aggregate(
        F.transform(reversed_digits, luhn_term), F.lit(0), lambda acc, x: acc + x
    )
    return F.length(_extract_digits(value)).between(12, 19) & (checksum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# The possessive quantifiers and lookbehinds do not change what matches. They stop Java's regex engine from
# recursing on or rescanning long runs of digits or letters.
PII_RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cue="@",
    ),
    Recogniser("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _has_valid_octets),
    Recogniser("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number, _extract_digits),
    Recogniser(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number, _extract_digits, cue="+"
    ),
)


def make_deny_list_recogniser(kind: str, names: Sequence[str]) -> Recogniser:
    """Build a case-insensitive recogniser for whole words or phrases, such as diagnoses or personal names."""
    if not names or not all(names):
        raise ValueError("At least one name is needed, and none may be empty.")
    alternatives = "|".join(map(literally, sorted(names, key=len, reverse=True)))
    return Recogniser(
        kind, f"(?iu)(?<![{TERM_CHARS}])(?:{alternatives})(?![{TERM_CHARS}])"
    )


def find_mentions(text: Column, recognisers: Sequence[Recogniser]) -> Column:
    """Return all mentions as sorted structs of ``start``, recogniser ``rank``, ``end``, ``kind`` and ``entity``.

    Each recogniser runs independently, so mentions of different kinds may overlap.
    """

    def apply_recogniser(rank: int, recogniser: Recogniser) -> Column:
        def make_mention(match: Column) -> Column:
            return F.struct(
                match.start.alias("start"),
                F.lit(rank).alias("rank"),
                match.end.alias("end"),
                F.lit(recogniser.kind).alias("kind"),
                F.concat(
                    F.lit(f"{recogniser.kind}:"), recogniser.identity(match.value)
                ).alias("entity"),
            )

        valid_matches = F.filter(
            find_match_spans(text, recogniser.pattern),
            lambda match: recogniser.is_valid(match.value),
        )
        return F.when(
            text.contains(recogniser.cue), F.transform(valid_matches, make_mention)
        ).otherwise(F.array())

    return F.sort_array(
        F.concat(
            *(
                apply_recogniser(*ranked_recogniser)
                for ranked_recogniser in enumerate(recognisers)
            )
        )
    )
