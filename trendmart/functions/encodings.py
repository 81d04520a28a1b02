"""Encoding detection and decoding of file contents. Each file is decoded with a single encoding."""

from __future__ import annotations

import codecs
import re
from collections.abc import Callable, Sequence
from contextlib import suppress

from pyspark.sql import Column
from pyspark.sql import functions as F

UTF_8 = "utf-8"
CP932 = "cp932"

# Every byte sequence is valid in this encoding, so fallbacks listed after it are never used.
LATIN_1 = "ISO-8859-1"

REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# The cp932 lead bytes for kana are control codes in ISO-8859-1, so Western text produces no false positives.
_KANA_PATTERN = re.compile("[\N{HIRAGANA LETTER SMALL A}-\N{KATAKANA LETTER SMALL KE}]")


def is_utf8(content: Column) -> Column:
    """Check whether the content is valid UTF-8. A single invalid byte fails the whole file."""
    return F.is_valid_utf8(content.cast("string"))


def decode(
    content: Column,
    fallbacks: Sequence[str],
    detect: bool = False,
    part: Column | None = None,
) -> tuple[Column, Column]:
    """Decode a file as UTF-8, stripping any byte-order mark, or else with the first valid encoding in ``fallbacks``.

    Returns ``(encoding, text)``, both null if no encoding is valid. With ``detect``, slightly corrupted UTF-8 and
    Japanese are checked before the fallbacks. Where ``part`` is not null, its file-level ``encoding`` takes
    precedence. Spark supports few encodings, so detection or any fallback other than ISO-8859-1 sends non-UTF-8
    files through Python UDFs.
    """
    is_valid = is_utf8(content)
    as_utf8 = content.cast("string")
    without_bom = F.when(
        as_utf8.startswith(_BYTE_ORDER_MARK), F.substr(as_utf8, F.lit(2))
    ).otherwise(as_utf8)
    encoding = F.when(is_valid, UTF_8).otherwise(
        _select_fallback_encoding(
            F.when(~is_valid, content), fallbacks, detect, lambda x: x
        )
    )
    if part is not None:
        encoding = F.when(part.isNull(), encoding).otherwise(part["encoding"])
        is_valid &= part.isNull() | part["encoding"].eqNullSafe(UTF_8)
    if _can_decode_natively(fallbacks, detect):
        fallback_text = F.decode(content, LATIN_1)
    else:
        fallback_text = _make_decode_udf()(F.when(~is_valid, content), encoding)
    return encoding, F.when(is_valid, without_bom).otherwise(fallback_text)


def infer_encoding_from_parts(
    content: Column, fallbacks: Sequence[str], detect: bool
) -> Column:
    """Return an aggregate expression that infers a file's encoding from its parts, split at line boundaries."""
    return F.when(F.bool_and(is_utf8(content)), UTF_8).otherwise(
        _select_fallback_encoding(content, fallbacks, detect, F.sum)
    )


def strip_bom(content: Column) -> Column:
    """Strip a leading UTF-8 byte-order mark without validating the remaining bytes."""
    bom_length = len(codecs.BOM_UTF8)
    has_bom = F.substring(content, 1, bom_length) == F.lit(codecs.BOM_UTF8)
    return F.when(has_bom, F.substr(content, F.lit(bom_length + 1))).otherwise(content)


def _can_decode_natively(fallbacks: Sequence[str], detect: bool) -> bool:
    canonical_names = [codecs.lookup(name).name for name in fallbacks]
    return not detect and canonical_names[:1] == [codecs.lookup(LATIN_1).name]


def _select_fallback_encoding(
    content: Column,
    fallbacks: Sequence[str],
    detect: bool,
    agg_fn: Callable[[Column], Column],
) -> Column:
    """Select the encoding of a file that is not valid UTF-8, using ``agg_fn`` to total the stats across its parts."""
    if _can_decode_natively(fallbacks, detect):
        return F.lit(fallbacks[0])
    stats = _make_encoding_stats_udf([CP932, *fallbacks])(content)
    candidates = [(agg_fn(stats[name]) == 0, name) for name in fallbacks]
    if detect:
        is_corrupt_utf8 = (agg_fn(stats["marks"]) > 0) | (
            2 * agg_fn(stats["lost"]) < agg_fn(stats["beyond_ascii"])
        )
        is_japanese = (agg_fn(stats[CP932]) == 0) & (agg_fn(stats["kana"]) > 0)
        candidates = [(is_corrupt_utf8, UTF_8), (is_japanese, CP932), *candidates]
    return F.coalesce(
        *(F.when(condition, name) for condition, name in candidates),
        F.lit(None).cast("string"),
    )


def _make_encoding_stats_udf(encodings: Sequence[str]) -> Callable[[Column], Column]:
    """Build a UDF that counts UTF-8 and Japanese indicators and maps each of ``encodings`` to 1 if decoding fails."""

    @F.udf("map<string, bigint>", useArrow=True)
    def compute_encoding_stats(content: bytes | None) -> dict[str, int] | None:
        if content is None:
            return None
        text = content.decode("utf-8-sig", "replace")
        decode_failures = dict.fromkeys(encodings, 1)
        for encoding in encodings:
            with suppress(UnicodeDecodeError):
                content.decode(encoding)
                decode_failures[encoding] = 0
        return decode_failures | {
            "marks": int(content.startswith(codecs.BOM_UTF8)),
            "lost": text.count(REPLACEMENT_CHARACTER),
            "beyond_ascii": len(text) - len(text.encode("ascii", "ignore")),
            "kana": int(bool(_KANA_PATTERN.search(content.decode(CP932, "ignore")))),
        }

    return compute_encoding_stats


def _make_decode_udf() -> Callable[[Column, Column], Column]:
    @F.udf("string", useArrow=True)
    def decode_file(content: bytes | None, encoding: str | None) -> str | None:
        if content is None or encoding is None:
            return None
        return content.decode("utf-8-sig" if encoding == UTF_8 else encoding, "replace")

    return decode_file
