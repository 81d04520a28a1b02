"""Spark expressions for working with text offsets in near-linear time in the text length.

Offsets are zero-based code point indices, and end offsets are exclusive.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SubstringFn = Callable[[Column, Column], Column]

_UTF32_BOM = "\ufeff".encode("utf-32-be")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return F.get(F.transform(F.array(value), lambda bound: body(bound)), 0)


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return the cumulative sums (or maxima, with ``F.greatest``) of an array of non-negative integers.

    Appending to an array copies it, so this instead makes log n passes, doubling the stride each time.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(array: Column) -> Column:
        strides = F.filter(
            F.lit([2**power for power in range(31)]),
            lambda stride: stride < F.size(array),
        )
        return F.aggregate(strides, array, scan_step)

    return bind(values, scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return ``start``, ``end`` and ``value`` for each leftmost non-overlapping match.

    ``pattern`` must never produce an empty match.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            )
        )
        return F.when(
            F.size(matches) > 0, F.zip_with(ends, matches, _make_span)
        ).otherwise(F.array())

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans)


def with_substrings(text: Column, body: Callable[[SubstringFn], Column]) -> Column:
    """Return ``body(slice_text)``, where ``slice_text(start, end)`` extracts a substring of ``text``.

    Spark's ``substring`` scans a string from the start on every call, so this slices a fixed-width UTF-32 copy.
    """

    def make_slicer(utf32_bytes: Column) -> SubstringFn:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading byte-order mark, so prepend one to preserve any in the substring.
            slice_bytes = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_UTF32_BOM), slice_bytes), "UTF-32")

        return slice_text

    return bind(
        F.encode(text, "UTF-32"), lambda utf32_bytes: body(make_slicer(utf32_bytes))
    )


def literally(text: str) -> str:
    """Escape ``text`` for use as a literal in a Java regular expression."""
    return "".join(char if char.isalnum() else f"\\x{{{ord(char):x}}}" for char in text)


def _make_span(end: Column, value: Column) -> Column:
    return F.struct(
        (end - F.length(value)).alias("start"), end.alias("end"), value.alias("value")
    )
