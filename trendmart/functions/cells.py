"""Safe casts from loosely typed values to declared types. Invalid values become null instead of raising."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

from trendmart.schemas import BIGINT, BOOLEAN, STRING

# Null markers written by spreadsheets and DataFrame libraries. Matching is exact and case-sensitive.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_INTEGER_PATTERN = r"\A-?\d+(?:\.0)?\z"
_BOOLEAN_PATTERN = r"(?i)\A(?:true|false)\z"
_BIGINT_LIMIT = 2.0**63


def null_if_missing(cell: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace values that exactly match one of ``tokens`` with null."""
    return F.when(~cell.isin(list(tokens)), cell)


def to_integer(cell: Column) -> Column:
    """Parse a bigint from digits with an optional minus sign and ``.0`` suffix; null if invalid or out of range."""
    return F.when(
        cell.rlike(_INTEGER_PATTERN), F.substring_index(cell, ".", 1).try_cast("bigint")
    )


def to_flag(cell: Column) -> Column:
    """Parse ``true`` or ``false``, ignoring case. Unlike a plain cast, this returns null for ``1`` and ``yes``."""
    return F.when(cell.rlike(_BOOLEAN_PATTERN), cell.try_cast("boolean"))


def to_whole_number(number: Column) -> Column:
    """Round a floating-point number to the nearest bigint; null if NaN or out of range."""
    in_range = (number >= -_BIGINT_LIMIT) & (number < _BIGINT_LIMIT)
    return F.when(in_range, F.rint(number).try_cast("bigint"))


def convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Convert ``value`` from ``source_type`` to ``target_type``."""
    if source_type == target_type:
        return value
    if source_type == STRING and target_type == BIGINT:
        return to_integer(value)
    if source_type == STRING and target_type == BOOLEAN:
        return to_flag(value)
    if isinstance(source_type, (FloatType, DoubleType)) and target_type == BIGINT:
        return to_whole_number(value)
    return value.try_cast(target_type)
