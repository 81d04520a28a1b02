"""Strict date and timestamp parsing, and calendar attributes. Independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match only valid calendar dates. A cast would also reject invalid ones, but at the cost of an exception per value.
_DAY_MONTH_PATTERN = r"(?:0[1-9]|1\d|2[0-8])\.(?:0[1-9]|1[0-2])|(?:29|30)\.(?:0[13-9]|1[0-2])|31\.(?:0[13578]|1[02])"
_LEAP_YEAR_PATTERN = r"[02468][048]|[13579][26]"
_TRENDING_DATE_PATTERN = (
    rf"\A(?:\d\d\.(?:{_DAY_MONTH_PATTERN})|(?:{_LEAP_YEAR_PATTERN})\.29\.02)\z"
)

_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?Z\z"


def parse_day(packed: Column) -> Column:
    """Parse a trending date in ``yy.dd.MM`` format (year, *day*, month); null for other formats or invalid dates.

    Years range from 2000 to 2099, so there are at most 36,525 distinct dates. Code that collects distinct
    dates relies on this bound.
    """
    year, day, month = (
        F.substring(packed, start, 2).try_cast("int") for start in (1, 4, 7)
    )
    return F.when(
        packed.rlike(_TRENDING_DATE_PATTERN), F.make_date(2000 + year, month, day)
    )


def parse_instant(text: Column) -> Column:
    """Parse a ``yyyy-MM-ddTHH:mm:ss`` timestamp with optional fractional seconds and a required ``Z``; else null."""
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.floor(F.pmod(F.unix_seconds(timestamp), F.lit(86400)) / 3600).cast("int")


def week_start(date: Column) -> Column:
    """Return the Monday on or before ``date``."""
    return F.trunc(date, "week")


def calendar_attributes(date: Column) -> dict[str, Column]:
    """Return the time dimension columns: weekday (``Mon`` to ``Sun``), unpadded month and quarter strings, and year."""
    return {
        "day_of_week": F.dayname(date),
        "month": F.month(date).cast("string"),
        "quarter": F.quarter(date).cast("string"),
        "year": F.year(date),
    }
