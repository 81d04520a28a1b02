"""Log transforms that put view, like and comment counts on a comparable scale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_count(count: Column) -> Column:
    """Return the natural logarithm of a count, or null if the count is not positive."""
    return F.when(count > 0, F.log(count))


def log_rate(count: Column, views: Column) -> Column:
    """Return ``log(count / views)``, or null if either is not positive (e.g. when ratings are disabled)."""
    return log_count(count) - log_count(views)
