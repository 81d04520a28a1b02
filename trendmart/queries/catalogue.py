"""Registry of all queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trendmart.queries import (
    audits,
    extracts,
    loads,
    models,
    removals,
    reports,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (extracts, loads, upkeep, removals, audits, reports, streams, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}
