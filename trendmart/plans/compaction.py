"""Compaction: deduplicate a staging area across files and runs, so that loads read less data."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from trendmart.schemas import (
    BIGINT,
    DATE,
    LIST_RECORD_SCHEMA,
    STAGED_ROWS,
    build_schema,
)
from trendmart.sources.staging import StagingArea

# Loads read a compacted staging area like any other; they do not select the two extra columns.
COMPACTED_ROWS = replace(
    STAGED_ROWS,
    schema=build_schema(STAGED_ROWS.schema, copies=BIGINT, last_run_date=DATE),
)


def compact(staging: StagingArea, target: str) -> StagingArea:
    """Write the deduplicated rows to a new staging area, ``staged_rows`` in ``target``.

    Rows are duplicates if they differ only in their run and their position in it; text columns are compared in
    full. The first occurrence is kept, as it would be in a load, so both areas produce the same warehouse. Each
    output row records its number of ``copies`` and their ``last_run_date``, which carry over to later compactions.
    """
    compacted = staging.rewritten_under(target, COMPACTED_ROWS)
    deduplicated = (
        replace(staging, spec=COMPACTED_ROWS)
        .read()
        .groupBy(*LIST_RECORD_SCHEMA.names, "country_code", "category_name")
        .agg(
            F.min(F.struct("run_date", "file_name", "row_id")).alias("first"),
            F.sum(F.coalesce("copies", F.lit(1))).alias("copies"),
            F.max(F.coalesce("last_run_date", "run_date")).alias("last_run_date"),
        )
    )
    compacted.replace(deduplicated.select("*", "first.*"))
    return compacted
