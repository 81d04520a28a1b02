"""Loads with per-file reporting: the rows each staged file inserted, or the reason it was skipped.

Neither load iterates over files. Each inserted key is attributed to the first file that contains it, so
the number of Spark jobs does not depend on the number of files.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from functools import reduce
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmart.operators.keyed import insert_returning
from trendmart.operators.lookups import materialize_lookup
from trendmart.plans import dimensions
from trendmart.plans.facts import find_missing_facts, deduplicate_facts
from trendmart.plans.intake import ingest_staged_rows
from trendmart.runtime import pin, run_concurrently
from trendmart.schemas import (
    BIGINT,
    DATE,
    STAGED_FILE_KEY,
    STRING,
    TableSpec,
    build_schema,
)
from trendmart.sources.mixed_files import read_valid_files
from trendmart.sources.staging import StagingArea
from trendmart.sources.table import Table
from trendmart.sources.warehouse import Warehouse
from trendmart.sources.writers import exclusive

log = logging.getLogger(__name__)

Outcome = TypeVar("Outcome")

FILE_OUTCOMES = TableSpec(
    "staged_file_outcomes",
    build_schema(
        uri=STRING, run_date=DATE, country_code=STRING, rows=BIGINT, error=STRING
    ),
    key=("uri",),
)


@exclusive
def load_in_file_order(
    staging: StagingArea, warehouse: Warehouse, *, loaded_at: dt.datetime | None = None
) -> DataFrame:
    """Load as if the files were processed sequentially, dimensions first, and return row counts per file.

    The only difference from the regular load is that a row's video is inserted only if its category is already
    stored or is named in the same or an earlier file.
    """
    staged = ingest_staged_rows(staging, warehouse, inspect_files=False).staged
    new_members, facts = _insert_facts_after(
        lambda: _insert_in_file_order(staged, warehouse, loaded_at), staged, warehouse
    )
    return _count_per_file(raw_rows=staged, **new_members, new_facts=facts)


@exclusive
def load_readable_files(
    staging: StagingArea, warehouse: Warehouse, *, loaded_at: dt.datetime | None = None
) -> DataFrame:
    """Load all fully readable Parquet files, regardless of layout, and skip the rest.

    Each file's outcome and error are written to the side table ``staged_file_outcomes``. Returns one row per run
    date and country with the ``status`` (``failed`` if any file failed, otherwise ``empty`` or ``loaded``),
    ``rows_read`` and the number of ``facts`` inserted.
    """
    staged, outcomes, failed_count = read_valid_files(staging)
    outcomes_table = warehouse.side_table(FILE_OUTCOMES)
    outcomes_table.replace(outcomes)
    if failed_count:
        log.warning(
            "Skipping %d unreadable staged files; see %s",
            failed_count,
            outcomes_table.path,
        )
    _, facts = _insert_facts_after(
        lambda: dimensions.insert_dimensions(staged, warehouse, loaded_at=loaded_at),
        staged,
        warehouse,
    )
    status = (
        F.when(F.count("error") > 0, "failed")
        .when(F.sum("rows") == 0, "empty")
        .otherwise("loaded")
    )
    file_stats = (
        outcomes_table.read()
        .groupBy(*STAGED_FILE_KEY)
        .agg(status.alias("status"), F.sum("rows").alias("rows_read"))
    )
    return file_stats.join(
        _count_per_file(facts=facts), list(STAGED_FILE_KEY), "left"
    ).fillna(0, ["facts"])


def _insert_in_file_order(
    staged: DataFrame, warehouse: Warehouse, loaded_at: dt.datetime | None
) -> dict[str, DataFrame]:
    """Load the dimensions and return the inserted rows, each with the key of its source file."""
    channels, categories, dates = run_concurrently(
        warehouse.spark,
        lambda: _insert(
            warehouse.channels,
            dimensions.channel_candidates(staged, loaded_at, STAGED_FILE_KEY),
        ),
        lambda: _insert(
            warehouse.categories,
            dimensions.category_candidates(staged, STAGED_FILE_KEY),
        ),
        lambda: _insert(
            warehouse.dates, dimensions.date_candidates(staged, STAGED_FILE_KEY)
        ),
    )
    first_seen = categories.select(
        "category_id", F.struct(*STAGED_FILE_KEY).alias("since")
    )
    category_lookup = materialize_lookup(
        warehouse.categories.read()
        .select("category_id")
        .join(first_seen, "category_id", "left")
    )
    is_category_known = F.col("since").isNull() | (
        F.col("since") <= F.struct(*STAGED_FILE_KEY)
    )
    eligible_rows = staged.join(category_lookup, "category_id").filter(
        is_category_known
    )
    videos, _ = dimensions.insert_videos(eligible_rows, warehouse, STAGED_FILE_KEY)
    return {
        "new_channels": channels,
        "new_categories": categories,
        "new_videos": videos,
        "new_dates": dates,
    }


def _insert_facts_after(
    load_dimensions: Callable[[], Outcome], staged: DataFrame, warehouse: Warehouse
) -> tuple[Outcome, DataFrame]:
    """Run ``load_dimensions``, then insert facts. Return its result and the new facts with their source file keys."""
    dimension_result, deduplicated = run_concurrently(
        warehouse.spark,
        load_dimensions,
        lambda: deduplicate_facts(staged, warehouse, STAGED_FILE_KEY),
    )
    facts = pin(
        find_missing_facts(
            warehouse, deduplicated.as_facts(warehouse), deduplicated.scope
        )
    )
    warehouse.facts.append(facts)
    return dimension_result, facts


def _insert(table: Table, candidates: DataFrame) -> DataFrame:
    return insert_returning(table, candidates)[0]


def _count_per_file(**dfs_by_name: DataFrame) -> DataFrame:
    tagged = (
        df.select(*STAGED_FILE_KEY, F.lit(name).alias("kind"))
        for name, df in dfs_by_name.items()
    )
    counts = (F.count_if(F.col("kind") == name).alias(name) for name in dfs_by_name)
    return reduce(DataFrame.union, tagged).groupBy(*STAGED_FILE_KEY).agg(*counts)
