"""Find rows deferred by their video's late-arriving category, and the run in which they become loadable."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmart.operators.lookups import Lookup, materialize_lookup
from trendmart.runtime import pin, run_concurrently
from trendmart.schemas import (
    ARRIVAL_ORDER,
    DATE,
    STAGED_ROWS,
    Partition,
    TableSpec,
    build_schema,
)
from trendmart.sources.staging import StagingArea, filter_named_category_rows
from trendmart.sources.table import Table
from trendmart.sources.warehouse import Warehouse

RELEASED_ROWS = TableSpec(
    "released_rows",
    build_schema(STAGED_ROWS.schema, released_on=DATE),
    key=ARRIVAL_ORDER,
    partitions=(Partition("released_on", DATE),),
)
PENDING_ROWS = TableSpec("waiting_rows", STAGED_ROWS.schema, key=ARRIVAL_ORDER)


def replay_waiting(
    staging: StagingArea, warehouse: Warehouse, target: str
) -> tuple[Table, Table]:
    """Write the tables ``released_rows`` (partitioned by release date) and ``waiting_rows`` under ``target``."""
    deferred_rows = pin(find_deferred_rows(staging.read(), warehouse))
    released_table, pending_table = (
        Table.under(staging.spark, target, spec)
        for spec in (RELEASED_ROWS, PENDING_ROWS)
    )
    run_concurrently(
        staging.spark,
        lambda: released_table.replace(deferred_rows.filter("released_on IS NOT NULL")),
        lambda: pending_table.replace(deferred_rows.filter("released_on IS NULL")),
    )
    return released_table, pending_table


def find_deferred_rows(staged: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return rows whose video is still unknown after their own run, with ``released_on`` (null if still pending).

    Runs do not need to be replayed sequentially. A row is eligible from the later of its own run and the first
    run that names its category, and a video is released on the earliest such date among its rows. Only the few
    videos that arrived before that date are joined back to the full rows.
    """
    min_date = F.lit(dt.date.min.isoformat()).cast("date")
    stored_categories = warehouse.categories.read().select(
        "category_id", min_date.alias("run_date")
    )
    categories = materialize_lookup(
        stored_categories.union(
            filter_named_category_rows(staged).select("category_id", "run_date")
        )
        .groupBy("category_id")
        .agg(F.min("run_date").alias("named_on"))
    )
    rows = staged.filter("video_id IS NOT NULL")
    eligible_from = F.when(
        F.col("named_on").isNotNull(), F.greatest("run_date", "named_on")
    )
    deferred_videos = (
        rows.join(categories, "category_id", "left")
        .groupBy("video_id")
        .agg(
            F.min(eligible_from).alias("released_on"),
            F.min("run_date").alias("first_run"),
        )
        .filter("released_on IS NULL OR released_on > first_run")
        .join(warehouse.videos.read(), "video_id", "left_anti")
    )
    rows_with_release_date = Lookup.pin(deferred_videos).attach_to(
        rows, ["video_id"], spread_by=ARRIVAL_ORDER
    )
    return rows_with_release_date.filter(
        "released_on IS NULL OR released_on > run_date"
    ).select(*staged.columns, "released_on")
