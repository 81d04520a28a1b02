"""Jobs that delete rows from a warehouse: archiving old facts, purging videos and rolling back a run.

Child rows are deleted before their parents and every table is rewritten through a durable copy, so an interrupted
job can be rerun to completion. Only partitions with deleted rows are rewritten. Each job ends by validating all
keys, and raises on violations unless ``tolerate_violations`` is set.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmart.operators.keyed import delete_rows, insert_missing
from trendmart.quality.integrity import check_keys
from trendmart.runtime import pin
from trendmart.schemas import STRING, TableSpec, build_schema
from trendmart.sources.staging import StagingArea, filter_valid_video_ids
from trendmart.sources.table import Table
from trendmart.sources.warehouse import Warehouse
from trendmart.sources.writers import exclusive

log = logging.getLogger(__name__)

# A purge deletes the rows that flag a video as removed, so the ids are persisted until it completes.
VIDEOS_TO_PURGE = TableSpec(
    "videos_to_purge", build_schema(video_id=STRING), key=("video_id",)
)

# Join keys between the load journal and each table.
JOURNAL_KEYS = {
    "dim_channel": ["channel_id"],
    "dim_category": ["category_id"],
    "dim_video": ["video_sk"],
    "dim_time": ["trending_date"],
    "fact_views": ["video_sk", "trending_date"],
}


@exclusive
def archive_facts(
    warehouse: Warehouse,
    archive: str,
    cutoff: dt.date,
    *,
    tolerate_violations: bool = False,
) -> int:
    """Move facts dated before ``cutoff`` to the ``archive`` directory and return the number of rows moved.

    The archive is registered with the warehouse, so later loads do not reinsert archived keys.
    """
    archive_table = warehouse.add_archive(archive)
    old_facts = warehouse.facts.read().filter(F.col("trending_date") < cutoff)
    dates = pin(old_facts.select("trending_date").distinct())
    scope = (
        dates.select(*archive_table.scope_of().values())
        .toDF(*archive_table.spec.folders)
        .first()
        .asDict()
    )
    insert_missing(archive_table, old_facts, scope)
    moved_count = delete_rows(warehouse.facts, dates, scope)
    log.info("Moved %d facts before %s to %s", moved_count, cutoff, archive_table.path)
    check_keys(warehouse, tolerate_violations)
    return moved_count


@exclusive
def purge_removed(
    staging: StagingArea, warehouse: Warehouse, *, tolerate_violations: bool = False
) -> dict[str, int]:
    """Delete videos flagged as removed in any staged or stored row, and return deleted row counts per table.

    Rows are deleted from the facts (including archives), the video dimension and every staged run, so a reload
    cannot restore them. Invalid ids can be shared by many videos and are never purged. Channels are retained.
    """
    staging = replace(staging, runs=None)
    staging.refuse_loose_rows()
    staging.finish_rewrite()
    columns = ["video_id", "video_error_or_removed"]
    removed_videos = (
        staging.read()
        .select(columns)
        .union(warehouse.videos.read().select(columns))
        .filter(columns[1])
    )
    purge_table = warehouse.side_table(VIDEOS_TO_PURGE).create_if_missing()
    insert_missing(
        purge_table,
        filter_valid_video_ids(removed_videos).select("video_id").distinct(),
    )
    ids_to_purge = purge_table.read()
    surrogate_keys = pin(
        warehouse.video_keys()
        .join(ids_to_purge, "video_id", "left_semi")
        .select("video_sk")
    )
    deleted_counts = {
        warehouse.facts.spec.name: sum(
            delete_rows(table, surrogate_keys) for table in warehouse.fact_tables()
        ),
        warehouse.videos.spec.name: delete_rows(warehouse.videos, surrogate_keys),
        staging.spec.name: delete_rows(staging, ids_to_purge),
    }
    purge_table.create()
    log.info(
        "Purged removed videos from %s and %s: %s",
        warehouse.root,
        staging.path,
        deleted_counts,
    )
    check_keys(warehouse, tolerate_violations)
    return deleted_counts


@exclusive
def retract_run(
    warehouse: Warehouse,
    journal: DataFrame,
    bad_run: dt.date,
    *,
    tolerate_violations: bool = False,
) -> DataFrame:
    """Delete the rows first recorded in the ``journal`` by ``bad_run``, unless remaining rows reference them.

    Returns the ``table_name``, ``row_key``, ``trending_date`` and ``run_date`` of each row present before the rollback,
    with an ``outcome`` determined by rereading the table: ``removed``, ``still_needed`` or ``untouched``. Rows without
    a journal entry are not attributed to any run.
    """
    rows_before = {
        table_name: pin(_with_journal_run(warehouse, table_name, journal))
        for table_name in JOURNAL_KEYS
    }

    def roll_back_table(table: Table, child_rows: DataFrame | None = None) -> None:
        key_columns = JOURNAL_KEYS[table.spec.name]
        bad_run_keys = (
            rows_before[table.spec.name]
            .filter(F.col("run_date") == bad_run)
            .select(key_columns)
        )
        unreferenced_keys = (
            bad_run_keys
            if child_rows is None
            else bad_run_keys.join(
                child_rows.select(key_columns).distinct(), key_columns, "left_anti"
            )
        )
        log.info(
            "Retracted %d rows of %s from %s",
            delete_rows(table, unreferenced_keys),
            bad_run,
            table.path,
        )

    for fact_table in warehouse.fact_tables():
        roll_back_table(fact_table)
    for parent_table in (warehouse.videos, warehouse.dates):
        roll_back_table(parent_table, warehouse.all_facts())
    for parent_table in (warehouse.channels, warehouse.categories):
        roll_back_table(parent_table, warehouse.videos.read())
    check_keys(warehouse, tolerate_violations)
    return reduce(
        DataFrame.union,
        (
            _rollback_outcomes(warehouse, table_name, rows, bad_run)
            for table_name, rows in rows_before.items()
        ),
    )


def _read_stored_keys(warehouse: Warehouse, table_name: str) -> DataFrame:
    rows = (
        warehouse.all_facts()
        if table_name == warehouse.facts.spec.name
        else warehouse.tables[table_name].read()
    )
    return rows.select(JOURNAL_KEYS[table_name]).hint("merge")


def _with_journal_run(
    warehouse: Warehouse, table_name: str, journal: DataFrame
) -> DataFrame:
    entries = journal.filter(F.col("table_name") == table_name).groupBy(
        JOURNAL_KEYS[table_name]
    )
    first_runs = entries.agg(F.min("run_date").alias("run_date"))
    return _read_stored_keys(warehouse, table_name).join(
        first_runs, JOURNAL_KEYS[table_name], "left"
    )


def _rollback_outcomes(
    warehouse: Warehouse, table_name: str, rows_before: DataFrame, bad_run: dt.date
) -> DataFrame:
    key_columns = JOURNAL_KEYS[table_name]
    outcome = F.when(F.col("stays").isNull(), "removed").when(
        F.col("run_date") == bad_run, "still_needed"
    )
    rows_after = (
        _read_stored_keys(warehouse, table_name)
        .distinct()
        .withColumn("stays", F.lit(True))
    )
    return rows_before.join(rows_after, key_columns, "left").select(
        F.lit(table_name).alias("table_name"),
        (F.lit(None) if key_columns[0] == "trending_date" else F.col(key_columns[0]))
        .cast("bigint")
        .alias("row_key"),
        (F.col(key_columns[-1]) if key_columns[-1] == "trending_date" else F.lit(None))
        .cast("date")
        .alias("trending_date"),
        "run_date",
        outcome.otherwise("untouched").alias("outcome"),
    )
