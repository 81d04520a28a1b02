"""Archive, purge and rollback queries. Each runs on copies of the data and reads its result back from them.

The stored warehouse has no referential integrity guarantee, so violations are logged and do not fail the query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.plans import removals
from trendmart.plans.load import load_rows
from trendmart.queries.extracts import new_staging_area
from trendmart.queries.loads import LOAD_TIME, flag_new_rows
from trendmart.runtime import run_concurrently, new_scratch_folder
from trendmart.schemas import COUNT_COLUMNS
from trendmart.sources.data_folder import DataFolder
from trendmart.sources.staging import StagingArea
from trendmart.sources.warehouse import Warehouse

ARCHIVE_CUTOFF = dt.date(2024, 1, 25)
BAD_RUN = dt.date(2024, 1, 4)


def archive_old_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive old facts, run a load, then archive late-arriving facts. Return every fact with its ``place``."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse_copy()
    archive_dir = new_scratch_folder(spark, "archive")
    removals.archive_facts(
        warehouse, archive_dir, ARCHIVE_CUTOFF, tolerate_violations=True
    )
    load_rows(data.staged, warehouse, LOAD_TIME)
    removals.archive_facts(
        warehouse, archive_dir, ARCHIVE_CUTOFF, tolerate_violations=True
    )
    live, archived = (
        flag_new_rows(table, data.warehouse.facts) for table in warehouse.fact_tables()
    )
    facts = live.withColumn("place", F.lit("live")).union(
        archived.withColumn("place", F.lit("archive"))
    )
    facts_with_ids = facts.join(warehouse.video_keys(), "video_sk")
    return facts_with_ids.select(
        "video_id", "trending_date", *COUNT_COLUMNS, "country_code", "place", "is_new"
    )


def purge_removed_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge removed videos and return staging, dimension and fact row counts per video id, before and after."""
    data = DataFolder(spark, data_dir)
    staging = new_staging_area(spark)
    warehouse, _ = run_concurrently(
        spark, data.warehouse_copy, lambda: staging.replace(data.staged)
    )
    removals.purge_removed(staging, warehouse, tolerate_violations=True)
    refs = _collect_video_references(data.staging, data.warehouse, "before").union(
        _collect_video_references(staging, warehouse, "after")
    )
    count_cols = [
        f"{source}_{phase}"
        for source in ("staged", "videos", "facts")
        for phase in ("before", "after")
    ]
    counts = refs.groupBy("video_id").agg(
        *(F.count_if(F.col("kind") == name).alias(name) for name in count_cols)
    )
    return counts.dropna().selectExpr(
        "video_id", "staged_after + videos_after = 0 AS is_gone", *count_cols
    )


def retract_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back one run recorded in the load journal and return the outcome for every stored row."""
    data = DataFolder(spark, data_dir)
    return removals.retract_run(
        data.warehouse_copy(), data.journal, BAD_RUN, tolerate_violations=True
    )


def _collect_video_references(
    staging: StagingArea, warehouse: Warehouse, phase: str
) -> DataFrame:
    """Return the ``video_id`` of every staged row, video and fact, with its source and phase in ``kind``."""
    videos = warehouse.video_keys()
    return (
        staging.read()
        .select("video_id", F.lit(f"staged_{phase}").alias("kind"))
        .union(videos.select("video_id", F.lit(f"videos_{phase}")))
        .union(
            warehouse.all_facts()
            .join(videos, "video_sk")
            .select("video_id", F.lit(f"facts_{phase}"))
        )
    )
