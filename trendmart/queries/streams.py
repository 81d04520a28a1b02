"""Streaming queries, fed by replaying the data folder's history.

After each batch of runs is delivered, the job restarts from its checkpoint, processes the new files as one
micro-batch and stops, as it would under a scheduler.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.queries.extracts import file_totals, new_staging_area
from trendmart.queries.loads import facts_with_videos
from trendmart.queries.replay import replay
from trendmart.runtime import new_scratch_folder
from trendmart.schemas import COUNT_COLUMNS, STAGED_FILE_KEY
from trendmart.sources.data_folder import DataFolder
from trendmart.sources.staging import StagingArea
from trendmart.sources.table import Table
from trendmart.streaming import monitors
from trendmart.streaming.extract import stream_extract
from trendmart.streaming.load import stream_load


def stream_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw files into a staging area and return the control totals of each staged file."""
    raw = DataFolder(spark, data_dir).raw
    staging = new_staging_area(spark)
    quarantine_dir = new_scratch_folder(spark, "quarantine")

    def run_job(landing: str, checkpoint: str) -> None:
        stream_extract(
            replace(raw, lists_path=landing), staging, quarantine_dir, checkpoint
        )

    replay(raw.lists(), run_job)
    distinct_counts = [
        F.count_distinct("file_name").alias("files"),
        F.count_distinct("video_id").alias("videos"),
    ]
    control_totals = (
        staging.read().groupBy(*STAGED_FILE_KEY).agg(*distinct_counts, *file_totals())
    )
    return control_totals.select(
        *STAGED_FILE_KEY, "files", "row_count", "named_rows", "videos", "views_sum"
    )


def stream_load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged rows into a copy of the stored warehouse and return every fact by video id and date."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse_copy()
    replay(
        data.staged,
        lambda landing, checkpoint: stream_load(
            StagingArea(spark, landing), warehouse, checkpoint
        ),
    )
    facts = facts_with_videos(warehouse, data.warehouse, warehouse.videos.read())
    return facts.select(
        "video_id", "trending_date", *COUNT_COLUMNS, "country_code", "is_new"
    )


def stream_daily_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream of staged rows into daily totals per country and return the final table."""
    return _run_monitor(DataFolder(spark, data_dir), monitors.track_daily_totals)


def stream_video_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream of staged rows into one row per video and return the final table."""
    return _run_monitor(
        DataFolder(spark, data_dir), monitors.track_video_progress
    ).drop("batch_id")


def stream_new_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged rows and return the notifications for videos not yet in the warehouse."""
    data = DataFolder(spark, data_dir)
    return _run_monitor(
        data, partial(monitors.announce_new_videos, warehouse=data.warehouse)
    )


def _run_monitor(data: DataFolder, job: Callable[..., Table]) -> DataFrame:
    target_dir = new_scratch_folder(data.spark, "monitor")

    def run_job(landing: str, checkpoint: str) -> Table:
        return job(
            StagingArea(data.spark, landing), target=target_dir, progress=checkpoint
        )

    return replay(data.staged.select(*monitors.MONITORED_COLUMNS), run_job).read()
