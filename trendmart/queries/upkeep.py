"""Maintenance jobs that run between loads: corrections, attribute history, summaries and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.plans.corrections import (
    EDITABLE_ATTRIBUTES,
    merge_latest_attributes,
    restate_facts,
)
from trendmart.plans.export import export_flat
from trendmart.plans.history import write_history
from trendmart.plans.load import load_dimensions, load_facts
from trendmart.plans.summary import build_summary, refresh_summary
from trendmart.plans.waiting import replay_waiting
from trendmart.runtime import run_concurrently, new_scratch_folder
from trendmart.schemas import (
    COUNT_COLUMNS,
    DIM_CATEGORY,
    DIM_CHANNEL,
    DIM_TIME,
    DIM_VIDEO,
    FACT_VIEWS,
)
from trendmart.sources.data_folder import DataFolder


def replay_waiting_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows deferred for a missing video category, with the run that released each, if any."""
    data = DataFolder(spark, data_dir)
    released, pending = replay_waiting(
        data.staging, data.warehouse, new_scratch_folder(spark, "waiting")
    )
    deferred_rows = released.read().unionByName(
        pending.read(), allowMissingColumns=True
    )
    return deferred_rows.select("row_id", "video_id", "run_date", "released_on")


def upsert_latest_video_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest attributes and return every video labelled as inserted, updated or unchanged."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse_copy([DIM_CHANNEL, DIM_CATEGORY, DIM_VIDEO])
    merge_latest_attributes(data.staging, warehouse)
    attrs = F.struct(*EDITABLE_ATTRIBUTES)
    stored_videos = data.warehouse.videos.read().select(
        "video_sk", attrs.alias("before")
    )
    old_attrs = F.col("before")
    action = (
        F.when(old_attrs.isNull(), "inserted")
        .when(old_attrs != attrs, "updated")
        .otherwise("unchanged")
    )
    videos = (
        warehouse.videos.read()
        .filter("video_id IS NOT NULL")
        .join(stored_videos, "video_sk", "left")
    )
    return videos.select(
        "video_id", "video_sk", *EDITABLE_ATTRIBUTES, action.alias("action")
    )


def restate_fact_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the stored facts and return each with its previous views and whether any count changed."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse_copy([DIM_VIDEO, FACT_VIEWS])
    restate_facts(data.staging, warehouse)
    counts = F.struct(*COUNT_COLUMNS)
    stored_facts = data.warehouse.facts.read_for_matching().select(
        *FACT_VIEWS.key, counts.alias("before")
    )
    facts = warehouse.facts.read().join(stored_facts, list(FACT_VIEWS.key))
    change_cols = {
        "views_before": F.col("before.views"),
        "restated": F.col("before") != counts,
    }
    return facts.withColumns(change_cols).drop("before")


def video_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the change history of video titles, channels and categories, and return all versions."""
    return write_history(
        DataFolder(spark, data_dir).staging, new_scratch_folder(spark, "history")
    ).read()


def refresh_channel_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the stored facts, load new facts for existing videos, and return the refreshed summary."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse_copy([DIM_VIDEO, DIM_TIME, FACT_VIEWS])
    summary, _ = run_concurrently(
        spark,
        lambda: build_summary(warehouse),
        lambda: load_dimensions(data.staging, warehouse, [DIM_TIME]),
    )
    refresh_summary(warehouse, load_facts(data.staging, warehouse).facts.scope)
    return summary.read()


def export_flat_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema as one denormalised table and return the written rows."""
    return export_flat(
        DataFolder(spark, data_dir).warehouse, new_scratch_folder(spark, "export")
    ).read()
