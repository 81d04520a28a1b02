"""Queries for the extract, publish and compaction jobs, and for data quality checks on raw files."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.plans.compaction import compact
from trendmart.plans.extract import BrokenFileError, extract, extract_strictly
from trendmart.plans.publish import file_label, publish
from trendmart.plans.repair import repair_ids
from trendmart.quality import raw_files
from trendmart.runtime import new_scratch_folder
from trendmart.schemas import LIST_RECORD_SCHEMA, STAGED_FILE_KEY
from trendmart.sources.categories import category_lookup, report_unreadable
from trendmart.sources.data_folder import DataFolder
from trendmart.sources.list_files import filter_list_files
from trendmart.sources.staging import StagingArea

log = logging.getLogger(__name__)


def extract_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all well-formed list files, and return the staged rows as written."""
    staging = new_staging_area(spark)
    extract(
        DataFolder(spark, data_dir).raw,
        staging,
        new_scratch_folder(spark, "quarantine"),
    )
    return staging.read().select(
        "file_name", *STAGED_FILE_KEY, *LIST_RECORD_SCHEMA.names, "category_name"
    )


def reextract_same_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the extract for the latest run date, and return which staged files were kept, replaced or added."""
    data = DataFolder(spark, data_dir)
    staging = new_staging_area(spark)
    runs = data.staging.run_dates()
    publish(data.staging, staging, runs)
    extract(
        replace(data.raw, run_date=max(runs, default=None)),
        staging,
        new_scratch_folder(spark, "quarantine"),
    )
    existing_files = data.staged.select(
        *STAGED_FILE_KEY, F.lit(True).alias("existed")
    ).distinct()
    file_stats = (
        staging.read()
        .groupBy(*STAGED_FILE_KEY)
        .agg(F.count("file_name").alias("extracted"), *file_totals())
    )
    state = (
        F.when(F.col("extracted") == 0, "kept")
        .when(F.col("existed"), "replaced")
        .otherwise("added")
    )
    return file_stats.join(existing_files, list(STAGED_FILE_KEY), "left").select(
        *STAGED_FILE_KEY, state.alias("state"), "row_count", "named_rows", "views_sum"
    )


def extract_fail_fast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract in strict mode, and return each run's status and, if it failed, its first malformed file."""
    raw = DataFolder(spark, data_dir).raw
    staging = new_staging_area(spark)
    first_malformed_file = F.lit(None).cast("string")
    try:
        extract_strictly(raw, staging)
    except BrokenFileError as error:
        log.warning("Strict extract: %s", error)
        runs, file_names = (
            F.lit(list(values)) for values in zip(*error.first_broken.items())
        )
        first_malformed_file = F.try_element_at(
            F.map_from_arrays(runs, file_names), "run_date"
        )
    file_counts = filter_list_files(raw.lists()).groupBy("run_date").count()
    row_counts = staging.read().groupBy("run_date").agg(F.count("*").alias("rows"))
    return file_counts.join(row_counts, "run_date", "left").select(
        "run_date",
        F.col("count").alias("files"),
        F.when(first_malformed_file.isNull(), "done")
        .otherwise("failed")
        .alias("status"),
        first_malformed_file.alias("first_broken"),
        F.zeroifnull("rows").alias("rows_written"),
    )


def publish_staged_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest run twice to a target prefix containing the earlier runs, and return the target's files."""
    staging = DataFolder(spark, data_dir).staging
    target = new_staging_area(spark)
    runs = staging.run_dates()
    earlier, latest = runs[:-1], runs[-1:]
    for run_dates in (earlier, latest, latest):
        publish(staging, target, run_dates)
    file_stats = target.read().groupBy(*STAGED_FILE_KEY).agg(*file_totals())
    return file_stats.select(
        *STAGED_FILE_KEY,
        file_label().alias("file_label"),
        "row_count",
        "views_sum",
        F.col("run_date").isin(latest).alias("published_now"),
    )


def compact_staging_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the staged rows, and return each deduplicated row with its original number of copies."""
    compacted = compact(
        DataFolder(spark, data_dir).staging, new_scratch_folder(spark, "compacted")
    )
    columns = ["row_id", *STAGED_FILE_KEY, "video_id", "trending_date", "views"]
    return compacted.read().select(*columns, "copies", "last_run_date")


def repair_video_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the staged rows with repaired video ids, and return those whose original id was corrupt or missing."""
    repaired = repair_ids(
        DataFolder(spark, data_dir).staging, new_scratch_folder(spark, "repaired")
    )
    affected = repaired.read().filter("id_source != 'delivery'")
    return affected.select(
        "row_id", *STAGED_FILE_KEY, "delivered_id", "video_id", "id_source"
    )


def category_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's mapping of category ids to names. Unreadable documents are logged."""
    documents = DataFolder(spark, data_dir).raw.documents()
    report_unreadable(documents)
    return category_lookup(documents)


def csv_file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoding, parse status and record count of each raw file."""
    return raw_files.file_verdicts(DataFolder(spark, data_dir).raw.lists())


def garbled_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw files that the ISO-8859-1 fallback decodes incorrectly, with their detected encoding."""
    return raw_files.garbled_files(DataFolder(spark, data_dir).raw.lists())


def cell_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, invalid and valid raw cells per country and column."""
    return raw_files.cell_quality(DataFolder(spark, data_dir).raw.lists())


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw files whose columns differ from the expected schema."""
    return raw_files.header_drift(DataFolder(spark, data_dir).raw.lists())


def new_staging_area(spark: SparkSession) -> StagingArea:
    """Create an empty staging area in the shared scratch folder."""
    return StagingArea(spark, new_scratch_folder(spark, "staging"))


def file_totals() -> list[Column]:
    """Return aggregates for a staged file's control totals: row count, rows with a category name, and total views."""
    return [
        F.count("*").alias("row_count"),
        F.count("category_name").alias("named_rows"),
        F.sum("views").alias("views_sum"),
    ]
