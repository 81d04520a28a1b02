"""Data quality queries for staged rows and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendmart.quality import accounting, categories, deliveries, integrity
from trendmart.runtime import new_scratch_folder
from trendmart.schemas import STAGED_FILE_KEY
from trendmart.sources.data_folder import DataFolder


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each staged file that pass each load stage."""
    data = DataFolder(spark, data_dir)
    return accounting.stage_counts(data.staged, data.warehouse)


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the staged rows that would not become a new fact, and return each with its rejection reason."""
    data = DataFolder(spark, data_dir)
    rejected = accounting.quarantine_rejected(
        data.staging, data.warehouse, new_scratch_folder(spark, "quarantine")
    )
    return rejected.read().select("row_id", *STAGED_FILE_KEY, "video_id", "reason")


def fact_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate fact keys in the staged rows, each with the row that deduplication keeps."""
    return accounting.key_conflicts(DataFolder(spark, data_dir).staged)


def reconcile_staged_with_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches and mismatches between staged measures and stored facts for each day."""
    data = DataFolder(spark, data_dir)
    return accounting.reconcile(data.staged, data.warehouse)


def warehouse_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each unique and foreign key, and the staged rows with no matching dimension row yet."""
    data = DataFolder(spark, data_dir)
    return integrity.audit(
        data.staging, data.warehouse, new_scratch_folder(spark, "audit")
    )


def unmapped_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's unmapped category ids and the other sources that could provide a name."""
    data = DataFolder(spark, data_dir)
    return categories.unmapped_categories(
        data.staged, data.warehouse, data.raw.documents()
    )


def category_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category ids with multiple names, and names with multiple ids."""
    data = DataFolder(spark, data_dir)
    return categories.name_conflicts(data.staged, data.warehouse)


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges for which a country has no trending list."""
    return deliveries.list_gaps(DataFolder(spark, data_dir).staged)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the arrival delays of the rows in each staged file."""
    return deliveries.late_arrivals(DataFolder(spark, data_dir).staged)


def staged_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts, distinct counts and min/max statistics for each staged column in each run."""
    return deliveries.column_profile(DataFolder(spark, data_dir).staged)


def delivery_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each staged file's volume, completeness and category distribution with its country's preceding files."""
    return deliveries.delivery_drift(DataFolder(spark, data_dir).staged)


def lost_country_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each country's listings that are attributed to another country because the fact key omits the country."""
    return accounting.lost_listings(DataFolder(spark, data_dir).staged)
