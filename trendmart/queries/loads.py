"""Warehouse load queries. Each runs on a copy of the stored warehouse and returns rows from the tables it wrote.

The stored warehouse has no referential integrity guarantee, so violations found after loading into it are
logged and do not fail the query.
"""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.operators.keyed import prepare_new_rows
from trendmart.plans import flow, load
from trendmart.plans.file_loads import load_in_file_order
from trendmart.quality.integrity import compare_rows, read_physical_schemas
from trendmart.queries.extracts import new_staging_area
from trendmart.runtime import pin, run_concurrently, new_scratch_folder
from trendmart.schemas import (
    COUNT_COLUMNS,
    DIM_CATEGORY,
    DIM_CHANNEL,
    DIM_TIME,
    DIM_VIDEO,
    DIMENSIONS,
    FACT_KEY_WITH_COUNTRY,
    FACT_VIEWS,
    FLAG_COLUMNS,
    TableSpec,
)
from trendmart.sources.data_folder import DataFolder
from trendmart.sources.table import Table
from trendmart.sources.warehouse import Warehouse

# Use a fixed load timestamp for new channels so that query results are deterministic.
LOAD_TIME = dt.datetime(2024, 5, 3, tzinfo=dt.timezone.utc)


def init_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reinitialise the warehouse and return each table's schema with its row counts before and after."""
    warehouse = DataFolder(spark, data_dir).warehouse_copy()
    counts_before = pin(_row_counts(warehouse, "rows_before"))
    counts_after = _row_counts(warehouse.initialise(), "rows_after")
    return (
        read_physical_schemas(warehouse)
        .join(counts_before, "table_name")
        .join(counts_after, "table_name")
    )


def assign_video_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing video surrogate keys and those that would be assigned to new staged video ids."""
    data = DataFolder(spark, data_dir)
    videos = data.warehouse.videos
    new_keys, _ = prepare_new_rows(
        videos, data.staged.select("video_id").dropna().distinct()
    )
    stored_keys = videos.read().select("video_id", "video_sk").dropna()
    return stored_keys.withColumn("is_new", F.lit(False)).unionByName(
        new_keys.withColumn("is_new", F.lit(True))
    )


def load_dim_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the channel dimension and return all rows with a non-null title."""
    stored, loaded = _load_dimensions(spark, data_dir, DIM_CHANNEL)
    return flag_new_rows(loaded.channels, stored.channels).filter(
        "channel_title IS NOT NULL"
    )


def load_dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the category dimension and return all rows."""
    stored, loaded = _load_dimensions(spark, data_dir, DIM_CATEGORY)
    return flag_new_rows(loaded.categories, stored.categories)


def load_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the time dimension and return all rows."""
    stored, loaded = _load_dimensions(spark, data_dir, DIM_TIME)
    return flag_new_rows(loaded.dates, stored.dates)


def load_dim_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the video dimension after channels and categories, and return all rows with a non-null video id."""
    stored, loaded = _load_dimensions(
        spark, data_dir, DIM_CHANNEL, DIM_CATEGORY, DIM_VIDEO
    )
    videos = flag_new_rows(loaded.videos, stored.videos).filter("video_id IS NOT NULL")
    attribute_cols = [
        "title",
        "publish_time",
        "tags",
        "thumbnail_link",
        "description",
        *FLAG_COLUMNS,
    ]
    return videos.join(loaded.channels.read(), "channel_id", "left").select(
        "video_id",
        "video_sk",
        *attribute_cols,
        "channel_id",
        "channel_title",
        "category_id",
        "is_new",
    )


def load_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all four dimensions and return the natural key and label of every member."""
    stored, loaded = _load_dimensions(spark, data_dir, *DIMENSIONS)

    def select_members(dimension: str, spec: TableSpec, label_col: str) -> DataFrame:
        return flag_new_rows(loaded.tables[spec.name], stored.tables[spec.name]).select(
            F.lit(dimension).alias("dimension"),
            F.col(spec.key[0]).cast("string").alias("natural_key"),
            F.col(label_col).alias("label"),
            "is_new",
        )

    return (
        select_members("channel", DIM_CHANNEL, "channel_title")
        .union(select_members("category", DIM_CATEGORY, "category_name"))
        .union(select_members("video", DIM_VIDEO, "title"))
        .union(select_members("time", DIM_TIME, "day_of_week"))
        .filter("natural_key IS NOT NULL")
    )


def load_fact_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load facts against the existing dimensions and return the full fact table."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse_copy([DIM_VIDEO, DIM_TIME, FACT_VIEWS])
    load.load_facts(data.staging, warehouse)
    return flag_new_rows(warehouse.facts, data.warehouse.facts)


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard load and return every fact with its video id, category and channel."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse_copy()
    load.load_warehouse(
        data.staging, warehouse, loaded_at=LOAD_TIME, tolerate_violations=True
    )
    facts = facts_with_videos(warehouse, data.warehouse, warehouse.described_videos())
    fact_cols = [
        "video_id",
        "trending_date",
        "video_sk",
        *COUNT_COLUMNS,
        "country_code",
    ]
    return facts.select(*fact_cols, "category_id", "channel_title", "is_new")


def load_facts_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard load with country in the fact key and return every fact by video id, date and country."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse_copy(fact_key=FACT_KEY_WITH_COUNTRY)
    load.load_rows(data.staged, warehouse, LOAD_TIME)
    facts = facts_with_videos(warehouse, data.warehouse, warehouse.videos.read())
    return facts.select(
        "video_id", "trending_date", "country_code", *COUNT_COLUMNS, "is_new"
    )


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from the staged history alone and return every fact joined to its dimensions."""
    warehouse = Warehouse.at(spark, new_scratch_folder(spark, "warehouse"))
    flow.rebuild(DataFolder(spark, data_dir).staging, warehouse)
    fact_cols = [
        "video_id",
        "trending_date",
        "video_sk",
        "channel_id",
        *COUNT_COLUMNS,
        "country_code",
    ]
    video_cols = ["title", "channel_title", "category_id", "category_name"]
    return warehouse.flat_facts().select(
        *fact_cols, *video_cols, "day_of_week", "month", "quarter", "year"
    )


def raw_files_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, publish and load the raw files into a new warehouse, and return every fact with its video."""
    warehouse = Warehouse.at(spark, new_scratch_folder(spark, "warehouse"))
    flow.build_from_raw(
        DataFolder(spark, data_dir).raw,
        new_staging_area(spark),
        new_staging_area(spark),
        warehouse,
    )
    facts = warehouse.facts.read().join(warehouse.described_videos(), "video_sk")
    fact_cols = [
        "video_id",
        "trending_date",
        "video_sk",
        *COUNT_COLUMNS,
        "country_code",
    ]
    return facts.select(
        *fact_cols, "title", "channel_title", "category_id", "category_name"
    )


def load_file_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load in file order and return what each staged file added to each table."""
    data = DataFolder(spark, data_dir)
    return load_in_file_order(data.staging, data.warehouse_copy(), loaded_at=LOAD_TIME)


def rerun_adds_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check idempotency: load twice with different timestamps and count the added and changed rows per table."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse_copy()
    load.load_rows(data.staged, warehouse, LOAD_TIME)
    snapshots = run_concurrently(
        spark, *(partial(pin, table.read()) for table in warehouse.tables.values())
    )
    load.load_rows(data.staged, warehouse)
    table_diffs = (
        compare_rows(snapshot, table.read()).withColumn("table_name", F.lit(name))
        for (name, table), snapshot in zip(warehouse.tables.items(), snapshots)
    )
    diff_counts = reduce(DataFrame.union, table_diffs).join(
        _row_counts(data.warehouse, "rows_before"), "table_name"
    )
    return diff_counts.selectExpr(
        "table_name",
        "rows_before",
        "earlier - rows_before AS added_first",
        "later - earlier AS added_second",
        "changed AS changed_second",
        "later AS rows_after",
    )


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load twice, then complete it. Return fact totals and surrogate key stability per video."""
    data = DataFolder(spark, data_dir)
    root = data.warehouse_copy().root

    def run_load(stop_after: load.StopAfter | None) -> Warehouse:
        warehouse = Warehouse.at(spark, root)
        load.load_warehouse(
            data.staging, warehouse, stop_after=stop_after, tolerate_violations=True
        )
        return warehouse

    run_load(load.StopAfter([DIM_CHANNEL, DIM_CATEGORY]))
    interrupted = run_load(
        load.StopAfter(facts_through=min(data.staging.run_dates(), default=None))
    )
    keys_at_stop = pin(
        interrupted.videos.read().select(
            "video_id", F.col("video_sk").alias("key_at_stop")
        )
    )
    completed = run_load(None)
    totals = (
        completed.facts.read()
        .groupBy("video_sk")
        .agg(F.count("*").alias("facts"), F.sum("views").alias("views"))
    )
    videos = (
        completed.described_videos()
        .filter("video_id IS NOT NULL")
        .join(keys_at_stop, "video_id", "left")
    )
    return videos.join(totals, "video_sk", "left").select(
        "video_id",
        "video_sk",
        "channel_title",
        F.zeroifnull("facts").alias("facts"),
        F.zeroifnull("views").alias("views_sum"),
        F.col("video_sk").eqNullSafe(F.col("key_at_stop")).alias("key_kept"),
    )


def flag_new_rows(loaded: Table, stored: Table) -> DataFrame:
    """Return the rows of ``loaded``, natural key first, with ``is_new`` set for keys missing from ``stored``."""
    key_cols = list(loaded.spec.key)
    stored_keys = stored.read_for_matching().select(
        *key_cols, F.lit(False).alias("is_new")
    )
    return loaded.read().join(stored_keys, key_cols, "left").fillna({"is_new": True})


def facts_with_videos(
    loaded: Warehouse, stored: Warehouse, videos: DataFrame
) -> DataFrame:
    """Flag the loaded facts with ``is_new`` and join them to the ``videos`` that have a non-null id."""
    return flag_new_rows(loaded.facts, stored.facts).join(
        videos.filter("video_id IS NOT NULL"), "video_sk"
    )


def _load_dimensions(
    spark: SparkSession, data_dir: str, *dimensions: TableSpec
) -> tuple[Warehouse, Warehouse]:
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse_copy(dimensions)
    load.load_dimensions(data.staging, warehouse, dimensions, loaded_at=LOAD_TIME)
    return data.warehouse, warehouse


def _row_counts(warehouse: Warehouse, count_col: str) -> DataFrame:
    counts = (
        table.read().select(
            F.lit(name).alias("table_name"), F.count("*").alias(count_col)
        )
        for name, table in warehouse.tables.items()
    )
    return reduce(DataFrame.union, counts)
