"""Row accounting for staged data: which rows a load would keep or reject, and why. The warehouse is not modified."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmart.functions.dates import parse_day
from trendmart.operators.lookups import Lookup
from trendmart.operators.picking import first_per_key
from trendmart.plans.dimensions import categories_after_load, videos_after_load
from trendmart.schemas import (
    ARRIVAL_ORDER,
    COUNT_COLUMNS,
    STAGED_FILE_KEY,
    STAGED_ROWS,
    STRING,
    TableSpec,
    build_schema,
)
from trendmart.sources.staging import StagingArea, filter_fact_rows, parse_trending_date
from trendmart.sources.table import Table
from trendmart.sources.warehouse import Warehouse

VIDEO_DAY_KEY = ["video_id", "trending_date"]

REJECTED_ROWS = TableSpec(
    "rejected_rows", build_schema(STAGED_ROWS.schema, reason=STRING), key=ARRIVAL_ORDER
)


def stage_counts(staged: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Count the rows, days and videos that pass each load stage, separately for each staged file."""
    categories = categories_after_load(staged, warehouse)
    videos = videos_after_load(staged, warehouse, categories).select(
        "video_id", F.lit(True).alias("video_known")
    )
    per_day = (
        parse_trending_date(staged)
        .join(
            categories.withColumn("category_known", F.lit(True)), "category_id", "left"
        )
        .groupBy(*STAGED_FILE_KEY, *VIDEO_DAY_KEY)
        .agg(
            F.count("*").alias("rows"),
            F.count("views").alias("measured"),
            F.max("category_known").alias("admitted"),
        )
    )
    is_fact = F.col("trending_date").isNotNull() & (F.col("measured") > 0)
    per_video = per_day.groupBy(*STAGED_FILE_KEY, "video_id").agg(
        F.sum("rows").alias("rows"),
        F.count_if(is_fact).alias("fact_keys"),
        F.max("admitted").alias("admitted"),
    )
    is_known_video = F.col("video_known")
    per_file = (
        per_video.join(videos, "video_id", "left")
        .groupBy(*STAGED_FILE_KEY)
        .agg(
            F.sum("rows").alias("raw_rows"),
            F.count_if(F.col("admitted") & F.col("video_id").isNotNull()).alias(
                "dimension_videos"
            ),
            F.sum(F.when(is_known_video, F.col("rows")).otherwise(0)).alias(
                "joined_rows"
            ),
            F.sum(F.when(is_known_video, F.col("fact_keys")).otherwise(0)).alias(
                "kept_rows"
            ),
        )
    )
    days = parse_trending_date(
        staged.select(*STAGED_FILE_KEY, "trending_date").distinct()
    )
    valid_days = days.groupBy(*STAGED_FILE_KEY).agg(
        F.count("trending_date").alias("valid_days")
    )
    return per_file.join(valid_days, list(STAGED_FILE_KEY)).select(
        *STAGED_FILE_KEY,
        "raw_rows",
        "valid_days",
        "dimension_videos",
        "joined_rows",
        "kept_rows",
    )


def quarantine_rejected(
    staging: StagingArea, warehouse: Warehouse, target: str
) -> Table:
    """Write the staged rows that would not become a new fact, with the reason, to ``rejected_rows`` in ``target``."""
    table = Table.under(staging.spark, target, REJECTED_ROWS)
    table.replace(find_rejected_rows(staging.read(), warehouse))
    return table


def find_rejected_rows(staged: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the staged rows that would not become a new fact, with all columns and the first matching ``reason``.

    The rejection checks use a narrow lookup with one row per video and day. The wide rows are shuffled at
    most once, for the join with that lookup.
    """
    join_keys = ["video_id", "packed_day"]
    arrival_order = F.struct(*ARRIVAL_ORDER)
    rows = staged.withColumn("packed_day", F.coalesce("trending_date", F.lit("")))
    stored_keys = warehouse.facts.read_for_matching().selectExpr(
        "video_sk", "trending_date AS day", "true AS found"
    )
    key_status = (
        rows.groupBy(*join_keys)
        .agg(F.min(F.when(F.col("views").isNotNull(), arrival_order)).alias("winner"))
        .join(
            videos_after_load(
                staged, warehouse, categories_after_load(staged, warehouse)
            ),
            "video_id",
        )
        .withColumns(
            {
                "day": parse_day(F.col("packed_day")),
                "has_key": F.col("video_sk").isNotNull(),
            }
        )
        # New videos have no surrogate key yet. Use a hash as a placeholder to avoid skew on null join keys.
        .withColumn("video_sk", F.coalesce("video_sk", F.xxhash64("video_id")))
        .join(stored_keys, ["video_sk", "day"], "left")
        .selectExpr(
            *join_keys,
            "day",
            "winner",
            "has_key AND found AS is_stored",
            "true AS video_known",
        )
    )
    reason = (
        F.when(F.col("video_id").isNull(), "no_video_id")
        .when(F.col("video_known").isNull(), "unknown_video")
        .when(F.col("day").isNull(), "bad_date")
        .when(F.col("views").isNull(), "no_views")
        .when(F.col("is_stored"), "already_stored")
        .when(arrival_order != F.col("winner"), "duplicate")
    )
    joined = Lookup.pin(key_status).attach_to(
        rows, join_keys, spread_by=ARRIVAL_ORDER, how="left"
    )
    return joined.select(*staged.columns, reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )


def key_conflicts(staged: DataFrame) -> DataFrame:
    """Return duplicate fact keys with their row count, range of views and the row that deduplication keeps.

    The sets collected for the distinct counts hold at most one entry per staged file, however many rows share a key.
    """
    return (
        filter_fact_rows(staged)
        .groupBy(*VIDEO_DAY_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.size(F.collect_set("country_code")).cast("bigint").alias("countries"),
            F.size(F.collect_set(F.struct(*STAGED_FILE_KEY)))
            .cast("bigint")
            .alias("files"),
            F.min("views").alias("min_views"),
            F.max("views").alias("max_views"),
            F.min_by("row_id", F.struct(*ARRIVAL_ORDER)).alias("winner_row_id"),
        )
        .filter("row_count > 1")
    )


def lost_listings(staged: DataFrame) -> DataFrame:
    """Count each country's ``listings`` (video and day) and those ``lost`` to deduplication across countries.

    A fact keeps one country per video and day, which favours the country codes that sort first. This measures
    the resulting bias in totals by country, to help decide whether the country belongs in the fact key.
    """
    listings = (
        filter_fact_rows(staged)
        .groupBy(*VIDEO_DAY_KEY, "country_code")
        .agg(F.min("run_date").alias("run_date"))
    )
    is_duplicate = (
        F.row_number().over(
            Window.partitionBy(*VIDEO_DAY_KEY).orderBy(*STAGED_FILE_KEY)
        )
        > 1
    )
    return (
        listings.withColumn("is_lost", is_duplicate)
        .groupBy("country_code")
        .agg(F.count("*").alias("listings"), F.count_if("is_lost").alias("lost"))
        .withColumn("lost_share", F.col("lost") / F.col("listings"))
    )


def reconcile(staged: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Count, per day, the fact keys whose staged and stored measures match, differ, or exist on one side only."""
    deduplicated = first_per_key(
        filter_fact_rows(staged), VIDEO_DAY_KEY, ARRIVAL_ORDER, COUNT_COLUMNS
    )
    facts = warehouse.facts.read().join(warehouse.video_keys(), "video_sk")
    joined = deduplicated.select(
        *VIDEO_DAY_KEY, F.struct(*COUNT_COLUMNS).alias("staged")
    ).join(
        facts.select(*VIDEO_DAY_KEY, F.struct(*COUNT_COLUMNS).alias("stored")),
        VIDEO_DAY_KEY,
        "full",
    )
    return joined.groupBy("trending_date").agg(
        F.count_if(F.col("staged") == F.col("stored")).alias("same"),
        F.count_if(F.col("staged") != F.col("stored")).alias("different"),
        F.count_if(F.col("stored").isNull()).alias("only_staged"),
        F.count_if(F.col("staged").isNull()).alias("only_stored"),
        F.zeroifnull(F.sum(F.col("staged.views") - F.col("stored.views"))).alias(
            "views_difference"
        ),
    )
