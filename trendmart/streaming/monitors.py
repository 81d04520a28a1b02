"""Monitoring tables updated from the staging stream: daily totals, video progress and new videos.

None of them uses a watermark. Rows arrive months late and some are dated decades in the future, so any watermark
would either drop valid rows or advance past all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmart.operators.keyed import insert_missing, upsert
from trendmart.operators.lookups import Lookup, estimate_size_bytes
from trendmart.operators.picking import first_per_key, last_per_key
from trendmart.plans.facts import month_partition_scope
from trendmart.runtime import materialize_with_metrics
from trendmart.schemas import (
    ARRIVAL_ORDER,
    BIGINT,
    MONTH_PARTITION,
    DATE,
    STRING,
    Partition,
    TableSpec,
    build_schema,
)
from trendmart.sources.staging import (
    StagingArea,
    filter_fact_rows,
    filter_valid_trending_dates,
)
from trendmart.sources.table import Scope, Table
from trendmart.sources.warehouse import Warehouse
from trendmart.streaming.drain import run_available_now

# The only staging columns that the monitors read.
MONITORED_COLUMNS = (
    *ARRIVAL_ORDER,
    "video_id",
    "trending_date",
    "title",
    "channel_title",
    "views",
)

BATCH_LISTINGS = TableSpec(
    "batch_listings",
    build_schema(
        trending_date=DATE,
        country_code=STRING,
        video_id=STRING,
        views=BIGINT,
        deliveries=BIGINT,
        batch_id=BIGINT,
    ),
    key=("trending_date", "country_code", "video_id", "batch_id"),
    partitions=(MONTH_PARTITION, Partition("batch_id", BIGINT)),
)

DAILY_TOTALS = TableSpec(
    "daily_country_totals",
    build_schema(
        country_code=STRING,
        trending_date=DATE,
        videos=BIGINT,
        views_sum=BIGINT,
        deliveries=BIGINT,
    ),
    key=("country_code", "trending_date"),
    partitions=(MONTH_PARTITION,),
)

DAILY_CHANGES = TableSpec(
    "daily_country_changes",
    build_schema(DAILY_TOTALS.schema, batch_id=BIGINT),
    key=(*DAILY_TOTALS.key, "batch_id"),
    partitions=(Partition("batch_id", BIGINT),),
)

VIDEO_PROGRESS = TableSpec(
    "video_progress",
    build_schema(
        video_id=STRING,
        first_day=DATE,
        last_day=DATE,
        days=BIGINT,
        countries=BIGINT,
        peak_views=BIGINT,
        latest_title=STRING,
        batch_id=BIGINT,
    ),
    key=("video_id",),
    partitions=(Partition("batch_id", BIGINT),),
)

ANNOUNCED_VIDEOS = TableSpec(
    "announced_videos",
    build_schema(
        video_id=STRING,
        row_id=BIGINT,
        run_date=DATE,
        country_code=STRING,
        title=STRING,
        channel_title=STRING,
        channel_id=BIGINT,
    ),
    key=("video_id",),
)


class VersionedTable(Table):
    """A table that stores each batch's changed rows as new versions. Reads return the latest version of each key."""

    def read(self, scope: Scope | None = None) -> DataFrame:
        return last_per_key(
            super().read(scope), self.spec.key, ["batch_id"], self.spec.schema.names
        )


def track_daily_totals(staging: StagingArea, target: str, progress: str) -> Table:
    """Update ``daily_country_totals`` in ``target``: video count, sum of per-video peak views, and rows received.

    Each micro-batch looks up only its own listing keys in earlier batches. Listings and deltas are partitioned by
    batch ID, so a replay overwrites only its own partitions. Totals are the sum of the deltas.
    """
    listings_table, changes_table, totals_table = (
        Table.under(staging.spark, target, spec).create_if_missing()
        for spec in (BATCH_LISTINGS, DAILY_CHANGES, DAILY_TOTALS)
    )
    listing_key = [*DAILY_TOTALS.key, "video_id"]

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        aggregated = (
            filter_fact_rows(batch_df)
            .groupBy(listing_key)
            .agg(F.max("views"), F.count("*"), F.lit(batch_id))
        )
        batch_listings, metrics = materialize_with_metrics(
            aggregated.toDF(*listing_key, "views", "deliveries", "batch_id"),
            days=F.collect_set("trending_date"),
            size=estimate_size_bytes(aggregated.select(listing_key).schema),
        )
        date_scope = {"trending_date": metrics["days"]}
        previous_listings = listings_table.read(
            {**month_partition_scope(metrics["days"]), **date_scope}
        ).filter(F.col("batch_id") < batch_id)
        matched_listings = previous_listings.join(
            Lookup(batch_listings.select(listing_key), metrics["size"]).hinted(),
            listing_key,
            "left_semi",
        )
        with_previous_views = batch_listings.join(
            matched_listings.groupBy(listing_key).agg(F.max("views").alias("before")),
            listing_key,
            "left",
        )
        deltas = with_previous_views.groupBy(*DAILY_CHANGES.key).agg(
            F.expr("count_if(before IS NULL) AS videos"),
            F.expr("sum(greatest(views, before) - zeroifnull(before)) AS views_sum"),
            F.sum("deliveries").alias("deliveries"),
        )
        changes_table.replace_partitions(deltas)
        listings_table.replace_partitions(batch_listings)
        sum_exprs = (
            F.sum(name).alias(name) for name in ("videos", "views_sum", "deliveries")
        )
        upsert(
            totals_table,
            changes_table.read(date_scope).groupBy(*DAILY_TOTALS.key).agg(*sum_exprs),
        )

    run_available_now(
        staging.stream().select("country_code", "trending_date", "video_id", "views"),
        progress,
        handle_batch,
    )
    return totals_table


def track_video_progress(
    staging: StagingArea, target: str, progress: str, compact_every: int = 50
) -> Table:
    """Update ``video_progress`` in ``target``: each video's trending days, country count, peak views and latest title.

    This stateful aggregation emits only the videos updated by each micro-batch. State per video is bounded by the
    number of distinct dates and countries, regardless of row count. Updated videos are written to the batch's
    partition, and compaction drops superseded versions every ``compact_every`` batches.
    """
    table = VersionedTable.under(
        staging.spark, target, VIDEO_PROGRESS
    ).create_if_missing()
    video_stats = (
        filter_valid_trending_dates(staging.stream())
        .filter("video_id IS NOT NULL")
        .groupBy("video_id")
        .agg(
            F.min("trending_date").alias("first_day"),
            F.max("trending_date").alias("last_day"),
            F.size(F.collect_set("trending_date")).alias("days"),
            F.size(F.collect_set("country_code")).alias("countries"),
            F.max("views").alias("peak_views"),
            F.max_by("title", F.struct("trending_date", *ARRIVAL_ORDER)).alias(
                "latest_title"
            ),
        )
    )

    def handle_batch(updated_videos: DataFrame, batch_id: int) -> None:
        table.replace_partitions(updated_videos.withColumn("batch_id", F.lit(batch_id)))
        if (batch_id + 1) % compact_every == 0:
            table.rewrite(table.read().withColumn("batch_id", F.lit(-1)))

    run_available_now(video_stats, progress, handle_batch, output_mode="update")
    return table


def announce_new_videos(
    staging: StagingArea, warehouse: Warehouse, target: str, progress: str
) -> Table:
    """Append each video not in the warehouse to ``announced_videos`` in ``target`` once, using its earliest row."""
    table = Table.under(staging.spark, target, ANNOUNCED_VIDEOS).create_if_missing()
    display_columns = ["title", "channel_title"]

    def handle_batch(batch_df: DataFrame, _batch_id: int) -> None:
        new_videos = (
            first_per_key(
                batch_df,
                ["video_id"],
                ARRIVAL_ORDER,
                [*ARRIVAL_ORDER, *display_columns],
            )
            .join(warehouse.videos.read().select("video_id"), "video_id", "left_anti")
            .join(warehouse.channels.read(), "channel_title", "left")
        )
        insert_missing(table, new_videos)

    run_available_now(
        staging.stream()
        .filter("video_id IS NOT NULL")
        .select("video_id", *ARRIVAL_ORDER, *display_columns),
        progress,
        handle_batch,
    )
    return table
