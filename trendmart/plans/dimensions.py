"""Load new members of the four dimensions from staged rows, keeping the first row per natural key.

Each ``*_candidates`` function returns one row per natural key, whether or not the key is already stored. ``carry``
lists additional staged columns to pass through from the selected row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmart.functions.dates import calendar_attributes, parse_instant
from trendmart.operators.keyed import insert_missing, prepare_new_rows
from trendmart.operators.lookups import materialize_lookup, prefilter_by_hash
from trendmart.operators.picking import first_per_key
from trendmart.runtime import run_concurrently
from trendmart.schemas import (
    ARRIVAL_ORDER,
    DIM_CATEGORY,
    DIM_CHANNEL,
    DIM_TIME,
    DIM_VIDEO,
    DIMENSIONS,
    FLAG_COLUMNS,
    KEY_BLOCK_BITS,
    TableSpec,
)
from trendmart.sources.staging import filter_named_category_rows, parse_trending_date
from trendmart.sources.warehouse import Warehouse

# The staged columns that describe a video.
VIDEO_ATTRIBUTES = (
    "title",
    "publish_time",
    "tags",
    "thumbnail_link",
    "description",
    *FLAG_COLUMNS,
    "channel_title",
    "category_id",
)


def insert_dimensions(
    staged: DataFrame,
    warehouse: Warehouse,
    dimensions: Collection[TableSpec] = DIMENSIONS,
    loaded_at: dt.datetime | None = None,
    order: Sequence[str] = ARRIVAL_ORDER,
    reduced: Mapping[TableSpec, DataFrame] | None = None,
) -> dict[str, int]:
    """Insert the missing members of ``dimensions`` and return the number inserted per table.

    Videos reference channels and categories, so they are loaded afterwards, against the updated tables. A
    category named by any row of the batch therefore makes all the batch's rows in that category eligible. Each
    video uses its first eligible row by ``order``.

    A dimension in ``reduced`` reads its keys from that DataFrame, avoiding a scan of ``staged``. The DataFrame must
    include the first row of every missing member, with the columns that its candidates need.
    """
    reduced = reduced or {}

    def load_channels() -> int:
        return insert_missing(
            warehouse.channels,
            channel_candidates(reduced.get(DIM_CHANNEL, staged), loaded_at),
        )

    def load_categories() -> int:
        return insert_missing(
            warehouse.categories, category_candidates(reduced.get(DIM_CATEGORY, staged))
        )

    def load_dates() -> int:
        return insert_missing(
            warehouse.dates, date_candidates(reduced.get(DIM_TIME, staged))
        )

    def load_videos() -> int:
        eligible = filter_known_categories(staged, warehouse.categories.read())
        return insert_videos(
            eligible, warehouse, order=order, reduced=reduced.get(DIM_VIDEO)
        )[1]

    insert_counts = {}
    for phase in (
        {
            DIM_CHANNEL: load_channels,
            DIM_CATEGORY: load_categories,
            DIM_TIME: load_dates,
        },
        {DIM_VIDEO: load_videos},
    ):
        loaders = {
            spec.name: loader for spec, loader in phase.items() if spec in dimensions
        }
        insert_counts.update(
            zip(loaders, run_concurrently(warehouse.spark, *loaders.values()))
        )
    return insert_counts


def insert_videos(
    eligible: DataFrame,
    warehouse: Warehouse,
    carry: Sequence[str] = (),
    order: Sequence[str] = ARRIVAL_ORDER,
    reduced: DataFrame | None = None,
) -> tuple[DataFrame, int]:
    """Insert the missing videos from ``eligible``; return their keys with the ``carry`` columns, and their count.

    Channels and surrogate keys are resolved on a narrow projection, using ``reduced`` if given. Text columns are read
    only if there are new videos, and are prefiltered for those videos' first rows. They are shuffled once and written
    directly to the table; only a load that fills several key blocks rebalances them.
    """
    row_hash = F.xxhash64("video_id", *order)
    hashed = eligible.withColumn("row_hash", row_hash)
    key_source = hashed if reduced is None else reduced.withColumn("row_hash", row_hash)
    candidates = video_candidates(
        key_source, warehouse.channels.read(), [*carry, "row_hash"], order
    )
    new_keys, count = prepare_new_rows(warehouse.videos, candidates)
    if count:
        videos = with_video_attributes(
            new_keys, prefilter_by_hash(hashed, new_keys, "row_hash", count), order
        )
        warehouse.videos.append(videos, clustered=count <= 2**KEY_BLOCK_BITS)
    return new_keys.drop("row_hash"), count


def channel_candidates(
    staged: DataFrame, loaded_at: dt.datetime | None, carry: Sequence[str] = ()
) -> DataFrame:
    """Return one row per channel, with ``loaded_at`` (default: now) as its first-seen timestamp."""
    channels = first_per_key(
        staged.filter("channel_title IS NOT NULL"),
        DIM_CHANNEL.key,
        ARRIVAL_ORDER,
        carry,
    )
    return channels.withColumn(
        "channel_update_timestamp", F.lit(loaded_at or dt.datetime.now(dt.timezone.utc))
    )


def category_candidates(staged: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return one row per category, with the first name seen for it. IDs that never have a name are excluded."""
    return first_per_key(
        filter_named_category_rows(staged),
        DIM_CATEGORY.key,
        ARRIVAL_ORDER,
        ["category_name", *carry],
    )


def date_candidates(staged: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return the valid dates with their calendar attributes. Each date has one packed form, so it is parsed once."""
    days = parse_trending_date(
        first_per_key(staged, DIM_TIME.key, ARRIVAL_ORDER, carry)
    ).filter("trending_date IS NOT NULL")
    return days.withColumns(calendar_attributes(F.col("trending_date")))


def video_candidates(
    eligible: DataFrame,
    channels: DataFrame,
    carry: Sequence[str] = (),
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Return one row per video, with the channel from its first ``eligible`` row and without its text attributes."""
    video_rows = eligible.filter("video_id IS NOT NULL")
    return _with_channel_id(
        first_per_key(video_rows, DIM_VIDEO.key, order, ["channel_title", *carry]),
        channels,
    )


def with_video_attributes(
    keys: DataFrame, eligible: DataFrame, order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Join ``keys`` (``video_id``, ``video_sk``, ``channel_id``) to the attributes from each video's first row.

    Deduplication leaves the attributes sorted by video, so the sort-merge join shuffles only the keys.
    """
    attributes = _parse_publish_time(
        first_per_key(eligible, DIM_VIDEO.key, order, VIDEO_ATTRIBUTES)
    )
    return attributes.join(
        keys.select("video_id", "video_sk", "channel_id").hint("merge"), "video_id"
    )


def to_video_rows(df: DataFrame, channels: DataFrame) -> DataFrame:
    """Parse the staged ``publish_time`` and look up ``channel_id`` by channel title, leaving it null if unmatched."""
    return _with_channel_id(_parse_publish_time(df), channels)


def filter_known_categories(staged: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the rows whose ``category_id`` is in ``categories``."""
    return staged.join(categories.select("category_id"), "category_id", "left_semi")


def categories_after_load(staged: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the distinct category IDs that the warehouse would hold after loading ``staged``."""
    existing = warehouse.categories.read().select("category_id")
    return materialize_lookup(
        existing.union(
            filter_named_category_rows(staged).select("category_id")
        ).distinct()
    )


def videos_after_load(
    staged: DataFrame, warehouse: Warehouse, categories: DataFrame
) -> DataFrame:
    """Return the distinct video IDs that the warehouse would hold after loading ``staged`` and its ``categories``.

    ``video_sk`` is null for videos that are not stored yet.
    """
    existing = warehouse.video_keys()
    eligible = filter_known_categories(staged, categories).select("video_id")
    videos = existing.unionByName(eligible, allowMissingColumns=True).filter(
        "video_id IS NOT NULL"
    )
    return videos.groupBy("video_id").agg(F.max("video_sk").alias("video_sk"))


def _parse_publish_time(df: DataFrame) -> DataFrame:
    return df.withColumn("publish_time", parse_instant(F.col("publish_time")))


def _with_channel_id(df: DataFrame, channels: DataFrame) -> DataFrame:
    """Look up ``channel_id`` by channel title.

    Both sides come directly from a shuffle or a scan, so adaptive query execution handles the skew from channels
    with many videos.
    """
    return df.join(
        channels.select("channel_title", "channel_id"), "channel_title", "left"
    )
