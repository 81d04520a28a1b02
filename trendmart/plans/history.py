"""SCD Type 2 history of each video's title, channel and category. The video dimension keeps only the first version."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmart.operators.picking import first_per_key
from trendmart.schemas import (
    ARRIVAL_ORDER,
    BIGINT,
    DATE,
    INT,
    STRING,
    TableSpec,
    build_schema,
)
from trendmart.sources.staging import StagingArea, filter_valid_trending_dates
from trendmart.sources.table import Table

TRACKED_COLUMNS = ("title", "channel_title", "category_id")

VIDEO_HISTORY = TableSpec(
    "video_history",
    build_schema(
        video_id=STRING,
        version_no=INT,
        title=STRING,
        channel_title=STRING,
        category_id=BIGINT,
        valid_from=DATE,
        valid_to=DATE,
    ),
    key=("video_id", "version_no"),
)


def write_history(staging: StagingArea, target: str) -> Table:
    """Rebuild the ``video_history`` table in the ``target`` directory."""
    table = Table.under(staging.spark, target, VIDEO_HISTORY)
    table.replace(build_video_versions(staging.read()))
    return table


def build_video_versions(staged: DataFrame) -> DataFrame:
    """Return a version for each trending date on which a video's tracked columns differ from its previous date's.

    ``valid_to`` is the next version's ``valid_from``. Rows are first deduplicated by video and date, so the
    number of dates bounds each window partition, even for a heavily skewed id.
    """
    valid_rows = filter_valid_trending_dates(staged).filter("video_id IS NOT NULL")
    daily = first_per_key(
        valid_rows, ["video_id", "trending_date"], ARRIVAL_ORDER, TRACKED_COLUMNS
    )
    video_window = Window.partitionBy("video_id").orderBy("trending_date")
    state = F.struct(*TRACKED_COLUMNS)
    changes = daily.withColumn(
        "unchanged", state.eqNullSafe(F.lag(state).over(video_window))
    ).filter("NOT unchanged")
    return changes.select(
        "video_id",
        F.row_number().over(video_window).alias("version_no"),
        *TRACKED_COLUMNS,
        F.col("trending_date").alias("valid_from"),
        F.lead("trending_date").over(video_window).alias("valid_to"),
    )
