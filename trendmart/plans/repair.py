"""Restore video ids that are missing or corrupted in the source data.

Spreadsheets interpret an id with a leading minus as a formula and save it as ``#NAME?``. A load then deduplicates all
those videos into one, and drops rows without an id. Loading from a repaired staging area keeps the videos distinct.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmart.functions.dates import parse_instant
from trendmart.operators.lookups import Lookup
from trendmart.schemas import ARRIVAL_ORDER, STAGED_ROWS, STRING, build_schema
from trendmart.sources.staging import VIDEO_ID_LENGTH, StagingArea, has_valid_video_id

REPAIRED_ROWS = replace(
    STAGED_ROWS,
    schema=build_schema(STAGED_ROWS.schema, delivered_id=STRING, id_source=STRING),
)

# In a thumbnail URL, the file's parent directory is the video id.
_THUMBNAIL_ID_PATTERN = rf"[^/]/([\w-]{{{VIDEO_ID_LENGTH}}})/[^/]*\z"

_PUBLICATION_KEY = ["channel_title", "publish_time"]


def repair_ids(staging: StagingArea, target: str) -> StagingArea:
    """Apply :func:`with_restored_ids` and write the result to a new staging area, ``staged_rows`` under ``target``."""
    repaired = staging.rewritten_under(target, REPAIRED_ROWS)
    repaired.replace(with_restored_ids(staging.read()))
    return repaired


def with_restored_ids(staged: DataFrame) -> DataFrame:
    """Return every row with its resolved ``video_id``, the original ``delivered_id`` and the ``id_source`` used.

    ``id_source`` is the first that applies: ``delivery`` for a valid id, ``thumbnail`` if the URL contains one, or
    ``publication`` if exactly one known video has the same channel and publish time. Otherwise it is ``none`` and
    the id is unchanged.
    """
    thumbnail_id = F.nullif(
        F.regexp_extract("thumbnail_link", _THUMBNAIL_ID_PATTERN, 1), F.lit("")
    )
    rows = staged.withColumn(
        "own_id",
        F.when(has_valid_video_id(), F.col("video_id")).otherwise(thumbnail_id),
    )
    publications = (
        rows.groupBy(*_PUBLICATION_KEY)
        .agg(
            F.min("own_id").alias("sole_id"),
            (F.min("own_id") == F.max("own_id")).alias("is_unique"),
            F.bool_or(F.col("own_id").isNull()).alias("is_needed"),
        )
        .filter(
            F.col("is_needed")
            & F.col("is_unique")
            & parse_instant(F.col("publish_time")).isNotNull()
        )
    )
    id_source = (
        F.when(has_valid_video_id(), "delivery")
        .when(F.col("own_id").isNotNull(), "thumbnail")
        .when(F.col("sole_id").isNotNull(), "publication")
        .otherwise("none")
    )
    resolved_id = F.coalesce("own_id", "sole_id", "video_id")
    return (
        Lookup.pin(publications)
        .attach_to(rows, _PUBLICATION_KEY, spread_by=ARRIVAL_ORDER, how="left")
        .withColumns(
            {
                "video_id": resolved_id,
                "delivered_id": F.col("video_id"),
                "id_source": id_source,
            }
        )
        .select(*REPAIRED_ROWS.schema.names)
    )
