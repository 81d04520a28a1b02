"""Publish selected runs from a staging area to the shared prefix that the load jobs read."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendmart.runtime import run_concurrently
from trendmart.schemas import STAGED_FILE_KEY
from trendmart.sources.staging import StagingArea

log = logging.getLogger(__name__)


def publish(
    staging: StagingArea, published: StagingArea, run_dates: Sequence[dt.date]
) -> int:
    """Copy the staged files for ``run_dates`` to ``published``, which may be any URI, and return the row count.

    Each selected date that has staged files is fully overwritten. Other dates are neither read nor modified.
    No shuffle is needed when both staging areas use the standard layout.
    """
    scope = {"run_date": run_dates}
    selected_rows = staging.read(scope)
    staged_keys, published_files = run_concurrently(
        staging.spark,
        lambda: set(selected_rows.select(*STAGED_FILE_KEY).distinct().collect()),
        lambda: published.create_if_missing()
        .read_located(scope)
        .select(*STAGED_FILE_KEY, "folder")
        .distinct()
        .collect(),
    )
    row_count = published.replace_partitions(
        selected_rows, clustered=published.is_laid_out_like(staging)
    )
    staged_dates = {run_date for run_date, _ in staged_keys}
    published.empty_partitions(
        [
            file.folder
            for file in published_files
            if file.run_date in staged_dates and file[:2] not in staged_keys
        ]
    )
    formatted_dates = ", ".join(map(str, run_dates))
    if row_count:
        log.info(
            "Published %d rows of %s to %s", row_count, formatted_dates, published.path
        )
    else:
        log.warning(
            "Published nothing: %s has no staged files for [%s]",
            staging.path,
            formatted_dates,
        )
    return row_count


def file_label() -> Column:
    """Return the display name of a staged file, such as ``2024_04_18_SE_videos``."""
    return F.concat_ws(
        "_", F.date_format("run_date", "yyyy_MM_dd"), "country_code", F.lit("videos")
    )
