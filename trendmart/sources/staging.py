"""The staging area: typed list records in Parquet, partitioned by run date and country."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmart.functions.dates import parse_day
from trendmart.schemas import STAGED_ROWS, TableSpec
from trendmart.sources.raw import BINARY_FILE_SCHEMA
from trendmart.sources.table import Scope, Table

# Length of a valid video id. Spreadsheets corrupt many different ids into the same "#NAME?" value.
VIDEO_ID_LENGTH = 11


@dataclass(frozen=True)
class StagingArea(Table):
    """The table written by the extract job and read by load jobs. A published prefix is also a staging area.

    ``runs`` restricts reads to the given run dates, so an incremental load does not rescan the full history.
    """

    spec: TableSpec = STAGED_ROWS
    runs: Sequence[dt.date] | None = None

    def read(self, scope: Scope | None = None) -> DataFrame:
        return self.within_runs(super().read(scope))

    def within_runs(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to the run dates in ``runs``, if set."""
        return (
            rows
            if self.runs is None
            else rows.filter(F.col("run_date").isin(list(self.runs)))
        )

    def rewritten_under(self, root: str, spec: TableSpec) -> StagingArea:
        """Return the target area under ``root`` for a rewritten copy. Its path must differ from this area's."""
        target = StagingArea.under(self.spark, root, spec)
        if target.path == self.path.rstrip("/"):
            raise ValueError(
                f"The staging area {self.path} cannot be rewritten onto itself."
            )
        return target

    def stream(self) -> DataFrame:
        """Stream rows from newly staged files. Each micro-batch includes all files that are new when it starts."""
        return self.within_runs(
            self.spark.readStream.schema(self.spec.schema).parquet(self.path)
        )

    def stream_uris(self) -> DataFrame:
        """Stream the ``uri`` of each new staged file. Files are not opened, so corrupt ones cannot fail the query."""
        reader = self.spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
        files_df = reader.load(
            self.path, recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        return files_df.select(F.col("path").alias("uri"))

    def run_dates(self) -> list[dt.date]:
        """Return the run dates that have rows, in ascending order."""
        return collect_run_dates(self.read())


def collect_run_dates(df: DataFrame) -> list[dt.date]:
    """Collect the distinct ``run_date`` values in ascending order; at most one per calendar day."""
    return sorted(
        run_date for (run_date,) in df.select("run_date").distinct().collect()
    )


def parse_trending_date(staged_df: DataFrame) -> DataFrame:
    """Parse ``trending_date`` from its compact string format into a date. Unparseable values become null."""
    # The explode blocks predicate pushdown, so each value is parsed once rather than once per filter.
    return staged_df.withColumn(
        "trending_date", F.explode(F.array(parse_day(F.col("trending_date"))))
    )


def filter_valid_trending_dates(staged_df: DataFrame) -> DataFrame:
    """Apply :func:`parse_trending_date` and keep rows with a valid date on or before their ``run_date``."""
    return parse_trending_date(staged_df).filter(
        F.col("trending_date") <= F.col("run_date")
    )


def filter_fact_rows(staged_df: DataFrame) -> DataFrame:
    """Apply :func:`parse_trending_date` and keep rows with the video id, date and views that a fact requires."""
    return parse_trending_date(staged_df).filter(
        "video_id IS NOT NULL AND trending_date IS NOT NULL AND views IS NOT NULL"
    )


def has_valid_video_id() -> Column:
    """Return a null-safe predicate that checks ``video_id`` has the length of a valid, unambiguous id."""
    return F.length("video_id").eqNullSafe(VIDEO_ID_LENGTH)


def filter_valid_video_ids(staged_df: DataFrame) -> DataFrame:
    """Return the rows that satisfy :func:`has_valid_video_id`."""
    return staged_df.filter(has_valid_video_id())


def filter_named_category_rows(staged_df: DataFrame) -> DataFrame:
    """Return the rows that have both a category id and a category name."""
    return staged_df.filter("category_id IS NOT NULL AND category_name IS NOT NULL")
