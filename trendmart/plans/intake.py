"""Read the input of a load, either directly from the extract's staging area or with per-file validation."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmart.operators.keyed import insert_missing
from trendmart.plans.outline import StagingProfile
from trendmart.schemas import DATE, STRING, TableSpec, build_schema
from trendmart.sources.mixed_files import read_valid_files
from trendmart.sources.staging import StagingArea
from trendmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

QUARANTINED_FILES = TableSpec(
    "quarantined_files",
    build_schema(uri=STRING, run_date=DATE, country_code=STRING, error=STRING),
    key=("uri",),
)

Profiler = Callable[[DataFrame], StagingProfile]


@dataclass(frozen=True)
class IngestResult:
    """The ``staged`` rows to load and the number of unreadable files skipped.

    ``outline`` is the profile of the ``staged`` rows, if file validation produced one.
    """

    staged: DataFrame
    skipped_files: int = 0
    outline: StagingProfile | None = None


def ingest_staged_rows(
    staging: StagingArea,
    warehouse: Warehouse,
    inspect_files: bool,
    outliner: Profiler | None = None,
) -> IngestResult:
    """Read the staged rows, validating the files if requested or if any are outside the standard directory layout."""
    if inspect_files or staging.has_loose_files():
        return ingest_readable_files(staging, warehouse, outliner=outliner)
    return IngestResult(staging.read())


def ingest_readable_files(
    staging: StagingArea,
    warehouse: Warehouse,
    uris: DataFrame | None = None,
    outliner: Profiler | None = None,
) -> IngestResult:
    """Read all readable files, regardless of column types, and record each unreadable file once with its error.

    ``outliner`` profiles the rows during the validation scan. No profile is returned if that scan may include rows
    that will not be loaded: rows from other runs, or from a file that fails partway through the read.
    """
    profile = None

    def count_rows(scanned_rows: DataFrame) -> DataFrame:
        nonlocal profile
        profile = outliner(scanned_rows)
        return profile.by_uri

    can_share_scan = outliner is not None and staging.runs is None
    staged, outcomes, failed_count = read_valid_files(
        staging, uris, count_rows if can_share_scan else None
    )
    if failed_count:
        quarantine_table = warehouse.side_table(QUARANTINED_FILES).create_if_missing()
        insert_missing(quarantine_table, outcomes.filter("error IS NOT NULL"))
        log.warning(
            "Skipping %d unreadable staged files; see %s",
            failed_count,
            quarantine_table.path,
        )
        if profile and profile.raw != outcomes.select(F.sum("rows")).first()[0]:
            profile = None
    return IngestResult(staged, failed_count, profile)
