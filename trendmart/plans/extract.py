"""Extract raw list files and category documents to staged Parquet, by run date and country."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmart.operators.keyed import insert_missing
from trendmart.operators.lookups import materialize_lookup
from trendmart.runtime import materialize_with_metrics, run_concurrently
from trendmart.schemas import BIGINT, BINARY, DATE, STRING, TableSpec, build_schema
from trendmart.sources.categories import category_lookup, report_unreadable
from trendmart.sources.list_files import (
    DEFAULT_FORMAT,
    ListFormat,
    broken_files,
    write_records,
)
from trendmart.sources.raw import RawSource
from trendmart.sources.staging import StagingArea
from trendmart.sources.table import Table

log = logging.getLogger(__name__)

BROKEN_FILES = TableSpec(
    "broken_files",
    build_schema(
        file_name=STRING, run_date=DATE, defect=STRING, content=BINARY, part=BIGINT
    ),
    key=("run_date", "file_name", "defect", "part"),
)


@dataclass(frozen=True)
class ExtractReport:
    """Summary of the rows that an extract wrote and the inputs that it skipped."""

    rows_written: int
    broken_files: int
    unreadable_documents: list[str]


class BrokenFileError(ValueError):
    """Raised when a strict extract finds malformed files. ``first_broken`` names the first one in each failed run."""

    def __init__(self, first_broken: dict[dt.date, str]) -> None:
        super().__init__(
            "; ".join(
                f"run {run} failed on {name}"
                for run, name in sorted(first_broken.items())
            )
        )
        self.first_broken = first_broken


def extract(
    raw: RawSource,
    staging: StagingArea,
    quarantine: str,
    list_format: ListFormat = DEFAULT_FORMAT,
) -> ExtractReport:
    """Stage the records of all valid files, and store malformed files in the ``quarantine`` folder.

    Each country with incoming records has its staged file for that run date fully overwritten. Other countries
    and dates are unchanged, so an extract can be rerun in full or for a subset of countries. Malformed files are
    detected in the same pass that stages the records; only those are parsed again, to be quarantined.
    """
    files, documents = raw.lists(), raw.documents()
    (rows_written, suspect_files), unreadable = run_concurrently(
        staging.spark,
        lambda: _stage_files(files, documents, staging, list_format),
        lambda: report_unreadable(documents),
    )
    report = ExtractReport(
        rows_written,
        quarantine_broken_files(suspect_files, quarantine, list_format),
        unreadable,
    )
    log.info("Extracted into %s: %s", staging.path, report)
    return report


def extract_strictly(
    raw: RawSource, staging: StagingArea, list_format: ListFormat = DEFAULT_FORMAT
) -> ExtractReport:
    """Like :func:`extract`, but a malformed file fails its entire run, which then writes no output.

    All files are validated first. The valid runs are staged before :class:`BrokenFileError` is raised for
    the others.
    """
    files, documents = raw.lists(), raw.documents()
    first_broken = dict(
        broken_files(files, list_format)
        .groupBy("run_date")
        .agg(F.min("file_name"))
        .collect()
    )
    valid_run_files = files.filter(~F.col("run_date").isin(list(first_broken)))
    rows_written, _ = _stage_files(valid_run_files, documents, staging, list_format)
    if first_broken:
        raise BrokenFileError(first_broken)
    return ExtractReport(rows_written, 0, report_unreadable(documents))


def with_category_names(records: DataFrame, documents: DataFrame) -> DataFrame:
    """Add the country-specific category name to each record, or null if there is no match."""
    category_names = materialize_lookup(category_lookup(documents).drop("assignable"))
    return records.join(category_names, ["country_code", "category_id"], "left")


def quarantine_broken_files(
    files: DataFrame, quarantine: str, list_format: ListFormat = DEFAULT_FORMAT
) -> int:
    """Quarantine each malformed file once, with its defect and raw bytes; return how many ``files`` are malformed."""
    table = Table.under(
        files.sparkSession, quarantine, BROKEN_FILES
    ).create_if_missing()
    malformed, metrics = materialize_with_metrics(
        broken_files(files, list_format),
        files=F.count_if(F.col("part") == 1),
        first=F.min("file_name"),
    )
    if metrics["files"]:
        insert_missing(table, malformed)
        log.warning(
            "Skipped %d broken files, first %s; see %s",
            metrics["files"],
            metrics["first"],
            table.path,
        )
    return metrics["files"]


def _stage_files(
    files: DataFrame,
    documents: DataFrame,
    staging: StagingArea,
    list_format: ListFormat,
) -> tuple[int, DataFrame]:
    def overwrite_partitions(records: DataFrame) -> int:
        return staging.replace_partitions(
            with_category_names(records, documents), clustered=True
        )

    return write_records(files, overwrite_partitions, list_format)
