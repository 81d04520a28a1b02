"""Streaming extract: stage each raw file once, as soon as it arrives."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from trendmart.operators.keyed import insert_missing
from trendmart.plans.extract import quarantine_broken_files, with_category_names
from trendmart.runtime import pin
from trendmart.sources.list_files import DEFAULT_FORMAT, ListFormat, write_records
from trendmart.sources.raw import RawSource
from trendmart.sources.staging import StagingArea, collect_run_dates
from trendmart.streaming.drain import run_available_now


def stream_extract(
    raw: RawSource,
    staging: StagingArea,
    quarantine: str,
    progress: str,
    list_format: ListFormat = DEFAULT_FORMAT,
    files_per_batch: int | None = None,
) -> None:
    """Append records from new raw files to the staging area and quarantine malformed files in ``quarantine``.

    Additional files for the same run and country are appended to the existing rows. If a micro-batch contains a
    file already staged for its run (e.g. on replay), only records at positions not yet staged are inserted.
    Zero-byte files never appear in a micro-batch, so they are quarantined after the stream has caught up.
    """
    staging.create_if_missing()

    def stage_records(file_keys: DataFrame, records: DataFrame) -> int:
        run_scope = {"run_date": collect_run_dates(file_keys)}
        enriched_rows = with_category_names(records, raw.documents())
        staged_files = (
            staging.read(run_scope).select("run_date", "file_name").distinct()
        )
        if file_keys.join(staged_files, staged_files.columns, "left_semi").isEmpty():
            return staging.append(enriched_rows, clustered=True)
        return insert_missing(staging, enriched_rows, run_scope)

    def handle_batch(files: DataFrame, _batch_id: int) -> None:
        # Column pruning does not apply to a micro-batch, so read the file keys once and materialize them.
        file_keys = pin(files.select("run_date", "file_name"))
        _, suspect_files = write_records(
            files, partial(stage_records, file_keys), list_format
        )
        quarantine_broken_files(suspect_files, quarantine, list_format)

    run_available_now(raw.stream_lists(files_per_batch), progress, handle_batch)
    quarantine_broken_files(raw.unstreamed_lists(), quarantine, list_format)
