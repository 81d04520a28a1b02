"""Compact a raw folder with too many or oversized files into a Parquet archive that splits evenly across tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from trendmart.runtime import run_concurrently
from trendmart.sources.large_files import split_into_parts
from trendmart.sources.list_files import DEFAULT_FORMAT, ListFormat
from trendmart.sources.raw import RawArchive, RawFolder

# By default, Parquet buffers 100 rows before its first page size check, and here each row holds an entire file.
_PAGE_SIZE_CHECK_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def pack(
    folder: RawFolder,
    target: str,
    list_format: ListFormat = DEFAULT_FORMAT,
    max_file_bytes: int = 64 * 2**20,
    lines_per_part: int = 5000,
) -> RawArchive:
    """Write a raw folder's files to the archive at ``target``, overwriting that run's partition and all documents.

    Files larger than ``max_file_bytes`` are split into parts. This does not affect results: file names and record
    numbers are preserved, and encoding and defects are detected for the whole file. If such a file is not UTF-8,
    the archive must be read with the same encodings it was packed with.
    """
    archive = RawArchive.at(folder.spark, target)
    parts = split_into_parts(
        folder.lines(above_bytes=max_file_bytes), lines_per_part, list_format
    )
    dated_parts = parts.withColumn("run_date", F.lit(folder.batch_date))
    files = folder.lists(up_to_bytes=max_file_bytes).unionByName(
        dated_parts, allowMissingColumns=True
    )
    writer = files.write.options(
        partitionOverwriteMode="dynamic", **_PAGE_SIZE_CHECK_OPTIONS
    )
    run_concurrently(
        folder.spark,
        lambda: writer.parquet(
            archive.lists_path, mode="overwrite", partitionBy="run_date"
        ),
        lambda: folder.documents().write.parquet(
            archive.documents_path, mode="overwrite"
        ),
    )
    return archive
