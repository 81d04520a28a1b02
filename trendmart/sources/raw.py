"""Raw sources: per-country list files and category documents, as individual files or packed into Parquet."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import cached_property
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from trendmart.functions.dates import utc_date
from trendmart.schemas import BIGINT, BINARY, DATE, STRING, TIMESTAMP, build_schema
from trendmart.sources.files import list_empty_files, unescape_path

LIST_FILES_SCHEMA = build_schema(file_name=STRING, run_date=DATE, content=BINARY)

# Metadata carried by each part of a split file. ``header`` is prepended to the content, ``chosen_from`` holds the
# options used to select an ``encoding`` other than plain UTF-8, and ``defect`` is any defect in the file's records.
PART_SCHEMA = build_schema(
    number=BIGINT,
    header=BINARY,
    records_before=BIGINT,
    file_records=BIGINT,
    file_bytes=BIGINT,
    encoding=STRING,
    chosen_from=STRING,
    defect=STRING,
)
PACKED_FILES_SCHEMA = build_schema(LIST_FILES_SCHEMA, part=PART_SCHEMA)
CATEGORY_FILES_SCHEMA = build_schema(file_name=STRING, content=STRING)

_LIST_FILE_GLOB = "*.csv"
BINARY_FILE_SCHEMA = build_schema(
    path=STRING, modificationTime=TIMESTAMP, length=BIGINT, content=BINARY
)


class RawSource(Protocol):
    """A source that exposes raw files as DataFrames with one row per file."""

    def lists(self) -> DataFrame:
        """Read the list files, with the columns of :data:`LIST_FILES_SCHEMA`."""

    def stream_lists(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the list files as they arrive."""

    def unstreamed_lists(self) -> DataFrame:
        """Return the list files that :meth:`stream_lists` skips, with run dates assigned the same way."""

    def documents(self) -> DataFrame:
        """Read the category documents, with the columns of :data:`CATEGORY_FILES_SCHEMA`."""


@dataclass(frozen=True)
class RawFolder:
    """A folder of ``CC*.csv`` lists and ``CC_category_id.json`` documents, found on ``run_date``.

    Without a run date, a batch takes today. A stream then dates each file by the UTC day of its last change,
    so that a batch which is replayed after midnight still belongs to the same run.
    """

    spark: SparkSession
    path: str
    run_date: dt.date | None = None

    @cached_property
    def batch_date(self) -> dt.date:
        return self.run_date or dt.date.today()

    def lists(self, up_to_bytes: int | None = None) -> DataFrame:
        files_df = self._files(self.spark.read, _LIST_FILE_GLOB)
        filtered_df = (
            files_df
            if up_to_bytes is None
            else files_df.filter(F.col("length") <= up_to_bytes)
        )
        empty_files_df = self._hollow_lists()
        return _with_run_date(
            filtered_df.select(*empty_files_df.columns).union(empty_files_df),
            F.lit(self.batch_date),
        )

    def lines(self, above_bytes: int) -> DataFrame:
        """Read each binary ``line`` of list files over ``above_bytes``, with its ``block`` and ``position`` in it."""
        lines_df = self.spark.read.text(
            self.path, lineSep="\n", pathGlobFilter=_LIST_FILE_GLOB
        )
        return lines_df.filter(F.col("_metadata.file_size") > above_bytes).select(
            unescape_path(F.col("_metadata.file_name")).alias("file_name"),
            F.col("_metadata.file_size").alias("file_bytes"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").cast("binary").alias("line"),
        )

    def stream_lists(self, files_per_batch: int | None = None) -> DataFrame:
        return self._dated_on_arrival(
            self._files(_stream_reader(self.spark, files_per_batch), _LIST_FILE_GLOB)
        )

    def unstreamed_lists(self) -> DataFrame:
        return self._dated_on_arrival(self._hollow_lists())

    def documents(self) -> DataFrame:
        return self._files(self.spark.read, "*.json").select(
            "file_name", F.col("content").cast("string")
        )

    def _hollow_lists(self) -> DataFrame:
        """Return the zero-byte list files. Spark's scans skip them, but they must be reported as invalid."""
        mtimes_by_name = list_empty_files(self.spark, f"{self.path}/{_LIST_FILE_GLOB}")
        names = pa.array(mtimes_by_name.keys(), pa.string())
        mtimes = pa.array(mtimes_by_name.values(), pa.timestamp("ms", "UTC"))
        empty_files_df = self.spark.createDataFrame(
            pa.table({"file_name": names, "modificationTime": mtimes})
        )
        return empty_files_df.withColumn("content", F.lit(b""))

    def _dated_on_arrival(self, files_df: DataFrame) -> DataFrame:
        return _with_run_date(
            files_df,
            (
                F.lit(self.run_date)
                if self.run_date
                else utc_date(F.col("modificationTime"))
            ),
        )

    def _files(
        self, reader: DataFrameReader | DataStreamReader, pattern: str
    ) -> DataFrame:
        files_df = (
            reader.format("binaryFile")
            .schema(BINARY_FILE_SCHEMA)
            .load(self.path, pathGlobFilter=pattern)
        )
        # Spark pushes metadata filters down to the file listing, so excluded files are never opened.
        return files_df.withColumn(
            "file_name", unescape_path(F.col("_metadata.file_name"))
        )


@dataclass(frozen=True)
class RawArchive:
    """Raw files packed into two Parquet tables, to avoid listing millions of files.

    Each list file keeps the date of the run that ingested it, unless ``run_date`` overrides it. A large file
    spans multiple rows, each with its own :data:`PART_SCHEMA` metadata.
    """

    spark: SparkSession = field(repr=False)
    lists_path: str
    documents_path: str
    run_date: dt.date | None = None

    @classmethod
    def at(
        cls, spark: SparkSession, folder: str, run_date: dt.date | None = None
    ) -> RawArchive:
        """Return the archive backed by ``csv_files.parquet`` and ``category_files.parquet`` in ``folder``."""
        return cls(
            spark,
            f"{folder}/csv_files.parquet",
            f"{folder}/category_files.parquet",
            run_date,
        )

    def lists(self) -> DataFrame:
        return self._redated(
            self.spark.read.schema(PACKED_FILES_SCHEMA).parquet(self.lists_path)
        )

    def stream_lists(self, files_per_batch: int | None = None) -> DataFrame:
        reader = _stream_reader(self.spark, files_per_batch)
        return self._redated(
            reader.schema(PACKED_FILES_SCHEMA).parquet(self.lists_path)
        )

    def unstreamed_lists(self) -> DataFrame:
        return self.spark.range(0).select().to(PACKED_FILES_SCHEMA)

    def documents(self) -> DataFrame:
        return self.spark.read.schema(CATEGORY_FILES_SCHEMA).parquet(
            self.documents_path
        )

    def _redated(self, files_df: DataFrame) -> DataFrame:
        dated_df = (
            files_df.withColumn("run_date", F.lit(self.run_date))
            if self.run_date
            else files_df
        )
        return dated_df.select(*PACKED_FILES_SCHEMA.names)


def country_code_from_file_name() -> Column:
    """Extract ``country_code`` from the first two characters of ``file_name``."""
    return F.substring("file_name", 1, 2).alias("country_code")


def _with_run_date(files_df: DataFrame, run_date: Column) -> DataFrame:
    return files_df.select("file_name", run_date.alias("run_date"), "content")


def _stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )
