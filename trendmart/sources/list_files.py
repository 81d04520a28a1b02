"""Validate raw list files and parse their bytes into typed records.

Each file is split into records by a single task, so ``pack`` splits oversized files beforehand. Parsing the
records is more expensive and can be distributed across tasks. With the default format, everything runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from trendmart.functions import csv_text
from trendmart.functions.cells import MISSING_TOKENS, null_if_missing
from trendmart.functions.encodings import LATIN_1, decode
from trendmart.operators.conform import conform_to_schema
from trendmart.operators.filtering import filter_without_pushdown
from trendmart.schemas import (
    ARRIVAL_ORDER,
    LIST_RECORD_SCHEMA,
    STAGED_FILE_KEY,
    STAGED_ROWS,
    build_schema,
)
from trendmart.sources.raw import PART_SCHEMA, country_code_from_file_name

LIST_SUFFIX = ".csv"

# A first record without this column is not a valid header (it may be an error page, for example).
REQUIRED_COLUMN = "category_id"

# On write, files with more records than this are distributed across multiple tasks.
RECORDS_PER_BLOCK = 50_000

# Number of hash buckets for files. Bounds the size of the metrics collected about invalid files.
FILE_SLOTS = 2**16

_SOURCE_FILE_COLUMNS = (*STAGED_FILE_KEY, "file_name")
_RECORD_WITH_ARRIVAL_SCHEMA = build_schema(
    LIST_RECORD_SCHEMA,
    **{name: STAGED_ROWS.schema[name].dataType for name in ARRIVAL_ORDER},
)


@dataclass(frozen=True)
class ListFormat:
    """Options for reading list files.

    A file that is not valid UTF-8 is read with the first of the ``fallback_encodings`` that decodes all its bytes.
    With ``detect_encoding``, Japanese files and UTF-8 files with a few invalid bytes are detected first.
    """

    fallback_encodings: tuple[str, ...] = (LATIN_1,)
    detect_encoding: bool = False
    missing_tokens: tuple[str, ...] = MISSING_TOKENS

    @property
    def encoding_choice(self) -> str:
        """The encoding options, serialized as a string."""
        return " ".join(
            [*["detected"] * self.detect_encoding, *self.fallback_encodings]
        )


DEFAULT_FORMAT = ListFormat()


def filter_list_files(files: DataFrame) -> DataFrame:
    """Return the files whose name ends with the list file suffix."""
    return files.filter(F.col("file_name").endswith(LIST_SUFFIX))


def inspect_files(
    files: DataFrame, list_format: ListFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Validate list files, adding ``country_code``, ``encoding``, ``header``, ``defect`` and ``records``.

    ``defect`` is null for a valid file, otherwise the first of ``undecodable``, ``no_header``, ``open_quote`` and
    ``long_record`` that applies. ``records`` holds the header and record text of a valid file, and is null
    otherwise. Each ``part`` of a split file inherits the encoding and defect of the whole file.
    """
    if "part" not in files.columns:
        files = files.withColumn("part", F.lit(None).cast(PART_SCHEMA))
    text, header, scan, part = (
        F.col(name) for name in ("text", "header", "scan", "part")
    )
    mismatch_message = F.format_string(
        "%s was packed for other encodings: %s", "file_name", part.chosen_from
    )
    content = (
        F.when(
            part.chosen_from != list_format.encoding_choice,
            F.raise_error(mismatch_message),
        )
        .when(part.header.isNotNull(), F.concat(part.header, "content"))
        .otherwise(F.col("content"))
    )
    encoding, decoded = decode(
        F.col("headed"),
        list_format.fallback_encodings,
        list_format.detect_encoding,
        part,
    )
    defect = (
        F.when(text.isNull(), "undecodable")
        .when(~F.array_contains(header, REQUIRED_COLUMN), "no_header")
        .when(part.isNotNull(), part.defect)
        .when(csv_text.is_complete(scan), None)
        .when(csv_text.ends_in_quotes(text), "open_quote")
        .otherwise("long_record")
    )
    return (
        filter_list_files(files)
        .withColumn("headed", content)
        .select(
            "*",
            country_code_from_file_name(),
            encoding.alias("encoding"),
            decoded.alias("text"),
        )
        .withColumn(
            "header",
            F.transform(
                csv_text.split_cells(csv_text.first_record(text)), csv_text.unquote
            ),
        )
        .withColumn("scan", csv_text.scan_records(text, max_cells=F.size(header)))
        .withColumn("defect", defect)
        .withColumn(
            "records", F.when(F.col("defect").isNull(), csv_text.extract_records(scan))
        )
        .drop("headed", "text", "scan")
    )


def part_number() -> Column:
    """Return the row's part number within its file, or 1 if the file was not split."""
    return F.coalesce("part.number", F.lit(1))


def broken_files(
    files: DataFrame, list_format: ListFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Return the list files that have a ``defect``, with their original content and one row per ``part``."""
    invalid_df = filter_without_pushdown(
        inspect_files(files, list_format), F.col("defect").isNotNull()
    )
    return invalid_df.select(
        "file_name", "run_date", "defect", "content", part_number().alias("part")
    )


def read_cells(files: DataFrame, list_format: ListFormat = DEFAULT_FORMAT) -> DataFrame:
    """Parse valid list files into one row per record, with source metadata and the schema's columns as strings.

    Cells are matched by header name. Absent cells and missing-value tokens become null, columns outside the schema
    are dropped, and ``row_id`` numbers each file's records from 1. No shuffle is required.
    """
    return _parse_cells(
        _explode_records(inspect_files(files, list_format)), list_format
    )


def write_records(
    files: DataFrame,
    write_fn: Callable[[DataFrame], int],
    list_format: ListFormat = DEFAULT_FORMAT,
) -> tuple[int, DataFrame]:
    """Write typed records with ``write_fn`` in one action. Return its row count and the potentially invalid files.

    Records are parsed as in :func:`read_cells`; cells that cannot be cast become null. A single shuffle combines
    the small files of each run and country, as the staging area requires, and splits the large ones.

    The same pass collects the run dates and hash buckets of invalid files, so only matching files need revalidation.
    Task retries report the same values again and do not affect the result.
    """
    bucket_sql = f"pmod(hash(run_date, file_name), {FILE_SLOTS})"
    is_invalid = F.isnotnull("defect")
    observation = Observation()
    inspected_df = inspect_files(files, list_format).observe(
        observation,
        F.collect_set(F.when(is_invalid, F.col("run_date"))).alias("runs"),
        F.array_join(
            F.collect_set(F.when(is_invalid, F.expr(bucket_sql))).cast("array<string>"),
            ", ",
        ).alias("slots"),
    )
    records_df = _explode_records(inspected_df).withColumn(
        "block", F.floor(F.col("row_id") / RECORDS_PER_BLOCK)
    )
    row_count = write_fn(
        conform_to_schema(
            _parse_cells(
                records_df.hint("rebalance", *STAGED_FILE_KEY, "block"), list_format
            ),
            _RECORD_WITH_ARRIVAL_SCHEMA,
        )
    )
    if not row_count:
        # Spark prunes an empty stage from the plan, which also discards its observed metrics.
        return 0, files
    run_dates = observation.get["runs"]
    buckets = observation.get["slots"]
    return row_count, files.filter(F.col("run_date").isin(run_dates)).filter(
        f"{bucket_sql} IN ({buckets or 'NULL'})"
    )


def _explode_records(inspected_df: DataFrame) -> DataFrame:
    column_indices = F.transform(
        F.lit(LIST_RECORD_SCHEMA.names),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )
    return (
        inspected_df.withColumn("places", column_indices)
        .select(
            *_SOURCE_FILE_COLUMNS,
            "places",
            "part.records_before",
            F.posexplode_outer("records").alias("row_id", "record"),
        )
        .filter("row_id > 0")
        .withColumn("row_id", F.col("row_id") + F.zeroifnull("records_before"))
        .drop("records_before")
    )


def _parse_cells(records_df: DataFrame, list_format: ListFormat) -> DataFrame:
    schema_cells = F.transform(
        "places", lambda index: csv_text.unquote(F.get("cells", index))
    )
    values = F.transform(
        schema_cells, lambda cell: null_if_missing(cell, list_format.missing_tokens)
    )
    column_exprs = (
        f"values[{index}] AS {name}"
        for index, name in enumerate(LIST_RECORD_SCHEMA.names)
    )
    return (
        records_df.withColumn("cells", csv_text.split_cells(F.col("record")))
        .withColumn("values", values)
        .selectExpr(*_SOURCE_FILE_COLUMNS, "row_id", *column_exprs)
    )
