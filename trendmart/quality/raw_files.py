"""Data quality checks on raw deliveries at the file, header and cell level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmart.functions.cells import convert
from trendmart.functions.encodings import REPLACEMENT_CHARACTER, is_utf8, strip_bom
from trendmart.operators.filtering import filter_without_pushdown
from trendmart.quality.failed_values import LOAD_PARSERS
from trendmart.schemas import LIST_RECORD_SCHEMA, STRING
from trendmart.sources.list_files import (
    LIST_SUFFIX,
    REQUIRED_COLUMN,
    DEFAULT_FORMAT,
    ListFormat,
    inspect_files,
    part_number,
    read_cells,
)
from trendmart.sources.raw import country_code_from_file_name


def file_verdicts(
    files: DataFrame, list_format: ListFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Return each file's ``verdict`` (``ignored``, its defect, ``empty`` or ``ok``), encoding and record count."""
    size = F.length("content").cast("bigint")
    record_count = F.when(
        F.col("defect").isNull(),
        F.coalesce("part.file_records", F.array_size("records") - 1),
    )
    status = F.coalesce(
        "defect", F.when(F.col("records") == 0, "empty").otherwise("ok")
    )
    list_files = (
        inspect_files(files, list_format)
        .filter(part_number() == 1)
        .withColumns(
            {"records": record_count, "size_bytes": F.coalesce("part.file_bytes", size)}
        )
        .select(
            "file_name",
            "country_code",
            "size_bytes",
            status.alias("verdict"),
            "encoding",
            "records",
        )
    )
    other_files = files.filter(~F.col("file_name").endswith(LIST_SUFFIX))
    ignored = other_files.select(
        "file_name",
        country_code_from_file_name(),
        size.alias("size_bytes"),
        F.lit("ignored").alias("verdict"),
    )
    return list_files.unionByName(ignored, allowMissingColumns=True)


def garbled_files(files: DataFrame) -> DataFrame:
    """Return the well-formed list files that the default extract incorrectly decodes as ISO-8859-1.

    Each row has the detected ``encoding`` and counts of ``records``, ``garbled_records`` and the
    ``lost_characters`` that even an extract with ``detect_encoding`` cannot recover.
    """
    records = F.col("records")
    is_candidate = ~is_utf8(F.col("content"))
    if "part" in files.columns:
        is_candidate |= F.col("part.chosen_from").isNotNull()
    inspected = inspect_files(
        files.filter(is_candidate), ListFormat(detect_encoding=True)
    )
    is_garbled = records.isNotNull() & ~F.col("encoding").isin(
        *DEFAULT_FORMAT.fallback_encodings
    )
    non_ascii_records = F.filter(
        records, lambda record, index: (index > 0) & record.rlike(r"\P{ASCII}")
    )
    return (
        filter_without_pushdown(inspected, is_garbled)
        .groupBy("file_name", "run_date", "encoding")
        .agg(
            F.sum(F.size(records) - 1).alias("records"),
            F.sum(F.size(non_ascii_records)).alias("garbled_records"),
            F.sum(
                F.regexp_count(F.array_join(records, ""), F.lit(REPLACEMENT_CHARACTER))
            ).alias("lost_characters"),
        )
    )


def header_drift(
    files: DataFrame, list_format: ListFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Return the list files whose header has missing, extra or reordered columns relative to the expected schema.

    A byte-order mark is stripped before the comparison, even from a file that is not valid UTF-8.
    """
    expected = F.lit(LIST_RECORD_SCHEMA.names)
    header = F.col("header")
    has_drifted = F.array_contains(header, REQUIRED_COLUMN) & (header != expected)
    inspected = inspect_files(
        files.withColumn("content", strip_bom(F.col("content"))), list_format
    )
    return filter_without_pushdown(
        inspected.filter(part_number() == 1), has_drifted
    ).select(
        "file_name",
        "run_date",
        F.array_join(F.sort_array(F.array_except(expected, header)), ",").alias(
            "missing_columns"
        ),
        F.array_join(F.sort_array(F.array_except(header, expected)), ",").alias(
            "extra_columns"
        ),
        (
            F.array_intersect(header, expected) != F.array_intersect(expected, header)
        ).alias("reordered"),
    )


def cell_quality(
    files: DataFrame, list_format: ListFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Count the cells per country and column that are ``missing``, ``invalid`` for the warehouse type, or ``valid``.

    All columns are aggregated in a single pass. Only the totals, one row per country, are unpivoted.
    """
    column_stats = []
    for name in LIST_RECORD_SCHEMA.names:
        non_null_count = F.count(name)
        valid_count = F.count(_cast_to_warehouse_type(name))
        column_stats.append(
            F.struct(
                F.lit(name).alias("column_name"),
                (F.count("*") - non_null_count).alias("missing"),
                (non_null_count - valid_count).alias("invalid"),
                valid_count.alias("valid"),
            )
        )
    totals = (
        read_cells(files, list_format)
        .groupBy("country_code")
        .agg(F.array(*column_stats).alias("tallies"))
    )
    return totals.select("country_code", F.inline("tallies"))


def _cast_to_warehouse_type(name: str) -> Column:
    if name in LOAD_PARSERS:
        return LOAD_PARSERS[name](F.col(name))
    return convert(F.col(name), STRING, LIST_RECORD_SCHEMA[name].dataType)
