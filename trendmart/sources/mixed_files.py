"""Read staging areas whose Parquet files have inconsistent schemas or are corrupt.

Tools that infer types write a count as a double if any value is missing, and Spark cannot merge such schemas.
Here, executors list the files and read their footers, and files that share a schema are read in one regular scan.
A directory of valid files with a single schema is read by glob; otherwise, file paths are passed individually.

Both ``run_date=.../country_code=...`` partitions and flat files named ``yyyy_MM_dd_CC_videos.parquet`` are
supported. For flat files, the run date comes from the file name and the row order from the position in the file.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructField, StructType

from trendmart.functions.cells import convert
from trendmart.operators.lookups import materialize_lookup
from trendmart.runtime import pin, materialize_with_metrics
from trendmart.schemas import STAGED_ROWS, STRING, build_schema
from trendmart.sources.files import folders, qualify_path, unescape_path
from trendmart.sources.footers import (
    list_parquet_files,
    read_mixed_schemas,
    read_footers,
)
from trendmart.sources.staging import StagingArea

# A load scans its input several times. With more distinct schemas than this, it reads one materialized copy instead.
MAX_RESCANNED_LAYOUTS = 3

_UNIFIED_SCHEMA = build_schema(
    STAGED_ROWS.schema, misfits=MapType(STRING, STRING), uri=STRING
)
_HAS_ROWS = "error IS NULL AND declared_rows > 0"
_FLAT_NAME_PATTERN = r"/(\d{4}_\d\d_\d\d)_(..)_videos\.parquet\z"
_FLAT_NAME_LENGTH = len("/yyyy_MM_dd_CC_videos.parquet")
_INTEGRITY_CHECK_OPTIONS = {
    "ignoreCorruptFiles": "true",
    "parquet.page.verify-checksum.enabled": "true",
}


def read_unified(staging: StagingArea) -> DataFrame:
    """Read all files into one DataFrame with the staging schema. Raise ``OSError`` if any cannot be opened.

    Columns are matched by name. Missing columns and values that cannot be cast to the declared type become null.
    The additional ``misfits`` column preserves the uncastable values as strings.
    """
    footers_df, _ = _read_footers(staging)
    corrupt_file = footers_df.filter("error IS NOT NULL").first()
    if corrupt_file:
        raise OSError(f"Cannot read {corrupt_file.uri}: {corrupt_file.error}")
    return _read_and_union(
        staging.spark,
        _group_paths_by_schema(footers_df, whole_folders=staging.runs is None),
    ).drop("uri")


def read_valid_files(
    staging: StagingArea,
    uris_df: DataFrame | None = None,
    count_rows: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame, int]:
    """Return the unified rows of all fully readable files, the status of each file, and the failure count.

    ``uris_df`` restricts the read to a subset of the staged files. Each status has the file's ``uri``, ``run_date``,
    ``country_code``, ``rows`` and, on failure, its ``error``. A validation scan decodes every page, so a partially
    readable file contributes no rows.

    Pass ``count_rows`` to run that scan in the caller and collect additional metrics. It receives all decodable
    rows, must evaluate their ``digest``, and returns the number of ``rows`` per ``uri``.
    """
    footers_df, schemas = _read_footers(staging, uris_df)
    whole_folders = uris_df is None and staging.runs is None
    if should_materialize := len(schemas) > MAX_RESCANNED_LAYOUTS:
        fields = dict.fromkeys(field for schema in schemas for field in schema)
        variants = {f"variant_{index}": field for index, field in enumerate(fields)}
        validation_df = pin(
            _unify_columns(
                read_mixed_schemas(footers_df.filter(_HAS_ROWS), variants), variants
            )
        )
    else:
        paths = _group_paths_by_schema(footers_df, whole_folders)
        validation_df = _read_and_union(
            staging.spark, paths, **_INTEGRITY_CHECK_OPTIONS
        )
    # The digest value is unused; computing one bit of it forces the scan to decode every column.
    digest_df = validation_df.withColumn(
        "digest", F.xxhash64(*STAGED_ROWS.schema.names) < 0
    )
    counts_df = (count_rows or _count_rows)(digest_df).withColumnRenamed(
        "rows", "decoded"
    )
    mismatch_message = F.format_string(
        "only %d of %d rows can be decoded", "decoded", "declared_rows"
    )
    error = F.coalesce(
        "error", F.when(F.col("decoded") != F.col("declared_rows"), mismatch_message)
    )
    files_df, metrics = materialize_with_metrics(
        footers_df.join(counts_df, "uri", "left")
        .fillna(0, ["decoded"])
        .withColumn("error", error),
        failed=F.count("error"),
    )
    if should_materialize:
        valid_df = validation_df.join(
            materialize_lookup(files_df.filter("error IS NOT NULL").select("uri")),
            "uri",
            "left_anti",
        )
    else:
        valid_df = _read_and_union(
            staging.spark,
            (
                _group_paths_by_schema(files_df, whole_folders)
                if metrics["failed"]
                else paths
            ),
        )
    row_count = (
        F.when(F.col("error").isNull(), F.col("declared_rows"))
        .otherwise(0)
        .alias("rows")
    )
    status_df = files_df.withColumns(_source_columns_from_path()).select(
        "uri", "run_date", "country_code", row_count, "error"
    )
    return staging.within_runs(valid_df).drop("uri"), status_df, metrics["failed"]


def find_empty_files(staging: StagingArea) -> tuple[DataFrame, int]:
    """Return the ``uri`` of each zero-byte file and their count. Streaming sources skip these files."""
    files_df = list_parquet_files(staging.spark, folders(staging.spark, staging.path))
    uris_df, metrics = materialize_with_metrics(
        files_df.filter("size = 0").select("uri"), files=F.count("*")
    )
    return uris_df, metrics["files"]


def _count_rows(trial: DataFrame) -> DataFrame:
    return trial.groupBy("uri").agg(
        F.count("*").alias("rows"), F.max("digest").alias("digest")
    )


def _read_footers(
    staging: StagingArea, uris_df: DataFrame | None = None
) -> tuple[DataFrame, list[StructType]]:
    """Return the materialized footers and the distinct schemas of the non-empty files."""
    if uris_df is None:
        uris_df = list_parquet_files(
            staging.spark, [qualify_path(staging.spark, staging.path)]
        )
    if staging.runs is not None:
        run_date = _source_columns_from_path()["run_date"]
        uris_df = uris_df.filter(run_date.isNull() | run_date.isin(list(staging.runs)))
    distinct_schemas = F.collect_set(F.when(F.expr(_HAS_ROWS), F.col("layout")))
    footers_df, metrics = materialize_with_metrics(
        read_footers(uris_df, STAGED_ROWS.schema.names), layouts=distinct_schemas
    )
    return footers_df, [
        _parse_schema(schema_json) for schema_json in sorted(metrics["layouts"])
    ]


def _group_paths_by_schema(
    files_df: DataFrame, whole_folders: bool
) -> dict[str, list[str]]:
    valid_df = files_df.filter(_HAS_ROWS)
    if whole_folders:
        folder = F.regexp_replace("uri", r"[^/]*\z", "").alias("folder")
        is_uniform = (F.count("error") == 0) & (F.min("layout") == F.max("layout"))
        folders_df = files_df.groupBy(folder).agg(is_uniform.alias("is_uniform"))
        scan_path = (
            F.when(F.col("is_uniform"), F.col("folder"))
            .otherwise(F.col("uri"))
            .alias("uri")
        )
        valid_df = (
            valid_df.select("*", folder)
            .join(folders_df, "folder")
            .select("layout", scan_path)
            .distinct()
        )
    paths = defaultdict(list)
    for schema_json, uri in valid_df.select("layout", "uri").collect():
        escaped_uri = re.sub(r"([*?\[\]{}\\])", r"\\\1", uri)
        paths[schema_json].append(
            f"{escaped_uri}*.parquet" if uri.endswith("/") else escaped_uri
        )
    return paths


def _read_and_union(
    spark: SparkSession, paths_by_schema: dict[str, list[str]], **options: str
) -> DataFrame:
    scans = [
        _scan(spark, _parse_schema(schema_json), paths, options)
        for schema_json, paths in paths_by_schema.items()
    ]
    return (
        reduce(DataFrame.union, scans)
        if scans
        else spark.range(0).select().to(_UNIFIED_SCHEMA)
    )


def _parse_schema(schema_json: str) -> StructType:
    return StructType.fromJson(json.loads(schema_json))


def _scan(
    spark: SparkSession, schema: StructType, paths: list[str], options: dict[str, str]
) -> DataFrame:
    source_df = (
        spark.read.schema(schema)
        .options(recursiveFileLookup=True, **options)
        .parquet(*paths)
    )
    path = F.col("_metadata.file_path")
    normalized_path = F.regexp_replace(unescape_path(path), r"\A(\w+):///", "$1:/")
    uri = F.when(path.contains("%") | path.contains(":///"), normalized_path).otherwise(
        path
    )
    with_metadata_df = source_df.withColumns(
        {"uri": uri, "position": F.col("_metadata.row_index")}
    )
    return _unify_columns(with_metadata_df, {field.name: field for field in schema})


def _unify_columns(df: DataFrame, variants: dict[str, StructField]) -> DataFrame:
    """Coalesce the column variants, one per name and type, into the staging columns and ``misfits``."""
    defaults = {"row_id": F.col("position") + 1, **_source_columns_from_path()}
    columns, cast_failure_entries = [], []
    for target in STAGED_ROWS.schema:
        source_types = {
            column: field.dataType
            for column, field in variants.items()
            if field.name == target.name
        }
        if (
            source_types == {target.name: target.dataType}
            and target.name not in defaults
        ):
            columns.append(target.name)
            continue
        typed_null = F.lit(None).cast(target.dataType)
        cast_value = F.coalesce(
            *(
                convert(F.col(column), dtype, target.dataType)
                for column, dtype in source_types.items()
            ),
            typed_null,
        )
        columns.append(
            F.coalesce(cast_value, defaults.get(target.name, typed_null)).alias(
                target.name
            )
        )
        if raw_values := [
            F.col(column).cast("string")
            for column, dtype in source_types.items()
            if dtype != target.dataType
        ]:
            cast_failure_entries += [
                F.lit(target.name),
                F.when(cast_value.isNull(), F.coalesce(*raw_values)),
            ]
    cast_failures = F.map_filter(
        F.create_map(*cast_failure_entries).cast("map<string, string>"),
        lambda _, value: value.isNotNull(),
    )
    return df.select(*columns, cast_failures.alias("misfits"), "uri")


def _source_columns_from_path() -> dict[str, Column]:
    """Return expressions that extract ``run_date`` and ``country_code`` from ``uri``.

    Scans evaluate these for every row, so each regex is applied only once, and only where it can match.
    """
    uri = F.col("uri")

    def extract_first_match(text: Column, pattern: str, group: int) -> Column:
        return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0)

    def extract_partition_value(name: str) -> Column:
        return F.when(
            uri.contains(f"/{name}="), extract_first_match(uri, f"/{name}=([^/]+)/", 1)
        )

    def extract_from_file_name(group: int) -> Column:
        return extract_first_match(
            F.substring(uri, -_FLAT_NAME_LENGTH, _FLAT_NAME_LENGTH),
            _FLAT_NAME_PATTERN,
            group,
        )

    return {
        "run_date": F.coalesce(
            extract_partition_value("run_date"),
            F.replace(extract_from_file_name(1), F.lit("_"), F.lit("-")),
        ).try_cast("date"),
        "country_code": F.coalesce(
            unescape_path(extract_partition_value("country_code")),
            extract_from_file_name(2),
        ),
    }
