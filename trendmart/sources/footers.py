"""List and read individual Parquet files on the executors, which must be able to access storage through pyarrow."""

from __future__ import annotations

import re
import sys
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructField, StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENTRY_SCHEMA = pa.schema({"uri": "string", "size": "int64"})
_FOOTER_SCHEMA = pa.schema(
    {"uri": "string", "declared_rows": "int64", "layout": "string", "error": "string"}
)
_ROWS_PER_BATCH = 4096


def list_parquet_files(spark: SparkSession, roots: Sequence[str]) -> DataFrame:
    """List ``uri`` and ``size`` of non-hidden ``*.parquet`` files under ``roots``, including empty ones Spark skips."""
    root_uris = F.lit([f"{root}/" for root in roots]).cast("array<string>")
    root_dirs = spark.range(1, numPartitions=1).select(
        F.explode(root_uris).alias("uri")
    )
    top_level = root_dirs.mapInArrow(
        lambda batches: _expand_directories(batches, recursive=False),
        from_arrow_schema(_ENTRY_SCHEMA),
    )
    repartitioned = top_level.repartition(spark.sparkContext.defaultParallelism, "uri")
    return repartitioned.mapInArrow(
        lambda batches: _expand_directories(batches, recursive=True),
        from_arrow_schema(_ENTRY_SCHEMA),
    )


def read_footers(uris: DataFrame, columns: Collection[str]) -> DataFrame:
    """Return each file's footer row count (``declared_rows``) and schema of ``columns`` (``layout``), or ``error``."""

    def read_footer_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [_read_footer(uri, columns) for uri in batch["uri"].to_pylist()],
                _FOOTER_SCHEMA,
            )

    return uris.mapInArrow(read_footer_batches, from_arrow_schema(_FOOTER_SCHEMA))


def read_mixed_schemas(
    uris: DataFrame, variants: Mapping[str, StructField]
) -> DataFrame:
    """Read files with different schemas in one plan, adding ``uri`` and ``position`` to each row.

    ``variants`` defines an output column for every combination of field name and type in the files. Columns
    that a file lacks are null. Each file is read up to its first decoding error.
    """
    wide_schema = StructType(
        [StructField(column, field.dataType) for column, field in variants.items()]
    )
    output_schema = to_arrow_schema(
        wide_schema.add("uri", "string").add("position", "long")
    )
    column_map = {
        (field.name, field.dataType.simpleString()): column
        for column, field in variants.items()
    }

    def read_file(uri: str) -> Iterator[pa.RecordBatch]:
        (file_system, path), offset = _resolve_filesystem(uri), 0
        with file_system.open_input_file(path) as file, suppress(
            OSError, pa.ArrowException
        ):
            reader = pq.ParquetFile(file, page_checksum_verification=True)
            for batch in reader.iter_batches(
                _ROWS_PER_BATCH, columns=list({name for name, _ in column_map})
            ):
                typed_fields = (
                    field for field in batch.schema if field.type != pa.null()
                )
                arrays = {
                    column_map[f.name, from_arrow_type(f.type).simpleString()]: batch[
                        f.name
                    ]
                    for f in typed_fields
                }
                arrays |= {
                    "uri": pa.repeat(uri, len(batch)),
                    "position": pa.array(offset + np.arange(len(batch))),
                }
                columns = [
                    arrays.get(f.name, pa.nulls(len(batch))).cast(f.type, safe=False)
                    for f in output_schema
                ]
                yield pa.record_batch(columns, output_schema)
                offset += len(batch)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            rows
            for batch in batches
            for uri in batch["uri"].to_pylist()
            for rows in read_file(uri)
        )

    return uris.mapInArrow(read_partition, from_arrow_schema(output_schema))


def _expand_directories(
    batches: Iterable[pa.RecordBatch], recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each directory URI, identified by a trailing slash, with the directory's entries."""
    for batch in batches:
        entries = [
            entry for row in batch.to_pylist() for entry in _entries(recursive, **row)
        ]
        yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)


def _entries(
    recursive: bool, uri: str, size: int | None = None
) -> Iterator[dict[str, object]]:
    if not uri.endswith("/"):
        yield {"uri": uri, "size": size}
        return
    file_system, directory = _resolve_filesystem(uri.rstrip("/"))
    for entry in file_system.get_file_info(
        FileSelector(directory, recursive=recursive)
    ):
        relative_path = entry.path[len(directory) + 1 :]
        if re.search(r"(\A|/)[._]", relative_path):
            continue
        if entry.is_file and relative_path.endswith(".parquet"):
            yield {"uri": uri + relative_path, "size": entry.size}
        elif not (entry.is_file or recursive):
            yield {"uri": f"{uri}{relative_path}/"}


def _read_footer(uri: str, columns: Collection[str]) -> dict[str, object]:
    # Open outside the try block: unreachable storage should fail the job rather than mark the file as corrupt.
    file_system, path = _resolve_filesystem(uri)
    with file_system.open_input_file(path) as file:
        try:
            footer = pq.read_metadata(file)
            fields = [
                f
                for f in footer.schema.to_arrow_schema()
                if f.name in columns and f.type != pa.null()
            ]
            file_schema = from_arrow_schema(
                pa.schema(sorted(fields, key=lambda field: field.name))
            )
        except (OSError, TypeError, pa.ArrowException) as error:
            return {"uri": uri, "error": str(error)}
    return {
        "uri": uri,
        "declared_rows": footer.num_rows,
        "layout": file_schema.toNullable().json(),
    }


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub(r"\As3[an]:", "s3:", uri), safe=":/@="))
