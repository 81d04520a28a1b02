"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from contextlib import closing
from typing import Any

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(path))


def qualify_path(spark: SparkSession, uri: str) -> str:
    """Return the fully qualified path, including the scheme, in the form Spark reports for files under it."""
    file_system, path = _resolve_hadoop_path(spark, uri)
    return file_system.makeQualified(path).toString()


def folders(spark: SparkSession, pattern: str) -> list[str]:
    """List the directories matching a path or glob as fully qualified paths (see :func:`qualify_path`)."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        entry.getPath().toString()
        for entry in file_system.globStatus(path) or ()
        if entry.isDirectory()
    ]


def modification_times(spark: SparkSession, directory: str) -> dict[str, float]:
    """Map each entry name in a small directory to its modification time in seconds, by the file system's clock."""
    file_system, path = _resolve_hadoop_path(spark, directory)
    return {
        entry.getPath().getName(): entry.getModificationTime() / 1000
        for entry in file_system.listStatus(path)
    }


def list_empty_files(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Map the name of each non-hidden, zero-byte file matching a glob to its modification time in milliseconds."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    empty_files = (
        entry
        for entry in file_system.globStatus(path) or ()
        if not entry.getLen() and entry.isFile()
    )
    mtimes = {
        entry.getPath().getName(): entry.getModificationTime() for entry in empty_files
    }
    return {
        name: mtime for name, mtime in mtimes.items() if not name.startswith((".", "_"))
    }


def read_text_file(spark: SparkSession, uri: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, uri)
    if not file_system.exists(path):
        return ""
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_file(spark: SparkSession, uri: str, text: str) -> None:
    """Create or overwrite a small text file."""
    file_system, path = _resolve_hadoop_path(spark, uri)
    with closing(file_system.create(path, True)) as stream:
        stream.write(bytearray(text.encode()))


def delete_text_file(spark: SparkSession, uri: str) -> None:
    """Delete a single file that this run wrote with :func:`write_text_file`."""
    file_system, path = _resolve_hadoop_path(spark, uri)
    file_system.delete(path, False)


def move(spark: SparkSession, source: str, target: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, source)
    if not file_system.rename(path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Cannot move {source} to {target}.")


def unescape_path(path: Column) -> Column:
    """Decode a percent-encoded path or path segment."""
    return F.coalesce(F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path)


def _resolve_hadoop_path(spark: SparkSession, uri: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
