"""Helpers for normalising document columns and filtering documents by row key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmart.operators.lookups import Lookup

ROW_KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def get_text_column(documents: DataFrame) -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(
        F.make_valid_utf8(documents["text"].cast("string")), F.lit("")
    ).alias("text")


def get_id_column(documents: DataFrame) -> Column:
    return documents["doc_id"].cast("long").alias("doc_id")


def row_key(documents: DataFrame) -> Column:
    """Build a compact join key that distinguishes rows even with null or duplicate ids. Identical rows share a key."""
    return F.struct(
        get_id_column(documents), F.xxhash64(documents["text"]).alias("text_hash")
    ).alias("key")


def exclude_by_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose :func:`row_key` is not in the ``key`` column of ``keys``."""
    return _join_on_row_key(documents, keys, "left_anti")


def filter_by_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose :func:`row_key` is in the ``key`` column of ``keys``."""
    return _join_on_row_key(documents, keys, "left_semi")


def _join_on_row_key(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    distinct_keys = Lookup.pin(keys.select("key").distinct()).hinted()
    return documents.join(
        distinct_keys, row_key(documents) == distinct_keys["key"], how
    )
