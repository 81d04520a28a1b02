"""Parse the nested JSON documents that map each country's category ids to names."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from trendmart.functions.text import is_json
from trendmart.operators.picking import last_per_key
from trendmart.schemas import BOOLEAN, STRING, build_schema
from trendmart.sources.raw import country_code_from_file_name

log = logging.getLogger(__name__)

_DOCUMENT_NAME_PATTERN = r"(?s)\A..\Q_category_id.json\E\z"
_ENTRY_SCHEMA = build_schema(
    id=STRING, snippet=build_schema(title=STRING, assignable=BOOLEAN)
)
_DOCUMENT_SCHEMA = build_schema(items=ArrayType(_ENTRY_SCHEMA))


def category_lookup(documents: DataFrame) -> DataFrame:
    """Build a lookup of ``category_name`` and ``assignable`` keyed by ``country_code`` and ``category_id``.

    Entries must have an all-digit id and a title. Duplicate ids are resolved by keeping the last entry.
    Documents with malformed JSON are skipped entirely.
    """
    items = F.when(
        is_json(F.col("content")), F.from_json("content", _DOCUMENT_SCHEMA)["items"]
    )
    entries = (
        _filter_current_documents(documents)
        .select(
            country_code_from_file_name(), F.posexplode(items).alias("position", "item")
        )
        .filter(F.col("item.id").rlike(r"\A\d+\z"))
        .select(
            "country_code",
            "position",
            F.col("item.id").try_cast("bigint").alias("category_id"),
            F.col("item.snippet.title").alias("category_name"),
            "item.snippet.assignable",
        )
        .dropna(subset=["category_id", "category_name"])
    )
    return last_per_key(
        entries,
        ["country_code", "category_id"],
        ["position"],
        ["category_name", "assignable"],
    )


def report_unreadable(documents: DataFrame) -> list[str]:
    """Log and return the file names of documents with malformed JSON (at most one per country)."""
    malformed = _filter_current_documents(documents).filter(~is_json(F.col("content")))
    file_names = sorted(
        row.file_name for row in malformed.select("file_name").collect()
    )
    if file_names:
        log.warning(
            "Category documents that are not valid JSON: %s", ", ".join(file_names)
        )
    return file_names


def _filter_current_documents(documents: DataFrame) -> DataFrame:
    return documents.filter(F.col("file_name").rlike(_DOCUMENT_NAME_PATTERN))
