"""Checks for unmapped categories, whose videos a load drops, and for name conflicts, which a load does not report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmart.sources.categories import category_lookup
from trendmart.sources.staging import filter_named_category_rows
from trendmart.sources.warehouse import Warehouse


def unmapped_categories(
    staged: DataFrame, warehouse: Warehouse, documents: DataFrame
) -> DataFrame:
    """Return each country's unmapped category ids, and whether the warehouse, batch or documents provide a name."""
    unmapped = (
        staged.filter("category_id IS NOT NULL AND category_name IS NULL")
        .groupBy("country_code", "category_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("video_id").alias("videos"),
        )
    )
    stored_ids = warehouse.categories.read().select(
        "category_id", F.lit(True).alias("is_stored")
    )
    named_ids = (
        filter_named_category_rows(staged)
        .select("category_id", F.lit(True).alias("named_in_batch"))
        .distinct()
    )
    document_counts = (
        category_lookup(documents)
        .groupBy("category_id")
        .agg(F.count("*").alias("documents"))
    )
    return (
        unmapped.join(stored_ids, "category_id", "left")
        .join(named_ids, "category_id", "left")
        .join(document_counts, "category_id", "left")
        .fillna({"is_stored": False, "named_in_batch": False, "documents": 0})
        .select(
            "country_code",
            "category_id",
            "row_count",
            "videos",
            "is_stored",
            "named_in_batch",
            "documents",
        )
    )


def name_conflicts(staged: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the staged or stored (id, name) pairs where the id has multiple names or the name has multiple ids."""
    join_keys = ["category_id", "category_name"]
    staged_pairs = (
        filter_named_category_rows(staged)
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("country_code").alias("countries"),
        )
    )
    pairs = staged_pairs.join(
        warehouse.categories.read().withColumn("is_stored", F.lit(True)),
        join_keys,
        "full",
    )
    pair_counts = pairs.fillna(
        {"row_count": 0, "countries": 0, "is_stored": False}
    ).select(
        *join_keys,
        F.count("*").over(Window.partitionBy("category_id")).alias("names_for_id"),
        F.count("*").over(Window.partitionBy("category_name")).alias("ids_for_name"),
        "row_count",
        "countries",
        "is_stored",
    )
    return pair_counts.filter("names_for_id > 1 OR ids_for_name > 1")
