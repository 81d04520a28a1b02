"""An aggregate table of facts per channel and month, refreshed incrementally to avoid scanning the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmart.operators.keyed import upsert
from trendmart.schemas import (
    BIGINT,
    MONTH_PARTITION,
    DATE,
    Partition,
    TableSpec,
    build_schema,
)
from trendmart.sources.table import Scope, Table
from trendmart.sources.warehouse import Warehouse

# ``new_facts`` counts the facts added by refreshes since the last full build.
CHANNEL_MONTHS = TableSpec(
    "channel_month_summary",
    build_schema(
        channel_id=BIGINT,
        month_start=DATE,
        facts=BIGINT,
        new_facts=BIGINT,
        videos=BIGINT,
        max_views=BIGINT,
    ),
    key=("channel_id", "month_start"),
    partitions=(Partition("month_start", DATE),),
)


def build_summary(warehouse: Warehouse) -> Table:
    """Aggregate all stored facts into the side table ``channel_month_summary``."""
    summary = warehouse.side_table(CHANNEL_MONTHS)
    summary.replace(_summarise(warehouse).withColumn("new_facts", F.lit(0)))
    return summary


def refresh_summary(warehouse: Warehouse, loaded: Scope | None = None) -> int:
    """Upsert the summary rows affected by newly loaded facts and return the number of rows changed.

    Distinct video counts are not additive, so the months in ``loaded`` (all by default) are recomputed and compared
    with the stored rows. The refresh is idempotent: it never double-counts and is safe to retry after a failure.
    """
    summary = warehouse.side_table(CHANNEL_MONTHS)
    summary.finish_rewrite()
    key_columns = list(CHANNEL_MONTHS.key)
    existing_rows = summary.read(
        loaded and {"month_start": loaded[MONTH_PARTITION.name]}
    )
    previous_metrics = existing_rows.select(
        *key_columns, F.struct("facts", "new_facts", "max_views").alias("before")
    )
    changed_rows = (
        _summarise(warehouse, loaded)
        .join(previous_metrics, key_columns, "left")
        .filter("NOT (facts <=> before.facts AND max_views <=> before.max_views)")
        .withColumn(
            "new_facts", F.expr("facts - coalesce(before.facts - before.new_facts, 0)")
        )
    )
    return upsert(summary, changed_rows)


def _summarise(warehouse: Warehouse, scope: Scope | None = None) -> DataFrame:
    per_video = (
        warehouse.facts.read(scope)
        .groupBy("video_sk", F.trunc("trending_date", "month").alias("month_start"))
        .agg(F.count("*").alias("facts"), F.max("views").alias("max_views"))
    )
    return (
        per_video.join(warehouse.video_channels(), "video_sk")
        .groupBy(*CHANNEL_MONTHS.key)
        .agg(
            F.sum("facts").alias("facts"),
            F.count("*").alias("videos"),
            F.max("max_views").alias("max_views"),
        )
    )
