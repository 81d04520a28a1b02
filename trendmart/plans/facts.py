"""Load new facts from staged rows, keeping the first row with non-null views per key. Existing facts never change.

Deduplication is the expensive step and needs no dimension, so it runs concurrently with the dimension load. It
also runs before any join, so a heavily skewed video ID is first reduced to one row per day.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmart.operators.keyed import find_missing_rows, insert_missing
from trendmart.runtime import materialize_with_metrics, run_concurrently
from trendmart.schemas import (
    ARRIVAL_ORDER,
    MONTH_PARTITION,
    COUNT_COLUMNS,
    FACT_VIEWS,
    STRING,
    TableSpec,
    build_schema,
)
from trendmart.sources.staging import parse_trending_date
from trendmart.sources.table import Scope
from trendmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

UNDATED_FACTS = TableSpec(
    "quarantined_facts",
    build_schema(FACT_VIEWS.schema, video_id=STRING),
    key=("video_id", "trending_date", "country_code"),
)

_IS_COMPLETE = "trending_date IS NOT NULL AND views IS NOT NULL"


@dataclass(frozen=True)
class DeduplicatedFacts:
    """Staged rows deduplicated by fact key, with the ``raw`` input row count and the ``days`` that have facts.

    ``deliveries`` holds the number of staged rows per key. Keys with a null date or views are kept for that count.
    """

    rows: DataFrame
    raw: int
    days: Sequence[dt.date]

    @property
    def scope(self) -> Scope:
        """The fact table partitions that the deduplicated rows belong to."""
        return month_partition_scope(self.days)

    @property
    def complete(self) -> DataFrame:
        """The deduplicated rows whose date and views are both non-null."""
        return self.rows.filter(_IS_COMPLETE)

    def as_facts(self, warehouse: Warehouse) -> DataFrame:
        """Return the complete rows whose video exists in the warehouse, with its ``video_sk``."""
        return self.complete.join(warehouse.video_keys(), "video_id")


@dataclass(frozen=True)
class FactLoadReport:
    """Row counts for each step of a fact load, and the fact table partitions that the batch covers.

    ``raw`` rows were read, ``matched`` of them belong to a known video, and ``kept`` remain after dropping
    duplicates and rows with a null date or views. Kept rows that are neither ``inserted`` nor
    ``quarantined`` were already stored.
    """

    raw: int
    matched: int
    kept: int
    inserted: int
    quarantined: int
    scope: Scope = field(repr=False)


def deduplicate_facts(
    staged: DataFrame,
    warehouse: Warehouse,
    carry: Sequence[str] = (),
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DeduplicatedFacts:
    """Deduplicate staged rows on the warehouse's fact key in a single scan, keeping the first by ``order``.

    ``carry`` lists additional staged columns to pass through from the selected row.
    """
    key = [
        "video_id" if name == "video_sk" else name for name in warehouse.facts.spec.key
    ]
    value_cols = [
        name
        for name in dict.fromkeys([*COUNT_COLUMNS, "country_code", *carry])
        if name not in key
    ]
    # min_by ignores rows with a null ordering value, which here excludes rows with null views.
    first_row = F.min_by(
        F.struct(*value_cols), F.when(F.col("views").isNotNull(), F.struct(*order))
    )
    per_key = (
        parse_trending_date(staged)
        .groupBy(*key)
        .agg(F.count("*").alias("deliveries"), first_row.alias("winner"))
    )
    deduplicated, metrics = materialize_with_metrics(
        per_key.select(*key, "deliveries", "winner.*"),
        raw=F.zeroifnull(F.sum("deliveries")),
        days=F.collect_set(F.when(F.expr(_IS_COMPLETE), F.col("trending_date"))),
    )
    return DeduplicatedFacts(deduplicated, **metrics)


def insert_facts(
    deduplicated: DeduplicatedFacts, warehouse: Warehouse
) -> FactLoadReport:
    """Insert the missing facts for videos that exist in the warehouse.

    Facts whose date is not in the time dimension go to the side table ``quarantined_facts`` without failing
    the load. Existing facts are read only for the months that the batch covers.
    """
    missing = find_missing_facts(
        warehouse, deduplicated.as_facts(warehouse), deduplicated.scope
    )
    known_days = warehouse.dates.read().select("trending_date")
    (matched, kept), inserted, quarantined = run_concurrently(
        warehouse.spark,
        lambda: _count_matches(deduplicated, warehouse),
        lambda: warehouse.facts.append(
            missing.join(known_days, "trending_date", "left_semi")
        ),
        lambda: _quarantine_undated(missing, deduplicated.days, known_days, warehouse),
    )
    return FactLoadReport(
        deduplicated.raw, matched, kept, inserted, quarantined, deduplicated.scope
    )


def find_missing_facts(
    warehouse: Warehouse, candidates: DataFrame, scope: Scope | None = None
) -> DataFrame:
    """Return the candidates whose key is in neither the fact table nor any of its archives."""
    for table in warehouse.fact_tables():
        candidates = find_missing_rows(table, candidates, scope)
    return candidates


def month_partition_scope(days: Collection[dt.date]) -> Scope:
    """Return the monthly partitions that contain ``days``."""
    return {MONTH_PARTITION.name: sorted({day.replace(day=1) for day in days})}


def _count_matches(
    deduplicated: DeduplicatedFacts, warehouse: Warehouse
) -> tuple[int, int]:
    per_video = deduplicated.rows.groupBy("video_id").agg(
        F.sum("deliveries").alias("matched"),
        F.count_if(F.expr(_IS_COMPLETE)).alias("kept"),
    )
    matched_videos = per_video.join(warehouse.video_keys(), "video_id", "left_semi")
    return tuple(
        matched_videos.select(
            F.zeroifnull(F.sum("matched")), F.zeroifnull(F.sum("kept"))
        ).first()
    )


def _quarantine_undated(
    missing: DataFrame,
    days: Collection[dt.date],
    known_days: DataFrame,
    warehouse: Warehouse,
) -> int:
    if set(days) <= {day for (day,) in known_days.collect()}:
        return 0
    undated, metrics = materialize_with_metrics(
        missing.join(known_days, "trending_date", "left_anti"), facts=F.count("*")
    )
    if metrics["facts"]:
        table = warehouse.side_table(UNDATED_FACTS).create_if_missing()
        insert_missing(table, undated)
        log.warning(
            "%d facts have a day that %s lacks; see %s",
            metrics["facts"],
            warehouse.dates.spec.name,
            table.path,
        )
    return metrics["facts"]
