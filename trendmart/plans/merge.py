"""Merge one warehouse into another, for example an archive whose staged files no longer exist.

The warehouses assigned their surrogate keys independently, so rows are matched by natural key and foreign keys
are remapped. As in any load, existing rows in the target take precedence and the operation is idempotent.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from functools import partial

from trendmart.operators.keyed import insert_missing
from trendmart.plans.facts import find_missing_facts
from trendmart.quality.integrity import check_keys
from trendmart.runtime import run_concurrently
from trendmart.sources.table import Table
from trendmart.sources.warehouse import Warehouse
from trendmart.sources.writers import exclusive

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeReport:
    """Per-table counts of ``inserted`` and unmatched (``left_behind``) rows, and key violations after the merge."""

    inserted: dict[str, int]
    left_behind: dict[str, int]
    violations: dict[str, int]


@exclusive
def merge_warehouse(
    source: Warehouse, warehouse: Warehouse, *, tolerate_violations: bool = False
) -> MergeReport:
    """Insert the ``source`` rows that are missing from the warehouse, then validate all keys.

    Channels and videos with a null natural key cannot be matched, nor can facts whose video is missing or has a null
    natural key. Unmatched rows from the latest merge are quarantined in side tables such as ``unmerged_dim_video``.
    """
    if not set(source.facts.spec.key) <= set(warehouse.facts.spec.key):
        raise ValueError(
            f"The facts of {source.root} have a finer key than those of {warehouse.root}."
        )

    def merge_dimension(table: Table) -> int:
        return insert_missing(
            table,
            source.tables[table.spec.name].read().dropna(subset=list(table.spec.key)),
        )

    parent_tables = (warehouse.channels, warehouse.categories, warehouse.dates)
    counts = run_concurrently(
        warehouse.spark, *(partial(merge_dimension, table) for table in parent_tables)
    )
    inserted = {table.spec.name: count for table, count in zip(parent_tables, counts)}

    videos = source.described_videos().filter("video_id IS NOT NULL").drop("channel_id")
    videos = videos.join(warehouse.channels.read(), "channel_title", "left")
    inserted[warehouse.videos.spec.name] = insert_missing(warehouse.videos, videos)

    facts = source.all_facts().join(source.video_keys(), "video_sk").drop("video_sk")
    remapped_facts = facts.join(warehouse.video_keys(), "video_id")
    inserted[warehouse.facts.spec.name] = warehouse.facts.append(
        find_missing_facts(warehouse, remapped_facts)
    )
    report = MergeReport(
        inserted,
        _quarantine_unmatched(source, warehouse),
        check_keys(warehouse, tolerate_violations),
    )
    log.info("Merged %s into %s: %s", source.root, warehouse.root, report)
    return report


def _quarantine_unmatched(source: Warehouse, warehouse: Warehouse) -> dict[str, int]:
    unmatched = {
        source.channels.spec: source.channels.read().filter("channel_title IS NULL"),
        source.videos.spec: source.videos.read().filter("video_id IS NULL"),
        source.facts.spec: source.all_facts().join(
            source.video_keys(), "video_sk", "left_anti"
        ),
    }
    tables = [
        warehouse.side_table(replace(spec, name=f"unmerged_{spec.name}", partitions=()))
        for spec in unmatched
    ]
    writes = (
        partial(table.replace, rows) for table, rows in zip(tables, unmatched.values())
    )
    return {
        spec.name: count
        for spec, count in zip(unmatched, run_concurrently(warehouse.spark, *writes))
    }
