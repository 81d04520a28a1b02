"""Jobs that load a staging area into a warehouse.

Every table is loaded by insert-if-absent, and child tables resolve foreign keys against the stored parent rows.
Loads keep no other state, so they are restartable and idempotent: rerunning after a stop or crash at any point
gives the same result as an uninterrupted load.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmart.plans.dimensions import insert_dimensions
from trendmart.plans.facts import FactLoadReport, insert_facts, deduplicate_facts
from trendmart.plans.intake import IngestResult, ingest_staged_rows
from trendmart.plans.outline import StagingProfile
from trendmart.quality.failed_values import (
    count_failed_values,
    outline_with_failures,
    record_failed_values,
)
from trendmart.quality.integrity import check_keys
from trendmart.runtime import run_concurrently
from trendmart.schemas import MONTH_PARTITION, DIMENSIONS, FACT_VIEWS, TableSpec
from trendmart.sources.staging import StagingArea
from trendmart.sources.warehouse import Warehouse
from trendmart.sources.writers import exclusive

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Load metrics: staged rows read, rows inserted per table, fact load results and data quality issues.

    ``failed_values`` counts type conversion failures per column. ``violations`` counts key constraint violations
    in the dimensions and in the facts for ``months_checked``.
    """

    rows_read: int
    inserted: dict[str, int]
    facts: FactLoadReport | None = None
    skipped_files: int = 0
    failed_values: dict[str, int] = field(default_factory=dict)
    violations: dict[str, int] = field(default_factory=dict)
    months_checked: tuple[str, ...] = ()


@dataclass(frozen=True)
class StopAfter:
    """The stopping point for a load that does not fit into one maintenance window.

    The load stops after ``dimensions`` or, if ``facts_through`` is set, after the facts of the runs up to and
    including that date. Earlier runs take precedence in deduplication, so stopping does not affect the final result.
    """

    dimensions: Collection[TableSpec] = DIMENSIONS
    facts_through: dt.date | None = None


@exclusive
def load_warehouse(
    staging: StagingArea,
    warehouse: Warehouse,
    *,
    loaded_at: dt.datetime | None = None,
    stop_after: StopAfter | None = None,
    inspect_files: bool = False,
    keep_failed_values: bool = False,
    tolerate_violations: bool = False,
) -> LoadReport:
    """Run the regular load: insert dimensions, then facts, then validate unique and foreign keys.

    With ``inspect_files``, column types may differ between staged files, and unreadable files are skipped and recorded
    in ``quarantined_files``. ``keep_failed_values`` writes each value that fails type conversion to ``failed_values``.

    Key violations raise :class:`IntegrityError`. For a warehouse with known pre-existing violations, set
    ``tolerate_violations`` to log and report them instead.
    """
    profiler = partial(
        outline_with_failures, dimensions=DIMENSIONS, by_video=keep_failed_values
    )
    ingested = ingest_staged_rows(staging, warehouse, inspect_files, profiler)
    profile = ingested.outline
    if keep_failed_values:
        profile = profile or profiler(ingested.staged)
        record_failed_values(ingested.staged, warehouse, profile)
    if stop_after is not None:
        return _load_and_report(
            ingested,
            warehouse,
            lambda staged: _load_partial(
                staged, warehouse, stop_after, loaded_at, profile
            ),
        )
    report = _load_and_report(
        ingested,
        warehouse,
        lambda staged: _load_all(staged, warehouse, loaded_at, profile),
    )
    scope = report.facts.scope
    months = tuple(f"{month:%Y-%m}" for month in scope[MONTH_PARTITION.name])
    return replace(
        report,
        violations=check_keys(warehouse, tolerate_violations, scope),
        months_checked=months,
    )


@exclusive
def load_rows(
    staged: DataFrame, warehouse: Warehouse, loaded_at: dt.datetime | None = None
) -> LoadReport:
    """Load one batch of staged rows into all five tables."""
    return _load_and_report(
        IngestResult(staged),
        warehouse,
        lambda rows: _load_all(rows, warehouse, loaded_at),
    )


@exclusive
def load_dimensions(
    staging: StagingArea,
    warehouse: Warehouse,
    dimensions: Collection[TableSpec] = DIMENSIONS,
    *,
    loaded_at: dt.datetime | None = None,
    inspect_files: bool = False,
) -> LoadReport:
    """Load only the dimensions. New channels are timestamped with ``loaded_at``, which defaults to the current time."""
    ingested = ingest_staged_rows(
        staging,
        warehouse,
        inspect_files,
        partial(outline_with_failures, dimensions=dimensions),
    )
    stop_after = StopAfter(dimensions)
    return _load_and_report(
        ingested,
        warehouse,
        lambda staged: _load_partial(
            staged, warehouse, stop_after, loaded_at, ingested.outline
        ),
    )


@exclusive
def load_facts(
    staging: StagingArea, warehouse: Warehouse, *, inspect_files: bool = False
) -> LoadReport:
    """Load only the facts, leaving the dimensions unchanged."""
    ingested = ingest_staged_rows(
        staging, warehouse, inspect_files, partial(outline_with_failures, dimensions=())
    )

    def load_batch(staged: DataFrame) -> LoadReport:
        fact_report, failed_values = run_concurrently(
            warehouse.spark,
            lambda: insert_facts(deduplicate_facts(staged, warehouse), warehouse),
            lambda: count_failed_values(staged, ingested.outline),
        )
        return LoadReport(
            fact_report.raw,
            {FACT_VIEWS.name: fact_report.inserted},
            fact_report,
            failed_values=failed_values,
        )

    return _load_and_report(ingested, warehouse, load_batch)


def _load_all(
    staged: DataFrame,
    warehouse: Warehouse,
    loaded_at: dt.datetime | None,
    profile: StagingProfile | None = None,
) -> LoadReport:
    report, deduplicated = run_concurrently(
        warehouse.spark,
        lambda: _load_dimensions(staged, warehouse, DIMENSIONS, loaded_at, profile),
        lambda: deduplicate_facts(staged, warehouse),
    )
    return _with_fact_report(report, insert_facts(deduplicated, warehouse))


def _load_partial(
    staged: DataFrame,
    warehouse: Warehouse,
    stop_after: StopAfter,
    loaded_at: dt.datetime | None,
    profile: StagingProfile | None = None,
) -> LoadReport:
    report = _load_dimensions(
        staged, warehouse, stop_after.dimensions, loaded_at, profile
    )
    if stop_after.facts_through is None:
        return report
    rows_through_cutoff = staged.filter(F.col("run_date") <= stop_after.facts_through)
    return _with_fact_report(
        report,
        insert_facts(deduplicate_facts(rows_through_cutoff, warehouse), warehouse),
    )


def _load_dimensions(
    staged: DataFrame,
    warehouse: Warehouse,
    dimensions: Collection[TableSpec],
    loaded_at: dt.datetime | None,
    profile: StagingProfile | None = None,
) -> LoadReport:
    profile = profile or outline_with_failures(staged, dimensions)
    inserted, failed_values = run_concurrently(
        warehouse.spark,
        lambda: insert_dimensions(
            staged, warehouse, dimensions, loaded_at, reduced=profile.by_dimension
        ),
        lambda: count_failed_values(staged, profile),
    )
    return LoadReport(profile.raw, inserted, failed_values=failed_values)


def _with_fact_report(report: LoadReport, fact_report: FactLoadReport) -> LoadReport:
    return replace(
        report,
        inserted={**report.inserted, FACT_VIEWS.name: fact_report.inserted},
        facts=fact_report,
    )


def _load_and_report(
    ingested: IngestResult,
    warehouse: Warehouse,
    load_batch: Callable[[DataFrame], LoadReport],
) -> LoadReport:
    report = replace(load_batch(ingested.staged), skipped_files=ingested.skipped_files)
    log.info("Loaded into %s: %s", warehouse.root, report)
    return report
