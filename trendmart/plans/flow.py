"""Jobs that create a warehouse from scratch: empty, as a copy, from the staged history or from raw files."""

from __future__ import annotations

from dataclasses import dataclass

from trendmart.plans.extract import ExtractReport, extract
from trendmart.plans.load import LoadReport, load_warehouse
from trendmart.plans.publish import publish
from trendmart.sources.list_files import DEFAULT_FORMAT, ListFormat
from trendmart.sources.raw import RawSource
from trendmart.sources.staging import StagingArea
from trendmart.sources.warehouse import Warehouse
from trendmart.sources.writers import exclusive


@dataclass(frozen=True)
class PipelineReport:
    """Row counts for each pipeline stage."""

    extract: ExtractReport
    rows_published: int
    load: LoadReport


def build_from_raw(
    raw: RawSource,
    staging: StagingArea,
    published: StagingArea,
    warehouse: Warehouse,
    list_format: ListFormat = DEFAULT_FORMAT,
) -> PipelineReport:
    """Extract the raw files, publish every staged run, and rebuild the warehouse from all published data.

    The existing warehouse is dropped only after publishing completes. Malformed files are quarantined
    alongside the warehouse tables.
    """
    extract_report = extract(raw, staging, warehouse.root, list_format)
    rows_published = publish(staging, published, staging.run_dates())
    return PipelineReport(extract_report, rows_published, rebuild(published, warehouse))


@exclusive
def initialise(warehouse: Warehouse) -> None:
    """Create the five empty tables of the star schema, dropping any existing ones.

    Side tables and other files are preserved. An existing summary references the old keys and must be rebuilt.
    """
    warehouse.initialise()


@exclusive
def snapshot(source: Warehouse, warehouse: Warehouse) -> None:
    """Overwrite the warehouse's five tables with copies from ``source``, to create or restore a backup."""
    warehouse.copy_from(source)


@exclusive
def rebuild(staging: StagingArea, warehouse: Warehouse) -> LoadReport:
    """Drop the warehouse and rebuild it from the full staged history."""
    return load_warehouse(staging, warehouse.initialise())
