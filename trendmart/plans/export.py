"""Export the star schema as one denormalized table, for reporting tools that cannot join."""

from __future__ import annotations

from trendmart.schemas import (
    BIGINT,
    FACT_VIEWS,
    INT,
    STRING,
    TIMESTAMP,
    Partition,
    TableSpec,
    build_schema,
)
from trendmart.sources.table import Table
from trendmart.sources.warehouse import Warehouse

FLAT_VIEWS = TableSpec(
    "flat_views",
    build_schema(
        FACT_VIEWS.schema,
        video_id=STRING,
        title=STRING,
        publish_time=TIMESTAMP,
        category_id=BIGINT,
        channel_title=STRING,
        category_name=STRING,
        day_of_week=STRING,
        month=STRING,
        quarter=STRING,
        year=INT,
    ),
    key=FACT_VIEWS.key,
    partitions=(Partition("year", INT), Partition("month", STRING)),
)


def export_flat(warehouse: Warehouse, target: str) -> Table:
    """Write one row per fact to ``flat_views`` in the folder ``target``, overwriting any previous export."""
    table = Table.under(warehouse.spark, target, FLAT_VIEWS)
    table.replace(warehouse.flat_facts())
    return table
