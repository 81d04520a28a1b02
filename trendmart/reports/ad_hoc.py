"""Ad hoc SQL queries against the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trendmart.sources.warehouse import Warehouse


def run_statement(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run a SQL query against dim_channel, dim_category, dim_video, dim_time and fact_views."""
    warehouse.create_views()
    return warehouse.spark.sql(statement)
