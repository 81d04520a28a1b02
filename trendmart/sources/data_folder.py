"""A read-only directory of Parquet tables holding a raw delivery, staging history and a warehouse."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from trendmart.runtime import new_scratch_folder
from trendmart.schemas import (
    FACT_VIEWS,
    LOAD_JOURNAL_SCHEMA,
    STAGED_ROWS,
    STAR_SCHEMA_TABLES,
    TableSpec,
)
from trendmart.sources.raw import RawArchive
from trendmart.sources.staging import StagingArea
from trendmart.sources.table import Table
from trendmart.sources.warehouse import Warehouse

# Maps warehouse table names to their names in a data folder.
STORED_TABLE_NAMES = {
    "dim_channel": "stored_channels",
    "dim_category": "stored_categories",
    "dim_video": "stored_videos",
    "dim_time": "stored_dates",
    "fact_views": "stored_views",
}


@dataclass(frozen=True)
class DataFolder:
    """The ``csv_files``, ``category_files``, ``staged_rows``, ``load_journal`` and ``stored_*`` Parquet tables."""

    spark: SparkSession
    path: str

    @property
    def raw(self) -> RawArchive:
        return RawArchive.at(self.spark, self.path)

    @property
    def staging(self) -> StagingArea:
        return StagingArea(
            self.spark,
            f"{self.path}/staged_rows.parquet",
            replace(STAGED_ROWS, partitions=()),
        )

    @property
    def staged(self) -> DataFrame:
        return self.staging.read()

    @property
    def journal(self) -> DataFrame:
        """The journal entries written by the loads that populated the stored tables."""
        return self.spark.read.schema(LOAD_JOURNAL_SCHEMA).parquet(
            f"{self.path}/load_journal.parquet"
        )

    @property
    def warehouse(self) -> Warehouse:
        """The stored tables as a warehouse, for read-only use."""
        return Warehouse(
            self.path, *(self._stored(spec) for spec in STAR_SCHEMA_TABLES)
        )

    def warehouse_copy(
        self,
        tables: Collection[TableSpec] = STAR_SCHEMA_TABLES,
        fact_key: Sequence[str] = FACT_VIEWS.key,
    ) -> Warehouse:
        """Create a writable copy of the stored ``tables`` in the shared scratch directory."""
        target = Warehouse.at(
            self.spark, new_scratch_folder(self.spark, "warehouse"), fact_key
        )
        return target.copy_from(self.warehouse, tables)

    def _stored(self, spec: TableSpec) -> Table:
        path = f"{self.path}/{STORED_TABLE_NAMES[spec.name]}.parquet"
        return Table(self.spark, path, replace(spec, partitions=()))
