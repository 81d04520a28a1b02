"""Builders for small test inputs. All ids, titles and links are synthetic."""

from __future__ import annotations

import csv
import datetime as dt
import io
import itertools
import json
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from trendmart.plans.load import load_rows
from trendmart.schemas import (
    FACT_VIEWS,
    LIST_RECORD_SCHEMA,
    STAGED_FILE_KEY,
    STAGED_ROWS,
)
from trendmart.sources.raw import RawFolder
from trendmart.sources.staging import StagingArea
from trendmart.sources.warehouse import Warehouse

RUN_1 = dt.date(2024, 2, 1)
RUN_2 = dt.date(2024, 2, 8)
RUN_3 = dt.date(2024, 2, 15)

# Default trending date, as a date and in the source yy.dd.MM format.
DAY, PACKED_DAY = dt.date(2024, 1, 30), "24.30.01"

_DEFAULT_RECORD = {
    "video_id": "aaaaaaaaaaa",
    "trending_date": PACKED_DAY,
    "title": "A title",
    "channel_title": "A channel",
    "category_id": 10,
    "publish_time": "2024-01-28T17:13:01.000Z",
    "views": 100,
}


def make_staged_row(**overrides: object) -> dict[str, object]:
    """Build a staged row from default values and ``overrides``."""
    return {
        **_DEFAULT_RECORD,
        "run_date": RUN_1,
        "country_code": "SE",
        "category_name": "Music",
        **overrides,
    }


def make_row_without_category_name(**overrides: object) -> dict[str, object]:
    """Build a staged row whose category has no name in its country's lookup."""
    return make_staged_row(**{"category_id": 29, "category_name": None, **overrides})


def make_list_csv(
    *overrides: Mapping[str, object],
    header: Sequence[str] = tuple(LIST_RECORD_SCHEMA.names),
) -> str:
    """Build the CSV text of a list file, applying each mapping in ``overrides`` to one default record."""
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, header, extrasaction="ignore")
    writer.writeheader()
    writer.writerows({**_DEFAULT_RECORD, **override} for override in overrides)
    return buffer.getvalue()


def make_category_json(*entries: tuple[str, str | None]) -> str:
    """Build the JSON text of a category file from (id, title) pairs."""
    items = [
        {"id": category_id, "snippet": {"title": title, "assignable": True}}
        for category_id, title in entries
    ]
    return json.dumps({"kind": "list", "items": items}, indent=1)


def make_arrow_table(
    rows: Iterable[Mapping[str, object]], schema: StructType
) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    struct = DataType.fromDDL(schema)
    return spark.createDataFrame(
        make_arrow_table((dict(zip(struct.names, row)) for row in rows), struct)
    )


class Site:
    """A raw folder, a staging area and warehouses under one temporary directory."""

    def __init__(self, spark: SparkSession, root: Path) -> None:
        self.spark, self.root = spark, root
        self.staging = StagingArea(spark, self.path("staging"))
        self._row_ids = itertools.count(1)

    def path(self, name: str) -> str:
        return str(self.root / name)

    def deliver(
        self,
        files: Mapping[str, str | bytes],
        run_date: dt.date = RUN_1,
        folder: str = "raw",
    ) -> RawFolder:
        """Write files to a raw folder."""
        (self.root / folder).mkdir(exist_ok=True)
        for name, content in files.items():
            (self.root / folder / name).write_bytes(
                content.encode() if isinstance(content, str) else content
            )
        return RawFolder(self.spark, self.path(folder), run_date)

    def stage(self, *rows: Mapping[str, object]) -> StagingArea:
        """Append rows to the staging area, assigning sequential row ids."""
        table = make_arrow_table(
            ({"row_id": next(self._row_ids), **row} for row in rows), STAGED_ROWS.schema
        )
        pq.write_to_dataset(
            table, self.staging.path, partition_cols=list(STAGED_FILE_KEY)
        )
        return self.staging

    def warehouse(
        self,
        *rows: Mapping[str, object],
        name: str = "warehouse",
        fact_key: Sequence[str] = FACT_VIEWS.key,
    ) -> Warehouse:
        """Create a warehouse and load ``rows`` into it, bypassing the staging area."""
        warehouse = Warehouse.at(self.spark, self.path(name), fact_key).initialise()
        if rows:
            rows_with_ids = (
                {"row_id": row_id, **row} for row_id, row in enumerate(rows)
            )
            load_rows(
                self.spark.createDataFrame(
                    make_arrow_table(rows_with_ids, STAGED_ROWS.schema)
                ),
                warehouse,
            )
        return warehouse

    def data_files(self, folder: str = "warehouse") -> set[Path]:
        return set((self.root / folder).rglob("*.parquet"))
