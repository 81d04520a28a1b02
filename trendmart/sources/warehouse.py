"""The star schema: four dimensions and the fact table."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.operators.picking import first_per_key
from trendmart.runtime import run_concurrently
from trendmart.schemas import (
    DIMENSIONS,
    FACT_VIEWS,
    STAR_SCHEMA_TABLES,
    STRING,
    TableSpec,
    build_schema,
)
from trendmart.sources import files
from trendmart.sources.table import Scope, Table

FACT_ARCHIVES = TableSpec("fact_archives", build_schema(path=STRING), key=("path",))


@dataclass(frozen=True)
class Warehouse:
    """The five star schema tables and their ``root`` directory, which also holds auxiliary data."""

    root: str
    channels: Table
    categories: Table
    videos: Table
    dates: Table
    facts: Table

    @classmethod
    def at(
        cls, spark: SparkSession, root: str, fact_key: Sequence[str] = FACT_VIEWS.key
    ) -> Warehouse:
        """Return the warehouse stored under ``root``, with ``fact_key`` as the fact table's unique key."""
        specs = (*DIMENSIONS, replace(FACT_VIEWS, key=tuple(fact_key)))
        return cls(root, *(Table.under(spark, root, spec) for spec in specs))

    @property
    def spark(self) -> SparkSession:
        return self.facts.spark

    @property
    def tables(self) -> dict[str, Table]:
        """The tables keyed by name, in dependency order."""
        tables = (self.channels, self.categories, self.videos, self.dates, self.facts)
        return {table.spec.name: table for table in tables}

    def fact_tables(self) -> list[Table]:
        """Return the fact table, followed by its archive tables."""
        registry = self.side_table(FACT_ARCHIVES)
        paths = (
            sorted({path for (path,) in registry.read().collect()})
            if files.exists(self.spark, registry.path)
            else []
        )
        return [self.facts, *(replace(self.facts, path=path) for path in paths)]

    def all_facts(self, scope: Scope | None = None) -> DataFrame:
        """Return the union of current and archived facts."""
        return reduce(
            DataFrame.union, (table.read(scope) for table in self.fact_tables())
        )

    def add_archive(self, folder: str) -> Table:
        """Register and return the ``archived_facts`` table in ``folder``. Its facts then count as already loaded."""
        archive = replace(
            self.facts, path=files.qualify_path(self.spark, f"{folder}/archived_facts")
        ).create_if_missing()
        if archive not in self.fact_tables():
            entry_df = self.spark.range(1, numPartitions=1).select(
                F.lit(archive.path).alias("path")
            )
            self.side_table(FACT_ARCHIVES).append(entry_df)
        return archive

    def prepare_for_writing(self) -> None:
        """Finish interrupted rewrites and migrate unpartitioned rows to the partition layout that writes expect."""

        def prepare_table(table: Table) -> None:
            table.finish_rewrite()
            table.adopt_loose_rows()

        tables = [
            self.channels,
            self.categories,
            self.videos,
            self.dates,
            *self.fact_tables(),
        ]
        run_concurrently(
            self.spark, *(partial(prepare_table, table) for table in tables)
        )

    def daily_facts(self) -> DataFrame:
        """Return one fact per video and day. If the key includes the country, keep the first by ``country_code``."""
        facts_df = self.facts.read()
        if self.facts.spec.key == FACT_VIEWS.key:
            return facts_df
        return first_per_key(
            facts_df, FACT_VIEWS.key, ["country_code"], facts_df.columns
        )

    def described_videos(self) -> DataFrame:
        """Return all videos enriched with ``channel_title`` and ``category_name``, which are null if unmatched."""
        channels_df = self.channels.read().select("channel_id", "channel_title")
        with_channel_df = self.videos.read().join(channels_df, "channel_id", "left")
        return with_channel_df.join(self.categories.read(), "category_id", "left")

    def flat_facts(self) -> DataFrame:
        """Return the facts denormalized with the columns of all four dimensions.

        The skewed channel and category keys are resolved once per video, before the much larger join with
        the facts.
        """
        with_video_df = self.facts.read().join(
            self.described_videos(), "video_sk", "left"
        )
        return with_video_df.join(self.dates.read(), "trending_date", "left")

    def video_keys(self) -> DataFrame:
        """Return ``video_id`` and ``video_sk`` for videos with a non-null id."""
        return (
            self.videos.read()
            .filter("video_id IS NOT NULL")
            .select("video_id", "video_sk")
        )

    def video_channels(self) -> DataFrame:
        """Return ``video_sk`` and ``channel_id`` for videos with a non-null channel."""
        return (
            self.videos.read()
            .filter("channel_id IS NOT NULL")
            .select("video_sk", "channel_id")
        )

    def create_views(self) -> None:
        """Register the current contents of the five tables as temporary views."""
        for name, table in self.tables.items():
            table.read().createOrReplaceTempView(name)

    def side_table(self, spec: TableSpec) -> Table:
        """Return an auxiliary table outside the star schema, such as a quarantine or summary table."""
        return Table.under(self.spark, self.root, spec)

    def initialise(self) -> Warehouse:
        """Create five empty tables, dropping existing ones. Restart surrogate keys at 1 and unregister archives."""
        run_concurrently(self.spark, *(table.create for table in self.tables.values()))
        for table in (self.channels, self.videos):
            table.retire_keys(0, reset=True)
        self._forget_archives()
        return self

    def copy_from(
        self, source: Warehouse, tables: Collection[TableSpec] = STAR_SCHEMA_TABLES
    ) -> Warehouse:
        """Overwrite ``tables`` with those of ``source``, including keys, timestamps and archived facts."""
        if source.facts.path == self.facts.path:
            raise ValueError(f"The warehouse {self.root} cannot be copied onto itself.")

        def copy_table(spec: TableSpec) -> None:
            source_table = source.tables[spec.name]
            target_table = self.tables[spec.name]
            target_table.replace(
                (
                    source.all_facts()
                    if target_table is self.facts
                    else source_table.read()
                ),
                clustered=True,
            )
            if spec.surrogate:
                target_table.retire_keys(source_table.last_retired_key(), reset=True)
            if target_table is self.facts:
                self._forget_archives()

        run_concurrently(self.spark, *(partial(copy_table, spec) for spec in tables))
        return self

    def _forget_archives(self) -> None:
        if len(self.fact_tables()) > 1:
            self.side_table(FACT_ARCHIVES).create()
