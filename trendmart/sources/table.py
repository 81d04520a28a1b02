"""A directory of Parquet files with a declared schema, on any file system that Spark supports."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendmart.operators.conform import conform_to_schema
from trendmart.runtime import clone_session
from trendmart.schemas import TableSpec
from trendmart.sources import files

# A partition filter: maps a subset of a table's partition columns to the values to read.
Scope = Mapping[str, Sequence[Any]]

# With these settings, a 128 MB task reads at most 16 files and can keep a writer open for each file's partition.
# Spark only sorts a task's rows when they span more partitions than the concurrent writer limit.
_COPY_SETTINGS = {
    "spark.sql.files.openCostInBytes": "8m",
    "spark.sql.maxConcurrentOutputFileWriters": "20",
}


@dataclass(frozen=True)
class Table:
    """Reads and writes a single table. Concurrent writers are not supported.

    Spark's output committer keeps a write's files hidden until all tasks have succeeded, so a job
    that fails or loses executors exposes no partial output.

    Writes to a partitioned table rebalance the rows first, producing one file per small partition and
    spreading large partitions across tasks. Pass ``clustered=True`` to skip that shuffle when each task already
    holds rows from only a few partitions. All writes return the number of rows written.
    """

    spark: SparkSession
    path: str
    spec: TableSpec

    @classmethod
    def under(cls, spark: SparkSession, root: str, spec: TableSpec) -> Self:
        """Return the table at ``<root>/<spec.name>``. Other contents of ``root`` are unaffected."""
        return cls(spark, f"{root.rstrip('/')}/{spec.name}", spec)

    def read(self, scope: Scope | None = None) -> DataFrame:
        """Read the declared columns, optionally restricted to the partitions in ``scope``."""
        return self._scan(scope).selectExpr(*self.spec.schema.names)

    def read_located(self, scope: Scope | None = None) -> DataFrame:
        """Like :meth:`read`, but include each row's partition values and relative partition path (``folder``)."""
        relative_path = F.substring_index(
            "_metadata.file_path", "/", -len(self.spec.folders) - 1
        )
        return self._scan(scope).withColumn(
            "folder", F.substring_index(relative_path, "/", len(self.spec.folders))
        )

    def read_for_matching(self, scope: Scope | None = None) -> DataFrame:
        """Read the table for a join on its key. Bulk tables get a sort-merge hint to prevent a broadcast.

        Their keys compress so well that Spark would mistake millions of rows for a small table.
        """
        df = self.read(scope)
        return df.hint("merge") if self.spec.is_bulk else df

    def for_copying(self) -> Self:
        """Return this table configured so that its rows can feed a ``clustered`` write without a sort."""
        return (
            replace(self, spark=clone_session(self.spark, _COPY_SETTINGS))
            if self.spec.partitions
            else self
        )

    def scope_of(self) -> dict[str, Column]:
        """Return aggregate expressions that compute the :data:`Scope` of a DataFrame with this table's columns."""
        return {
            partition.name: F.collect_set(
                F.expr(partition.expression or partition.name)
            )
            for partition in self.spec.partitions
        }

    def is_laid_out_like(self, other: Table) -> bool:
        """Return whether ``other`` has the same partitioning, so its rows are already clustered for this table."""
        return self.spec.partitions == other.spec.partitions

    def has_loose_files(self) -> bool:
        """Return whether a partitioned table has unpartitioned files in its root, e.g. from another tool."""
        return bool(self.spec.partitions) and files.exists(
            self.spark, f"{self.path}/*.parquet"
        )

    def refuse_loose_rows(self) -> None:
        """Raise if adding a partition would hide rows: Spark ignores files alongside partition directories."""
        if self._has_loose_rows():
            raise ValueError(
                f"{self.path} has rows outside its partition folders, and writing would hide them."
            )

    def adopt_loose_rows(self) -> None:
        """Migrate rows from unpartitioned files, which must contain all columns, into the table's partitions."""
        if self._has_loose_rows():
            reader = self.for_copying().spark.read.schema(self.spec.schema)
            self.rewrite(
                reader.parquet(self.path, recursiveFileLookup=True), clustered=True
            )

    def create(self) -> None:
        """Create an empty table, dropping any existing rows. A single zero-row file preserves the schema."""
        self._close_plan()
        self._no_rows(self.spec.schema).write.mode("overwrite").parquet(self.path)

    def create_if_missing(self) -> Self:
        """Finish any pending rewrite and create the table if it does not exist, keeping existing rows."""
        self.finish_rewrite()
        self._no_rows(self.spec.stored_schema).write.mode("ignore").partitionBy(
            *self.spec.folders
        ).parquet(self.path)
        return self

    def append(self, rows: DataFrame, *, clustered: bool = False) -> int:
        """Append ``rows`` to the table."""
        self.refuse_loose_rows()
        return self._write(rows, clustered, "append")

    def replace(self, rows: DataFrame, *, clustered: bool = False) -> int:
        """Overwrite the entire table with ``rows``, which must not be read from this table."""
        self._close_plan()
        return self._write(
            rows, clustered, "overwrite", partitionOverwriteMode="static"
        )

    def replace_partitions(self, rows: DataFrame, *, clustered: bool = False) -> int:
        """Overwrite only the partitions present in ``rows``, which must not be read from this table."""
        if not self.spec.partitions:
            raise ValueError(f"{self.spec.name} has no partitions to replace.")
        self.refuse_loose_rows()
        return self._write(
            rows, clustered, "overwrite", partitionOverwriteMode="dynamic"
        )

    def empty_partitions(self, partition_paths: Sequence[str]) -> None:
        """Truncate the given partitions, identified by their ``folder`` from :meth:`read_located`."""
        for partition_path in partition_paths:
            writer = self._no_rows(self.spec.stored_schema).write.option(
                "partitionOverwriteMode", "static"
            )
            writer.parquet(
                f"{self.path}/{unquote(partition_path)}",
                mode="overwrite",
                partitionBy=self.spec.folders,
            )

    def rewrite(
        self,
        rows: DataFrame,
        emptied: Sequence[str] | None = None,
        *,
        clustered: bool = False,
    ) -> None:
        """Perform a crash-safe overwrite with ``rows``, which may be read from this table.

        If ``emptied`` is given, only those partition paths and the partitions present in ``rows`` are replaced.
        The rows are first written to a sibling directory, and a commit plan is saved once that write completes.
        """
        self._pending._write(
            rows,
            clustered,
            "overwrite",
            partitionOverwriteMode="static",
            compression="zstd",
        )
        files.write_text_file(
            self.spark,
            self._plan,
            json.dumps({"emptied": emptied if self.spec.partitions else None}),
        )
        self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Apply the commit plan of a pending :meth:`rewrite`, if any. This operation is idempotent."""
        plan_json = files.read_text_file(self.spark, self._plan)
        if not plan_json.endswith("}"):
            return
        emptied = json.loads(plan_json)["emptied"]
        mode = "static" if emptied is None else "dynamic"
        self._write(
            self._pending.for_copying().read(),
            True,
            "overwrite",
            partitionOverwriteMode=mode,
        )
        self.empty_partitions(emptied or ())
        self._close_plan()
        self._pending.create()

    def last_retired_key(self) -> int:
        """Return the surrogate key high-water mark recorded when rows were last deleted, or 0."""
        if not files.exists(self.spark, self._retired_keys):
            return 0
        return (
            self.spark.read.schema("id bigint")
            .parquet(self._retired_keys)
            .select(F.max("id"))
            .first()[0]
            or 0
        )

    def retire_keys(self, last_key: int, *, reset: bool = False) -> None:
        """Prevent reuse of surrogate keys up to ``last_key``. ``reset`` discards earlier high-water marks."""
        if last_key or files.exists(self.spark, self._retired_keys):
            high_water_mark_df = self.spark.range(
                last_key, last_key + 1, numPartitions=1
            )
            high_water_mark_df.write.parquet(
                self._retired_keys, mode="overwrite" if reset else "append"
            )

    @property
    def _pending(self) -> Table:
        return Table(self.spark, f"{self.path.rstrip('/')}.pending/rows", self.spec)

    @property
    def _plan(self) -> str:
        return f"{self.path.rstrip('/')}.pending/plan.json"

    @property
    def _retired_keys(self) -> str:
        return f"{self.path.rstrip('/')}.retired_keys"

    def _close_plan(self) -> None:
        if files.read_text_file(self.spark, self._plan):
            files.write_text_file(self.spark, self._plan, "")

    def _has_loose_rows(self) -> bool:
        reader = self.spark.read.schema(StructType())
        return (
            self.has_loose_files()
            and not reader.parquet(f"{self.path}/*.parquet").isEmpty()
        )

    def _scan(self, scope: Scope | None) -> DataFrame:
        df = self.spark.read.schema(self.spec.stored_schema).parquet(self.path)
        for name, values in (scope or {}).items():
            df = df.filter(F.col(name).isin(list(values)))
        return df

    def _no_rows(self, schema: StructType) -> DataFrame:
        return self.spark.range(0, numPartitions=1).select().to(schema)

    def _write(
        self, rows: DataFrame, clustered: bool, mode: str, **options: str
    ) -> int:
        partition_columns = self.spec.folders
        partition_exprs = (
            f"{sql} AS {name}" for name, sql in self.spec.derived_partitions.items()
        )
        rows = conform_to_schema(rows, self.spec.schema).selectExpr(
            "*", *partition_exprs
        )
        if partition_columns and not clustered:
            rows = rows.hint("rebalance", *partition_columns)
        observation = Observation()
        writer = rows.observe(observation, F.expr("count(*) AS rows")).write
        writer.mode(mode).options(**options).partitionBy(*partition_columns).parquet(
            self.path
        )
        return observation.get["rows"]
