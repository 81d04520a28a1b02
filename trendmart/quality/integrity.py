"""Validate the warehouse's unique and foreign key constraints, which Parquet does not enforce."""

from __future__ import annotations

import logging
from functools import partial, reduce
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmart.operators.constraints import KeyConstraint, count_violations
from trendmart.runtime import materialize_with_metrics, run_concurrently
from trendmart.schemas import BIGINT, STRING, TableSpec, build_schema
from trendmart.sources.staging import StagingArea, parse_trending_date
from trendmart.sources.table import Scope, Table
from trendmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

VIOLATING_KEYS = TableSpec(
    "violating_keys",
    build_schema(rule=STRING, key=STRING, violations=BIGINT),
    key=("rule", "key"),
)


class IntegrityError(ValueError):
    """Raised when the warehouse violates key constraints. ``violations`` counts the offending rows per constraint."""

    def __init__(self, root: str, violations: dict[str, int]) -> None:
        super().__init__(f"The warehouse at {root} violates its keys: {violations}")
        self.violations = violations


def check_keys(
    warehouse: Warehouse, tolerate_violations: bool, fact_scope: Scope | None = None
) -> dict[str, int]:
    """Check for duplicate keys and orphaned rows, and return the violation count of each failed constraint.

    Violations raise :class:`IntegrityError`, or are logged if ``tolerate_violations`` is set.

    Archived facts are included. The date is part of the fact key, so a load can only introduce violations in the
    months of its ``fact_scope``.
    """
    counts = count_violations(warehouse_constraints(warehouse, fact_scope))
    violations = {name: count for name, count in counts.items() if count}
    if violations:
        error = IntegrityError(warehouse.root, violations)
        if not tolerate_violations:
            raise error
        log.warning("%s", error)
    return violations


def validate(warehouse: Warehouse) -> None:
    """Raise :class:`IntegrityError` if there are duplicate keys or orphaned rows anywhere in the warehouse."""
    check_keys(warehouse, tolerate_violations=False)


def audit(staging: StagingArea, warehouse: Warehouse, target: str) -> DataFrame:
    """Count the rows ``checked`` and the ``violations`` for each warehouse and staging constraint (``rule``).

    Violations are reported, not raised. Their keys are written to ``violating_keys`` in the folder ``target``.
    """

    def check_rule(rule: KeyConstraint) -> tuple[DataFrame, DataFrame]:
        keys, metrics = materialize_with_metrics(
            rule.violating_keys(), violations=F.zeroifnull(F.sum("violations"))
        )
        return keys, rule.checked_rows().select(
            F.lit(rule.name).alias("rule"),
            F.count("*").alias("checked"),
            F.lit(metrics["violations"]).cast("bigint").alias("violations"),
        )

    rules = warehouse_constraints(warehouse) + staging_constraints(
        staging.read(), warehouse
    )
    keys, totals = zip(
        *run_concurrently(
            warehouse.spark, *(partial(check_rule, rule) for rule in rules)
        )
    )
    Table.under(warehouse.spark, target, VIOLATING_KEYS).replace(
        reduce(DataFrame.union, keys)
    )
    return reduce(DataFrame.union, totals)


def warehouse_constraints(
    warehouse: Warehouse, fact_scope: Scope | None = None
) -> list[KeyConstraint]:
    """Return the primary, unique and foreign key constraints of the star schema."""
    channels = warehouse.channels.read()
    categories = warehouse.categories.read()
    videos = warehouse.videos.read()
    dates = warehouse.dates.read()
    facts = warehouse.all_facts(fact_scope)
    return [
        KeyConstraint("pk_channel", channels, ["channel_id"]),
        KeyConstraint("uq_channel", channels, ["channel_title"]),
        KeyConstraint("pk_category", categories, ["category_id"]),
        KeyConstraint("pk_video", videos, ["video_sk"]),
        KeyConstraint("uq_video", videos, ["video_id"]),
        KeyConstraint("pk_time", dates, ["trending_date"]),
        KeyConstraint("pk_fact", facts, warehouse.facts.spec.key),
        KeyConstraint("fk_channel", videos, ["channel_id"], parent=channels),
        KeyConstraint("fk_category", videos, ["category_id"], parent=categories),
        KeyConstraint("fk_video", facts, ["video_sk"], parent=videos),
        KeyConstraint("fk_time", facts, ["trending_date"], parent=dates),
    ]


def staging_constraints(staged: DataFrame, warehouse: Warehouse) -> list[KeyConstraint]:
    """Return the foreign key constraints that staged rows would have to meet if dimensions were not loaded first."""
    return [
        KeyConstraint(
            "staged_channel",
            staged,
            ["channel_title"],
            parent=warehouse.channels.read(),
        ),
        KeyConstraint(
            "staged_category",
            staged,
            ["category_id"],
            parent=warehouse.categories.read(),
        ),
        KeyConstraint(
            "staged_video", staged, ["video_id"], parent=warehouse.videos.read()
        ),
        KeyConstraint(
            "staged_time",
            parse_trending_date(staged),
            ["trending_date"],
            parent=warehouse.dates.read(),
        ),
    ]


def read_physical_schemas(warehouse: Warehouse) -> DataFrame:
    """Read each table's column names and types from its Parquet files, as external readers would see them."""
    spark = warehouse.spark

    def describe(table: Table) -> list[dict[str, object]]:
        dtypes = (
            spark.read.parquet(table.path).drop(*table.spec.derived_partitions).dtypes
        )
        return [
            {
                "table_name": table.spec.name,
                "column_name": name,
                "column_no": position,
                "data_type": data_type,
            }
            for position, (name, data_type) in enumerate(dtypes, start=1)
        ]

    schemas = run_concurrently(
        spark, *(partial(describe, table) for table in warehouse.tables.values())
    )
    columns = pa.Table.from_pylist(list(chain.from_iterable(schemas)))
    return spark.createDataFrame(
        columns,
        "table_name string, column_name string, column_no int, data_type string",
    )


def compare_rows(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Return one row with the row counts of two table snapshots and how many earlier rows ``changed`` or were deleted."""
    combined = earlier.withColumn("is_earlier", F.lit(True)).unionByName(
        later.withColumn("is_earlier", F.lit(False))
    )
    is_earlier = F.col("is_earlier")
    row_counts = combined.groupBy(*earlier.columns).agg(
        F.count_if(is_earlier).alias("earlier"), F.count_if(~is_earlier).alias("later")
    )
    row_counts = row_counts.withColumn(
        "changed", F.expr("greatest(earlier - later, 0)")
    )
    return row_counts.select(
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("earlier", "later", "changed")
        )
    )
