"""Idempotent key-based writes to Parquet tables: insert-if-missing, upsert and delete.

Input rows must have unique, non-null natural keys. A ``scope`` lists the partitions that those rows belong to,
so that the table's other partitions can be pruned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmart.operators.lookups import Lookup
from trendmart.operators.numbering import assign_row_numbers
from trendmart.runtime import materialize_with_metrics, run_concurrently
from trendmart.sources.table import Scope, Table


def insert_missing(
    table: Table, candidates: DataFrame, scope: Scope | None = None
) -> int:
    """Append the candidates whose natural key is not in the table, and return the number inserted.

    Existing rows are never modified, and no file is written if there is nothing to insert.
    """
    if table.spec.is_bulk:
        return table.append(find_missing_rows(table, candidates, scope))
    return insert_returning(table, candidates, scope)[1]


def insert_returning(
    table: Table, candidates: DataFrame, scope: Scope | None = None
) -> tuple[DataFrame, int]:
    """Like :func:`insert_missing`, but also return the inserted rows, including any extra input columns."""
    new_rows, count = prepare_new_rows(table, candidates, scope)
    if count:
        # Rows with surrogate keys are already range-partitioned by that key, matching the table's partitioning.
        table.append(new_rows, clustered=table.spec.surrogate is not None)
    return new_rows, count


def upsert(table: Table, df: DataFrame) -> int:
    """Upsert ``df`` into the table by natural key, and return the number of rows upserted.

    Only the partitions that the input rows belong to are rewritten, so an update must not move a row to
    another partition.
    """
    spec = table.spec
    df, metrics = materialize_with_metrics(
        df.select(*spec.schema.names), rows=F.count("*"), **table.scope_of()
    )
    count = metrics.pop("rows")
    if count:
        unchanged = table.read_for_matching(metrics).join(
            df.select(*spec.key), list(spec.key), "left_anti"
        )
        table.rewrite(unchanged.unionByName(df), emptied=[])
    return count


def delete_rows(table: Table, values: DataFrame, scope: Scope | None = None) -> int:
    """Delete the rows that match a row of ``values`` on all of its columns, and return the number deleted.

    Only affected partitions are rewritten. Their remaining rows are neither shuffled nor sorted, unless ``values``
    is too large to broadcast. Surrogate keys of deleted rows are never reused.
    """
    spec, join_key = table.spec, values.columns
    deletes = Lookup.pin(values.distinct().withColumn("doomed", F.lit(True)))
    if not deletes.size:
        return 0
    read_scope = {
        name: selected
        for name, selected in (scope or {}).items()
        if name in spec.folders
    }
    flagged = deletes.attach_to(
        table.read_located(read_scope), join_key, spread_by=spec.key, how="left"
    )
    counts = flagged.groupBy("folder", *spec.folders).agg(
        F.count("doomed").alias("gone"), F.count("*").alias("stored")
    )
    affected = counts.filter("gone > 0").collect()
    if affected:
        if spec.surrogate:
            table.retire_keys(_max_surrogate_key(table))
        rewrite_scope = {
            name: {part[name] for part in affected if part.gone < part.stored}
            for name in spec.folders
        }
        remaining = deletes.attach_to(
            table.for_copying().read(rewrite_scope),
            join_key,
            spread_by=spec.key,
            how="left_anti",
        )
        emptied_folders = [part.folder for part in affected if part.gone == part.stored]
        table.rewrite(remaining, emptied_folders, clustered=deletes.is_small)
    return sum(part.gone for part in affected)


def find_missing_rows(
    table: Table, candidates: DataFrame, scope: Scope | None = None
) -> DataFrame:
    """Return the candidates whose natural key is not in the table."""
    return candidates.join(
        table.read_for_matching(scope), list(table.spec.key), "left_anti"
    )


def prepare_new_rows(
    table: Table, candidates: DataFrame, scope: Scope | None = None
) -> tuple[DataFrame, int]:
    """Materialize the result of :func:`find_missing_rows` and return it with its row count.

    If the table has a surrogate key, new values continue from the highest ever stored. They are assigned in
    natural key order, so the assignment is deterministic.
    """
    missing = find_missing_rows(table, candidates, scope)
    surrogate = table.spec.surrogate
    if surrogate is None:
        new_rows, metrics = materialize_with_metrics(missing, rows=F.count("*"))
        return new_rows, metrics["rows"]
    (new_rows, count), max_key = run_concurrently(
        table.spark,
        lambda: assign_row_numbers(missing, table.spec.key, surrogate),
        lambda: _max_surrogate_key(table),
    )
    return new_rows.withColumn(surrogate, F.col(surrogate) + max_key), count


def _max_surrogate_key(table: Table) -> int:
    (max_stored_key,) = table.read().select(F.max(table.spec.surrogate)).first()
    return max(max_stored_key or 0, table.last_retired_key())
