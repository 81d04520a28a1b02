"""Unique-key and foreign-key checks for tables whose storage enforces neither."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key has at most one column of each of these types.
_KEY_TYPES = ("bigint", "date", "string")


@dataclass(frozen=True)
class KeyConstraint:
    """A unique key on ``columns`` of ``rows`` or, if ``parent`` is set, a foreign key to its same-named columns."""

    name: str
    rows: DataFrame
    columns: Sequence[str]
    parent: DataFrame | None = None

    def checked_rows(self) -> DataFrame:
        """Return the rows the constraint applies to: those with no null key columns."""
        return self.rows.dropna(subset=list(self.columns))

    def violating_keys(self) -> DataFrame:
        """Return the ``rule``, each violating ``key`` as a string, and its ``violations`` (duplicate or orphan count).

        Rows are pre-aggregated by key, so only counts are shuffled for a hot key.
        """
        counts = self.checked_rows().groupBy(*self.columns).count()
        if self.parent is None:
            invalid_keys = counts.filter("count > 1")
            violations_expr = "count - 1"
        else:
            invalid_keys = counts.join(self.parent, list(self.columns), "left_anti")
            violations_expr = "count"
        key_sql = ", ".join(f"string({name})" for name in self.columns)
        return invalid_keys.selectExpr(
            f"'{self.name}' AS rule",
            f"concat_ws('|', {key_sql}) AS key",
            f"{violations_expr} AS violations",
        )


def count_violations(rules: Sequence[KeyConstraint]) -> dict[str, int]:
    """Count the violations of each rule, using one scan per table and a single shared shuffle.

    Each row emits its keys tagged as unique or foreign, and both kinds are counted in one aggregation. The parent
    of a foreign key must therefore have a unique constraint on the same columns in ``rules``.
    """
    structs_by_df, agg_exprs = defaultdict(list), []
    for rule in rules:
        domain, is_unique, dtypes = (
            ",".join(rule.columns),
            rule.parent is None,
            dict(rule.rows.dtypes),
        )
        column_by_type = {dtypes[name]: name for name in rule.columns}
        if len(column_by_type.keys() & set(_KEY_TYPES)) < len(rule.columns):
            raise ValueError(
                f"The columns of {rule.name} need different types among {_KEY_TYPES}."
            )
        key_sql = ", ".join(
            f"CAST({column_by_type.get(dtype, 'NULL')} AS {dtype}) AS key_{dtype}"
            for dtype in _KEY_TYPES
        )
        not_null_expr = " AND ".join(f"{name} IS NOT NULL" for name in rule.columns)
        fields = f"hash('{domain}') AS domain, {key_sql}, {is_unique} AS owns, {not_null_expr} AS applies"
        structs_by_df[rule.rows].append(f"struct({fields})")
        violations_expr = (
            "greatest(owners - 1, 0)" if is_unique else "if(owners = 0, referrers, 0)"
        )
        agg_exprs.append(
            f"zeroifnull(sum({violations_expr}) FILTER (WHERE domain = hash('{domain}'))) AS {rule.name}"
        )
    key_dfs = (
        df.selectExpr(f"inline(array({', '.join(structs)}))")
        for df, structs in structs_by_df.items()
    )
    grouped = (
        reduce(DataFrame.union, key_dfs)
        .filter("applies")
        .groupBy("domain", *(f"key_{dtype}" for dtype in _KEY_TYPES))
    )
    key_counts = grouped.agg(
        F.count_if("owns").alias("owners"),
        F.count_if(~F.col("owns")).alias("referrers"),
    )
    return key_counts.selectExpr(*agg_exprs).first().asDict()
