"""Pre-aggregate staged rows in a single scan for the channel, category and time dimensions and the load metrics."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmart.runtime import materialize_with_metrics
from trendmart.schemas import (
    DIM_CATEGORY,
    DIM_CHANNEL,
    DIM_TIME,
    DIMENSIONS,
    STAGED_FILE_KEY,
    TableSpec,
)

# A category keeps the first name seen, so its groups retain the source file and minimum row_id. A null row_id sorts
# first but is ignored by min(), so those rows are grouped separately.
_GROUPING_SETS = {
    DIM_CHANNEL: ["channel_title"],
    DIM_CATEGORY: [
        "category_id",
        "category_name",
        *STAGED_FILE_KEY,
        "file_name",
        "is_unnumbered",
    ],
    DIM_TIME: ["trending_date"],
}


@dataclass(frozen=True)
class StagingProfile:
    """Materialized grouping-set aggregates of a staged batch, with ``raw`` as the input row count.

    Each row of ``groups`` holds the group's row count (``rows``) and minimum ``row_id``. Columns from other
    grouping sets are null, so a consumer that filters out null keys sees only its own groups.
    """

    groups: DataFrame
    raw: int

    @classmethod
    def of(
        cls,
        staged: DataFrame,
        extra_grouping: Sequence[str],
        dimensions: Collection[TableSpec] = DIMENSIONS,
    ) -> StagingProfile:
        """Aggregate by the grouping sets for ``dimensions`` and by the ``extra_grouping`` columns in a single scan.

        Rows from a file validation scan are also grouped by ``uri``, and their ``digest`` is retained.
        """
        grouping_sets = [
            *(
                columns
                for spec, columns in _GROUPING_SETS.items()
                if spec in dimensions
            ),
            list(extra_grouping),
        ]
        aggregations = [F.count("*").alias("rows"), F.min("row_id").alias("row_id")]
        if "digest" in staged.columns:
            grouping_sets.append(["uri"])
            aggregations.append(F.max("digest").alias("digest"))
        grouped = staged.withColumn("is_unnumbered", F.isnull("row_id")).groupingSets(
            grouping_sets, *chain(*grouping_sets)
        )
        groups, metrics = materialize_with_metrics(
            grouped.agg(*aggregations), rows=F.zeroifnull(F.sum("rows"))
        )
        return cls(groups, metrics["rows"] // len(grouping_sets))

    def union(self, other: StagingProfile) -> StagingProfile:
        """Combine two profiles without re-aggregating. A key present in both has two groups."""
        return StagingProfile(
            self.groups.unionByName(other.groups, allowMissingColumns=True),
            self.raw + other.raw,
        )

    @property
    def by_staged_file(self) -> DataFrame:
        """Groups whose ``rows`` sum to each staged file's row count. Requires the category grouping set."""
        return self.groups.filter("is_unnumbered IS NOT NULL").select(
            *STAGED_FILE_KEY, "rows"
        )

    @property
    def by_uri(self) -> DataFrame:
        """The number of ``rows`` that the validation scan read from each ``uri``."""
        return self.groups.filter("uri IS NOT NULL").select("uri", "rows")

    @property
    def by_dimension(self) -> dict[TableSpec, DataFrame]:
        """The pre-aggregated rows used instead of the staged rows to insert channels, categories and dates."""
        return dict.fromkeys(_GROUPING_SETS, self.groups)
