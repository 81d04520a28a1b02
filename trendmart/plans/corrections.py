"""The two jobs that update existing rows, for when the latest record should take precedence over the first.

Both write only if something has changed, and then rewrite only the affected partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendmart.operators.keyed import prepare_new_rows, upsert
from trendmart.operators.picking import last_per_key
from trendmart.plans.dimensions import (
    VIDEO_ATTRIBUTES,
    to_video_rows,
    insert_dimensions,
    filter_known_categories,
)
from trendmart.runtime import pin, materialize_with_metrics, run_concurrently
from trendmart.schemas import (
    ARRIVAL_ORDER,
    COUNT_COLUMNS,
    DIM_CHANNEL,
    DIM_VIDEO,
    FACT_KEY_WITH_COUNTRY,
    FLAG_COLUMNS,
)
from trendmart.sources.staging import StagingArea, filter_fact_rows
from trendmart.sources.warehouse import Warehouse
from trendmart.sources.writers import exclusive

# Attributes that a video's owner can edit after publishing it.
EDITABLE_ATTRIBUTES = ("title", "tags", "category_id", *FLAG_COLUMNS)


@exclusive
def merge_latest_attributes(
    staging: StagingArea, warehouse: Warehouse, *, loaded_at: dt.datetime | None = None
) -> int:
    """Upsert the latest editable video attributes, and return the number of videos updated or inserted.

    Uses each video's latest row with a known category. Nulls in that row do not overwrite stored values. Missing
    videos are inserted from that row, after any missing channels; existing videos keep their keys.
    """
    staged = staging.read()
    eligible = filter_known_categories(staged, warehouse.categories.read()).filter(
        "video_id IS NOT NULL"
    )
    latest, _ = run_concurrently(
        staging.spark,
        lambda: pin(
            last_per_key(eligible, DIM_VIDEO.key, ARRIVAL_ORDER, VIDEO_ATTRIBUTES)
        ),
        lambda: insert_dimensions(staged, warehouse, [DIM_CHANNEL], loaded_at),
    )
    merged_cols = {
        name: F.coalesce(f"edit.{name}", name) for name in EDITABLE_ATTRIBUTES
    }
    updates = (
        warehouse.videos.read()
        .join(
            latest.select("video_id", F.struct(*EDITABLE_ATTRIBUTES).alias("edit")),
            "video_id",
        )
        .filter(any_column_differs(merged_cols))
        .withColumns(merged_cols)
        .drop("edit")
    )
    inserts, _ = prepare_new_rows(
        warehouse.videos, to_video_rows(latest, warehouse.channels.read())
    )
    return upsert(warehouse.videos, updates.unionByName(inserts.drop("channel_title")))


@exclusive
def restate_facts(staging: StagingArea, warehouse: Warehouse) -> int:
    """Update fact counts from the latest row per video, day and country, and return the number of facts changed.

    Rows with null views are ignored; the selected row overwrites all four counts. No facts are inserted or deleted.
    """
    key = ["video_id", "trending_date", "country_code"]
    revisions, scope = materialize_with_metrics(
        last_per_key(
            filter_fact_rows(staging.read()), key, ARRIVAL_ORDER, COUNT_COLUMNS
        )
        .join(warehouse.video_keys(), "video_id")
        .select(*FACT_KEY_WITH_COUNTRY, F.struct(*COUNT_COLUMNS).alias("revision")),
        **warehouse.facts.scope_of(),
    )
    revised_cols = {name: F.col(f"revision.{name}") for name in COUNT_COLUMNS}
    facts = warehouse.facts.read_for_matching(scope).join(
        revisions, list(FACT_KEY_WITH_COUNTRY)
    )
    return upsert(
        warehouse.facts,
        facts.filter(any_column_differs(revised_cols)).withColumns(revised_cols),
    )


def any_column_differs(values: dict[str, Column]) -> Column:
    """Return a null-safe predicate that is true if any named column differs from its entry in ``values``."""
    return F.struct(*values) != F.struct(
        *(value.alias(name) for name, value in values.items())
    )
