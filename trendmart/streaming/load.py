"""Streaming load: read only newly published files and hold rows in a backlog until their parent row arrives."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmart.operators.keyed import find_missing_rows, delete_rows
from trendmart.operators.lookups import Lookup
from trendmart.plans.dimensions import insert_dimensions
from trendmart.plans.facts import (
    DeduplicatedFacts,
    find_missing_facts,
    deduplicate_facts,
)
from trendmart.plans.intake import ingest_readable_files
from trendmart.plans.outline import StagingProfile
from trendmart.runtime import pin, run_concurrently
from trendmart.schemas import (
    ARRIVAL_ORDER,
    BIGINT,
    DATE,
    STAGED_FILE_KEY,
    STAGED_ROWS,
    STRING,
    Partition,
    TableSpec,
    build_schema,
)
from trendmart.sources.mixed_files import find_empty_files
from trendmart.sources.staging import StagingArea, filter_named_category_rows
from trendmart.sources.table import Scope
from trendmart.sources.warehouse import Warehouse
from trendmart.sources.writers import exclusive
from trendmart.streaming.drain import run_available_now

log = logging.getLogger(__name__)

_CATEGORY_BUCKETS = 1000

# Rows are written once and partitioned by category, so resolving a category reads and deletes only its own rows.
BACKLOG = TableSpec(
    "stream_backlog",
    build_schema(STAGED_ROWS.schema, batch_id=BIGINT),
    key=ARRIVAL_ORDER,
    partitions=(
        Partition(
            "category_block",
            BIGINT,
            f"pmod(zeroifnull(category_id), {_CATEGORY_BUCKETS})",
        ),
    ),
)

# Statistics per batch and staged file: rows read and facts loaded, including facts from backlog rows.
STREAMED_FILES = TableSpec(
    "streamed_files",
    build_schema(
        batch_id=BIGINT,
        run_date=DATE,
        country_code=STRING,
        rows_read=BIGINT,
        facts=BIGINT,
        views_sum=BIGINT,
    ),
    key=("batch_id", *STAGED_FILE_KEY),
)

# A backlog row takes precedence over all rows from later batches, including those from redelivered files.
_PRECEDENCE_COLUMNS = ("batch_id", *ARRIVAL_ORDER)


@exclusive
def stream_load(staging: StagingArea, warehouse: Warehouse, progress: str) -> None:
    """Load the staged files that are new since the checkpoint in ``progress``.

    If complete runs arrive in ascending order, the facts match a single batch load of those runs. Files may use a
    flat layout and have different column types. Unreadable files are recorded in ``quarantined_files`` without
    failing the load; deliver a valid copy under a new name. Zero-byte files never appear in a micro-batch, so they
    are recorded after the stream has caught up. Per-file load statistics are written to ``streamed_files``.
    """

    def handle_batch(uris: DataFrame, batch_id: int) -> None:
        ingest_result = ingest_readable_files(
            staging, warehouse, uris, _outline_with_videos
        )
        load_batch(warehouse, ingest_result.staged, batch_id, ingest_result.outline)

    _, (empty_files, has_empty_files) = run_concurrently(
        warehouse.spark,
        lambda: run_available_now(staging.stream_uris(), progress, handle_batch),
        lambda: find_empty_files(staging),
    )
    if has_empty_files:
        ingest_readable_files(staging, warehouse, empty_files)


def load_batch(
    warehouse: Warehouse,
    batch_df: DataFrame,
    batch_id: int,
    profile: StagingProfile | None = None,
) -> None:
    """Load a micro-batch and the backlog rows it resolves, and append its unmatched rows to the backlog.

    Steps that need only keys or counts use the batch's ``profile``, which is computed in one scan if not provided.
    """
    backlog = warehouse.side_table(BACKLOG).create_if_missing()
    batch_df = batch_df.select(
        *STAGED_ROWS.schema.names, F.lit(batch_id).cast("bigint").alias("batch_id")
    )
    profile = profile or _outline_with_videos(batch_df)
    category_scope = _known_category_scope(profile.groups, warehouse)
    resolved_rows = backlog.read(category_scope)
    no_resolved_rows = resolved_rows.isEmpty()
    combined_rows = batch_df if no_resolved_rows else batch_df.union(resolved_rows)
    combined_profile = (
        profile
        if no_resolved_rows
        else profile.union(_outline_with_videos(resolved_rows))
    )

    def deduplicate_with_backlog() -> DeduplicatedFacts:
        video_lookup = Lookup.pin(combined_profile.groups.select("video_id").dropna())
        backlog_rows = video_lookup.attach_to(
            backlog.read(), ["video_id"], spread_by=ARRIVAL_ORDER, how="left_semi"
        )
        return deduplicate_facts(
            batch_df.unionByName(backlog_rows),
            warehouse,
            STAGED_FILE_KEY,
            _PRECEDENCE_COLUMNS,
        )

    dimension_counts, deduplicated = run_concurrently(
        warehouse.spark,
        lambda: insert_dimensions(
            combined_rows,
            warehouse,
            order=_PRECEDENCE_COLUMNS,
            reduced=combined_profile.by_dimension,
        ),
        deduplicate_with_backlog,
    )

    def append_new_facts() -> int:
        new_facts = pin(
            find_missing_facts(
                warehouse, deduplicated.as_facts(warehouse), deduplicated.scope
            )
        )
        _record_file_stats(warehouse, profile, new_facts, batch_id)
        return warehouse.facts.append(new_facts)

    fact_count, pending_count = run_concurrently(
        warehouse.spark,
        append_new_facts,
        lambda: backlog.append(_filter_unmatched_video_rows(batch_df, warehouse)),
    )
    if not no_resolved_rows:
        delete_rows(backlog, resolved_rows.select("category_id"), category_scope)
    log.info(
        "Loaded batch %d into %s: %s, %s; %d more rows wait",
        batch_id,
        warehouse.root,
        dimension_counts,
        fact_count,
        pending_count,
    )


def get_pending_rows(warehouse: Warehouse) -> DataFrame:
    """Return the backlog rows whose video has not yet appeared with a known category."""
    backlog_rows = (
        warehouse.side_table(BACKLOG).create_if_missing().read().drop("batch_id")
    )
    return _filter_unmatched_video_rows(backlog_rows, warehouse).dropDuplicates(
        list(ARRIVAL_ORDER)
    )


def _outline_with_videos(rows: DataFrame) -> StagingProfile:
    return StagingProfile.of(rows, ["video_id"])


def _record_file_stats(
    warehouse: Warehouse, profile: StagingProfile, facts: DataFrame, batch_id: int
) -> None:
    """Record per-file statistics. Call before writing facts so a replay, which skips them, keeps the original counts."""
    read_stats = profile.by_staged_file.selectExpr(
        *STAGED_FILE_KEY, "rows AS rows_read", "0 AS facts", "0 AS views_sum"
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in ("rows_read", "facts", "views_sum")
    )
    file_stats = (
        read_stats.union(facts.selectExpr(*STAGED_FILE_KEY, "0", "1", "views"))
        .groupBy(*STAGED_FILE_KEY)
        .agg(*sum_exprs)
    )
    table = warehouse.side_table(STREAMED_FILES).create_if_missing()
    table.append(
        find_missing_rows(
            table,
            file_stats.withColumn("batch_id", F.lit(batch_id)),
            {"batch_id": [batch_id]},
        )
    )


def _known_category_scope(batch_df: DataFrame, warehouse: Warehouse) -> Scope:
    known_categories = (
        warehouse.categories.read()
        .select("category_id")
        .union(filter_named_category_rows(batch_df).select("category_id"))
    )
    category_ids = [
        category_id for (category_id,) in known_categories.distinct().collect()
    ]
    return {
        "category_block": [
            category_id % _CATEGORY_BUCKETS for category_id in category_ids
        ],
        "category_id": category_ids,
    }


def _filter_unmatched_video_rows(rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return rows whose video is not loaded. A known category implies it is, so only the few other rows are checked."""
    uncategorised_rows = rows.filter("video_id IS NOT NULL").join(
        warehouse.categories.read(), "category_id", "left_anti"
    )
    return uncategorised_rows.join(
        warehouse.videos.read(), "video_id", "left_anti"
    ).select(*rows.columns)
