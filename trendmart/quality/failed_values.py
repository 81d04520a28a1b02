"""Track staged values that fail conversion to their warehouse type and become null, and their effect on the load."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmart.functions.dates import parse_day, parse_instant
from trendmart.operators.keyed import insert_missing
from trendmart.operators.lookups import Lookup
from trendmart.operators.picking import first_per_key
from trendmart.plans.dimensions import (
    categories_after_load,
    filter_known_categories,
    videos_after_load,
)
from trendmart.plans.facts import find_missing_facts, deduplicate_facts
from trendmart.plans.outline import StagingProfile
from trendmart.runtime import pin
from trendmart.schemas import (
    ARRIVAL_ORDER,
    BIGINT,
    COUNT_COLUMNS,
    DATE,
    DIM_CATEGORY,
    STRING,
    TableSpec,
    build_schema,
)
from trendmart.sources.warehouse import Warehouse

FAILED_VALUES = TableSpec(
    "failed_values",
    build_schema(
        row_id=BIGINT,
        column_name=STRING,
        run_date=DATE,
        country_code=STRING,
        raw_value=STRING,
        effect=STRING,
        file_name=STRING,
    ),
    key=(*ARRIVAL_ORDER, "column_name"),
)

# Parsers for the columns that are staged as strings and only converted at load time.
LOAD_PARSERS = {"trending_date": parse_day, "publish_time": parse_instant}

_REQUIRED_FACT_COLUMNS = ("trending_date", "views")
_OPTIONAL_FACT_COLUMNS = ("likes", "dislikes", "comment_count")
_EFFECT_INPUT_COLUMNS = (
    *ARRIVAL_ORDER,
    "video_id",
    "category_id",
    *COUNT_COLUMNS,
    *LOAD_PARSERS,
    "misfits",
)
_HAS_FAILURES = "failed_columns != ''"


def outline_with_failures(
    staged: DataFrame, dimensions: Collection[TableSpec], by_video: bool = False
) -> StagingProfile:
    """Build the staging profile for ``dimensions``, with row counts also grouped by the columns that fail conversion.

    With ``by_video``, the rows that have a failure are counted per ``video_hash``.
    """
    rows = _with_failed_columns(staged)
    if not by_video:
        return StagingProfile.of(rows, ["failed_columns"], dimensions)
    rows = rows.withColumn("video_hash", F.when(F.expr(_HAS_FAILURES), _video_hash()))
    return StagingProfile.of(rows, ["failed_columns", "video_hash"], dimensions)


def count_failed_values(
    staged: DataFrame, profile: StagingProfile | None = None
) -> dict[str, int]:
    """Count the failed values in each column that has any.

    Pass a ``profile`` from :func:`outline_with_failures` to avoid scanning ``staged``.
    """
    groups = (
        _with_failed_columns(staged).withColumn("rows", F.lit(1))
        if profile is None
        else profile.groups
    )
    failures = groups.filter(_HAS_FAILURES).withColumn(
        "column_name", F.explode(F.split("failed_columns", ","))
    )
    return dict(sorted(failures.groupBy("column_name").sum("rows").collect()))


def record_failed_values(
    staged: DataFrame, warehouse: Warehouse, profile: StagingProfile | None = None
) -> None:
    """Insert each failed value and its row key into the side table ``failed_values``. Call before loading ``staged``.

    Its ``effect`` is ``no_fact`` for a trending date or views, ``stored_null`` if its row is the source of the new
    fact or video containing that column, and otherwise ``unused``. Rerunning a load keeps the original effects.

    This takes a single scan given a ``profile`` from :func:`outline_with_failures` that covers the category
    dimension and was built with ``by_video``.
    """
    profile = profile or outline_with_failures(staged, [DIM_CATEGORY], by_video=True)
    affected = pin(_filter_affected_videos(staged, profile)).withColumn(
        "row", F.struct(*ARRIVAL_ORDER)
    )
    failures = affected.select("row", _explode_failures(affected))
    categories = categories_after_load(profile.groups, warehouse)
    column_name = F.col("column_name")
    effect = F.when(column_name.isin(*_REQUIRED_FACT_COLUMNS), "no_fact").when(
        F.col("supplies"), "stored_null"
    )
    classified = (
        failures.withColumn("is_fact", column_name.isin(*_OPTIONAL_FACT_COLUMNS))
        .join(
            _find_source_rows(
                affected.filter("video_id IS NOT NULL"), categories, warehouse
            ),
            ["row", "is_fact"],
            "left",
        )
        .select(
            "row.*",
            "column_name",
            "raw_value",
            effect.otherwise("unused").alias("effect"),
        )
    )
    insert_missing(
        warehouse.side_table(FAILED_VALUES).create_if_missing(),
        classified.fillna({"file_name": ""}),
    )


def _video_hash() -> Column:
    """Hash ``video_id`` into a non-null join key, so that rows with a null id also match."""
    return F.xxhash64("video_id")


def _filter_affected_videos(staged: DataFrame, profile: StagingProfile) -> DataFrame:
    """Return all rows of the videos that have a failed value in any row, without the long text columns."""
    videos = Lookup.pin(
        profile.groups.filter(_HAS_FAILURES).select("video_hash").distinct()
    )
    columns = [name for name in staged.columns if name in _EFFECT_INPUT_COLUMNS]
    rows = staged.select(*columns, _video_hash().alias("video_hash"))
    return videos.attach_to(rows, ["video_hash"], ARRIVAL_ORDER, "left_semi").drop(
        "video_hash"
    )


def _with_failed_columns(staged: DataFrame) -> DataFrame:
    """Add ``failed_columns``, a comma-separated list of the columns that fail conversion.

    This avoids building the map in :func:`_explode_failures`, which Spark can only evaluate in interpreted mode.
    """
    names = [
        F.when(text.isNotNull(), name)
        for name, text in zip(LOAD_PARSERS, _unparsed_texts())
    ]
    if "misfits" in staged.columns:
        names.append(F.map_keys("misfits"))
    return staged.withColumn("failed_columns", F.concat_ws(",", *names))


def _unparsed_texts() -> list[Column]:
    return [
        F.when(parse(F.col(name)).isNull(), F.col(name))
        for name, parse in LOAD_PARSERS.items()
    ]


def _explode_failures(staged: DataFrame) -> Column:
    unparsed = F.map_from_arrays(F.lit(list(LOAD_PARSERS)), F.array(*_unparsed_texts()))
    failures = F.map_filter(unparsed, lambda _, text: text.isNotNull())
    if "misfits" in staged.columns:
        failures = F.map_concat(failures, "misfits")
    return F.explode(failures).alias("column_name", "raw_value")


def _find_source_rows(
    staged: DataFrame, categories: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Return the source ``row`` of each fact or, where ``is_fact`` is false, each video that a load would insert."""
    first_valid_rows = first_per_key(
        filter_known_categories(staged, categories),
        ["video_id"],
        ARRIVAL_ORDER,
        ["row"],
    )
    videos = first_valid_rows.join(warehouse.video_keys(), "video_id", "left_anti")
    deduplicated = deduplicate_facts(staged, warehouse, carry=["row"])
    loadable = deduplicated.complete.join(
        videos_after_load(staged, warehouse, categories), "video_id"
    )
    new_video_facts = loadable.filter("video_sk IS NULL")
    stored_video_facts = loadable.filter("video_sk IS NOT NULL")
    facts = find_missing_facts(
        warehouse, stored_video_facts, deduplicated.scope
    ).unionByName(new_video_facts)
    source_rows = facts.select("row", F.lit(True).alias("is_fact")).union(
        videos.select("row", F.lit(False))
    )
    return source_rows.withColumn("supplies", F.lit(True))
