"""Schemas, keys and partitioning for the staging area and the star schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


@dataclass(frozen=True)
class Partition:
    """A partition column, either taken from the table or derived from its columns by a SQL expression."""

    name: str
    data_type: DataType
    expression: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, natural ``key``, optional surrogate key and partitioning."""

    name: str
    schema: StructType
    key: tuple[str, ...]
    surrogate: str | None = None
    partitions: tuple[Partition, ...] = ()

    @property
    def is_bulk(self) -> bool:
        """Whether the table grows with the number of trending records, as the fact table does and dimensions do not."""
        return bool(self.partitions) and self.surrogate is None

    @property
    def folders(self) -> list[str]:
        """The partition column names, outermost first."""
        return [partition.name for partition in self.partitions]

    @property
    def derived_partitions(self) -> dict[str, str]:
        """The derived partition columns, mapped to their SQL expressions."""
        return {
            partition.name: partition.expression
            for partition in self.partitions
            if partition.expression
        }

    @property
    def stored_schema(self) -> StructType:
        """The table schema with the derived partition columns appended."""
        derived_fields = {
            partition.name: partition.data_type
            for partition in self.partitions
            if partition.expression
        }
        return build_schema(self.schema, **derived_fields)


COUNT_COLUMNS = ("views", "likes", "dislikes", "comment_count")
FLAG_COLUMNS = ("comments_disabled", "ratings_disabled", "video_error_or_removed")
VIDEO_TEXT_COLUMNS = ("title", "tags", "description")

# The columns of a country's trending list file, in their usual order.
LIST_RECORD_SCHEMA = build_schema(
    video_id=STRING,
    trending_date=STRING,
    title=STRING,
    channel_title=STRING,
    category_id=BIGINT,
    publish_time=STRING,
    tags=STRING,
    **dict.fromkeys(COUNT_COLUMNS, BIGINT),
    thumbnail_link=STRING,
    **dict.fromkeys(FLAG_COLUMNS, BOOLEAN),
    description=STRING,
)

# A staged file consists of all rows delivered for one country in one run.
STAGED_FILE_KEY = ("run_date", "country_code")

# Unique key and sort order of staged rows. ``file_name`` is the row's source file and may be null;
# ``row_id`` orders the rows within that file.
ARRIVAL_ORDER = (*STAGED_FILE_KEY, "file_name", "row_id")

RUN_PARTITION = Partition("run_date", DATE)

# Loads and corrections affect a few recent months, so they read and rewrite only those partitions.
MONTH_PARTITION = Partition("trending_month", DATE, "trunc(trending_date, 'month')")

# Surrogate keys are assigned in ascending order, so recent videos, which receive the updates, fall into a few
# key blocks. The modulus caps the number of partitions however sparse the keys are.
KEY_BLOCK_BITS = 24
KEY_BLOCK_PARTITION = Partition(
    "key_block", BIGINT, f"pmod(shiftright(video_sk, {KEY_BLOCK_BITS}), 1000)"
)

STAGED_ROWS = TableSpec(
    "staged_rows",
    build_schema(
        build_schema(row_id=BIGINT, run_date=DATE, country_code=STRING),
        LIST_RECORD_SCHEMA,
        category_name=STRING,
        file_name=STRING,
    ),
    key=ARRIVAL_ORDER,
    partitions=(RUN_PARTITION, Partition("country_code", STRING)),
)

DIM_CHANNEL = TableSpec(
    "dim_channel",
    build_schema(
        channel_id=BIGINT, channel_title=STRING, channel_update_timestamp=TIMESTAMP
    ),
    key=("channel_title",),
    surrogate="channel_id",
)

DIM_CATEGORY = TableSpec(
    "dim_category",
    build_schema(category_id=BIGINT, category_name=STRING),
    key=("category_id",),
)

DIM_VIDEO = TableSpec(
    "dim_video",
    build_schema(
        video_sk=BIGINT,
        video_id=STRING,
        title=STRING,
        publish_time=TIMESTAMP,
        tags=STRING,
        thumbnail_link=STRING,
        description=STRING,
        **dict.fromkeys(FLAG_COLUMNS, BOOLEAN),
        channel_id=BIGINT,
        category_id=BIGINT,
    ),
    key=("video_id",),
    surrogate="video_sk",
    partitions=(KEY_BLOCK_PARTITION,),
)

DIM_TIME = TableSpec(
    "dim_time",
    build_schema(
        trending_date=DATE, day_of_week=STRING, month=STRING, quarter=STRING, year=INT
    ),
    key=("trending_date",),
)

FACT_VIEWS = TableSpec(
    "fact_views",
    build_schema(
        video_sk=BIGINT,
        trending_date=DATE,
        **dict.fromkeys(COUNT_COLUMNS, BIGINT),
        country_code=STRING,
    ),
    key=("video_sk", "trending_date"),
    partitions=(MONTH_PARTITION,),
)

# Alternative fact key that keeps one row per country when a video trends in several countries on the same day.
FACT_KEY_WITH_COUNTRY = (*FACT_VIEWS.key, "country_code")

DIMENSIONS = (DIM_CHANNEL, DIM_CATEGORY, DIM_VIDEO, DIM_TIME)
STAR_SCHEMA_TABLES = (*DIMENSIONS, FACT_VIEWS)

# Each entry records a run's intent to insert the row with the given key into ``table_name``.
LOAD_JOURNAL_SCHEMA = build_schema(
    run_date=DATE,
    table_name=STRING,
    channel_id=BIGINT,
    category_id=BIGINT,
    video_sk=BIGINT,
    trending_date=DATE,
)
