"""Completeness, timeliness and drift checks on staged deliveries before they are loaded."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmart.schemas import (
    BIGINT,
    LIST_RECORD_SCHEMA,
    STAGED_FILE_KEY,
    STAGED_ROWS,
    STRING,
)
from trendmart.sources.staging import filter_valid_trending_dates, parse_trending_date

# Runs are weekly, so a row is on time if its run date is at most this many days after its trending date.
ON_TIME_DAYS = 7

# Number of preceding files from the same country that form a staged file's baseline.
BASELINE_FILES = 4

# Maximum share of files that exceed the sampling error bound when their videos follow the baseline distribution.
FALSE_ALARM_RATE = 0.05

PROFILED_COLUMNS = ("country_code", *LIST_RECORD_SCHEMA.names, "category_name")


def list_gaps(staged: DataFrame) -> DataFrame:
    """Return the date ranges missing between each country's first and last trending list."""
    country_dates = (
        filter_valid_trending_dates(staged)
        .select("country_code", "trending_date")
        .distinct()
    )
    prev_date = F.lag("trending_date").over(
        Window.partitionBy("country_code").orderBy("trending_date")
    )
    gaps = country_dates.select(
        "country_code",
        F.date_add(prev_date, 1).alias("gap_start"),
        F.date_sub("trending_date", 1).alias("gap_end"),
    )
    return gaps.withColumn(
        "missing_days", F.datediff("gap_end", "gap_start") + 1
    ).filter("missing_days > 0")


def late_arrivals(staged: DataFrame, on_time_days: int = ON_TIME_DAYS) -> DataFrame:
    """Count the rows in each staged file that are ``undated``, dated ``ahead`` of the run, ``on_time`` or ``late``."""
    delays = parse_trending_date(staged).select(
        *STAGED_FILE_KEY, F.datediff("run_date", "trending_date").alias("delay")
    )
    delay = F.col("delay")
    return delays.groupBy(*STAGED_FILE_KEY).agg(
        F.count_if(delay.isNull()).alias("undated"),
        F.count_if(delay < 0).alias("ahead"),
        F.count_if(delay.between(0, on_time_days)).alias("on_time"),
        F.count_if(delay > on_time_days).alias("late"),
        F.max(delay).alias("max_delay"),
    )


def delivery_drift(
    staged: DataFrame,
    volume_factor: float = 2.0,
    unusable_rise: float = 0.1,
    max_category_shift: float = 0.1,
) -> DataFrame:
    """Compare each staged file with a baseline of its country's preceding files, and report drift in ``alerts``.

    ``volume``: the row count is above or below the baseline average by a factor of more than ``volume_factor``.
    ``unusable_rows``: the share of rows without id, date or views exceeds the baseline by more than ``unusable_rise``.
    ``category_mix``: the total variation distance between the category distributions of its videos and the pooled
    baseline exceeds ``chance_shift``, the sampling error bound for these sizes, by more than ``max_category_shift``.

    One scan counts the rows per file and category; all windows run over those counts.
    """
    rows = F.col("rows")
    videos = F.col("videos")
    pooled = F.col("pooled")
    by_run = Window.partitionBy("country_code").orderBy("run_date")
    by_file = Window.partitionBy(*STAGED_FILE_KEY)
    by_category = (
        Window.partitionBy("country_code", "category_id")
        .orderBy("file_no")
        .rangeBetween(-BASELINE_FILES, -1)
    )
    by_country = (
        Window.partitionBy("country_code")
        .orderBy("file_no")
        .rangeBetween(-BASELINE_FILES, -1)
    )
    share = videos / F.sum(videos).over(by_file)
    baseline_share = F.sum(videos).over(by_category) / pooled
    is_unusable = F.expr("video_id IS NULL OR trending_date IS NULL OR views IS NULL")
    video_count = F.count_distinct(F.struct("video_id")).alias("videos")
    file_stats = (
        parse_trending_date(staged)
        .groupBy(*STAGED_FILE_KEY, "category_id")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(is_unusable).alias("unusable"),
            video_count,
        )
        .withColumn("file_no", F.dense_rank().over(by_run))
        .withColumn("pooled", F.sum(videos).over(by_country))
        .withColumns(
            {
                "common": F.least(share, F.zeroifnull(baseline_share)),
                "spread": F.sqrt(share),
            }
        )
        .groupBy(*STAGED_FILE_KEY, pooled)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("rows", "unusable", "videos", "common", "spread")
            )
        )
    )
    # A bound on the expected distance between two samples, plus McDiarmid's bound on the deviation above it.
    error_bound = (
        F.col("spread") / 2 + math.sqrt(-math.log(FALSE_ALARM_RATE) / 2)
    ) * F.sqrt(1 / videos + 1 / pooled)
    baseline_window = by_run.rowsBetween(-BASELINE_FILES, -1)
    metrics = file_stats.select(
        *STAGED_FILE_KEY,
        rows.alias("row_count"),
        F.avg(rows).over(baseline_window).alias("usual_rows"),
        (F.col("unusable") / rows).alias("unusable_share"),
        (
            F.sum("unusable").over(baseline_window) / F.sum(rows).over(baseline_window)
        ).alias("usual_unusable_share"),
        F.when(pooled.isNotNull(), F.round(1 - F.col("common"), 9)).alias(
            "category_shift"
        ),
        error_bound.alias("chance_shift"),
    )
    alerts = {
        "volume": F.expr("greatest(row_count / usual_rows, usual_rows / row_count)")
        > volume_factor,
        "unusable_rows": F.expr("unusable_share - usual_unusable_share")
        > unusable_rise,
        "category_mix": F.expr("category_shift - chance_shift") > max_category_shift,
    }
    return metrics.withColumn(
        "alerts",
        F.concat_ws(",", *(F.when(cond, name) for name, cond in alerts.items())),
    )


def column_profile(staged: DataFrame) -> DataFrame:
    """Profile each column per run: row, null and exact distinct counts, maximum string length and integer range.

    The cells are counted per distinct value first. This takes one scan and one large shuffle for all columns,
    partitioned by value rather than by run or column.
    """
    column_types = {
        name: STAGED_ROWS.schema[name].dataType for name in PROFILED_COLUMNS
    }
    stack_args = ", ".join(
        (
            f"'{name}', {name}, NULL"
            if data_type == STRING
            else f"'{name}', NULL, bigint({name})"
        )
        for name, data_type in column_types.items()
    )
    value_counts = (
        staged.selectExpr(
            "run_date",
            f"stack({len(column_types)}, {stack_args}) AS (column_name, text, number)",
        )
        .groupBy("run_date", "column_name", "text", "number")
        .count()
    )
    is_null = F.expr("text IS NULL AND number IS NULL")
    integer_columns = [
        name for name, data_type in column_types.items() if data_type == BIGINT
    ]
    integer_value = F.when(F.col("column_name").isin(integer_columns), F.col("number"))
    return value_counts.groupBy("run_date", "column_name").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(is_null, F.col("count")).otherwise(0)).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.max(F.length("text")).alias("max_length"),
        F.min(integer_value).alias("min_value"),
        F.max(integer_value).alias("max_value"),
    )
