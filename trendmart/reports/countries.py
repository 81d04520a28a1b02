"""Cross-country reports. These read staged rows because the fact table keeps only one country per video and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmart.operators.picking import first_per_key
from trendmart.schemas import ARRIVAL_ORDER
from trendmart.sources.staging import (
    filter_valid_trending_dates,
    parse_trending_date,
    filter_valid_video_ids,
)

# Identifies a listing: one video on one country's trending list on one day.
LISTING_KEY = ["video_id", "country_code", "trending_date"]


def category_share(staged: DataFrame) -> DataFrame:
    """Return each category's ``share`` of a country's listings and its ``lift`` over its global share."""
    valid_rows = parse_trending_date(staged).dropna(
        subset=[*LISTING_KEY, "category_id"]
    )
    counts = (
        first_per_key(valid_rows, LISTING_KEY, ARRIVAL_ORDER, ["category_id"])
        .groupBy("country_code", "category_id")
        .agg(F.count("*").alias("listings"))
    )
    country_total, category_total = (
        F.sum("listings").over(Window.partitionBy(name))
        for name in ("country_code", "category_id")
    )
    return (
        counts.withColumn("overall", counts.select(F.sum("listings")).scalar())
        .withColumn("share", F.col("listings") / country_total)
        .withColumn("lift", F.col("share") / (category_total / F.col("overall")))
        .drop("overall")
    )


def overlap(staged: DataFrame) -> DataFrame:
    """Return the individual and shared video counts and the Jaccard index for each pair of countries.

    Videos are counted per set of countries before pairs are generated. The size of each set is bounded by the
    number of two-character country codes, regardless of how many rows a video has.
    """
    country_sets = (
        filter_valid_video_ids(staged)
        .select("video_id", "country_code")
        .distinct()
        .groupBy("video_id")
        .agg(F.sort_array(F.collect_list("country_code")).alias("countries"))
        .groupBy("countries")
        .agg(F.count("*").alias("videos"))
    )
    # Add the set of all countries with a zero count so that pairs with no shared videos still get a row.
    all_countries = country_sets.select(F.explode("countries").alias("code")).select(
        F.collect_set("code"), F.lit(0)
    )
    pair_counts = (
        country_sets.union(all_countries)
        .withColumn("country_a", F.explode("countries"))
        .withColumn("country_b", F.explode("countries"))
        .filter("country_a <= country_b")
        .groupBy("country_a", "country_b")
        .agg(F.sum("videos").alias("shared"))
    )
    # A country's maximum overlap is with itself, which gives its total video count.
    pairs = pair_counts.select(
        "country_a",
        "country_b",
        F.max("shared").over(Window.partitionBy("country_a")).alias("videos_a"),
        F.max("shared").over(Window.partitionBy("country_b")).alias("videos_b"),
        "shared",
    )
    return pairs.filter("country_a < country_b").withColumn(
        "jaccard", F.expr("shared / (videos_a + videos_b - shared)")
    )


def spread(staged: DataFrame) -> DataFrame:
    """Count the videos that trend first in ``origin`` and also in ``follower``, with the delay in days."""
    first_dates = (
        filter_valid_trending_dates(filter_valid_video_ids(staged))
        .groupBy("video_id", "country_code")
        .agg(F.min("trending_date").alias("day"))
        .withColumn(
            "first",
            F.min(F.struct("day", "country_code")).over(Window.partitionBy("video_id")),
        )
    )
    delay = F.datediff("day", "first.day")
    pairs = first_dates.groupBy(
        F.col("first.country_code").alias("origin"),
        F.col("country_code").alias("follower"),
    ).agg(
        F.count("*").alias("videos"),
        F.avg(delay).alias("mean_delay_days"),
        F.max(delay).alias("max_delay_days"),
    )
    # An origin's maximum count is its self-pair, which includes every video that trended there first.
    share = F.col("videos") / F.max("videos").over(Window.partitionBy("origin"))
    shares = pairs.select(
        "origin",
        "follower",
        "videos",
        share.alias("share"),
        "mean_delay_days",
        "max_delay_days",
    )
    return shares.filter("origin != follower")


def turnover(staged: DataFrame) -> DataFrame:
    """Count the videos that stayed on, entered, left and re-entered each country's trending list day over day."""
    prev_date = F.lag("trending_date").over(
        Window.partitionBy("video_id", "country_code").orderBy("trending_date")
    )
    daily_counts = (
        filter_valid_trending_dates(filter_valid_video_ids(staged))
        .select(*LISTING_KEY)
        .distinct()
        .withColumn("days_since", F.datediff("trending_date", prev_date))
        .groupBy("country_code", "trending_date")
        .agg(
            F.count("*").alias("listed"),
            F.count_if(F.col("days_since") == 1).alias("stayed"),
            F.count_if(F.col("days_since") > 1).alias("comebacks"),
        )
    )
    prev_day_window = (
        Window.partitionBy("country_code")
        .orderBy(F.unix_date("trending_date"))
        .rangeBetween(-1, -1)
    )
    changes = daily_counts.select(
        "country_code",
        "trending_date",
        "listed",
        "stayed",
        (F.col("listed") - F.col("stayed")).alias("entered"),
        (F.max("listed").over(prev_day_window) - F.col("stayed")).alias("dropped"),
        "comebacks",
    )
    return changes.filter("dropped IS NOT NULL")
