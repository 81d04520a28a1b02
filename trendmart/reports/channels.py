"""Channel reports. Facts can be heavily skewed by channel, so no window partitions unaggregated facts by channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmart.functions.dates import week_start
from trendmart.operators.graphs import connected_components
from trendmart.operators.lookups import Lookup
from trendmart.runtime import pin
from trendmart.sources.staging import filter_valid_video_ids
from trendmart.sources.warehouse import Warehouse


def leaderboard(warehouse: Warehouse) -> DataFrame:
    """Rank all channels that have facts by fact count; ties share a ``place``.

    Ranks are computed from a histogram of fact counts to avoid a global sort of all channels. With n facts
    there are at most sqrt(2n) distinct counts, so the histogram stays small at any scale.
    """
    facts = warehouse.daily_facts().join(warehouse.video_channels(), "video_sk")
    is_peak = (
        F.row_number().over(Window.partitionBy("video_sk").orderBy(F.desc("views")))
        == 1
    )
    totals = (
        facts.withColumn("peak", F.when(is_peak, F.col("views")))
        .groupBy("channel_id")
        .agg(
            F.count("*").alias("facts"),
            F.count("peak").alias("videos"),
            F.count_distinct("trending_date").alias("days"),
            F.sum("peak").alias("peak_views_sum"),
        )
    )
    channels = pin(
        warehouse.channels.read()
        .select("channel_id", "channel_title")
        .join(totals, "channel_id")
    )
    num_ranked_higher = F.sum("count").over(Window.orderBy(F.desc("facts"))) - F.col(
        "count"
    )
    ranks = (
        channels.groupBy("facts")
        .count()
        .select("facts", (num_ranked_higher + 1).alias("place"))
    )
    return channels.join(F.broadcast(ranks), "facts").select(*channels.columns, "place")


def rolling_week(warehouse: Warehouse) -> DataFrame:
    """Return the trailing seven-day fact count, distinct videos and maximum views per channel and day with facts.

    A fact represents its video only until that video's next fact, so each video counts once per window.
    Daily subtotals are exploded into the seven windows that contain them and then aggregated.
    """
    window_days = 7
    next_date = F.lead("trending_date").over(
        Window.partitionBy("video_sk").orderBy("trending_date")
    )
    subtotals = (
        warehouse.daily_facts()
        .withColumn(
            "stands_for",
            F.least(F.datediff(next_date, "trending_date"), F.lit(window_days)),
        )
        .join(warehouse.video_channels(), "video_sk")
        .groupBy("channel_id", "trending_date", "stands_for")
        .agg(F.count("*").alias("facts"), F.max("views").alias("views"))
    )
    day_offset = F.col("age")
    fact_count = F.col("facts")
    return (
        subtotals.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(
            "channel_id", F.date_add("trending_date", day_offset).alias("trending_date")
        )
        .agg(
            F.sum(F.when(day_offset == 0, fact_count)).alias("facts_today"),
            F.sum(fact_count).alias("facts_7d"),
            F.sum(F.when(day_offset < F.col("stands_for"), fact_count)).alias(
                "videos_7d"
            ),
            F.max("views").alias("max_views_7d"),
        )
        .filter("facts_today IS NOT NULL")
    )


def cohort_retention(warehouse: Warehouse) -> DataFrame:
    """Return weekly channel retention, with cohorts defined by each channel's first trending week."""
    active_weeks = (
        warehouse.daily_facts()
        .join(warehouse.video_channels(), "video_sk")
        .select("channel_id", week_start(F.col("trending_date")).alias("week"))
        .distinct()
    )
    return (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("channel_id"))
        )
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        )
        .agg(F.count("*").alias("channels"))
        .withColumn(
            "cohort_size", F.max("channels").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("share", F.col("channels") / F.col("cohort_size"))
    )


def alias_groups(staged: DataFrame) -> DataFrame:
    """Group channel titles into connected components, where titles are linked by shared videos.

    A renamed channel's videos appear under both titles, but the dimension stores each title separately.
    ``group_title`` is the lexicographically smallest title in the group.
    """
    video_channels = pin(
        staged.filter("channel_title IS NOT NULL")
        .select("video_id", "channel_title")
        .distinct()
    )
    valid_video_channels = filter_valid_video_ids(video_channels)
    multi_channel_videos = (
        valid_video_channels.groupBy("video_id")
        .agg(F.min("channel_title").alias("first_title"), F.count("*").alias("titles"))
        .filter("titles > 1")
    )
    edges = Lookup.pin(multi_channel_videos).attach_to(
        valid_video_channels, ["video_id"], spread_by=["channel_title"]
    )
    aliases = connected_components(edges.select("channel_title", "first_title")).toDF(
        "channel_title", "group_title"
    )
    group_sizes = aliases.groupBy("group_title").agg(
        (F.count("*") + 1).alias("group_size")
    )
    title_groups = (
        video_channels.select("channel_title")
        .distinct()
        .join(aliases, "channel_title", "left")
        .withColumn("group_title", F.coalesce("group_title", "channel_title"))
    )
    joined = Lookup.pin(group_sizes).attach_to(
        title_groups, ["group_title"], spread_by=["channel_title"], how="left"
    )
    return joined.select(
        "channel_title",
        "group_title",
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
