"""Tests for the physical plan properties that determine whether a job scales."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.builders import DAY, RUN_1, make_staged_row
from trendmart.operators.keyed import find_missing_rows
from trendmart.operators.lookups import materialize_lookup
from trendmart.plans.dimensions import (
    channel_candidates,
    video_candidates,
    with_video_attributes,
)
from trendmart.plans.facts import month_partition_scope
from trendmart.plans.load import load_warehouse
from trendmart.reports.videos import daily_top, most_viewed
from trendmart.runtime import new_scratch_folder
from trendmart.sources.data_folder import DataFolder
from trendmart.sources.list_files import read_cells


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_raw_files_are_parsed_in_the_jvm_without_a_shuffle(spark, odd_dir, plan_of):
    assert not re.search(
        "Exchange|Python|Arrow",
        plan_of(read_cells(DataFolder(spark, odd_dir).raw.lists())),
    )


def test_channel_load_prunes_columns_and_partitions(site, plan_of):
    plan = plan_of(
        channel_candidates(
            site.stage(make_staged_row()).read({"run_date": [RUN_1]}), None
        )
    )
    assert "ReadSchema: struct<channel_title:string>" in plan
    assert re.search(r"PartitionFilters: \[.*run_date", plan)


def test_stored_facts_are_pruned_to_batch_months_and_never_broadcast(site, plan_of):
    facts = site.warehouse(make_staged_row()).facts
    plan = plan_of(find_missing_rows(facts, facts.read(), month_partition_scope([DAY])))
    assert re.search(r"PartitionFilters: \[.*trending_month", plan)
    assert "Broadcast" not in plan


@pytest.mark.usefixtures("as_if_large")
def test_rows_are_reduced_map_side_before_first_shuffle(spark, odd_dir, plan_of):
    data = DataFolder(spark, odd_dir)
    new_videos_df = video_candidates(data.staged, data.warehouse.channels.read()).join(
        data.warehouse.videos.read(), "video_id", "left_anti"
    )
    for df, reducer in (
        (new_videos_df, "SortAggregate"),
        (most_viewed(data.warehouse, 10), "WindowGroupLimit"),
    ):
        operators = re.findall(r"^\(\d+\) (\w+)", plan_of(df), re.MULTILINE)
        assert operators.index(reducer) < operators.index("Exchange")


@pytest.mark.usefixtures("as_if_large")
def test_video_text_columns_are_shuffled_once(spark, odd_dir, plan_of):
    data = DataFolder(spark, odd_dir)
    assert "description" not in plan_of(
        video_candidates(data.staged, data.warehouse.channels.read())
    )
    plan = plan_of(with_video_attributes(data.warehouse.videos.read(), data.staged))
    text_exchange, key_exchange = re.findall(
        r"^\(\d+\) Exchange\nInput.*", plan, re.MULTILINE
    )
    assert "video_sk" not in text_exchange and set(
        re.findall(r"(\w+)#", key_exchange)
    ) == {"video_id", "video_sk", "channel_id"}


def test_daily_top_filters_dimensions_with_broadcast_semi_join(spark, odd_dir, plan_of):
    plan = plan_of(daily_top(DataFolder(spark, odd_dir).warehouse))
    assert "BroadcastHashJoin LeftSemi" in plan and not re.search(
        "stored_videos|hashpartitioning", plan
    )


def test_skewed_channel_triggers_adaptive_skew_join(site, plan_of):
    session = site.spark.newSession()
    settings = {
        "autoBroadcastJoinThreshold": -1,
        "shuffle.partitions": 40,
        "adaptive.coalescePartitions.enabled": False,
        "adaptive.advisoryPartitionSizeInBytes": 1000,
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
    }
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name}", value)
    staging = site.stage(
        *(
            make_staged_row(video_id=f"v{n}", channel_title=f"c{n % 3 and n}")
            for n in range(30_000)
        )
    )
    channels_df = session.range(30_000).selectExpr(
        "concat('c', id) AS channel_title", "id AS channel_id"
    )
    videos_df = video_candidates(replace(staging, spark=session).read(), channels_df)
    assert videos_df.toArrow().num_rows == 30_000
    assert "skew=true" in plan_of(videos_df)


@pytest.mark.parametrize(
    ("length", "join"),
    [(10, "BroadcastHash"), (1000, "ShuffledHash"), (9000, "SortMerge")],
)
def test_measured_lookup_size_determines_join_strategy(
    spark, plan_of, monkeypatch, length, join
):
    monkeypatch.setattr("trendmart.operators.lookups.MAX_BROADCAST_BYTES", 5000)
    monkeypatch.setattr("trendmart.operators.lookups.MAX_HASHED_BYTES", 5000)
    lookup_df = materialize_lookup(
        spark.range(10).withColumn("text", F.repeat(F.lit("x"), length))
    )
    assert f"{join}Join" in plan_of(spark.range(10**9).join(lookup_df, "id"))


def test_job_count_does_not_grow_with_file_count(site):
    def count_load_jobs(num_countries):
        staging = site.stage(
            *(
                make_staged_row(country_code=f"C{i}", video_id=f"v{i}")
                for i in range(num_countries)
            )
        )
        warehouse = site.warehouse()
        sc = site.spark.sparkContext
        job_group = f"load of {num_countries} countries"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        load_warehouse(staging, warehouse)
        sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    baseline_job_count = count_load_jobs(2)
    assert 0 < count_load_jobs(30) < 1.2 * baseline_job_count


def test_scratch_folder_uses_configured_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf),
        "get",
        lambda _, name, default: {"spark.checkpoint.dir": "hdfs:/x/"}[name],
    )
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", lambda _: None)
    assert new_scratch_folder(spark, "trial").startswith("hdfs:/x/trial-")


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda _, name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(spark, "trial")
