"""Tests for scan and shuffle volume, based on executor metrics. The text is synthetic and compresses poorly."""

import random
from collections import Counter
from contextlib import contextmanager

import pytest

from tests.builders import make_staged_row
from tests.compare import collect_sorted_rows
from trendmart.plans.load import load_dimensions, load_warehouse
from trendmart.plans.removals import purge_removed
from trendmart.sources.warehouse import Warehouse

TEXT_BYTES = 20_000

# Large enough that all reads of a small warehouse total fewer rows than one scan of the batch.
BATCH_ROWS = 1000


def text(seed):
    return random.Random(seed).randbytes(TEXT_BYTES // 2).hex()


@contextmanager
def traffic(site):
    """Yield a counter filled on exit with the block's shuffle write bytes (``shuffled``) and input rows (``read``)."""
    sc, metrics = site.spark.sparkContext, Counter()
    sc.setLocalProperty("spark.jobGroup.id", str(site.root))
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(str(site.root))
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
        if tracker.getStageInfo(stage_id)
    }
    metrics["shuffled"] = sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in stage_ids
    )
    metrics["read"] = sum(
        status_store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )


def test_purge_does_not_shuffle_text_of_retained_rows(site):
    rows = [
        make_staged_row(
            video_id=f"{n:011}", country_code=f"C{n % 3}", description=text(n)
        )
        for n in range(60)
    ]
    warehouse = site.warehouse(*rows)
    staging = site.stage(
        *rows, *({**row, "video_error_or_removed": True} for row in rows[:3])
    )

    with traffic(site) as metrics:
        purge_removed(staging, warehouse)

    assert 0 < metrics["shuffled"] < 5 * TEXT_BYTES
    for table in (staging, warehouse.videos):
        assert collect_sorted_rows(table.read().select("video_id", "description")) == [
            (f"{n:011}", text(n)) for n in range(3, 60)
        ]


def test_copy_session_inherits_config_without_modifying_original_session(site):
    original_conf = site.spark.conf.getAll
    copy_conf = site.staging.for_copying().spark.conf.getAll
    assert (
        site.spark.conf.getAll == original_conf
        and original_conf.items() < copy_conf.items()
    )


def test_unpartitioned_tables_migrate_to_partitions_without_a_shuffle(site):
    stored_df = site.warehouse(
        *(make_staged_row(video_id=f"v{n}", description=text(n)) for n in range(20))
    ).videos.read()
    unpartitioned_table = Warehouse.at(site.spark, site.path("flat")).videos
    stored_df.write.parquet(unpartitioned_table.path)

    with traffic(site) as metrics:
        unpartitioned_table.adopt_loose_rows()

    assert metrics["shuffled"] == 0 and not unpartitioned_table.has_loose_files()
    assert collect_sorted_rows(unpartitioned_table.read()) == collect_sorted_rows(
        stored_df
    )


def test_load_does_not_shuffle_text_of_stored_videos(site):
    rows = [
        make_staged_row(video_id=f"{n:011}", description=text(n)) for n in range(60)
    ]
    warehouse = site.warehouse(*rows[2:])
    staging = site.stage(*rows, {**rows[0], "description": "a later text"})

    with traffic(site) as metrics:
        load_dimensions(staging, warehouse)

    assert 0 < metrics["shuffled"] < 10 * TEXT_BYTES
    videos_df = warehouse.videos.read().select("video_id", "description")
    assert collect_sorted_rows(videos_df) == [(f"{n:011}", text(n)) for n in range(60)]


@pytest.mark.parametrize(("job", "scans"), [(load_dimensions, 3), (load_warehouse, 4)])
def test_channels_categories_days_and_counts_share_one_scan(site, job, scans):
    warehouse = site.warehouse()
    staging = site.stage(*[make_staged_row(publish_time="soon")] * BATCH_ROWS)

    with traffic(site) as metrics:
        report = job(staging, warehouse)

    assert (report.rows_read, report.failed_values) == (
        BATCH_ROWS,
        {"publish_time": BATCH_ROWS},
    )
    assert set(report.inserted.values()) == {1}
    assert metrics["read"] // BATCH_ROWS == scans
