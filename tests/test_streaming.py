"""Tests for streaming jobs across checkpoint restarts and micro-batch replays."""

import datetime as dt
import os
from dataclasses import replace

from tests.builders import (
    DAY,
    RUN_1,
    RUN_2,
    RUN_3,
    make_list_csv,
    make_staged_row,
    make_row_without_category_name,
)
from tests.compare import collect_sorted_rows
from tests.test_mixed_files import (
    write_partially_corrupt_file,
    write_unpartitioned_file,
)
from tests.test_traffic import BATCH_ROWS, traffic
from trendmart.plans.extract import BROKEN_FILES
from trendmart.plans.intake import QUARANTINED_FILES
from trendmart.sources.table import Table
from trendmart.streaming import monitors
from trendmart.streaming.extract import stream_extract
from trendmart.streaming.load import (
    STREAMED_FILES,
    load_batch,
    get_pending_rows,
    stream_load,
)


def run_with_replay(site, job):
    """Run a job, then rerun it as if it had crashed between writing its last batch and committing the checkpoint."""
    job(site.path("progress"))
    commits_dir = site.root / "progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
    return job(site.path("progress"))


def test_rows_with_unknown_category_stay_pending_across_restarts_and_keep_precedence(
    site,
):
    warehouse = site.warehouse()

    def stage_and_run(*rows):
        staging = site.stage(*rows)
        run_with_replay(
            site, lambda checkpoint: stream_load(staging, warehouse, checkpoint)
        )

    stage_and_run(
        make_row_without_category_name(video_id="patient", views=1),
        make_staged_row(video_id="prompt", views=2),
        make_row_without_category_name(category_id=99),
    )
    assert get_pending_rows(warehouse).count() == 2
    stage_and_run(
        make_row_without_category_name(
            video_id="patient", views=3, category_name="Causes", run_date=RUN_2
        )
    )

    loaded_df = warehouse.flat_facts().select("video_sk", "video_id", "views")
    assert collect_sorted_rows(loaded_df) == [(1, "prompt", 2), (2, "patient", 1)]
    assert collect_sorted_rows(get_pending_rows(warehouse).select("category_id")) == [
        (99,)
    ]


def test_small_batch_does_not_rewrite_backlog(site):
    warehouse = site.warehouse()
    checkpoint = site.path("progress")
    pending_rows = (
        make_row_without_category_name(video_id=f"v{i}", views=i) for i in range(500)
    )
    stream_load(site.stage(*pending_rows), warehouse, checkpoint)
    backlog_files = site.data_files("warehouse/stream_backlog")

    stream_load(
        site.stage(make_staged_row(video_id="v7", views=-1, run_date=RUN_2)),
        warehouse,
        checkpoint,
    )

    assert (
        backlog_files and site.data_files("warehouse/stream_backlog") == backlog_files
    )
    assert collect_sorted_rows(warehouse.flat_facts().select("video_id", "views")) == [
        ("v7", 7)
    ]
    assert get_pending_rows(warehouse).count() == 499


def test_corrupt_file_is_quarantined_once_and_valid_replacement_is_loaded(site):
    warehouse = site.warehouse()
    staging = site.stage(make_staged_row(video_id="late", country_code="AR"))
    # Intentionally corrupt the staged file.
    site.data_files("staging").pop().write_bytes(b"PAR1 and nothing more")
    for row in (
        make_staged_row(video_id="fine"),
        make_staged_row(video_id="late", country_code="AR", views=5),
    ):
        site.stage(row)
        run_with_replay(
            site, lambda checkpoint: stream_load(staging, warehouse, checkpoint)
        )

    assert collect_sorted_rows(warehouse.video_keys()) == [("fine", 1), ("late", 2)]
    [(_, *partition_values, error)] = collect_sorted_rows(
        warehouse.side_table(QUARANTINED_FILES).read()
    )
    assert partition_values == [RUN_1, "AR"] and "Parquet" in error
    expected_file_stats = [(0, RUN_1, "SE", 1, 1, 100), (1, RUN_1, "AR", 1, 1, 5)]
    assert (
        collect_sorted_rows(warehouse.side_table(STREAMED_FILES).read())
        == expected_file_stats
    )


def test_batch_keys_and_counts_share_one_scan(site):
    warehouse = site.warehouse()
    staging = site.stage(*[make_staged_row()] * BATCH_ROWS)

    with traffic(site) as metrics:
        load_batch(warehouse, staging.read(), 0)

    assert collect_sorted_rows(warehouse.side_table(STREAMED_FILES).read()) == [
        (0, RUN_1, "SE", BATCH_ROWS, 1, 100)
    ]
    assert metrics["read"] // BATCH_ROWS == 5


def test_batch_counts_duplicate_and_null_rows_and_skips_partially_corrupt_file(site):
    warehouse = site.warehouse()
    write_partially_corrupt_file(
        site,
        RUN_1,
        "AR",
        make_staged_row(channel_title="Lost", category_id=7, trending_date="24.02.01"),
    )
    write_unpartitioned_file(site, RUN_1, "NO")
    write_unpartitioned_file(
        site,
        RUN_1,
        "SE",
        make_staged_row(),
        make_staged_row(),
        make_staged_row(video_id=None),
        dict.fromkeys(make_staged_row()),
    )

    stream_load(site.staging, warehouse, site.path("progress"))

    assert collect_sorted_rows(warehouse.side_table(STREAMED_FILES).read()) == [
        (0, RUN_1, "SE", 4, 1, 100)
    ]
    assert {table.read().count() for table in warehouse.tables.values()} == {1}
    errors_df = warehouse.side_table(QUARANTINED_FILES).read().select("error")
    assert collect_sorted_rows(errors_df) == [("only 1 of 2 rows can be decoded",)]


def test_zero_byte_staged_files_are_quarantined_once(site):
    warehouse = site.warehouse()
    staging = site.stage(make_staged_row(video_id="lost", country_code="AR"))
    # Leave both files empty to simulate interrupted uploads.
    for file in (
        *site.data_files("staging"),
        site.root / "staging" / "2024_02_08_NO_videos.parquet",
    ):
        file.write_bytes(b"")
    site.stage(make_staged_row(video_id="fine"))
    glob_staging = replace(staging, path=site.path("stag*"))
    run_with_replay(
        site, lambda checkpoint: stream_load(glob_staging, warehouse, checkpoint)
    )

    quarantined_df = (
        warehouse.side_table(QUARANTINED_FILES).read().filter("error LIKE '%0 bytes%'")
    )
    assert collect_sorted_rows(quarantined_df.select("run_date", "country_code")) == [
        (RUN_1, "AR"),
        (RUN_2, "NO"),
    ]
    assert collect_sorted_rows(warehouse.video_keys()) == [("fine", 1)]


def test_each_raw_file_is_staged_once(site):
    def deliver_and_extract(files):
        raw = site.deliver(files)
        quarantine = site.path("quarantine")
        run_with_replay(
            site,
            lambda checkpoint: stream_extract(
                raw, site.staging, quarantine, checkpoint, files_per_batch=1
            ),
        )

    # SE_2.csv contains a synthetic HTML error page.
    deliver_and_extract({"SE_1.csv": make_list_csv({}, {}), "SE_2.csv": "<html>"})
    deliver_and_extract({"SE_3.csv": make_list_csv({})})

    assert collect_sorted_rows(site.staging.read().groupBy("file_name").count()) == [
        ("SE_1.csv", 2),
        ("SE_3.csv", 1),
    ]
    quarantined_df = Table.under(
        site.spark, site.path("quarantine"), BROKEN_FILES
    ).read()
    assert collect_sorted_rows(quarantined_df) == [
        ("SE_2.csv", RUN_1, "no_header", b"<html>", 1)
    ]


def test_run_date_defaults_to_file_modification_date(site):
    raw = replace(site.deliver({"SE.csv": make_list_csv({})}), run_date=None)
    just_before_midnight = dt.datetime.combine(
        RUN_2, dt.time(23, 59), dt.timezone.utc
    ).timestamp()
    os.utime(site.root / "raw" / "SE.csv", (just_before_midnight, just_before_midnight))
    stream_extract(raw, site.staging, site.path("quarantine"), site.path("progress"))
    assert site.staging.run_dates() == [RUN_2]


def test_zero_byte_raw_file_is_quarantined_once_under_its_modification_date(site):
    raw = replace(
        site.deliver({"SE.csv": make_list_csv({}), "NO #1.csv": "", "_hidden.csv": ""}),
        run_date=None,
    )
    noon = dt.datetime.combine(RUN_2, dt.time(12), dt.timezone.utc).timestamp()
    os.utime(site.root / "raw" / "NO #1.csv", (noon, noon))
    run_with_replay(
        site,
        lambda checkpoint: stream_extract(
            raw, site.staging, site.path("quarantine"), checkpoint
        ),
    )
    quarantined_df = Table.under(
        site.spark, site.path("quarantine"), BROKEN_FILES
    ).read()
    assert collect_sorted_rows(quarantined_df) == [
        ("NO #1.csv", RUN_2, "no_header", b"", 1)
    ]
    assert site.staging.read().count() == 1


def test_daily_totals_include_updated_and_late_arriving_rows(site):
    def stage_and_run(*rows):
        staging = site.stage(*rows)
        return run_with_replay(
            site,
            lambda checkpoint: monitors.track_daily_totals(
                staging, site.path("out"), checkpoint
            ),
        )

    stage_and_run(
        make_staged_row(views=10),
        make_staged_row(video_id="other", views=5),
        make_staged_row(trending_date="99.01.12", views=1),
    )
    totals = stage_and_run(
        make_staged_row(views=12, run_date=RUN_3),
        make_staged_row(video_id="other", views=4),
        make_staged_row(views=None),
    )

    assert collect_sorted_rows(totals.read()) == [
        ("SE", DAY, 2, 17, 4),
        ("SE", dt.date(2099, 12, 1), 1, 1, 1),
    ]
    changes = Table.under(site.spark, site.path("out"), monitors.DAILY_CHANGES)
    assert collect_sorted_rows(changes.read({"batch_id": [1]})) == [
        ("SE", DAY, 0, 2, 2, 1)
    ]


def test_video_progress_is_independent_of_arrival_order(site):
    def stage_and_run(*rows):
        staging = site.stage(*rows)
        return run_with_replay(
            site,
            lambda checkpoint: monitors.track_video_progress(
                staging, site.path("out"), checkpoint, 3
            ),
        )

    stage_and_run(
        make_staged_row(video_id="a", title=None, views=7),
        make_staged_row(video_id="b", views=None),
    )
    initial_files = site.data_files("out")
    table = stage_and_run(
        make_staged_row(
            video_id="a",
            trending_date="24.02.01",
            title="Older",
            views=9,
            country_code="NO",
        )
    )
    assert (
        initial_files < site.data_files("out")
        and site.spark.read.parquet(table.path).count() == 3
    )
    stage_and_run(make_staged_row(video_id="b", views=None))

    assert site.spark.read.parquet(table.path).count() == 2
    assert collect_sorted_rows(table.read().drop("batch_id")) == [
        ("a", dt.date(2024, 1, 2), DAY, 2, 2, 9, None),
        ("b", DAY, DAY, 1, 1, None, "A title"),
    ]


def test_each_new_video_is_announced_once(site):
    warehouse = site.warehouse(make_staged_row(video_id="stored"))

    def stage_and_run(*rows):
        staging = site.stage(*rows)
        return run_with_replay(
            site,
            lambda checkpoint: monitors.announce_new_videos(
                staging, warehouse, site.path("out"), checkpoint
            ),
        )

    stage_and_run(make_staged_row(video_id="stored"), make_staged_row(video_id="first"))
    table = stage_and_run(
        make_staged_row(video_id="first", run_date=RUN_2),
        make_staged_row(video_id="second", run_date=RUN_2, channel_title="New"),
    )

    announced_df = table.read().select("video_id", "run_date", "channel_id")
    assert collect_sorted_rows(announced_df) == [
        ("first", RUN_1, 1),
        ("second", RUN_2, None),
    ]
