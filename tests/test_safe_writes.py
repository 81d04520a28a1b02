"""Tests for writes to unpartitioned tables, concurrent writers, crash recovery and row deletion jobs."""

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from tests.builders import DAY, RUN_1, RUN_2, make_df, make_staged_row
from tests.compare import collect_sorted_rows
from trendmart.plans.corrections import restate_facts
from trendmart.plans.load import load_warehouse
from trendmart.plans.removals import archive_facts, purge_removed, retract_run
from trendmart.sources.table import Table
from trendmart.sources.warehouse import Warehouse
from trendmart.sources.writers import WarehouseBusyError, exclusive


def facts(warehouse):
    joined_df = warehouse.all_facts().join(warehouse.video_keys(), "video_sk")
    return collect_sorted_rows(joined_df.select("video_sk", "video_id", "views"))


@pytest.fixture
def crash_in_swap(site, monkeypatch):
    """Simulate a crash during a table overwrite, after the old files are deleted and before new ones are written."""
    original_write = Table._write

    @contextmanager
    def simulate_crash(folder):
        def delete_files_and_fail(table, df, clustered, mode, **options):
            if mode != "overwrite" or not site.path(folder).startswith(table.path):
                return original_write(table, df, clustered, mode, **options)
            for file in site.data_files(folder):
                file.unlink()
            raise ConnectionError("made-up loss of the cluster")

        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(Table, "_write", delete_files_and_fail)
            yield

    return simulate_crash


def test_load_into_unpartitioned_tables_preserves_existing_rows(site):
    unpartitioned_warehouse = Warehouse.at(site.spark, site.path("flat"))
    for name, table in site.warehouse(
        make_staged_row(video_id="stored", views=1)
    ).tables.items():
        table.read().write.parquet(unpartitioned_warehouse.tables[name].path)

    report = load_warehouse(
        site.stage(make_staged_row(video_id="stored"), make_staged_row(video_id="new")),
        unpartitioned_warehouse,
    )

    assert facts(unpartitioned_warehouse) == [(1, "stored", 1), (2, "new", 100)]
    assert report.months_checked == ("2024-01",)


def test_concurrent_writer_is_rejected_until_lock_is_released_or_stale(site):
    staging = site.stage(make_staged_row())
    warehouse = site.warehouse()

    @exclusive
    def load_concurrently(warehouse):
        with ThreadPoolExecutor() as pool:
            pool.submit(load_warehouse, staging, warehouse).result()

    with pytest.raises(WarehouseBusyError):
        load_concurrently(warehouse)
    assert facts(warehouse) == []
    stale_lock = site.root / "warehouse" / "_writers" / "of-a-dead-job"
    stale_lock.touch()
    os.utime(stale_lock, (0, 0))
    assert load_warehouse(staging, warehouse).facts.inserted == 1


def test_restate_facts_recovers_from_overwrite_crash_without_data_loss(
    site, crash_in_swap
):
    warehouse = site.warehouse(
        make_staged_row(video_id="a"), make_staged_row(video_id="b")
    )
    staging = site.stage(make_staged_row(video_id="a", views=7))
    with crash_in_swap("warehouse/fact_views"):
        restate_facts(staging, warehouse)
    restate_facts(staging, warehouse)
    assert facts(warehouse) == [(1, "a", 7), (2, "b", 100)]


def test_archived_facts_survive_crash_and_are_not_reloaded(site, crash_in_swap):
    days = ["23.05.12", "24.29.01", "24.30.01", "24.01.02"]
    warehouse = site.warehouse(
        *(make_staged_row(trending_date=day, views=i) for i, day in enumerate(days))
    )
    february_files = site.data_files("warehouse/fact_views/trending_month=2024-02-01")
    with crash_in_swap("warehouse/fact_views/trending_month=2024-01-01"):
        archive_facts(warehouse, site.path("archive"), DAY)

    report = load_warehouse(
        site.stage(
            *(make_staged_row(trending_date=day) for day in [*days, "23.06.12"])
        ),
        warehouse,
    )

    assert report.facts.inserted == 1
    assert [archive_facts(warehouse, site.path("archive"), DAY) for _ in range(2)] == [
        1,
        0,
    ]
    live_rows, archived_rows = (
        collect_sorted_rows(table.read().select("views"))
        for table in warehouse.fact_tables()
    )
    assert (live_rows, archived_rows) == ([(2,), (3,)], [(0,), (1,), (100,)])
    assert (
        site.data_files("warehouse/fact_views/trending_month=2024-02-01")
        == february_files
    )


def test_purge_resumes_after_crash_deletes_all_copies_and_prevents_key_reuse(
    site, crash_in_swap
):
    removed_id = "zzzzzzzzzzz"
    warehouse = site.warehouse(
        make_staged_row(video_id="#NAME?"),
        make_staged_row(video_id=removed_id, video_error_or_removed=True),
    )
    staging = site.stage(
        make_staged_row(video_id=removed_id),
        make_staged_row(video_id=removed_id, run_date=RUN_2),
        make_staged_row(video_id="#NAME?", video_error_or_removed=True),
    )
    with crash_in_swap(f"staging/run_date={RUN_1}"):
        purge_removed(staging, warehouse)
    purge_removed(staging, warehouse)

    assert not any(
        removed_id.encode() in file.read_bytes() for file in site.data_files("")
    )
    assert collect_sorted_rows(staging.read().select("video_id")) == [("#NAME?",)]
    load_warehouse(site.stage(make_staged_row(video_id="next")), warehouse)
    assert facts(warehouse) == [(1, "#NAME?", 100), (3, "next", 100)]


def test_retract_run_preserves_rows_referenced_by_other_runs_and_prevents_key_reuse(
    site,
):
    other_day = dt.date(2024, 1, 31)
    later_fact = make_staged_row(video_id="a", trending_date="24.31.01", views=2)
    warehouse = site.warehouse(
        make_staged_row(video_id="a"), later_fact, make_staged_row(video_id="b")
    )
    entries = [
        (RUN_1, name, 1, 10, key, DAY) for name in warehouse.tables for key in (1, 2)
    ]
    entries += [(RUN_2, "fact_views", None, None, 1, day) for day in (DAY, other_day)]
    schema = "run_date date, table_name string, channel_id long, category_id long, video_sk long, trending_date date"
    journal_df = make_df(site.spark, schema, entries)

    outcomes_df = (
        retract_run(warehouse, journal_df, RUN_1)
        .filter("outcome != 'untouched'")
        .drop("run_date")
    )

    assert collect_sorted_rows(outcomes_df) == [
        ("dim_category", 10, None, "still_needed"),
        ("dim_channel", 1, None, "still_needed"),
        ("dim_time", None, DAY, "removed"),
        ("dim_video", 1, None, "still_needed"),
        ("dim_video", 2, None, "removed"),
        ("fact_views", 1, DAY, "removed"),
        ("fact_views", 2, DAY, "removed"),
    ]
    assert (
        retract_run(warehouse, journal_df, RUN_1).filter("outcome = 'removed'").count()
        == 0
    )
    load_warehouse(site.stage(make_staged_row(video_id="c")), warehouse)
    assert facts(warehouse) == [(1, "a", 2), (3, "c", 100)]
