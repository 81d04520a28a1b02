"""Tests for the individual warehouse load rules."""

import datetime as dt
import shutil
from dataclasses import replace

import pytest

from tests.builders import (
    DAY,
    RUN_1,
    RUN_2,
    make_staged_row,
    make_row_without_category_name,
)
from tests.compare import collect_sorted_rows
from trendmart.plans.facts import UNDATED_FACTS
from trendmart.plans.file_loads import load_in_file_order
from trendmart.plans.flow import rebuild
from trendmart.plans.load import load_dimensions, load_facts, load_warehouse
from trendmart.quality.integrity import VIOLATING_KEYS, IntegrityError, audit, validate
from trendmart.reports.videos import streaks
from trendmart.schemas import FACT_KEY_WITH_COUNTRY
from trendmart.sources.table import Table

NOON = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)


def facts(warehouse, *columns):
    return collect_sorted_rows(warehouse.flat_facts().select(*columns))


def snapshot_tables(warehouse):
    return {
        name: collect_sorted_rows(table.read())
        for name, table in warehouse.tables.items()
    }


def test_single_row_populates_all_five_tables(site):
    warehouse = site.warehouse()
    report = load_warehouse(
        site.stage(make_staged_row(likes=7)), warehouse, loaded_at=NOON
    )

    assert report.inserted == dict.fromkeys(warehouse.tables, 1)
    assert snapshot_tables(warehouse) == {
        "dim_channel": [(1, "A channel", dt.datetime(2024, 3, 1, 12))],
        "dim_category": [(10, "Music")],
        "dim_video": [
            (
                1,
                "aaaaaaaaaaa",
                "A title",
                dt.datetime(2024, 1, 28, 17, 13, 1),
                *[None] * 6,
                1,
                10,
            )
        ],
        "dim_time": [(DAY, "Tue", "1", "1", 2024)],
        "fact_views": [(1, DAY, 100, 7, None, None, "SE")],
    }


def test_deduplication_keeps_first_row_with_views_by_run_country_and_position(site):
    staging = site.stage(
        make_staged_row(views=1, run_date=RUN_2, country_code="AR"),
        make_staged_row(views=2, country_code="US"),
        make_staged_row(views=None, country_code="CA"),
        make_staged_row(views=4, country_code="CA"),
        make_staged_row(views=5, country_code="CA"),
    )
    warehouse = site.warehouse()
    load_warehouse(staging, warehouse)
    assert facts(warehouse, "views", "country_code") == [(4, "CA")]


def test_rows_with_missing_key_or_unknown_category_are_counted_and_dropped(site):
    staging = site.stage(
        make_staged_row(video_id="no channel", channel_title=None),
        make_staged_row(video_id="bad day", trending_date="24.31.02"),
        make_staged_row(video_id=None),
        make_row_without_category_name(video_id="uncategorised"),
        make_row_without_category_name(video_id="mixed", views=1),
        make_staged_row(video_id="mixed", views=2),
    )
    warehouse = site.warehouse()
    counts = load_warehouse(staging, warehouse).facts

    assert (counts.raw, counts.matched, counts.kept) == (6, 4, 2)
    assert collect_sorted_rows(warehouse.videos.read().select("video_id")) == [
        ("bad day",),
        ("mixed",),
        ("no channel",),
    ]
    assert facts(warehouse, "video_id", "views", "channel_id") == [
        ("mixed", 1, 1),
        ("no channel", 100, None),
    ]


def test_category_name_from_later_file_applies_in_batch_but_not_per_file_load(site):
    staging = site.stage(
        make_row_without_category_name(video_id="early", country_code="CA"),
        make_row_without_category_name(video_id="late", category_name="Causes"),
    )
    batch_warehouse = site.warehouse(name="at_once")
    per_file_warehouse = site.warehouse(name="in_order")
    load_warehouse(staging, batch_warehouse)
    load_in_file_order(staging, per_file_warehouse)
    assert facts(batch_warehouse, "video_id") == [("early",), ("late",)]
    assert facts(per_file_warehouse, "video_id") == [("late",)]


def test_load_preserves_existing_rows_and_keys_and_rerun_writes_no_files(site):
    warehouse = site.warehouse(make_staged_row(video_id="m", title="first", views=1))
    staging = site.stage(
        make_staged_row(video_id="m", title="second", views=2),
        make_staged_row(video_id="z"),
        make_staged_row(video_id="a"),
    )
    load_warehouse(staging, warehouse)
    files_before = site.data_files()

    assert not any(load_warehouse(staging, warehouse).inserted.values())
    assert site.data_files() == files_before
    assert facts(warehouse, "video_sk", "video_id", "title", "views")[0] == (
        1,
        "m",
        "first",
        1,
    )
    assert collect_sorted_rows(warehouse.video_keys()) == [("a", 2), ("m", 1), ("z", 3)]


def test_load_can_be_filtered_by_run_date(site):
    staging = site.stage(
        make_staged_row(video_id="old"), make_staged_row(video_id="new", run_date=RUN_2)
    )
    warehouse = site.warehouse()
    assert load_warehouse(replace(staging, runs=[RUN_2]), warehouse).rows_read == 1
    assert facts(warehouse, "video_id") == [("new",)]


def test_fact_key_with_country_keeps_row_per_country_and_reports_count_distinct_days(
    site,
):
    warehouse = site.warehouse(
        make_staged_row(country_code="CA"),
        make_staged_row(country_code="US"),
        fact_key=FACT_KEY_WITH_COUNTRY,
    )
    assert facts(warehouse, "country_code") == [("CA",), ("US",)]
    assert collect_sorted_rows(streaks(warehouse).select("days")) == [(1,)]


def test_fact_with_unknown_date_is_quarantined_until_dimensions_are_loaded(site):
    warehouse = site.warehouse(make_staged_row(views=None))
    staging = site.stage(make_staged_row(), make_staged_row(trending_date="24.31.01"))

    report = load_facts(staging, warehouse).facts
    assert (report.inserted, report.quarantined) == (1, 1)
    assert collect_sorted_rows(
        warehouse.side_table(UNDATED_FACTS).read().select("trending_date")
    ) == [(dt.date(2024, 1, 31),)]

    load_dimensions(staging, warehouse)
    assert load_facts(staging, warehouse).facts.inserted == 1


@pytest.mark.parametrize("failing_table", ["dim_category", "dim_video", "fact_views"])
def test_retry_after_crash_matches_uninterrupted_load(site, monkeypatch, failing_table):
    staging = site.stage(
        *(
            make_staged_row(video_id=f"v{i}", channel_title=f"c{i % 3}")
            for i in range(9)
        )
    )
    baseline_warehouse = site.warehouse(name="unbroken")
    crashed_warehouse = site.warehouse(name="crashed")
    original_append = Table.append

    def append_one_row_and_crash(table, df, **options):
        if table.spec.name != failing_table:
            return original_append(table, df, **options)
        original_append(table, df.orderBy(*table.spec.key).limit(1), **options)
        raise ConnectionError("made-up loss of the cluster")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "append", append_one_row_and_crash)
        load_warehouse(staging, crashed_warehouse, loaded_at=NOON)
    for warehouse in (baseline_warehouse, crashed_warehouse):
        load_warehouse(staging, warehouse, loaded_at=NOON)
    assert snapshot_tables(crashed_warehouse) == snapshot_tables(baseline_warehouse)


def test_uncommitted_files_are_ignored(site):
    warehouse = site.warehouse(make_staged_row())
    table_dir = site.root / "warehouse" / "fact_views"
    # Completed task output stays under _temporary if the application dies before the job is committed.
    partition = "trending_month=2024-01-01"
    shutil.copytree(
        table_dir / partition,
        table_dir / "_temporary" / "0" / "task_202401010000_0001_m_000000" / partition,
    )
    assert warehouse.facts.read().count() == 1

    load_warehouse(site.stage(make_staged_row(video_id="next")), warehouse)
    assert facts(warehouse, "video_id") == [("aaaaaaaaaaa",), ("next",)]


def test_key_violations_fail_load_unless_tolerated(site):
    staging = site.stage(make_staged_row())
    warehouse = site.warehouse(make_staged_row())
    facts_df = warehouse.facts.read()
    warehouse.facts.append(facts_df.union(facts_df.replace(1, 99, "video_sk")))
    violations = {"pk_fact": 1, "fk_video": 1}

    for check in (
        lambda: validate(warehouse),
        lambda: load_warehouse(staging, warehouse),
    ):
        with pytest.raises(IntegrityError) as exc_info:
            check()
        assert exc_info.value.violations == violations
    assert (
        load_warehouse(staging, warehouse, tolerate_violations=True).violations
        == violations
    )

    audit(staging, warehouse, site.path("audit"))
    violating_keys_df = Table.under(
        site.spark, site.path("audit"), VIOLATING_KEYS
    ).read()
    assert collect_sorted_rows(violating_keys_df) == [
        ("fk_video", "99", 1),
        ("pk_fact", f"1|{DAY}", 1),
    ]


def test_rebuild_resets_surrogate_keys_and_preserves_unrelated_files(site):
    warehouse = site.warehouse(make_staged_row(video_id="gone"))
    notes_path = site.root / "warehouse" / "notes.txt"
    notes_path.write_text("kept")
    rebuild(site.stage(make_staged_row(video_id="new")), warehouse)
    assert facts(warehouse, "video_sk", "video_id") == [(1, "new")]
    assert notes_path.exists()


def test_dimension_load_handles_nulls_duplicates_and_missing_row_ids(site):
    duplicate_row = make_staged_row(
        row_id=7, category_name="Second", trending_date="24.31.02", publish_time="soon"
    )
    blank_row = {"run_date": RUN_1, "country_code": "SE"}
    staging = site.stage(
        duplicate_row,
        duplicate_row,
        blank_row,
        make_staged_row(row_id=9, category_name="First", channel_title=None),
        make_staged_row(
            row_id=None, category_name="First", channel_title="", video_id=None
        ),
        make_staged_row(category_id=11, category_name="Later file", file_name="b.csv"),
        make_staged_row(
            category_id=11,
            category_name="Earlier file",
            file_name="a.csv",
            publish_time="",
        ),
        make_staged_row(category_id=None, category_name="No id", trending_date=None),
    )
    warehouse = site.warehouse()

    report = load_dimensions(staging, warehouse)

    assert (report.rows_read, report.failed_values) == (
        8,
        {"publish_time": 3, "trending_date": 2},
    )
    assert report.inserted == {
        "dim_channel": 2,
        "dim_category": 2,
        "dim_time": 1,
        "dim_video": 1,
    }
    assert collect_sorted_rows(warehouse.categories.read()) == [
        (10, "First"),
        (11, "Earlier file"),
    ]

    empty_report = load_dimensions(replace(staging, runs=[]), warehouse)
    assert (
        empty_report.rows_read,
        empty_report.failed_values,
        set(empty_report.inserted.values()),
    ) == (0, {}, {0})
