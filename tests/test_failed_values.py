"""Tests for recording values that fail type conversion. IDs and malformed values are synthetic test data."""

import pytest

from tests.builders import make_staged_row, make_row_without_category_name
from tests.compare import collect_sorted_rows
from tests.test_traffic import BATCH_ROWS, traffic
from trendmart.plans.load import load_warehouse
from trendmart.quality.failed_values import FAILED_VALUES, record_failed_values


def test_recording_failed_values_adds_one_scan_to_four_scan_load(site):
    warehouse = site.warehouse()
    staging = site.stage(
        make_staged_row(publish_time="soon"), *[make_staged_row()] * (BATCH_ROWS - 1)
    )

    with traffic(site) as metrics:
        report = load_warehouse(
            staging, warehouse, inspect_files=True, keep_failed_values=True
        )

    assert (report.rows_read, report.failed_values) == (BATCH_ROWS, {"publish_time": 1})
    assert collect_sorted_rows(
        warehouse.side_table(FAILED_VALUES).read().select("row_id", "effect")
    ) == [(1, "stored_null")]
    assert metrics["read"] // BATCH_ROWS == 5


@pytest.mark.parametrize("plan", ["uncoalesced", "as_if_large"])
def test_records_failed_values_for_null_video_ids_and_dropped_duplicates(
    site, request, plan
):
    request.getfixturevalue(plan)
    warehouse = site.warehouse()
    staging = site.stage(
        make_staged_row(video_id=None, publish_time="no id"),
        make_staged_row(video_id=None, trending_date="no day"),
        make_staged_row(video_id="", publish_time=""),
        make_staged_row(video_id="twice"),
        make_staged_row(video_id="twice", publish_time="beaten"),
        make_row_without_category_name(video_id="late", publish_time="no category"),
        make_staged_row(video_id="late", publish_time="admitted"),
        make_row_without_category_name(
            video_id="helped", category_id=7, publish_time="named elsewhere"
        ),
        make_staged_row(
            video_id="sound", category_id=7, publish_time=None, trending_date=None
        ),
    )

    record_failed_values(staging.read(), warehouse)

    assert collect_sorted_rows(
        warehouse.side_table(FAILED_VALUES)
        .read()
        .select("row_id", "raw_value", "effect")
    ) == [
        (1, "no id", "unused"),
        (2, "no day", "no_fact"),
        (3, "", "stored_null"),
        (5, "beaten", "unused"),
        (6, "no category", "unused"),
        (7, "admitted", "stored_null"),
        (8, "named elsewhere", "stored_null"),
    ]


@pytest.mark.parametrize("rows", [0, 1])
def test_batch_without_failures_leaves_table_empty(site, rows):
    warehouse = site.warehouse()
    record_failed_values(site.stage(make_staged_row()).read().limit(rows), warehouse)
    assert warehouse.side_table(FAILED_VALUES).read().isEmpty()
