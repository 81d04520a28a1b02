"""Tests for staging areas written by other tools. Corrupt files are synthetic test data."""

from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import RUN_1, RUN_2, Site, make_staged_row
from tests.compare import collect_sorted_rows
from tests.test_traffic import BATCH_ROWS, traffic
from trendmart.plans.file_loads import FILE_OUTCOMES, load_readable_files
from trendmart.plans.intake import QUARANTINED_FILES
from trendmart.plans.load import load_dimensions, load_facts, load_warehouse
from trendmart.quality.failed_values import FAILED_VALUES
from trendmart.sources.mixed_files import read_valid_files, read_unified


def write_unpartitioned_file(site, run_date, country, *rows, **options):
    """Write a Parquet file as a DataFrame library would: inferred schema, with the run date only in the file name."""
    path = site.root / "staging" / f"{run_date:%Y_%m_%d}_{country}_videos.parquet"
    path.parent.mkdir(exist_ok=True)
    table = pa.Table.from_pylist(
        [{**row, "country_code": country} for row in rows or [make_staged_row()]]
    )
    pq.write_table(table.drop_columns("run_date").slice(0, len(rows)), path, **options)
    return path


def write_partially_corrupt_file(site, run_date, country, row):
    """Write a Parquet file with the same row in two row groups, then corrupt the second group."""
    path = write_unpartitioned_file(site, run_date, country, row, row, row_group_size=1)
    with path.open("r+b") as file:
        file.seek(pq.read_metadata(path).row_group(1).column(2).data_page_offset)
        file.write(b"\xff" * 20)


def test_files_with_different_schemas_are_read_as_one_table(site, monkeypatch):
    write_unpartitioned_file(
        site,
        RUN_1,
        "SE",
        make_staged_row(views=5.0, likes=None),
        make_staged_row(views=1e30, likes=None),
    )
    write_unpartitioned_file(
        site,
        RUN_2,
        "NO",
        dict(reversed(make_staged_row(views=7, likes="12", rank=1).items())),
    )
    df = read_unified(site.staging).select(
        "run_date", "country_code", "row_id", "views", "likes"
    )
    assert collect_sorted_rows(df) == [
        (RUN_1, "SE", 1, 5, None),
        (RUN_1, "SE", 2, None, None),
        (RUN_2, "NO", 1, 7, 12),
    ]
    monkeypatch.setattr("trendmart.sources.mixed_files.MAX_RESCANNED_LAYOUTS", 0)
    assert collect_sorted_rows(
        read_valid_files(site.staging)[0]
    ) == collect_sorted_rows(read_unified(site.staging))


def test_parses_partition_values_from_path_evaluating_each_regex_once(site):
    expected_partitions = {
        "2024_02_01_SE_videos.parquet": (RUN_1, "SE"),
        "old files/2024_02_08_N+_videos.parquet": (RUN_2, "N+"),
        "2024_02_30_SE_videos.parquet": (None, "SE"),
        "x2024_02_01_SE_videos.parquet": (None, None),
        "run_date=2024-02-08/2024_02_01_NO_videos.parquet": (RUN_2, "NO"),
        "run_date=/country_code=/2024_02_01_DK_videos.parquet": (RUN_1, "DK"),
        "run_date=2024-02-01/country_code=A%2FB/part.parquet": (RUN_1, "A/B"),
    }
    for name in expected_partitions:
        path = site.root / "staging" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table({"title": [name]}), path)

    df = read_unified(site.staging).select("title", "run_date", "country_code")

    assert {
        name: (run_date, country) for name, run_date, country in df.collect()
    } == expected_partitions
    # Two regexp_extract calls per column, plus the fallback for a country code that cannot be URL-decoded.
    assert (
        df._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract") == 5
    )


def test_read_unified_raises_with_name_of_unreadable_file(site):
    write_unpartitioned_file(site, RUN_1, "SE", make_staged_row()).write_bytes(
        b"not parquet"
    )
    with pytest.raises(OSError, match="SE_videos"):
        read_unified(site.staging)


def test_files_from_other_runs_are_not_opened(site):
    write_unpartitioned_file(site, RUN_1, "SE", make_staged_row()).write_bytes(
        b"not parquet"
    )
    write_unpartitioned_file(site, RUN_2, "SE", make_staged_row())
    site.stage(make_staged_row(run_date=RUN_2, country_code="NO"))
    df = read_unified(replace(site.staging, runs=[RUN_2])).select(
        "run_date", "country_code"
    )
    assert collect_sorted_rows(df) == [(RUN_2, "NO"), (RUN_2, "SE")]


@pytest.mark.parametrize("rescanned_layouts", [0, 3])
def test_no_rows_are_loaded_from_partially_corrupt_file(
    site, monkeypatch, rescanned_layouts
):
    monkeypatch.setattr(
        "trendmart.sources.mixed_files.MAX_RESCANNED_LAYOUTS", rescanned_layouts
    )
    write_unpartitioned_file(
        site, RUN_1, "AR", make_staged_row(video_id="zero bytes")
    ).write_bytes(b"")
    corrupt_path = write_unpartitioned_file(
        site,
        RUN_1,
        "BR",
        make_staged_row(video_id="sound part"),
        make_staged_row(video_id="damaged part"),
        row_group_size=1,
    )
    with corrupt_path.open("r+b") as file:
        file.seek(
            pq.read_metadata(corrupt_path).row_group(1).column(2).data_page_offset
        )
        file.write(b"\xff" * 20)
    write_unpartitioned_file(site, RUN_1, "NO")
    write_unpartitioned_file(
        site,
        RUN_1,
        "SE",
        make_staged_row(video_id="fine"),
        make_staged_row(video_id="fine"),
    )
    warehouse = site.warehouse()

    outcomes_df = load_readable_files(site.staging, warehouse).drop("run_date")

    expected = [
        ("AR", "failed", 0, 0),
        ("BR", "failed", 0, 0),
        ("NO", "empty", 0, 0),
        ("SE", "loaded", 2, 1),
    ]
    assert collect_sorted_rows(outcomes_df) == expected
    assert collect_sorted_rows(warehouse.video_keys()) == [("fine", 1)]
    assert (
        warehouse.side_table(FILE_OUTCOMES).read().filter("error IS NOT NULL").count()
        == 2
    )


def test_dimension_and_fact_jobs_read_unpartitioned_files_and_skip_corrupt_file(site):
    write_unpartitioned_file(site, RUN_1, "AR", make_staged_row()).write_bytes(
        b"not parquet"
    )
    write_unpartitioned_file(site, RUN_1, "SE", make_staged_row(views=5.0))
    warehouse = site.warehouse()

    reports = [job(site.staging, warehouse) for job in (load_dimensions, load_facts)]

    assert [report.skipped_files for report in reports] == [1, 1]
    assert collect_sorted_rows(warehouse.facts.read().select("views")) == [(5,)]
    assert collect_sorted_rows(
        warehouse.side_table(QUARANTINED_FILES).read().select("country_code")
    ) == [("AR",)]


def test_dimension_and_fact_jobs_reuse_counts_from_validation_scan(site):
    write_unpartitioned_file(
        site,
        RUN_1,
        "SE",
        *[make_staged_row(likes="many")] * (BATCH_ROWS - 1),
        dict.fromkeys(make_staged_row()),
    )
    warehouse = site.warehouse()

    for job, expected_scans in ((load_dimensions, 3), (load_facts, 2)):
        with traffic(Site(site.spark, site.root / job.__name__)) as metrics:
            report = job(site.staging, warehouse)

        assert (report.rows_read, report.failed_values) == (
            BATCH_ROWS,
            {"likes": BATCH_ROWS - 1},
        )
        assert set(report.inserted.values()) == {1}
        assert metrics["read"] // BATCH_ROWS == expected_scans


def test_dimension_and_fact_jobs_count_no_rows_from_partially_corrupt_file(site):
    write_partially_corrupt_file(
        site, RUN_1, "AR", make_staged_row(publish_time="soon")
    )
    warehouse = site.warehouse()

    for job in (load_dimensions, load_facts):
        report = job(site.staging, warehouse)
        assert (report.rows_read, report.skipped_files, report.failed_values) == (
            0,
            1,
            {},
        )
        assert set(report.inserted.values()) == {0}


def test_write_to_unpartitioned_staging_area_is_rejected(site):
    unpartitioned_file = write_unpartitioned_file(site, RUN_1, "SE", make_staged_row())
    for write in (site.staging.append, site.staging.replace_partitions):
        with pytest.raises(ValueError, match="would hide them"):
            write(read_unified(site.staging))
    assert site.data_files("staging") == {unpartitioned_file}


def test_type_conversion_failures_are_counted_and_recorded_with_effect(site):
    first_row = make_staged_row(views="7", likes="1,204", publish_time="junk")
    second_row = make_staged_row(views="12k", likes="x")
    write_unpartitioned_file(site, RUN_1, "SE", first_row, second_row)
    warehouse = site.warehouse()
    for _ in range(2):
        report = load_warehouse(site.staging, warehouse, keep_failed_values=True)

    assert report.failed_values == {"likes": 2, "publish_time": 1, "views": 1}
    assert collect_sorted_rows(
        warehouse.side_table(FAILED_VALUES)
        .read()
        .select("row_id", "raw_value", "effect")
    ) == [
        (1, "1,204", "stored_null"),
        (1, "junk", "stored_null"),
        (2, "12k", "no_fact"),
        (2, "x", "unused"),
    ]
