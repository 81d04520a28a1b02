"""Tests for extracting raw files to staged and published Parquet. Malformed files are synthetic test data."""

import random

import pytest

from tests import plain_reading as plain
from tests.builders import (
    RUN_1,
    RUN_2,
    make_category_json,
    make_df,
    make_list_csv,
    make_staged_row,
)
from tests.compare import assert_rows_equal, collect_sorted_rows
from trendmart.plans.extract import (
    BROKEN_FILES,
    BrokenFileError,
    ExtractReport,
    extract,
    extract_strictly,
)
from trendmart.plans.publish import publish
from trendmart.quality.raw_files import garbled_files, header_drift
from trendmart.sources.list_files import (
    ListFormat,
    inspect_files,
    read_cells,
    write_records,
)
from trendmart.sources.staging import StagingArea
from trendmart.sources.table import Table

FILES_SCHEMA = "file_name string, run_date date, content binary"


def staged(site, *columns):
    return collect_sorted_rows(site.staging.read().select(*columns))


def quarantined(site):
    return collect_sorted_rows(
        Table.under(site.spark, site.path("quarantine"), BROKEN_FILES)
        .read()
        .select("file_name", "defect")
    )


def test_csv_parsing_matches_reference_on_random_input(spark):
    rng = random.Random(5)
    tokens = ['"', '"', '""', ",", ",", "\n", "\r\n", "\r", "a", "é", " ", "\\"]
    headers = rng.choices(
        ["title,tags,category_id\n", "title,category_id", "\r\ncategory_id,"], k=4000
    )
    texts = (
        header + "".join(rng.choices(tokens, k=rng.randrange(12))) for header in headers
    )
    raw = [(f"SE{i}.csv", RUN_1, text.encode()) for i, text in enumerate(texts)]
    files_df = make_df(spark, FILES_SCHEMA, raw)
    expected = [plain.read_file(*row) for row in raw]

    assert_rows_equal(
        inspect_files(files_df).select("file_name", "defect"),
        ((file.name, file.defect) for file in expected),
    )
    assert_rows_equal(
        read_cells(files_df).select(
            "file_name", "row_id", "title", "tags", "category_id"
        ),
        (
            (file.name, row_id, record["title"], record["tags"], record["category_id"])
            for file in expected
            for row_id, record in enumerate(file.cells(), start=1)
        ),
    )


def test_multi_megabyte_field_is_not_truncated(spark):
    description = 'a "quoted", word\r\n' * 200_000
    files_df = make_df(
        spark,
        FILES_SCHEMA,
        [("SE.csv", RUN_1, make_list_csv({"description": description}).encode())],
    )
    assert collect_sorted_rows(read_cells(files_df).select("description")) == [
        (description,)
    ]


@pytest.mark.usefixtures("uncoalesced")
def test_large_file_is_staged_by_multiple_tasks(site, monkeypatch):
    monkeypatch.setattr("trendmart.sources.list_files.RECORDS_PER_BLOCK", 10)
    raw = site.deliver(
        {"SE.csv": make_list_csv(*({"views": i} for i in range(1, 101)))}
    )
    extract(raw, site.staging, site.path("quarantine"))
    assert len(site.data_files("staging")) > 1
    assert staged(site, "row_id", "views") == [(i, i) for i in range(1, 101)]


def test_category_names_are_looked_up_per_country(site):
    csv_files = {
        name: make_list_csv({"category_id": 29})
        for name in ("CAvideos.csv", "NA list #1.csv", "USvideos.csv")
    }
    category_files = {
        "CA_category_id.json": make_category_json(("10", "Music")),
        "NA_category_id.json": "{cut",
    }
    raw = site.deliver(
        {
            **csv_files,
            **category_files,
            "US_category_id.json": make_category_json(("29", "Causes")),
        }
    )

    report = extract(raw, site.staging, site.path("quarantine"))

    assert report == ExtractReport(
        rows_written=3, broken_files=0, unreadable_documents=["NA_category_id.json"]
    )
    assert staged(site, "country_code", "category_name") == [
        ("CA", None),
        ("NA", None),
        ("US", "Causes"),
    ]
    assert (site.root / "staging" / f"run_date={RUN_1}" / "country_code=NA").is_dir()


def test_quarantines_malformed_files_once_and_stages_valid_files(site):
    raw = site.deliver(
        {
            "SE_fine.csv": make_list_csv({}),
            "SE_zero.csv": "",
            "SE_quote.csv": make_list_csv({}) + '"never closed',
            "SE_long.csv": make_list_csv({}) + "," * 16,
            "SE_upload.csv.tmp": make_list_csv({}),
        }
    )
    for _ in range(2):
        assert extract(raw, site.staging, site.path("quarantine")).broken_files == 3

    assert staged(site, "file_name") == [("SE_fine.csv",)]
    defects = [
        ("SE_long.csv", "long_record"),
        ("SE_quote.csv", "open_quote"),
        ("SE_zero.csv", "no_header"),
    ]
    assert quarantined(site) == defects


@pytest.mark.parametrize("broken", [[], ["DK 100%25+é.csv", "NO.csv"]])
def test_only_malformed_files_are_reread(site, broken):
    raw = site.deliver(
        {f"SE{i}.csv": make_list_csv({}) for i in range(20)}
        | dict.fromkeys(broken, "<html>")
    )
    rows_written, suspect_files_df = write_records(
        raw.lists(), lambda df: len(df.collect())
    )
    for valid_file in (site.root / "raw").glob("SE*.csv"):
        valid_file.unlink()
    assert (rows_written, collect_sorted_rows(suspect_files_df)) == (
        20,
        [(name, RUN_1, b"<html>") for name in broken],
    )


@pytest.mark.parametrize("sound", [0, 5])
def test_detects_malformed_file_with_or_without_valid_files_in_same_slot(
    site, monkeypatch, sound
):
    monkeypatch.setattr("trendmart.sources.list_files.FILE_SLOTS", 1)
    raw = site.deliver(
        {f"SE{i}.csv": make_list_csv({}) for i in range(sound)} | {"NO.csv": "<html>"}
    )
    assert extract(raw, site.staging, site.path("quarantine")) == ExtractReport(
        sound, 1, []
    )
    assert quarantined(site) == [("NO.csv", "no_header")]


def test_extract_overwrites_only_delivered_date_and_country_partitions(site):
    site.stage(
        make_staged_row(title="old"),
        make_staged_row(title="other country", country_code="NO"),
        make_staged_row(title="other run", run_date=RUN_2),
    )
    extract(
        site.deliver({"SE.csv": make_list_csv({"title": "new"})}),
        site.staging,
        site.path("quarantine"),
    )
    assert staged(site, "title") == [("new",), ("other country",), ("other run",)]


def test_strict_extract_raises_with_file_name_and_leaves_staging_unchanged(site):
    site.stage(make_staged_row(title="old"))
    with pytest.raises(BrokenFileError, match="NO.csv"):
        extract_strictly(
            site.deliver({"SE.csv": make_list_csv({}), "NO.csv": "<html>"}),
            site.staging,
        )
    assert staged(site, "title") == [("old",)]


def test_missing_tokens_can_be_kept_as_text(site):
    raw = site.deliver({"SE.csv": make_list_csv({"title": "None"}, {"title": ""})})
    extract(
        raw, site.staging, site.path("quarantine"), ListFormat(missing_tokens=("",))
    )
    assert staged(site, "title") == [(None,), ("None",)]


def test_undecodable_file_is_quarantined(site):
    cp932_csv = make_list_csv({"title": "さくら"}).encode("cp932")
    raw = site.deliver({"JP.csv": cp932_csv, "KR.csv": cp932_csv + b"\x81"})
    extract(
        raw,
        site.staging,
        site.path("quarantine"),
        ListFormat(fallback_encodings=("cp932",)),
    )
    assert staged(site, "title") == [("さくら",)]
    assert quarantined(site) == [("KR.csv", "undecodable")]


def test_garbled_files_are_reported_with_detected_encoding(site):
    russian_csv = make_list_csv({"title": "Привет"}, {"title": "мир"}, {}).encode()
    raw = site.deliver(
        {
            "JP.csv": make_list_csv({"title": "さくら"}, {}).encode("cp932"),
            "FR.csv": make_list_csv({"title": "Crème brûlée"}).encode("latin-1"),
            "RU_sound.csv": russian_csv,
            "RU_damaged.csv": russian_csv.replace("П".encode(), b"\xff"),
        }
    )
    expected = [
        ("JP.csv", RUN_1, "cp932", 2, 1, 0),
        ("RU_damaged.csv", RUN_1, "utf-8", 3, 2, 1),
    ]
    assert collect_sorted_rows(garbled_files(raw.lists())) == expected


def test_publish_copies_selected_run_idempotently(site, caplog):
    staging = site.stage(
        make_staged_row(), make_staged_row(), make_staged_row(run_date=RUN_2)
    )
    published = StagingArea(site.spark, f"file:{site.root}/out")

    assert [publish(staging, published, [RUN_1]) for _ in range(2)] == [2, 2]
    assert publish(staging, published, [RUN_1.replace(year=2000)]) == 0

    assert "Published nothing" in caplog.text
    assert collect_sorted_rows(published.read()) == collect_sorted_rows(
        staging.read({"run_date": [RUN_1]})
    )


def test_bom_is_stripped_from_header_of_corrupt_file(site):
    # The trailing byte is intentionally invalid UTF-8.
    raw = site.deliver({"SE.csv": make_list_csv({}).encode("utf-8-sig") + b"\xff"})
    assert header_drift(raw.lists()).count() == 0


def test_republish_removes_stale_country_partition(site):
    published = StagingArea(site.spark, site.path("published"))
    publish(
        site.stage(
            make_staged_row(country_code="N:"),
            make_staged_row(country_code="N:", run_date=RUN_2),
        ),
        published,
        [RUN_1, RUN_2],
    )
    for file in site.data_files("staging"):
        file.unlink()
    publish(site.stage(make_staged_row()), published, [RUN_1, RUN_2])
    assert collect_sorted_rows(published.read().select("run_date", "country_code")) == [
        (RUN_1, "SE"),
        (RUN_2, "N:"),
    ]
