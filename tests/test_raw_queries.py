"""Tests that queries on raw files match a plain Python reference implementation."""

from collections import Counter, defaultdict

from tests import plain_reading as plain
from tests.compare import assert_rows_equal
from trendmart.queries import audits, extracts, loads, streams
from trendmart.schemas import COUNT_COLUMNS, LIST_RECORD_SCHEMA


def by_staged_file(records):
    records_by_file = defaultdict(list)
    for record in records:
        records_by_file[record["run_date"], record["country_code"]].append(record)
    return records_by_file


def non_null_values(records, column):
    return [record[column] for record in records if record[column] is not None]


def sum_views(records):
    views = non_null_values(records, "views")
    return sum(views) if views else None


def test_extracted_rows(spark, data_dir):
    expected = (record.values() for record in plain.expected_staged_records(data_dir))
    assert_rows_equal(extracts.extract_snapshots(spark, data_dir), expected)


def test_file_verdicts(spark, data_dir):
    def classify_file(file):
        if not file.is_list:
            return "ignored", None, None
        if file.defect:
            return file.defect, file.encoding, None
        return "ok" if file.records else "empty", file.encoding, len(file.records)

    expected = (
        (file.name, file.name[:2], file.size, *classify_file(file))
        for file in plain.read_files(data_dir)
    )
    assert_rows_equal(extracts.csv_file_verdicts(spark, data_dir), expected)


def test_header_drift(spark, data_dir):
    schema_columns = LIST_RECORD_SCHEMA.names
    expected = [
        (
            file.name,
            file.run_date,
            ",".join(sorted(set(schema_columns) - set(file.header))),
            ",".join(sorted(set(file.header) - set(schema_columns))),
            [name for name in file.header if name in schema_columns]
            != [name for name in schema_columns if name in file.header],
        )
        for file in plain.read_files(data_dir)
        if file.is_list and file.defect != "no_header" and file.header != schema_columns
    ]
    assert expected
    assert_rows_equal(extracts.csv_header_drift(spark, data_dir), expected)


def test_cell_quality(spark, data_dir):
    parsers = {"trending_date": plain.day_of, "publish_time": plain.instant_of}
    quality_counts = defaultdict(Counter)
    for file in plain.read_files(data_dir):
        for cells in file.cells():
            for name, cell in cells.items():
                value = (
                    parsers[name](cell)
                    if name in parsers
                    else plain.cast_cell(name, cell)
                )
                quality_counts[file.name[:2], name][
                    "missing" if cell is None else "bad" if value is None else "good"
                ] += 1
    expected = (
        (*key, counts["missing"], counts["bad"], counts["good"])
        for key, counts in quality_counts.items()
    )
    assert_rows_equal(extracts.cell_quality_report(spark, data_dir), expected)


def test_category_mapping(spark, data_dir):
    entries = plain.read_category_entries(data_dir)
    expected = (
        (*key, snippet["title"], snippet.get("assignable"))
        for key, snippet in entries.items()
    )
    assert_rows_equal(extracts.category_mapping(spark, data_dir), expected)


def test_unmapped_categories(spark, data_dir):
    staged_rows = plain.read_table_rows(data_dir, "staged_rows")
    stored_ids = {
        row["category_id"]
        for row in plain.read_table_rows(data_dir, "stored_categories")
    }
    mapped_ids = {
        row["category_id"] for row in staged_rows if row["category_name"] is not None
    }
    document_counts = Counter(
        category_id for _, category_id in plain.read_category_entries(data_dir)
    )
    unmapped_videos = defaultdict(list)
    for row in staged_rows:
        if row["category_id"] is not None and row["category_name"] is None:
            unmapped_videos[row["country_code"], row["category_id"]].append(
                row["video_id"]
            )
    expected = (
        (
            country,
            category_id,
            len(ids),
            len(set(ids) - {None}),
            category_id in stored_ids,
            category_id in mapped_ids,
            document_counts[category_id],
        )
        for (country, category_id), ids in unmapped_videos.items()
    )
    assert_rows_equal(audits.unmapped_categories(spark, data_dir), expected)


def test_extract_fail_fast(spark, data_dir):
    files_by_run = defaultdict(list)
    for file in plain.read_files(data_dir):
        if file.is_list:
            files_by_run[file.run_date].append(file)
    expected = []
    for run_date, files in files_by_run.items():
        first_corrupt_file = min(
            (file.name for file in files if file.defect), default=None
        )
        rows_written = (
            0 if first_corrupt_file else sum(len(file.records) for file in files)
        )
        expected.append(
            (
                run_date,
                len(files),
                "failed" if first_corrupt_file else "done",
                first_corrupt_file,
                rows_written,
            )
        )
    assert_rows_equal(extracts.extract_fail_fast(spark, data_dir), expected)


def test_reextract_overwrites_only_matching_partitions(spark, data_dir):
    existing = by_staged_file(plain.read_table_rows(data_dir, "staged_rows"))
    latest_run_date = max(run_date for run_date, _ in existing)
    incoming = by_staged_file(
        {**record, "run_date": latest_run_date}
        for record in plain.expected_staged_records(data_dir)
    )
    expected = []
    for key, rows in (existing | incoming).items():
        state = (
            "kept"
            if key not in incoming
            else "replaced" if key in existing else "added"
        )
        expected.append(
            (
                *key,
                state,
                len(rows),
                len(non_null_values(rows, "category_name")),
                sum_views(rows),
            )
        )
    assert_rows_equal(extracts.reextract_same_day(spark, data_dir), expected)


def test_streaming_extract(spark, data_dir):
    expected = []
    for key, rows in by_staged_file(plain.expected_staged_records(data_dir)).items():
        file_count, video_count = (
            len(set(non_null_values(rows, name))) for name in ("file_name", "video_id")
        )
        expected.append(
            (
                *key,
                file_count,
                len(rows),
                len(non_null_values(rows, "category_name")),
                video_count,
                sum_views(rows),
            )
        )
    assert_rows_equal(streams.stream_extract_files(spark, data_dir), expected)


def test_raw_files_to_warehouse(spark, data_dir):
    records = plain.expected_staged_records(data_dir)
    categories = {}
    videos = {}
    facts = {}
    for record in records:
        if record["category_name"] is not None:
            categories.setdefault(record["category_id"], record["category_name"])
    for record in records:
        if record["video_id"] is not None and record["category_id"] in categories:
            video = (
                record["title"],
                record["channel_title"],
                record["category_id"],
                categories[record["category_id"]],
            )
            videos.setdefault(record["video_id"], video)
    for record in records:
        day = plain.day_of(record["trending_date"])
        if record["video_id"] in videos and day and record["views"] is not None:
            facts.setdefault(
                (record["video_id"], day),
                [record[name] for name in (*COUNT_COLUMNS, "country_code")],
            )

    result_df = loads.raw_files_to_warehouse(spark, data_dir)

    assert_rows_equal(
        result_df.drop("video_sk"),
        ((*key, *fact, *videos[key[0]]) for key, fact in facts.items()),
    )
    surrogate_keys = {
        video_id: video_sk for video_sk, video_id in enumerate(sorted(videos), start=1)
    }
    assert_rows_equal(
        result_df.select("video_id", "video_sk"),
        ((video_id, surrogate_keys[video_id]) for video_id, _ in facts),
    )
