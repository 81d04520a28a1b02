"""Tests that packing and splitting files preserves the original records exactly. The edge-case CSVs are synthetic."""

import random

import pytest
from pyspark.errors import SparkRuntimeException

from tests.builders import RUN_1, RUN_2, make_category_json, make_list_csv
from tests.compare import collect_sorted_rows
from trendmart.plans.extract import BROKEN_FILES, extract
from trendmart.plans.pack import pack
from trendmart.quality.raw_files import file_verdicts, header_drift
from trendmart.sources.list_files import DEFAULT_FORMAT, ListFormat, read_cells
from trendmart.sources.table import Table

CELLS = [
    "",
    "é",
    '5" disk',
    '"a,b"',
    '"\n"',
    '"one\r\ntwo"',
    '"""\n"""',
    '"\n\n\n\n\n\n\nlong\n"',
    '"x\n"",""\ny"z',
]


def generate_multiline_csv(rng, num_records):
    lines = (",".join(rng.choices(CELLS, k=2)) + f",{i}" for i in range(num_records))
    return "title,tags,category_id\n" + "".join(
        line + rng.choice(["\n", "\r\n", "\n\n"]) for line in lines
    )


def generate_edge_case_files(rng):
    """Return CSV bytes by file name, covering valid files and files with one deliberate defect each."""
    base_csv = "title,category_id\n" + "".join(
        f"café {number},{number}\n" for number in range(60)
    )
    return {
        "SE.csv": generate_multiline_csv(rng, 250).encode("utf-8-sig"),
        "FR.csv": generate_multiline_csv(rng, 250).encode("latin-1"),
        "JP.csv": (base_csv.replace("café", "表示") + "かな,1").encode("cp932"),
        "BB bad byte.csv": base_csv.encode("utf-8-sig") + b"\xff,1",
        "LL long record.csv": (base_csv + "a,1,too many\n").encode(),
        "OO open quote.csv": base_csv.replace("café 3,", '"café 3,').encode(),
        "NN no header.csv": base_csv.replace("category_id", "other").encode(),
        "EE late header.csv": ("\n" * 20 + '"two\nlines",' + base_csv).encode(),
    }


@pytest.mark.usefixtures("as_if_large", "tiny_splits")
@pytest.mark.parametrize(
    ("lines_per_part", "list_format"),
    [(1, DEFAULT_FORMAT), (7, ListFormat(("ascii",), True))],
)
def test_splitting_files_preserves_results(site, lines_per_part, list_format):
    originals = generate_edge_case_files(random.Random(lines_per_part))
    folder = site.deliver(originals)

    archive = pack(
        folder,
        site.path("archive"),
        list_format,
        max_file_bytes=100,
        lines_per_part=lines_per_part,
    )

    for reader in (read_cells, file_verdicts, header_drift):
        assert collect_sorted_rows(
            reader(archive.lists(), list_format)
        ) == collect_sorted_rows(reader(folder.lists(), list_format))
    parts = collect_sorted_rows(
        archive.lists().select("file_name", "part.number", "content")
    )
    assert {
        name: b"".join(part[2] for part in parts if part[0] == name)
        for name in originals
    } == originals
    assert max(len(content) for *_, content in parts) < 200


def test_split_file_is_fully_quarantined_and_rejects_other_encodings(site):
    # The file is intentionally corrupt.
    content = make_list_csv(*[{}] * 20).encode() + b"\xff" + b"," * 30
    archive = pack(
        site.deliver({"SE.csv": content}),
        site.path("archive"),
        max_file_bytes=100,
        lines_per_part=5,
    )

    report = extract(archive, site.staging, site.path("quarantine"))

    quarantined_df = (
        Table.under(site.spark, site.path("quarantine"), BROKEN_FILES)
        .read()
        .filter("defect = 'long_record'")
    )
    assert (report.rows_written, report.broken_files) == (0, 1)
    assert (
        b"".join(
            part
            for _, part in collect_sorted_rows(quarantined_df.select("part", "content"))
        )
        == content
    )
    with pytest.raises(SparkRuntimeException, match="packed for other encodings"):
        read_cells(archive.lists(), ListFormat(("cp1251",))).collect()


def test_archive_accumulates_runs_and_extracts_same_rows_as_source_folders(site):
    category_files = {"SE_category_id.json": make_category_json(("10", "Music"))}
    first_run = site.deliver(
        {"SE.csv": make_list_csv({"views": 0}), "NO.csv": ""}, RUN_1, "earlier"
    )
    second_run = site.deliver(
        {
            "SE.csv": make_list_csv(*({"views": n} for n in range(1, 30))),
            **category_files,
        },
        RUN_2,
        "later",
    )
    for folder in (first_run, second_run, second_run):
        archive = pack(
            folder, site.path("archive"), max_file_bytes=1000, lines_per_part=10
        )

    report = extract(archive, site.staging, site.path("quarantine"))

    assert (report.rows_written, report.broken_files) == (30, 1)
    staged_rows = collect_sorted_rows(
        site.staging.read().select(
            "run_date", "file_name", "row_id", "views", "category_name"
        )
    )
    assert [row[3:] for row in staged_rows] == [(views, "Music") for views in range(30)]
    assert staged_rows[-1][1:3] == ("SE.csv", 29)
