"""Generate edge-case data folders constrained only by the declared schemas and unique keys.

All data is synthetic, including the deliberately malformed ids, dates and files.
"""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from tests.builders import make_arrow_table, make_category_json, make_list_csv
from trendmart.schemas import (
    COUNT_COLUMNS,
    FLAG_COLUMNS,
    LIST_RECORD_SCHEMA,
    LOAD_JOURNAL_SCHEMA,
    STAGED_ROWS,
    STAR_SCHEMA_TABLES,
)
from trendmart.sources.data_folder import STORED_TABLE_NAMES
from trendmart.sources.raw import CATEGORY_FILES_SCHEMA, LIST_FILES_SCHEMA

SCHEMAS = {
    "csv_files": LIST_FILES_SCHEMA,
    "category_files": CATEGORY_FILES_SCHEMA,
    "staged_rows": StructType(
        [field for field in STAGED_ROWS.schema if field.name != "file_name"]
    ),
    **{STORED_TABLE_NAMES[spec.name]: spec.schema for spec in STAR_SCHEMA_TABLES},
    "load_journal": LOAD_JOURNAL_SCHEMA,
}

RUN_DATES = [dt.date(2024, 1, 4) + dt.timedelta(weeks=week) for week in range(4)]
DAYS = [dt.date(2023, 12, 24) + dt.timedelta(days=day) for day in range(24)]
COUNTRIES = ["BR", "BR", "NA", "SE", "01"]
IDS = [f"video{i:06d}" for i in range(40)]

# Includes strings that look identical but differ in bytes. The last two sort differently in UTF-8 and UTF-16.
TEXTS = [
    "",
    " ",
    "Caf\u00e9",
    "Cafe\u0301",
    "café",
    "Café ",
    'say "hi",\r\nbye\\',
    "\uff5a",
    "\U0001f600",
]
TITLES = TEXTS + [f"Channel {i}" for i in range(12)]
TAGS = [
    "pop",
    "POP",
    '" pop "',
    "Ölmühle",
    "two words",
    "[none]",
    "",
    '""',
    "\uff5a",
    "\U0001f600",
    "rare",
]
EDGE_CASE_DATES = [
    None,
    "",
    "24.31.02",
    "24.1.2",
    "2024-01-02",
    "99.01.12",
    "24.02.01\n",
    "00.29.02",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "junk",
    "1400-12-20T23:59:59Z",
    "2024-01-01T00:00:00.250Z",
    "2023-02-30T10:00:00Z",
    "2023-12-20",
]
NUMBERS = [None, 0, -1, 7, 7, 150, 4000, 2**40]


def write_empty_tables(folder: Path) -> str:
    return _write(folder, dict.fromkeys(SCHEMAS, []))


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    tables = {
        **_generate_raw_files(rng),
        "staged_rows": _generate_staged_rows(rng),
        **_generate_stored_tables(rng),
    }
    return _write(folder, {**tables, "load_journal": _generate_journal(rng, tables)})


def _generate_journal(rng: random.Random, tables: dict[str, list[dict]]) -> list[dict]:
    return [
        {column: row.get(column) for column in SCHEMAS[stored_name].names}
        | {
            "table_name": name if rng.random() < 0.95 else name.upper(),
            "run_date": rng.choice(RUN_DATES[:2]),
        }
        for name, stored_name in STORED_TABLE_NAMES.items()
        for row in tables[stored_name]
        for _ in range(rng.choice([0, 1, 1, 1, 2]))
    ]


def _write(folder: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), folder / f"{name}.parquet"
        )
    return str(folder)


def _generate_tags(rng: random.Random) -> str | None:
    return (
        "|".join(rng.choices(TAGS, k=rng.randrange(7))) if rng.random() < 0.9 else None
    )


def _generate_record(rng: random.Random) -> dict[str, object]:
    video_index = 0 if rng.random() < 1 / 3 else rng.randrange(len(IDS))
    return {
        "video_id": (
            IDS[video_index]
            if rng.random() < 0.9
            else rng.choice([None, "", "#NAME?", IDS[video_index].upper()])
        ),
        "trending_date": (
            f"{rng.choice(DAYS):%y.%d.%m}"
            if rng.random() < 0.85
            else rng.choice(EDGE_CASE_DATES)
        ),
        "title": rng.choice([None, *TEXTS]),
        "channel_title": (
            TITLES[video_index % len(TITLES)]
            if rng.random() < 0.97
            else rng.choice([None, *TITLES[:4]])
        ),
        "category_id": (
            video_index % 7 if rng.random() < 0.95 else rng.choice([None, 1, 2**40])
        ),
        "publish_time": rng.choice(EDGE_CASE_TIMESTAMPS),
        "tags": _generate_tags(rng),
        "thumbnail_link": rng.choice(
            [None, "junk", f"https://thumbs.example/{IDS[video_index]}/small.jpg"]
        ),
        "description": rng.choice([None, *TEXTS]),
        **{name: rng.choice(NUMBERS) for name in COUNT_COLUMNS},
        **{name: rng.choice([None, True, False]) for name in FLAG_COLUMNS},
    }


def _generate_staged_rows(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(400):
        record = _generate_record(rng)
        run_date = rng.choice(RUN_DATES)
        # Category 5 gets a name only in the later runs, and 6 never does.
        is_named = record["category_id"] != 6 and (
            record["category_id"] != 5 or run_date > RUN_DATES[1]
        )
        category_name = rng.choice([None, "Music", "music ", ""]) if is_named else None
        rows.append(
            {
                **record,
                "run_date": run_date,
                "country_code": rng.choice(COUNTRIES),
                "category_name": category_name,
            }
        )
    rows += [
        {**original, "run_date": RUN_DATES[-1]} for original in rng.choices(rows, k=60)
    ]
    rows.append({"run_date": RUN_DATES[1], "country_code": "ZZ"})
    return [
        {**row, "row_id": row_id}
        for row, row_id in zip(rows, rng.sample(range(-500, 500), len(rows)))
    ]


def _generate_stored_tables(rng: random.Random) -> dict[str, list[dict]]:
    base_timestamp = dt.datetime(2023, 12, 20, tzinfo=dt.timezone.utc)
    surrogate_keys = [*range(3, 60, 3), 2**33]
    videos = [
        {
            **_generate_record(rng),
            "video_sk": video_sk,
            "video_id": video_id,
            "publish_time": (
                base_timestamp + dt.timedelta(hours=71 * rng.randrange(6))
                if rng.random() < 0.9
                else None
            ),
            "channel_id": rng.choice([None, 1, 2, 2, 2, 4, 6, 8]),
            "category_id": rng.choice([0, 1, 2, 77]),
        }
        for video_sk, video_id in zip(surrogate_keys, [None, "#NAME?", *IDS[1::2]])
    ]
    return {
        "stored_channels": [
            {
                "channel_id": 2 * i,
                "channel_title": title,
                "channel_update_timestamp": base_timestamp,
            }
            for i, title in enumerate([None, *TITLES[::3]], start=1)
        ],
        "stored_categories": [
            {"category_id": i, "category_name": name}
            for i, name in enumerate(["Music", "Music", "Old"])
        ],
        "stored_videos": videos,
        "stored_dates": [
            {
                "trending_date": day,
                "day_of_week": f"{day:%a}",
                "month": str(day.month),
                "quarter": str((day.month + 2) // 3),
                "year": day.year,
            }
            for day in DAYS
            if day.day % 9
        ],
        "stored_views": [
            {
                "video_sk": video_sk,
                "trending_date": day,
                **{
                    name: rng.choice(NUMBERS[name == "views" :])
                    for name in COUNT_COLUMNS
                },
                "country_code": rng.choice(COUNTRIES),
            }
            for video_sk in [1, *surrogate_keys[:-2], surrogate_keys[-1]]
            for day in rng.sample(DAYS, rng.randrange(1, 16))
        ],
    }


def _generate_raw_files(rng: random.Random) -> dict[str, list[dict]]:
    def generate_csv(header: list[str] = LIST_RECORD_SCHEMA.names) -> str:
        edge_case_cells = [
            "NA",
            "none",
            " NA",
            "1,204",
            "7.0",
            "7.5",
            "-0",
            "+5",
            str(2**63),
            "TRUE",
            "maybe",
        ]
        dirty_records = (
            {**_generate_record(rng), rng.choice(header): rng.choice(edge_case_cells)}
            for _ in range(25)
        )
        return make_list_csv(*dirty_records, header=header)

    columns = LIST_RECORD_SCHEMA.names
    valid_run_files = {
        "BR_a.csv": generate_csv().encode(),
        "BR_B.csv": generate_csv(columns[::-1]).encode("utf-8-sig"),
        "NA.csv": generate_csv([*columns[:-1], "rank", "Views"]).encode(
            "latin-1", "replace"
        ),
        "SE_damaged.csv": generate_csv().encode().replace(b"Caf\xc3", b"Caf", 1),
        "SE_short.csv": b'\n\n"video_id",category_id,views\r\n\r\nshort\n,\n""\nlast,1,5',
        "SE_header.csv": make_list_csv().encode(),
        "XX.csv": generate_csv().encode(),
        "SE.CSV": b"never read",
    }
    malformed_run_files = {
        "BR_zero.csv": b"",
        "BR_page.csv": b"<html>Not found</html>",
        "SE_quote.csv": (generate_csv() + 'x,"never closed\n').encode(),
        "SE_long.csv": (generate_csv() + "," * len(columns)).encode(),
        "BR_fine.csv": generate_csv().encode(),
    }
    category_files = {
        "BR_category_id.json": make_category_json(
            ("1", "Old"), ("01", "New"), ("1", None), ("2x", "No"), ("3", "")
        ),
        "NA_category_id.json": make_category_json(
            ("0", 'Caf\u00e9 "live"'), ("6", "Six")
        ).replace("\n", "\r\n"),
        "SE_category_id.json": make_category_json(("2", "Cut"), ("4", "short"))[:-9],
        "01_category_id.json": make_category_json(("6", "Trailing")) + "]",
        "EE_category_id.json": "{}",
        "BR_category_id.json.bak": make_category_json(("4", "Stale")),
    }
    return {
        "csv_files": [
            {"file_name": name, "run_date": run_date, "content": content}
            for run_date, files in zip(
                RUN_DATES, (valid_run_files, malformed_run_files)
            )
            for name, content in files.items()
        ],
        "category_files": [
            {"file_name": name, "content": content}
            for name, content in category_files.items()
        ],
    }
