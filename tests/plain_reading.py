"""Simple but slow character-by-character reference parser for raw files, used to verify the extract."""

from __future__ import annotations

import datetime as dt
import json
import re
from dataclasses import dataclass
from pathlib import Path

import pyarrow.parquet as pq

from trendmart.functions.cells import MISSING_TOKENS
from trendmart.schemas import COUNT_COLUMNS, FLAG_COLUMNS, LIST_RECORD_SCHEMA


@dataclass(frozen=True)
class ReferenceFile:
    name: str
    run_date: dt.date
    size: int
    encoding: str
    header: list[str]
    records: list[list[str]]
    defect: str | None

    @property
    def is_list(self) -> bool:
        return self.name.endswith(".csv")

    def cells(self) -> list[dict[str, str | None]]:
        """Return the schema columns of each record in a valid list file, with missing values as None."""
        if self.defect or not self.is_list:
            return []
        rows = (dict(zip(self.header, record)) for record in self.records)
        return [
            {
                name: None if row.get(name, "") in MISSING_TOKENS else row[name]
                for name in LIST_RECORD_SCHEMA.names
            }
            for row in rows
        ]


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def split_records(text: str) -> tuple[list[list[str]], bool]:
    """Parse CSV text and return its records and whether it has an unterminated quote."""
    records = []
    cells = [""]
    state = "line"
    position = 0
    while position < len(text):
        char = text[position]
        pair = text[position : position + 2]
        position += 1
        if state == "quoted":
            if pair == '""':
                position += 1
            elif char == '"':
                state, char = "plain", ""
            cells[-1] += char
        elif char == "\n" or pair == "\r\n":
            records += [cells] if state != "line" else []
            cells, state = [""], "line"
        elif char == ",":
            cells, state = [*cells, ""], "cell"
        elif char == '"' and state != "plain":
            state = "quoted"
        else:
            cells[-1], state = cells[-1] + char, "plain"
    return records + ([cells] if state != "line" else []), state == "quoted"


def read_file(file_name: str, run_date: dt.date, content: bytes) -> ReferenceFile:
    try:
        encoding, text = "utf-8", content.decode("utf-8-sig")
    except UnicodeDecodeError:
        encoding, text = "ISO-8859-1", content.decode("latin-1")
    parsed_records, has_open_quote = split_records(text)
    header, *records = parsed_records or [[]]
    defects = {
        "no_header": "category_id" not in header,
        "open_quote": has_open_quote,
        "long_record": any(len(record) > len(header) for record in records),
    }
    defect = next((name for name, detected in defects.items() if detected), None)
    return ReferenceFile(
        file_name, run_date, len(content), encoding, header, records, defect
    )


def read_files(data_dir: str) -> list[ReferenceFile]:
    files = (read_file(**row) for row in read_table_rows(data_dir, "csv_files"))
    return sorted(files, key=lambda file: (file.run_date, file.name))


def read_category_entries(data_dir: str) -> dict[tuple[str, int], dict]:
    """Return the last valid snippet for each country and category id."""
    entries = {}
    for document in read_table_rows(data_dir, "category_files"):
        try:
            items = json.loads(document["content"]).get("items", [])
        except ValueError:
            continue
        for item in items if document["file_name"][2:] == "_category_id.json" else []:
            if item["id"].isdigit() and item["snippet"].get("title") is not None:
                entries[document["file_name"][:2], int(item["id"])] = item["snippet"]
    return entries


def cast_cell(column_name: str, cell: str | None) -> object:
    if cell is not None and column_name in ("category_id", *COUNT_COLUMNS):
        number = (
            int(cell.removesuffix(".0"))
            if re.fullmatch(r"-?[0-9]+(\.0)?", cell)
            else None
        )
        return number if number is not None and -(2**63) <= number < 2**63 else None
    if cell is not None and column_name in FLAG_COLUMNS:
        return {"true": True, "false": False}.get(cell.lower())
    return cell


def day_of(packed: str | None) -> dt.date | None:
    try:
        matches_format = re.fullmatch(r"[0-9]{2}\.[0-9]{2}\.[0-9]{2}", packed or "")
        return (
            dt.datetime.strptime(f"20{packed}", "%Y.%d.%m").date()
            if matches_format
            else None
        )
    except ValueError:
        return None


def instant_of(text: str | None) -> dt.datetime | None:
    try:
        is_iso = re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z", text or "")
        return dt.datetime.fromisoformat(text) if is_iso else None
    except ValueError:
        return None


def expected_staged_records(data_dir: str) -> list[dict]:
    """Return the records the extract should stage, in load order."""
    categories = read_category_entries(data_dir)
    staged = []
    for file in read_files(data_dir):
        for cells in file.cells():
            values = {name: cast_cell(name, cell) for name, cell in cells.items()}
            category_name = categories.get(
                (file.name[:2], values["category_id"]), {}
            ).get("title")
            file_metadata = {
                "file_name": file.name,
                "run_date": file.run_date,
                "country_code": file.name[:2],
            }
            staged.append({**file_metadata, **values, "category_name": category_name})
    return staged
