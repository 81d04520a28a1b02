"""Column expressions that parse the CSV dialect of the list files.

Spark's CSV source applies one encoding and one column order to all files in a read, and silently accepts
unterminated quotes. List files vary in all these respects, so they are read as bytes and parsed here.
The regex quantifiers never backtrack, so matching takes linear time and constant stack space regardless of
cell or file size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A doubled quote closes one quoted segment and opens the next. A bare carriage return is treated as text.
_QUOTED_PATTERN = r'(?:"(?>[^"]*)")*+(?!")'
_UNQUOTED_PATTERN = r"(?>[^,\r\n]*)(?:\r(?!\n)(?>[^,\r\n]*))*+"
_CELL_PATTERN = _QUOTED_PATTERN + _UNQUOTED_PATTERN
_RECORD_PATTERN = f"{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"
_EMPTY_LINES_PATTERN = r"(?:\r?\n)*+"


def first_record(text: Column) -> Column:
    """Return the text of the first record, or an empty string if there is none.

    Regex matching copies its entire input. A first line without quotes is a complete record, so in that case
    the input is truncated to avoid copying the rest of the file.
    """
    first_line = F.substring_index(text, "\n", 1)
    needs_full_text = first_line.contains('"') | first_line.isin("", "\r")
    search_text = F.when(needs_full_text, text).otherwise(
        F.substring_index(text, "\n", 2)
    )
    return F.regexp_extract(
        search_text, rf"\A{_EMPTY_LINES_PATTERN}({_RECORD_PATTERN})", 1
    )


def end_of_first_record(text: Column) -> Column:
    """Return the first record's character length including its line break, or null if it has no line break."""
    return F.nullifzero(
        F.length(F.regexp_extract(text, rf"\A{_RECORD_PATTERN}\r?\n", 0))
    )


def scan_records(text: Column, max_cells: Column | None = None) -> Column:
    """Split and validate a file in one pass. Read the result with :func:`is_complete` and :func:`extract_records`.

    Returns the text of each record, including the header, followed by an empty string as an end-of-file marker.
    The scan stops early at an unterminated quote or a record with more than ``max_cells`` cells.
    """
    max_commas = (
        F.lit("")
        if max_cells is None
        else F.greatest(max_cells - 1, F.lit(0)).cast("string")
    )
    pattern = F.format_string(
        rf"\G{_EMPTY_LINES_PATTERN}(\z|{_CELL_PATTERN}(?:,{_CELL_PATTERN}){{0,%s}}+(?=\r?\n|\z))",
        max_commas,
    )
    return F.regexp_extract_all(text, pattern, 1)


def is_complete(scan: Column) -> Column:
    """Check whether a scan reached the end of the file."""
    return F.try_element_at(scan, F.lit(-1)).eqNullSafe("")


def ends_in_quotes(text: Column) -> Column:
    """Check whether the text contains an unterminated quote."""
    return ~is_complete(scan_records(text))


def extract_records(scan: Column) -> Column:
    """Return the records from a scan, including the header and excluding empty lines."""
    return F.array_remove(scan, "")


def split_cells(record: Column) -> Column:
    """Split a record into cells, preserving their quotes."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CELL_PATTERN})"), 1
    )


def unquote(cell: Column) -> Column:
    """Strip a cell's enclosing quotes and unescape the doubled quotes inside them."""
    unquoted = F.regexp_replace(F.substr(cell, F.lit(2)), r'(?s)"(?:(")|(.*))', "$1$2")
    return F.when(cell.startswith('"'), unquoted).otherwise(cell)
