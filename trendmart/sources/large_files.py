"""Split CSV files of any size into parts at record boundaries, in parallel, and validate each file as a whole.

Whether a line break ends a record depends on all preceding quotes. Each chunk of lines is therefore scanned for
both initial states, outside and inside quotes, and the small per-chunk summaries are combined in file order to
resolve the actual state. If a chunk starts mid-record, the rest of that record is appended to the previous part.
"""

from __future__ import annotations

import codecs

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmart.functions import csv_text
from trendmart.functions.encodings import LATIN_1, infer_encoding_from_parts, is_utf8
from trendmart.operators.lookups import Lookup, materialize_lookup
from trendmart.runtime import pin
from trendmart.sources.list_files import ListFormat
from trendmart.sources.raw import PART_SCHEMA

_CHUNK_KEY = ["file_name", "block", "chunk"]


def split_into_parts(
    lines: DataFrame, lines_per_part: int, list_format: ListFormat
) -> DataFrame:
    """Split files into parts of about ``lines_per_part`` lines, with ``file_name``, ``content`` and ``part`` metadata.

    ``lines`` holds each file's bytes, one row per line, ordered by ``block`` and then by consecutive ``position``.
    Concatenating the contents of a file's parts reproduces its bytes.
    """
    parts = pin(_split_at_record_boundaries(lines, lines_per_part))
    text, part_number = F.col("text"), F.col("number")
    encoding = infer_encoding_from_parts(
        _content_with_bom(), list_format.fallback_encodings, list_format.detect_encoding
    )
    file_metadata = Lookup.pin(
        parts.groupBy("file_name").agg(
            F.max(F.when(part_number == 1, csv_text.first_record(text))).alias(
                "header"
            ),
            F.bool_and(is_utf8(_content_with_bom())).alias("is_utf8"),
            encoding.alias("encoding"),
        )
    )
    parts = file_metadata.attach_to(parts, ["file_name"], spread_by=["number"])
    header = F.concat(
        _bom_prefix(), F.encode(F.concat("header", F.lit("\r\n")), LATIN_1)
    )
    part_fields = {
        "number": part_number,
        "header": F.when(part_number > 1, header),
        "records_before": F.greatest(F.col("records_before") - 1, F.lit(0)),
        "file_records": F.col("file_records") - 1,
        "file_bytes": F.col("file_bytes"),
        "encoding": F.col("encoding"),
        "chosen_from": F.when(~F.col("is_utf8"), F.lit(list_format.encoding_choice)),
        "defect": F.when(F.col("never_closes"), "open_quote").when(
            ~F.col("is_complete"), "long_record"
        ),
    }
    part_metadata = F.struct(
        *(
            part_fields[field.name].cast(field.dataType).alias(field.name)
            for field in PART_SCHEMA
        )
    )
    parts_with_counts = parts.join(
        materialize_lookup(_count_records(parts)), ["file_name", "number"]
    )
    return parts_with_counts.select(
        "file_name", _content_with_bom().alias("content"), part_metadata.alias("part")
    )


def _split_at_record_boundaries(lines: DataFrame, lines_per_part: int) -> DataFrame:
    # ISO-8859-1 maps bytes to characters one to one, so text in any encoding round-trips unchanged.
    chunks = pin(
        lines.withColumn("text", F.concat(F.decode("line", LATIN_1), F.lit("\n")))
        .groupBy(
            "file_name",
            "file_bytes",
            "block",
            F.expr(f"position div {lines_per_part:d}").alias("chunk"),
        )
        .agg(_concat_text_in_order("position"))
    )
    text = F.col("text")
    part_number = F.col("number")
    split_offset = F.col("lead")
    segments = F.when(
        split_offset.isNull(), F.array(F.struct(part_number, text))
    ).otherwise(
        F.array(
            F.struct(
                (part_number - 1).alias("number"),
                F.left(text, split_offset).alias("text"),
            ),
            F.struct(part_number, F.substr(text, split_offset + 1).alias("text")),
        )
    )
    return (
        chunks.join(materialize_lookup(_assign_chunks_to_parts(chunks)), _CHUNK_KEY)
        .withColumn(
            "text",
            F.when(
                F.col("lacks_line_break"), F.left(text, F.length(text) - 1)
            ).otherwise(text),
        )
        .select(
            *_CHUNK_KEY, "file_bytes", "is_marked", "never_closes", F.inline(segments)
        )
        .groupBy("file_name", "file_bytes", "is_marked", "never_closes", part_number)
        .agg(_concat_text_in_order("block", "chunk"))
    )


def _assign_chunks_to_parts(chunks: DataFrame) -> DataFrame:
    """Assign each chunk the ``number`` of the part it ends in.

    ``lead`` is the length of the prefix that belongs to the previous part. It is null if the chunk starts no new
    part, because it lies within a single record or no earlier chunk contains the header. A file with an unclosed
    quote (``never_closes``) is already malformed, so its chunk boundaries are not adjusted.
    """
    text = F.col("text")
    text_with_open_quote = F.concat(F.lit('"'), text)
    summaries = chunks.select(
        *_CHUNK_KEY,
        "file_bytes",
        F.length(text).alias("size"),
        (csv_text.first_record(text) != "").alias("has_record"),
        csv_text.ends_in_quotes(text).alias("opens"),
        csv_text.ends_in_quotes(text_with_open_quote).alias("stays_open"),
        (csv_text.end_of_first_record(text_with_open_quote) - 1).alias("lead"),
    )
    file_window = Window.partitionBy("file_name").orderBy("block", "chunk")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    full_file_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # A chunk whose two scans end in the same quote state resets that state. Each later ``opens`` chunk toggles it.
    quote_state_window = Window.partitionBy("file_name", "settled").orderBy(
        "block", "chunk"
    )
    continues_record = F.lag("ends_open").over(file_window) & ~F.col("never_closes")
    split_offset = F.when(
        F.bool_or("has_record").over(preceding_window),
        F.when(continues_record, F.col("lead")).otherwise(0),
    )
    # The line reader strips the BOM and hides whether the file ends in a newline. Infer both from the size difference.
    size_diff = F.col("file_bytes") - F.sum("size").over(full_file_window)
    return (
        summaries.withColumn(
            "settled",
            F.count_if(F.col("opens") == F.col("stays_open")).over(file_window),
        )
        .withColumn("ends_open", F.count_if("opens").over(quote_state_window) % 2 == 1)
        .withColumn("never_closes", F.last("ends_open").over(full_file_window))
        .withColumn("lead", split_offset)
        .select(
            *_CHUNK_KEY,
            "lead",
            "never_closes",
            (F.count("lead").over(file_window) + 1).alias("number"),
            (size_diff > 0).alias("is_marked"),
            (size_diff.isin(-1, 2) & F.lead("chunk").over(file_window).isNull()).alias(
                "lacks_line_break"
            ),
        )
    )


def _count_records(parts: DataFrame) -> DataFrame:
    """Count the records before each part and in its file (header included), and check that no record is too long."""
    scan = csv_text.scan_records(
        F.col("text"), max_cells=F.size(csv_text.split_cells(F.col("header")))
    )
    part_counts = parts.select("file_name", "number", scan.alias("scan")).select(
        "file_name",
        "number",
        F.size(csv_text.extract_records(F.col("scan"))).alias("records"),
        csv_text.is_complete(F.col("scan")).alias("is_complete"),
    )
    file_window = Window.partitionBy("file_name")
    return part_counts.select(
        "file_name",
        "number",
        (F.sum("records").over(file_window.orderBy("number")) - F.col("records")).alias(
            "records_before"
        ),
        F.sum("records").over(file_window).alias("file_records"),
        F.bool_and("is_complete").over(file_window).alias("is_complete"),
    )


def _bom_prefix() -> Column:
    return F.when(F.col("is_marked"), F.lit(codecs.BOM_UTF8)).otherwise(F.lit(b""))


def _content_with_bom() -> Column:
    content = F.encode("text", LATIN_1)
    return F.when(F.col("number") == 1, F.concat(_bom_prefix(), content)).otherwise(
        content
    )


def _concat_text_in_order(*order_by: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(*order_by, "text")))["text"], ""
    ).alias("text")
