"""Tests for the column functions that parse cell values, dates and tags and decode text."""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from tests import plain_reading as plain
from tests.builders import make_df
from trendmart.functions import cells, dates, encodings, text


@pytest.fixture
def evaluate(spark):
    def apply_to_values(column_fn, values, data_type="string"):
        df = make_df(spark, f"value {data_type}", ([value] for value in values))
        return dict(
            zip(values, df.select(column_fn(F.col("value"))).toArrow()[0].to_pylist())
        )

    return apply_to_values


def test_missing_tokens_are_matched_exactly(evaluate):
    near_misses = ["none", "na", " NA", "NA ", "#NAME?", " "]
    expected = dict.fromkeys(cells.MISSING_TOKENS) | {
        value: value for value in near_misses
    }
    assert evaluate(cells.null_if_missing, expected) == expected


def test_parses_integers(evaluate):
    invalid = [
        "1,204",
        "12k",
        "7.5",
        "7.00",
        "7.",
        "+5",
        " 5",
        "5\n",
        "1e3",
        "٣",
        "-",
        str(2**63),
        None,
    ]
    expected = {
        "007": 7,
        "-3.0": -3,
        "-0": 0,
        str(-(2**63)): -(2**63),
    } | dict.fromkeys(invalid)
    assert evaluate(cells.to_integer, expected) == expected


def test_parses_booleans(evaluate):
    expected = {"TRUE": True, "fAlse": False} | dict.fromkeys(
        ["1", "yes", "t", " true", None]
    )
    assert evaluate(cells.to_flag, expected) == expected


def test_casts_doubles_to_integers_within_int64_range(evaluate):
    expected = {12.0: 12, -(2.0**63): -(2**63)} | dict.fromkeys(
        [2.0**63, float("inf"), float("nan"), None]
    )
    assert evaluate(cells.to_whole_number, expected, "double") == expected


def test_parses_dates_in_yy_dd_mm_format(evaluate):
    invalid = [
        "17.1.2",
        "2024-02-03",
        "17.14.11 ",
        "17.14.11\n",
        "17-14-11",
        "junk",
        "",
        None,
    ]
    expected = {
        "17.14.11": dt.date(2017, 11, 14),
        "99.01.12": dt.date(2099, 12, 1),
    } | dict.fromkeys(invalid)
    assert evaluate(dates.parse_day, expected) == expected


def test_accepts_valid_calendar_dates_and_rejects_others(evaluate):
    date_strings = [
        "{:02}.{:02}.{:02}".format(*parts)
        for parts in itertools.product(range(100), range(33), range(14))
    ]
    assert evaluate(dates.parse_day, date_strings) == {
        value: plain.day_of(value) for value in date_strings
    }


def test_parses_timestamps_strictly_as_utc(evaluate):
    valid = [
        "2017-11-13T17:13:01Z",
        "2017-11-13T17:13:01.25Z",
        "1969-12-31T23:59:59.123456789Z",
    ]
    invalid = [
        "2017-11-13T17:13:01",
        "2017-11-13 17:13:01Z",
        "2017-02-30T00:00:00Z",
        "2017-11-13T24:00:00Z",
        "now",
    ]
    expected = {
        value: dt.datetime.fromisoformat(value) for value in valid
    } | dict.fromkeys(invalid)
    assert evaluate(dates.parse_instant, expected) == expected


def test_calendar_attributes_are_unpadded_text(evaluate):
    def build_calendar_struct(date_col):
        return F.struct(
            *(
                value.alias(name)
                for name, value in dates.calendar_attributes(date_col).items()
            )
        )

    expected = {
        dt.date(2017, 3, 14): {
            "day_of_week": "Tue",
            "month": "3",
            "quarter": "1",
            "year": 2017,
        }
    }
    assert evaluate(build_calendar_struct, expected, "date") == expected


def test_normalizes_and_deduplicates_tags(evaluate):
    expected = {
        'A|" a "|b  c||""|x"y|ÖL': ["a", "b  c", 'x"y', "öl"],
        "[NONE]": [],
        "": [],
        None: [],
    }
    assert evaluate(text.tag_set, expected) == expected


def test_json_validation_checks_entire_string(evaluate):
    expected = {'{"a": [1]}\r\n': True} | dict.fromkeys(
        ['{"a": [1]', '{"a": 1} x', "{'a': 1}", '{"a": 1}}', ""], False
    )
    expected |= dict.fromkeys(['{"a": 1},"etag":"x"', '{"a": 1},{"b": 2}'], False)
    assert evaluate(text.is_json, expected) == expected


# Synthetic samples. CORRUPT_UTF8_BYTES is intentionally missing its first byte.
CP932_BYTES = "さくらの動画".encode("cp932")
LATIN_1_BYTES = "Crème brûlée".encode("latin-1")
CORRUPT_UTF8_BYTES = "Привет мир".encode()[1:]


def make_decoder(*fallbacks, detect=False):
    return lambda content: F.array(*encodings.decode(content, fallbacks, detect))


def test_default_decoding_strips_bom_and_applies_fallback_to_whole_file(evaluate):
    expected = {"é".encode("utf-8-sig"): ["utf-8", "é"], b"": ["utf-8", ""]}
    expected |= {
        content: ["ISO-8859-1", content.decode("latin-1")]
        for content in (LATIN_1_BYTES, CP932_BYTES, CORRUPT_UTF8_BYTES)
    }
    assert evaluate(make_decoder("ISO-8859-1", "cp932"), expected, "binary") == expected


def test_fallback_encodings_are_tried_in_order_until_exhausted(evaluate):
    expected = {
        CP932_BYTES: ["cp932", "さくらの動画"],
        "é".encode(): ["utf-8", "é"],
        b"\x81": [None, None],
    }
    assert evaluate(make_decoder("ascii", "cp932"), expected, "binary") == expected


def test_encoding_detection_distinguishes_cp932_latin1_and_corrupt_utf8(evaluate):
    expected = {
        CP932_BYTES: ["cp932", "さくらの動画"],
        LATIN_1_BYTES: ["ISO-8859-1", "Crème brûlée"],
        CORRUPT_UTF8_BYTES: ["utf-8", f"{encodings.REPLACEMENT_CHARACTER}ривет мир"],
    }
    assert (
        evaluate(make_decoder("ISO-8859-1", detect=True), expected, "binary")
        == expected
    )


def test_unknown_encoding_fails_before_any_file_is_read(evaluate):
    with pytest.raises(LookupError):
        evaluate(make_decoder("no-such-encoding"), [], "binary")
