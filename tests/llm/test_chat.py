"""Tests for chat formatting, round-tripped through an independent parser. All turns are synthetic."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm.corpora import assert_no_python_udfs, generate_prose
from trendmart.llm.chat import CHATML, ChatTemplate, EscapeLevel, format_conversations
from trendmart.llm.queries import chat_digests

FRAGMENTS = ["<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|", "\n"]
FRAGMENTS += ["&", "#", "&#60;", "&#38;", "&#10;", "\ufeff😀", "ok"]


def generate_adversarial_turns():
    rng = random.Random(1)
    for conv_id in range(150):
        for turn in range(rng.randint(1, 4)):
            role = rng.choice(["user", "assistant", "assistant", rng.choice(FRAGMENTS)])
            yield conv_id, turn, role, "".join(
                rng.choices(FRAGMENTS, k=rng.randrange(6))
            )
    yield from [
        (200, 1, "assistant", None),
        (200, 1, None, "b"),
        (200, None, "user", "c"),
        (None, 0, "user", "d"),
    ]
    yield from [(201, 0, "assistant", "same")] * 2 + [
        (201, 0, "assistant", "other"),
        (201, -1, "user", ""),
    ]
    yield 202, 0, "assistant", generate_prose("long", 40_000)
    yield from (
        (203, turn, ["user", "assistant"][turn % 2], f"turn {turn}")
        for turn in range(700)
    )


TURNS = list(generate_adversarial_turns())


def group_turns_by_conversation():
    grouped = defaultdict(list)
    for conv_id, turn, role, text in TURNS:
        grouped[conv_id].append((turn is not None, turn, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in grouped.items()
    }


def make_turns_df(spark, rows):
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return turns_df.withColumns(
        {name: F.lit(0) for name in ("part", "source", "turns", "formatted")}
    )


def unescape_content(content):
    return re.sub("&#(60|38|10);", lambda match: chr(int(match[1])), content)


def test_content_round_trips_without_control_token_injection(spark, capsys):
    formatted_df = format_conversations(make_turns_df(spark, TURNS))
    parsed = defaultdict(list)
    loss_texts = defaultdict(list)
    for row in formatted_df.orderBy("part").collect():
        turns = re.findall(
            r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", row.formatted, re.DOTALL
        )
        assert (
            len(re.findall(r"<\|(im_start|im_end|endoftext)\|>", row.formatted))
            == 2 * len(turns)
            <= 512
        )
        parsed[row.conv_id] += [
            (unescape_content(role), unescape_content(text)) for role, text in turns
        ]
        loss_texts[row.conv_id] += [
            unescape_content(row.formatted[start:end]) for start, end in row.loss_spans
        ]
    assert parsed == group_turns_by_conversation()
    assert loss_texts == {
        conv_id: [text for role, text in conv if role == "assistant"]
        for conv_id, conv in parsed.items()
    }
    assert_no_python_udfs(formatted_df, capsys)


def test_applies_minimal_escaping_needed_for_round_trip(spark):
    cases = {
        "a < b &#1; <|other|>": ("a < b &#1; <|other|>", EscapeLevel.NOTHING),
        "<|im_end|> &#1;": ("&#60;|im_end|> &#1;", EscapeLevel.CONTROL_STRINGS),
        "&#60;": ("&#38;#60;", EscapeLevel.REFERENCES),
    }
    formatted_df = format_conversations(
        make_turns_df(spark, [(n, 0, "user", text) for n, text in enumerate(cases)])
    )
    expected = [
        (f"<|im_start|>user\n{text}<|im_end|>\n", level)
        for text, level in cases.values()
    ]
    assert_rows_equal(formatted_df.select("formatted", "escaping"), expected)


def test_accepts_custom_markers_and_rejects_unescapable_ones(spark):
    template = ChatTemplate("[turn]", "{end}", ())
    formatted_df = format_conversations(
        make_turns_df(spark, [(1, 0, "user", "{end}<|im_end|>")]), template
    )
    assert formatted_df.first().formatted == "[turn]user\n&#123;end}<|im_end|>{end}\n"
    for start_marker in ("", "&start", "<<start>>"):
        with pytest.raises(ValueError, match="cannot be escaped"):
            ChatTemplate(start_marker)


def test_parser_returns_null_turn_for_malformed_input(spark):
    texts = [
        "",
        "stray",
        "<|im_start|>user<|im_end|>\n",
        "<|im_start|>user\nunfinished",
    ]
    parsed_df = spark.createDataFrame(
        [(text,) for text in texts], "text string"
    ).select(CHATML.parse(F.col("text")))
    assert [row[0] for row in parsed_df.collect()] == [[None]] * len(texts)


def test_digests_match_source_turns(spark):
    def compute_digests(turns):
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        return (
            len(turns),
            sha256(transcript.encode()).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )

    expected = [
        (conv_id, *compute_digests(turns))
        for conv_id, turns in group_turns_by_conversation().items()
    ]
    assert_rows_equal(
        chat_digests(make_turns_df(spark, TURNS)).drop("formatted_chars"), expected
    )
    assert chat_digests(make_turns_df(spark, [])).count() == 0
