"""Format conversations as training text using a chat template, with round-trip validation.

A turn is rendered as ``start role \\n text end \\n``. The rendered text is parsed and compared with the original
turns. On a mismatch, it is rendered again with stricter escaping, so safe conversations stay verbatim and content
cannot inject a turn. All logic is implemented as Spark expressions.
"""

from __future__ import annotations

import operator
import re
from dataclasses import dataclass
from enum import IntEnum
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmart.llm.documents import get_text_column
from trendmart.llm.text.expressions import bind, literally, prefix_scan, with_substrings


class EscapeLevel(IntEnum):
    """Which strings to escape with character references such as ``&#60;``. Each level includes the previous one."""

    NOTHING = 0
    CONTROL_STRINGS = 1
    REFERENCES = 2


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and additional ``reserved`` strings that must not appear in content."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self._controls}
        for control in self._controls:
            if not re.fullmatch(r"[^&#;\d\n][^&\n]*", control) or first_chars & set(
                control[1:]
            ):
                raise ValueError(
                    f"{control!r} cannot be escaped: it overlaps a control string or a reference."
                )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.start, self.end, *self.reserved

    def escape(self, turns: Column, level: EscapeLevel) -> Column:
        """Replace the first character of each conflicting string in ``role`` and ``text`` with a character reference."""
        conflicts = [*["&#"] * (level >= EscapeLevel.REFERENCES), *self._controls]
        text_escapes = [
            (string, _to_char_reference(string[0]) + string[1:]) for string in conflicts
        ]
        role_escapes = [*text_escapes, ("\n", _to_char_reference("\n"))]
        escaped = F.transform(
            turns,
            lambda turn: _make_turn(
                _replace_all(turn.role, role_escapes),
                _replace_all(turn.text, text_escapes),
            ),
        )
        return turns if level == EscapeLevel.NOTHING else escaped

    def unescape(self, content: Column) -> Column:
        """Undo any level of escaping."""
        chars = dict.fromkeys([*(control[0] for control in self._controls), "\n", "&"])
        return _replace_all(
            content, [(_to_char_reference(char), char) for char in chars]
        )

    def render(self, turn: Column) -> Column:
        return F.concat(
            F.lit(self.start), turn.role, F.lit("\n"), turn.text, F.lit(f"{self.end}\n")
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into unescaped turns, with null for each malformed segment."""
        terminator = f"{self.end}\n"

        def parse_segment(segment: Column) -> Column:
            return F.when(
                segment.endswith(terminator),
                bind(F.left(segment, F.length(segment) - len(terminator)), parse_body),
            )

        def parse_body(body: Column) -> Column:
            text = F.substr(body, F.instr(body, "\n") + 1)
            is_valid = reduce(
                operator.and_,
                (~body.contains(control) for control in self._controls),
                body.contains("\n"),
            )
            return F.when(
                is_valid,
                _make_turn(
                    self.unescape(F.substring_index(body, "\n", 1)), self.unescape(text)
                ),
            )

        segments = F.split(
            F.substr(formatted, F.lit(len(self.start) + 1)), literally(self.start)
        )
        return F.when(
            formatted.startswith(self.start), F.transform(segments, parse_segment)
        ).otherwise(F.array(F.lit(None)))


CHATML = ChatTemplate()


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = CHATML,
    trained_role: str = "assistant",
    turns_per_part: int = 256,
) -> DataFrame:
    """Render conversations as rows of ``conv_id``, ``part``, ``formatted`` text, ``loss_spans`` and ``escaping`` level.

    ``turns_df`` has ``conv_id``, ``turn`` (the turn number), ``role`` and ``text``. Loss spans are code point offsets
    covering the content of each ``trained_role`` turn. Each part covers ``turns_per_part`` turn numbers, so a typical
    conversation fits in part 0 while a very long one is distributed across tasks. Concatenating the parts in order
    gives the full text.

    Null roles and texts become empty strings. Rows are not deduplicated; ties on turn number are broken by role, then
    text. Turns with a null number come first, in a null part. Rows with a null ``conv_id`` form one conversation.
    """
    turn_struct = F.struct(
        "turn",
        F.coalesce(F.make_valid_utf8("role"), F.lit("")).alias("role"),
        get_text_column(turns_df),
    )
    parts_df = turns_df.select(
        "conv_id",
        F.floor(F.col("turn") / turns_per_part).alias("part"),
        turn_struct.alias("source"),
    )
    sorted_turns = F.transform(
        F.sort_array(F.collect_list("source")),
        lambda turn: _make_turn(turn.role, turn.text),
    )

    def render_with_minimal_escaping(turns: Column) -> Column:
        attempts = (
            _render_if_round_trips(turns, template, level, trained_role)
            for level in EscapeLevel
        )
        return F.coalesce(
            *attempts, F.raise_error("A conversation does not survive the round trip.")
        )

    grouped_df = parts_df.groupBy("conv_id", "part").agg(sorted_turns.alias("turns"))
    return grouped_df.select(
        "conv_id",
        "part",
        F.inline(F.array(bind(F.col("turns"), render_with_minimal_escaping))),
    )


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = CHATML
) -> Column:
    """Return the unescaped text of each loss span."""
    return with_substrings(
        formatted,
        lambda substring: F.transform(
            loss_spans, lambda span: template.unescape(substring(span.start, span.end))
        ),
    )


def _render_if_round_trips(
    turns: Column, template: ChatTemplate, level: EscapeLevel, trained_role: str
) -> Column:
    """Render turns at the given escape level, returning null if the result does not parse back to the same turns."""

    def try_render(escaped_turns: Column) -> Column:
        def validate_round_trip(formatted: Column) -> Column:
            spans = _compute_loss_spans(escaped_turns, template, trained_role).alias(
                "loss_spans"
            )
            result = F.struct(
                formatted.alias("formatted"),
                spans,
                F.lit(level.value).alias("escaping"),
            )
            return F.when(template.parse(formatted) == turns, result)

        return bind(
            F.array_join(F.transform(escaped_turns, template.render), ""),
            validate_round_trip,
        )

    return bind(template.escape(turns, level), try_render)


def _compute_loss_spans(
    escaped_turns: Column, template: ChatTemplate, trained_role: str
) -> Column:
    def make_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(f"{template.end}\n")
        return F.when(
            turn.role == trained_role,
            F.struct((end - F.length(turn.text)).alias("start"), end.alias("end")),
        )

    turn_ends = prefix_scan(
        F.transform(escaped_turns, lambda turn: F.length(template.render(turn)))
    )
    return F.filter(
        F.zip_with(escaped_turns, turn_ends, make_span), lambda span: span.isNotNull()
    )


def _make_turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _to_char_reference(char: str) -> str:
    return f"&#{ord(char)};"


def _replace_all(content: Column, replacements: list[tuple[str, str]]) -> Column:
    return reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)), replacements, content
    )
