"""The split that byte-level BPE makes before merging, computed with array operations over many texts.

It equals this pattern, which costs several times as much to run::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from tokenizers import pre_tokenizers

from trendmart.llm.text.chunks import lengths_to_offsets

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNKNOWN, _LETTER, _NUMBER, _SYMBOL, _SPACE = range(5)


class PreTokenizer:
    """Splits texts into pre-tokens. Every occurrence of a ``special`` token becomes a single pre-token."""

    def __init__(self, special: Iterable[bytes]) -> None:
        longest_first = sorted(special, key=len, reverse=True)
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if longest_first
            else None
        )
        self._kinds = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)

    def split(self, texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens of all texts in order, and the offsets that delimit each text's pre-tokens."""
        data = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        char_to_byte = np.flatnonzero(
            (np.frombuffer(data + b" ", np.uint8) & 0xC0) != 0x80
        )
        special_spans = np.searchsorted(
            char_to_byte, self._special_spans(texts, text_offsets)
        )
        # Pre-tokens never cross the boundary of a text or a special token.
        is_boundary = np.zeros(len(char_to_byte), bool)
        is_boundary[np.searchsorted(char_to_byte, text_offsets)] = is_boundary[
            special_spans
        ] = True
        is_start = self._beginnings(
            np.frombuffer(data.decode().encode("utf-32-le"), "<u4"), is_boundary
        )
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        bounds = char_to_byte[np.flatnonzero(is_start)]
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(bounds) - 1, buffers
        ), np.searchsorted(bounds, text_offsets)

    def _special_spans(self, texts: Sequence[bytes], offsets: np.ndarray) -> np.ndarray:
        inputs = zip(texts, offsets.tolist()) if self._special else ()
        spans = [
            (offset + m.start(), offset + m.end())
            for text, offset in inputs
            for m in self._special.finditer(text)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _beginnings(
        self, code_points: np.ndarray, is_boundary: np.ndarray
    ) -> np.ndarray:
        char_classes = self._kinds_of(code_points)
        is_start = is_boundary.copy()
        is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
        # Split off the last character of a whitespace run. If it is an ASCII space, attach it to the next pre-token.
        is_last_space = (
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_boundary[1:-1]
        )
        is_start[:-2] |= is_last_space
        is_start[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))
        apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True
        return is_start

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        char_classes = self._kinds.take(code_points)
        if char_classes.all():
            return char_classes
        for code_point in np.unique(code_points[char_classes == _UNKNOWN]).tolist():
            self._kinds[code_point] = _classify_char(chr(code_point))
        return self._kinds.take(code_points)


def _classify_char(char: str) -> int:
    """Classify a character by probing the tokenizers library, whose Unicode version may differ from Python's."""
    pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    for probe, char_class in (("a", _LETTER), ("1", _NUMBER), ("!", _SYMBOL)):
        if len(pre_tokenizer.pre_tokenize_str(probe + char)) == 1:
            return char_class
    return _SPACE
