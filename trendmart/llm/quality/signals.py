"""Word-level quality signals: text statistics for the labellers and hashed features for the classifier."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np

from trendmart.llm.text.chunks import offsets_to_segment_ids, sum_segments
from trendmart.llm.text.words import NOT_SPACE, Words, hash_ngrams, mix64

# The most common function words in English, German, French and Spanish.
STOP_WORDS = b"""
    the of and to a in is that it for was on with as are be this by from
    der die und in den von zu das mit sich des auf ist im dem nicht ein eine als
    de la le et les des en un du une que est pour qui dans par sur au pas avec
    de la que el en y los del se las por un para con no una su al lo es
"""

_LOWER, _UPPER, _DIGIT, _FULL_STOP, _EXCLAMATION, _PUNCTUATION, _SYMBOL, _NOT_ASCII = (
    1 << bit for bit in range(8)
)
_ASCII_CHAR_CLASSES = {
    string.whitespace: 0,
    string.ascii_lowercase: _LOWER,
    string.ascii_uppercase: _UPPER,
    string.digits: _DIGIT,
    ".?": _FULL_STOP,
    "!": _EXCLAMATION,
    ",;:'\"()-": _PUNCTUATION,
}
_CHAR_CLASS_BY_BYTE = bytes(
    next(
        (
            char_class
            for chars, char_class in _ASCII_CHAR_CLASSES.items()
            if chr(byte) in chars
        ),
        _SYMBOL if byte < 128 else _NOT_ASCII,
    )
    for byte in range(256)
)


class Signals:
    """The words in a chunk of texts, with their character classes and flags for repeated words and trigrams."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self._words = words = Words.split(texts, NOT_SPACE)
        self._text = offsets_to_segment_ids(words.offsets)
        char_classes = np.frombuffer(
            words.data.translate(_CHAR_CLASS_BY_BYTE), np.uint8
        )
        self._kinds = np.bitwise_or.reduceat(char_classes, words.starts)
        self._last_kind = char_classes[words.ends - 1]
        # Salt the hashes with the text index so that words in different texts do not count as repeats.
        salted_hashes = words.hashes ^ mix64(self._text.astype(np.uint64))
        self._stutters = np.diff(salted_hashes, prepend=~salted_hashes[:1]) == 0
        self._echoes = np.zeros(len(salted_hashes), bool)
        self._echoes[2:] = _flag_repeated_hashes(hash_ngrams(salted_hashes, 3))

    @property
    def n_words(self) -> np.ndarray:
        return self._words.counts

    def measures(self) -> dict[str, np.ndarray]:
        """Return each text's word count and the mean of each word-level statistic."""
        words, char_classes = self._words, self._kinds
        lengths = words.ends - words.starts
        per_word = {
            "word_length": lengths,
            "stop_words": np.isin(
                words.hashes, Words.split([STOP_WORDS], NOT_SPACE).hashes
            ),
            "plain_words": (char_classes & ~np.uint8(_LOWER | _NOT_ASCII)) == 0,
            "short_words": (lengths >= 2) & (lengths <= 4),
            "capitals": (char_classes & (_LOWER | _UPPER)) == _UPPER,
            "symbols": (char_classes & _SYMBOL) > 0,
            "exclamations": (char_classes & _EXCLAMATION) > 0,
            "no_letters": (char_classes & (_LOWER | _UPPER | _NOT_ASCII)) == 0,
            "sentence_ends": self._last_kind == _FULL_STOP,
            "stutters": self._stutters,
            "echoes": self._echoes,
        }
        divisor = np.maximum(self.n_words, 1)
        averages = {
            name: sum_segments(values, words.offsets) / divisor
            for name, values in per_word.items()
        }
        return {"words": self.n_words, **averages}

    def features(self, n_buckets: int) -> np.ndarray:
        """Return hashed features per text: square-root frequencies of words, shapes and shape bigrams, plus length."""
        words, n_texts = self._words, len(self.n_words)
        shapes = self._kinds.astype(np.uint64) << 8 | self._last_kind
        prev_shapes = np.roll(shapes, 1)
        prev_shapes[words.offsets[:-1][self.n_words > 0]] = 0
        word_length_bin = np.minimum((words.ends - words.starts) // 3, 7).astype(
            np.uint64
        )
        shape_features = (
            shapes << 5
            | word_length_bin << 2
            | self._stutters * np.uint64(2)
            | self._echoes
        )
        counts = np.zeros(n_texts * n_buckets, np.float32)
        for hashes in (
            words.hashes,
            mix64(shape_features),
            mix64(1 << 32 | prev_shapes << 16 | shapes),
        ):
            counts += np.bincount(
                self._text * n_buckets + (hashes % n_buckets).view(np.int64),
                minlength=len(counts),
            )
        features = np.sqrt(
            counts.reshape(n_texts, n_buckets)
            / np.maximum(self.n_words, 1).astype(np.float32)[:, None]
        )
        word_count_bin = np.log2(np.maximum(self.n_words, 1)).astype(np.uint64)
        features[np.arange(n_texts), mix64(2 << 32 | word_count_bin) % n_buckets] += 1
        return features


def _flag_repeated_hashes(hashes: np.ndarray) -> np.ndarray:
    order = np.argsort(hashes)
    group_starts = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
    is_repeat = np.ones(len(hashes), bool)
    is_repeat[np.minimum.reduceat(order, group_starts)] = False
    return is_repeat
