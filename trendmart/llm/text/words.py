"""Vectorised word splitting that produces byte offsets and 64-bit hashes for a batch of texts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from trendmart.llm.text.chunks import lengths_to_offsets, concat_ranges, sum_segments

# Lookup tables marking which bytes are part of a word. All non-ASCII characters count as word characters.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or bytes([byte]).isalnum() for byte in range(256))

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word spans and hashes for a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains words ``offsets[t]:offsets[t + 1]``.
    ``hashes`` are case-insensitive for ASCII letters only.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    @classmethod
    def split(cls, texts: Sequence[bytes], word_byte_table: bytes) -> Words:
        data = b" ".join([b"", *texts, b" " * 8])
        in_word = np.frombuffer(data.translate(word_byte_table), bool)
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        offsets = np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        return cls(
            data,
            starts,
            ends,
            offsets,
            _hash_spans(data.lower(), starts, ends - starts),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def phrase(self, start_word: int, end_word: int) -> str:
        """Join words ``start_word:end_word`` with single spaces and lowercase the ASCII letters."""
        spans = zip(
            self.starts[start_word:end_word].tolist(),
            self.ends[start_word:end_word].tolist(),
        )
        return (
            b" ".join(self.data[start:stop] for start, stop in spans).lower().decode()
        )

    def gram_starts(self, ngram_size: int) -> np.ndarray:
        """Return the starting word index of every n-gram that lies within a single text."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - ngram_size + 1, 0)
        )


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a hash for each window of ``ngram_size`` consecutive word hashes, indexed by start position."""
    n_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    ngram_hashes = word_hashes[:n_ngrams].copy()
    for shift in range(1, ngram_size):
        ngram_hashes *= _GOLDEN_RATIO
        ngram_hashes += word_hashes[shift : shift + n_ngrams]
    return mix64(ngram_hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each span by summing the hashes of its 8-byte blocks, each mixed with the remaining byte count."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_blocks(pos: np.ndarray, n_left: np.ndarray) -> np.ndarray:
        return mix64(
            (uint64_view[pos] & _LOW_BYTES[np.minimum(n_left, 8)])
            + n_left.astype(np.uint64) * _GOLDEN_RATIO
        )

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_extra)
    offsets = 8 * concat_ranges(np.ones_like(n_extra), n_extra)
    hashes[long_spans] += sum_segments(
        hash_blocks(starts[span_ids] + offsets, lengths[span_ids] - offsets),
        lengths_to_offsets(n_extra),
    )
    return hashes
