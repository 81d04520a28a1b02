"""Winnowing (Schleimer, Wilkerson and Aiken, 2003): select the minimum k-gram hash of each sliding window."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from trendmart.llm.text.words import hash_ngrams


@dataclass(frozen=True)
class Winnowing:
    """A fingerprinting scheme where texts with ``span`` consecutive words in common share a fingerprint in that run.

    A window holds the k-grams within ``span`` words. The guarantee holds because its fingerprint depends only on its
    own contents. Adjacent windows usually select the same k-gram, which keeps the number of fingerprints low.
    """

    span: int
    gram: int

    @classmethod
    def guaranteeing(cls, span: int, max_gram_words: int) -> Winnowing:
        return cls(span, min(span, max_gram_words))

    def choose(self, word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and value of each window's minimum k-gram hash, taking the leftmost on ties."""
        gram_hashes = hash_ngrams(word_hashes, self.gram)
        n_windows = max(len(word_hashes) - self.span + 1, 0)
        min_hashes = gram_hashes[:n_windows].copy()
        min_offsets = np.zeros(n_windows, np.int32)
        for offset in range(1, self.span - self.gram + 1):
            candidates = gram_hashes[offset : offset + n_windows]
            np.maximum(
                min_offsets,
                (candidates < min_hashes) * np.int32(offset),
                out=min_offsets,
            )
            np.minimum(min_hashes, candidates, out=min_hashes)
        return np.arange(n_windows) + min_offsets, min_hashes
