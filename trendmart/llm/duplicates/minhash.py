"""Compute word shingle sets and their b-bit MinHash signatures (Li and König, 2010) on the executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from trendmart.llm.documents import ROW_KEY_TYPE
from trendmart.llm.text.chunks import lengths_to_offsets, iter_text_chunks
from trendmart.llm.text.words import NOT_SPACE, Words, hash_ngrams, mix64


def compute_sketches(
    texts: DataFrame, shingle_words: int, n_symbols: int, bits: int
) -> DataFrame:
    """Compute the shingle set's ``size``, 128-bit ``digest`` and ``signature`` for each row of ``key`` and ``text``."""

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, chunk in iter_text_chunks(batches):
            shingle_sets = compute_shingle_sets(chunk, shingle_words)
            values = signatures(shingle_sets, n_symbols, bits).view(np.int16).ravel()
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "size": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes())
                        for shingles in shingle_sets
                    ],
                    "signature": pa.ListArray.from_arrays(
                        np.arange(len(shingle_sets) + 1) * n_symbols, values
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        f"key {ROW_KEY_TYPE}, size long, digest binary, signature array<short>",
    )


def build_shingles_df(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute the distinct ``shingles`` for each row of ``node`` and ``text``."""

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, chunk in iter_text_chunks(batches):
            shingle_sets = compute_shingle_sets(chunk, shingle_words)
            offsets = lengths_to_offsets([len(shingles) for shingles in shingle_sets])
            values = np.concatenate(shingle_sets).view(np.int64)
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "shingles": pa.ListArray.from_arrays(offsets, values),
                }
            )

    return texts.mapInArrow(shingle_batches, "node long, shingles array<long>")


def compute_shingle_sets(
    texts: Sequence[bytes], shingle_words: int
) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A non-blank text with fewer than ``shingle_words`` words yields a single shingle.
    """
    words = Words.split(texts, NOT_SPACE)
    gram_hashes = hash_ngrams(words.hashes, shingle_words)
    shingle_sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start < shingle_words:
            shingle_sets.append(
                hash_ngrams(words.hashes[start:end], max(end - start, 1))
            )
        else:
            sorted_hashes = np.sort(gram_hashes[start : end - shingle_words + 1])
            shingle_sets.append(
                sorted_hashes[
                    np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
                ]
            )
    return shingle_sets


def signatures(
    shingle_sets: Sequence[np.ndarray], n_symbols: int, bits: int
) -> np.ndarray:
    """Compute each set's MinHash under ``n_symbols`` permutations, keeping ``bits`` bits each. Empty sets get zeros."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    non_empty = np.flatnonzero(sizes)
    starts = lengths_to_offsets(sizes[sizes > 0])[:-1]
    values = np.concatenate(shingle_sets).astype(np.uint32)
    seeds = mix64(np.arange(1, n_symbols + 1, dtype=np.uint64))
    permuted = np.empty_like(values)
    min_hashes = np.zeros((len(shingle_sets), n_symbols), np.uint64)
    for symbol_index, (multiplier, increment) in enumerate(
        seeds.view(np.uint32).reshape(-1, 2)
    ):
        np.multiply(values, multiplier | 1, out=permuted)
        permuted += increment
        min_hashes[non_empty, symbol_index] = np.minimum.reduceat(permuted, starts)
    return (mix64(min_hashes) >> (64 - bits)).astype(np.uint16)
