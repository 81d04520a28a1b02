"""Utilities for splitting Arrow batches into size-bounded chunks and working with the resulting ragged arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike

# Intermediate arrays use about 20 times the chunk size. Each row also counts a fixed overhead, because outputs
# such as signatures have the same size regardless of text length.
CHUNK_BYTES = 2 * 2**20
_ROW_BYTES = 512


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield chunks of rows with their ``text`` values as UTF-8. A chunk exceeds the size limit by at most one row."""
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary())
        chunk_ids = (
            lengths_to_offsets(pc.binary_length(texts).to_numpy() + _ROW_BYTES)[:-1]
            // CHUNK_BYTES
        )
        chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch[start:end], texts[start:end].to_pylist()


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer or boolean values per segment. Empty segments sum to 0."""
    return np.diff(np.insert(np.cumsum(values), 0, 0)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
