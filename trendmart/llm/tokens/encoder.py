"""Encoding inside a task, with the ids that the tokenizers library gives without added special tokens."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models

from trendmart.llm.text.chunks import (
    lengths_to_offsets,
    concat_ranges,
    sum_segments,
    iter_text_chunks,
)
from trendmart.llm.tokens.cache import MergeCache, flatten_pretoken_bytes
from trendmart.llm.tokens.pretokens import PreTokenizer
from trendmart.llm.tokens.vocabulary import BYTE_TO_CHAR, Vocabulary

_BYTE_TO_CODE_POINT = np.dtype("<u4")

_CODE_OF_BYTE = np.array([ord(char) for char in BYTE_TO_CHAR], "<u2")

# Enough to spread the cost of a call, and few enough to keep the library's queue of merges short.
_PRETOKENS_PER_BATCH = 64


@dataclass(frozen=True)
class EncodedBatch:
    """Texts as runs of pre-tokens, each a number into the distinct ones, whose ``ids`` come in runs of ``sizes``."""

    ids: np.ndarray
    sizes: np.ndarray
    pretokens: np.ndarray
    offsets: np.ndarray

    def tokens_per_pretoken(self) -> np.ndarray:
        return self.sizes.take(self.pretokens)

    def ids_per_text(self) -> list[np.ndarray]:
        counts = self.tokens_per_pretoken()
        ids = self.ids.take(
            concat_ranges(lengths_to_offsets(self.sizes).take(self.pretokens), counts)
        )
        return np.split(ids, np.cumsum(sum_segments(counts, self.offsets))[:-1])


class Encoder:
    """Takes proven whole tokens straight from the vocabulary, and has the library merge only the rest."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        ids = vocabulary["ids"]
        whole = vocabulary["whole"] | vocabulary["special"]
        self._splitter = PreTokenizer(vocabulary["special"])
        self._whole = pa.array(list(whole), pa.large_binary())
        self._whole_ids = np.frombuffer(b"".join(whole.values()), _BYTE_TO_CODE_POINT)
        # The gap is a token that spells no byte and is part of no merge, so nothing merges across it.
        self._gap = next(
            char
            for char in map(chr, count())
            if char not in BYTE_TO_CHAR and char not in ids
        )
        self._gap_id = max(ids.values(), default=0) + 1
        self._library = Tokenizer(
            models.BPE(
                ids | {self._gap: self._gap_id}, vocabulary["merges"], cache_capacity=0
            )
        )
        self._merged = MergeCache()

    def encode(self, texts: Sequence[bytes]) -> EncodedBatch:
        pretokens, offsets = self._splitter.split(texts)
        numbered = pretokens.dictionary_encode()
        distinct = numbered.dictionary
        listed = pc.index_in(distinct, self._whole).fill_null(-1).to_numpy()
        whole = np.flatnonzero(listed >= 0)
        others = np.flatnonzero(listed < 0)
        known, known_ids, known_sizes = self._merged.find(distinct.take(others))
        new_ids, new_sizes = self._merge(distinct.take(others[~known]))
        numbers = np.empty(len(distinct), np.intp)
        numbers[np.concatenate([whole, others[known], others[~known]])] = np.arange(
            len(distinct)
        )
        ids = np.concatenate(
            [self._whole_ids[listed[whole]], known_ids, new_ids],
            dtype=_BYTE_TO_CODE_POINT,
        )
        sizes = np.concatenate([np.ones_like(whole), known_sizes, new_sizes])
        return EncodedBatch(
            ids, sizes, numbers.take(numbered.indices.to_numpy()), offsets
        )

    def documents(
        self, batches: Iterable[pa.RecordBatch], end_id: int
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        """Each row's ``doc_id`` with the ids of its ``text``, followed by ``end_id``."""
        end = np.array([end_id], _BYTE_TO_CODE_POINT)
        for rows, texts in iter_text_chunks(batches):
            for doc_id, ids in zip(
                rows["doc_id"].to_pylist(), self.encode(texts).ids_per_text()
            ):
                yield doc_id, np.concatenate([ids, end])

    def _merge(self, pretokens: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row and how many each pre-token has. The library gets many at once, each followed by a gap."""
        data, bounds = flatten_pretoken_bytes(pretokens)
        spelled = (
            np.insert(_CODE_OF_BYTE.take(data), bounds[1:], ord(self._gap))
            .tobytes()
            .decode("utf-16-le")
        )
        starts = (bounds[:-1] + np.arange(len(pretokens)))[
            ::_PRETOKENS_PER_BATCH
        ].tolist()
        # With one string per call, the library keeps to the task's own core.
        calls = (
            self._library.encode_batch_fast(
                [spelled[start:end]], add_special_tokens=False
            )[0].ids
            for start, end in pairwise([*starts, len(spelled)])
        )
        tokens = np.fromiter(chain.from_iterable(calls), _BYTE_TO_CODE_POINT)
        gaps = tokens == self._gap_id
        ids = tokens[~gaps]
        sizes = np.diff(np.flatnonzero(gaps), prepend=-1) - 1
        self._merged.add(pretokens, ids, sizes)
        return ids, sizes
