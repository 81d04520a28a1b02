"""Per-task cache of BPE merge results, with vectorised lookup of token ids by pre-token."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from trendmart.llm.text.chunks import concat_ranges

# Maximum number of pre-tokens cached per task, at about 90 bytes each.
MAX_CACHE_ENTRIES = 500_000
_SLOTS_PER_ENTRY = 8

# A key is a pre-token's zero-padded bytes plus its length. Longer pre-tokens rarely repeat and are not cached.
_KEY_BYTES = 32
_MASK_BY_LENGTH = np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * 0xFF
_MULTIPLIERS = np.array(
    [0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63],
    np.uint64,
)


class MergeCache:
    """Fixed-size cache. Entries may be evicted, but lookups compare full keys, so collisions never cause false hits."""

    def __init__(self, capacity: int = MAX_CACHE_ENTRIES) -> None:
        self._entry_of_slot = np.zeros(capacity * _SLOTS_PER_ENTRY, np.int32)
        self._keys = np.zeros((capacity, len(_MULTIPLIERS)), np.uint64)
        self._offsets = np.zeros(capacity + 1, np.int64)
        self._ids = np.empty(capacity * _KEY_BYTES, np.uint32)
        self._entries = 0

    def find(
        self, pretokens: pa.LargeBinaryArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the cache hit mask, the concatenated token ids of the hits, and the token count of each hit."""
        keys = _build_cache_keys(pretokens)
        entries = self._entry_of_slot.take(self._slots(keys))
        is_hit = (self._keys.take(entries, axis=0) == keys).all(axis=1)
        starts = self._offsets.take(entries[is_hit])
        sizes = self._offsets.take(entries[is_hit] + 1) - starts
        return is_hit, self._ids.take(concat_ranges(starts, sizes)), sizes

    def add(
        self, pretokens: pa.LargeBinaryArray, ids: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Cache the ``pretokens`` that fit in a key, given their concatenated ``ids`` and token counts (``sizes``)."""
        cacheable = np.diff(flatten_pretoken_bytes(pretokens)[1]) < _KEY_BYTES
        cacheable &= np.cumsum(cacheable) <= len(self._keys)
        keys = _build_cache_keys(pretokens.filter(cacheable))
        if self._entries + len(keys) > len(self._keys):
            self._entry_of_slot[:] = self._entries = 0
        start = self._entries
        end = self._entries + len(keys)
        self._keys[start:end] = keys
        self._offsets[start + 1 : end + 1] = self._offsets[start] + np.cumsum(
            sizes[cacheable]
        )
        self._ids[self._offsets[start] : self._offsets[end]] = ids[
            np.repeat(cacheable, sizes)
        ]
        self._entry_of_slot[self._slots(keys)] = np.arange(start, end)
        self._entries = end

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys @ _MULTIPLIERS >> 32) * len(self._entry_of_slot) >> 32).view(
            np.int64
        )


def flatten_pretoken_bytes(
    pretokens: pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all pre-tokens and their start offsets, followed by the final end offset."""
    _, offsets_buffer, data_buffer = pretokens.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[pretokens.offset :][
        : len(pretokens) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _build_cache_keys(pretokens: pa.LargeBinaryArray) -> np.ndarray:
    data, offsets = flatten_pretoken_bytes(pretokens)
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
    keys = _MASK_BY_LENGTH.take(lengths, axis=0)
    keys &= sliding_window_view(np.pad(data, (0, _KEY_BYTES)), _KEY_BYTES)[offsets[:-1]]
    keys[:, -1] = lengths
    return keys.view(np.uint64)
