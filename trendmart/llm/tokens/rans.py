"""Static range asymmetric numeral systems (rANS; Duda, 2013) with interleaved coders (Giesen, 2014).

The ``i``-th token id of a block is assigned to lane ``i % n_lanes``. All lanes advance in one vectorised step and
share a single stream of 32-bit words. Their states stay between 2**31 and 2**63.
"""

from __future__ import annotations

import zlib
from collections.abc import Mapping
from typing import TypedDict

import numpy as np

PRECISION_BITS = 20

# A checkpoint stores eight bytes per lane, so each lane must encode enough ids to amortise that overhead.
MAX_LANES = 2048
_MIN_IDS_PER_LANE = 256

_STATE_LOWER_BOUND = 1 << 31
_WORD_BITS = 32


class CorruptBlockError(ValueError):
    """Raised when a stored block is truncated or fails checksum verification."""


class Checkpoint(TypedDict):
    """State needed to decode and verify ``n_ids`` ids starting at ``first``, without decoding earlier ids."""

    first: int
    n_ids: int
    word: int
    states: bytes
    crc32: int


def normalize_frequencies(counts: Mapping[int, int]) -> dict[int, int]:
    """Scale ``counts`` proportionally to frequencies that are at least 1 and sum to ``2**PRECISION_BITS``."""
    free_slots = (1 << PRECISION_BITS) - len(counts)
    total = sum(counts.values())
    if free_slots < 0:
        raise ValueError(
            f"A frequency table holds at most {1 << PRECISION_BITS} different ids."
        )
    frequencies = {
        token_id: 1 + count * free_slots // total
        for token_id, count in sorted(counts.items())
    }
    if frequencies:
        frequencies[max(frequencies, key=frequencies.get)] += (
            1 << PRECISION_BITS
        ) - sum(frequencies.values())
    return frequencies


class RansCoder:
    """Encodes and decodes independent blocks using a shared frequency table from :func:`normalize_frequencies`."""

    def __init__(self, frequencies: Mapping[int, int]) -> None:
        freqs = np.zeros(max(frequencies, default=0) + 1, np.int64)
        freqs[list(frequencies)] = list(frequencies.values())
        self._width = freqs.astype(np.uint64)
        self._first_slot = np.cumsum(self._width) - self._width
        self._id_of_slot = np.repeat(
            np.arange(len(freqs), dtype=np.min_scalar_type(len(freqs))), freqs
        )

    def encode(
        self, ids: np.ndarray, checkpoint_ids: int
    ) -> tuple[bytes, list[Checkpoint]]:
        """Return the encoded word stream and its checkpoints, spaced about ``checkpoint_ids`` ids apart."""
        n_lanes = int(
            np.clip(min(len(ids), checkpoint_ids) // _MIN_IDS_PER_LANE, 1, MAX_LANES)
        )
        chunk_size = checkpoint_ids // n_lanes * n_lanes
        states = np.full(n_lanes, _STATE_LOWER_BOUND, "<u8")
        streams, checkpoints, n_words = [], [], 0
        # rANS is last in, first out, so encode in reverse order.
        for start in reversed(range(0, len(ids), chunk_size)):
            chunk = ids[start : start + chunk_size]
            streams.append(self._push(chunk, states))
            n_words += len(streams[-1])
            checkpoints.append(
                (start, len(chunk), n_words, states.tobytes(), _crc32(chunk))
            )
        return b"".join(stream.tobytes() for stream in reversed(streams)), [
            Checkpoint(
                first=start,
                n_ids=n_ids,
                word=n_words - remaining_words,
                states=saved_states,
                crc32=crc32,
            )
            for start, n_ids, remaining_words, saved_states, crc32 in reversed(
                checkpoints
            )
        ]

    def decode(self, stream: bytes, checkpoint: Checkpoint) -> np.ndarray:
        """Decode and verify the ids covered by ``checkpoint``, returning them as little-endian uint32."""
        words = np.frombuffer(stream, "<u4")
        cursor = checkpoint["word"]
        states = np.frombuffer(checkpoint["states"], "<u8")
        ids = np.empty(checkpoint["n_ids"], "<u4")
        for start in range(0, len(ids), len(states)):
            states = states[: len(ids) - start]
            slots = states & ((1 << PRECISION_BITS) - 1)
            ids[start : start + len(states)] = symbols = self._id_of_slot.take(
                slots.view(np.int64)
            ).astype(np.intp)
            states = (
                self._width.take(symbols) * (states >> PRECISION_BITS)
                + slots
                - self._first_slot.take(symbols)
            )
            renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
            if cursor + len(renorm_lanes) > len(words):
                raise CorruptBlockError("The stream ends before its ids do.")
            states[renorm_lanes] = (states[renorm_lanes] << _WORD_BITS) | words[
                cursor : cursor + len(renorm_lanes)
            ]
            cursor += len(renorm_lanes)
        if _crc32(ids) != checkpoint["crc32"]:
            raise CorruptBlockError("Decoded ids do not match their checksum.")
        return ids

    def _push(self, ids: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Encode ``ids`` into ``states`` in place and return the words emitted by renormalisation, in decode order."""
        freqs = self._width.take(ids)
        cum_freqs = self._first_slot.take(ids)
        emitted = []
        for start in reversed(range(0, len(ids), len(states))):
            freq = freqs[start : start + len(states)]
            lane_states = states[: len(freq)]
            renorm_lanes = np.flatnonzero(lane_states >> (63 - PRECISION_BITS) >= freq)
            emitted.append(lane_states[renorm_lanes])
            lane_states[renorm_lanes] = emitted[-1] >> _WORD_BITS
            lane_states += (
                lane_states // freq * ((1 << PRECISION_BITS) - freq)
                + cum_freqs[start : start + len(states)]
            )
        return np.concatenate(emitted[::-1]).astype("<u4")


def _crc32(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))
