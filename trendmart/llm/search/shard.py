"""A single shard of an impact-ordered index with score-at-a-time search (Anh and Moffat, 2006)."""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa

from trendmart.llm.text.chunks import lengths_to_offsets

SHARD_SCHEMA = (
    "ids array<long>, components array<long>, errors array<long>, "
    "segment_dims array<long>, segment_values array<long>, segment_sizes array<long>, postings array<long>"
)

# Postings are read in this many roughly equal batches, with an early termination check after each.
_EARLY_STOP_ATTEMPTS = 8

# Rescoring a row costs about as much as reading a few postings, so stop once only this fraction are candidates.
_RESCORE_FRACTION = 1 / 8

# Accumulators are doubles. This fraction of the maximum possible score comfortably bounds their rounding error.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Shard:
    """Vectors and their postings. A segment lists the rows that share a quantised value in one dimension.

    ``errors`` holds the maximum quantisation error per dimension. Components quantised to 0 have no posting.
    """

    ids: np.ndarray
    components: np.ndarray
    errors: np.ndarray
    segment_dims: np.ndarray
    segment_values: np.ndarray
    segment_sizes: np.ndarray
    postings: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, levels: int) -> Shard:
        """Build a shard, quantising each dimension to at most ``levels`` magnitudes per sign."""
        steps = np.maximum(-(-np.abs(vectors).max(axis=0) // levels), 1)
        quantised = (vectors + steps // 2) // steps
        rows, dims = np.nonzero(quantised)
        keys = dims * (2 * levels + 1) + quantised[rows, dims] + levels
        segment_keys, sizes = np.unique(keys, return_counts=True)
        segment_dims, shifted_levels = np.divmod(segment_keys, 2 * levels + 1)
        errors = np.abs(vectors - quantised * steps).max(axis=0)
        values = (shifted_levels - levels) * steps[segment_dims]
        return cls(
            ids,
            vectors.ravel(),
            errors,
            segment_dims,
            values,
            sizes,
            rows[np.argsort(keys, kind="stable")],
        )

    @classmethod
    def from_row(cls, row: pa.Table) -> Shard:
        return cls(*(row[field.name][0].values.to_numpy() for field in fields(cls)))

    def as_columns(self) -> dict[str, pa.Array]:
        return {
            field.name: pa.array([getattr(self, field.name)], pa.list_(pa.int64()))
            for field in fields(self)
        }


class Searcher:
    """Runs top-k queries on one shard. ``postings_read`` counts the postings not skipped by early termination."""

    def __init__(self, shard: Shard) -> None:
        self._shard = shard
        self._vectors = shard.components.reshape(len(shard.ids), len(shard.errors))
        self._segments = np.empty(len(shard.segment_sizes), object)
        for index, rows in enumerate(
            np.split(shard.postings, np.cumsum(shard.segment_sizes))[:-1]
        ):
            self._segments[index] = rows
        self._margins = shard.errors + _ROUNDING_TOLERANCE * np.abs(self._vectors).max(
            axis=0
        )
        self.postings_read = 0

    def top(
        self, query: np.ndarray, k: int, excluded_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the top ``k`` rows, breaking ties by ascending id."""
        shard = self._shard
        impacts = query[shard.segment_dims].astype(float) * shard.segment_values
        order = np.argsort(-np.abs(impacts))[: np.count_nonzero(impacts)]
        offsets = lengths_to_offsets(shard.segment_sizes[order])
        batch_bounds = np.unique(
            np.searchsorted(
                offsets, np.linspace(0, offsets[-1], _EARLY_STOP_ATTEMPTS + 1)
            )
        )
        accumulators = np.where(shard.ids == excluded_id, -np.inf, 0.0)
        candidates = np.flatnonzero(accumulators == 0)
        for start, end in zip(batch_bounds, batch_bounds[1:]):
            if len(candidates) <= max(k, _RESCORE_FRACTION * len(shard.ids)):
                break
            segments = order[start:end]
            rows = np.concatenate(self._segments[segments])
            contributions = np.repeat(impacts[segments], shard.segment_sizes[segments])
            accumulators += np.bincount(rows, contributions, len(accumulators))
            self.postings_read += len(rows)
            candidates = self._possible_members(
                query, k, accumulators, order[end:], impacts
            )
        ids = shard.ids[candidates]
        scores = self._vectors[candidates] @ query
        top_k = np.lexsort((ids, -scores))[:k]
        return ids[top_k], scores[top_k]

    def _possible_members(
        self,
        query: np.ndarray,
        k: int,
        accumulators: np.ndarray,
        unread_segments: np.ndarray,
        impacts: np.ndarray,
    ) -> np.ndarray:
        """Return the rows whose score upper bound reaches the lowest exact score in the current top ``k``.

        In each dimension, a row can gain at most the maximum unread impact plus the rounding error.
        """
        max_gains = np.zeros(len(query))
        np.maximum.at(
            max_gains,
            self._shard.segment_dims[unread_segments],
            impacts[unread_segments],
        )
        threshold = (
            self._vectors[np.argpartition(accumulators, -k)[-k:]] @ query
        ).min()
        return np.flatnonzero(
            accumulators >= threshold - max_gains.sum() - np.abs(query) @ self._margins
        )
