"""Bounded-space online best-fit bin packing (Csirik and Johnson, 2001)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import Generic, TypeVar

Item = TypeVar("Item")


class OpenBins(Generic[Item]):
    """Open bins indexed by free space. Bit ``f`` of the bitset is set if any bin has exactly ``f`` units free."""

    def __init__(self) -> None:
        self._by_free: dict[int, list[list[Item]]] = defaultdict(list)
        self._bitset = 0
        self._count = 0

    def __len__(self) -> int:
        return self._count

    def least_free(self, min_free: int = 0) -> int | None:
        """Return the smallest free space among bins with at least ``min_free``, or ``None`` if no bin qualifies."""
        candidate_bits = self._bitset >> min_free
        return (
            min_free + (candidate_bits & -candidate_bits).bit_length() - 1
            if candidate_bits
            else None
        )

    def put(self, free_space: int, items: list[Item]) -> None:
        self._by_free[free_space].append(items)
        self._bitset |= 1 << free_space
        self._count += 1

    def take(self, free_space: int) -> list[Item]:
        bins = self._by_free[free_space]
        if len(bins) == 1:
            self._bitset ^= 1 << free_space
        self._count -= 1
        return bins.pop()


def sort_batches_descending(
    sized_items: Iterable[tuple[int, Item]], lookahead: int
) -> Iterator[tuple[int, Item]]:
    """Yield the items, stably sorted by descending size within each batch of ``lookahead``.

    This lets small items fill leftover gaps instead of taking the space that large items need.
    """
    remaining = iter(sized_items)
    while batch := list(islice(remaining, lookahead)):
        yield from sorted(batch, key=lambda sized_item: -sized_item[0])


def pack_best_fit(
    sized_items: Iterable[tuple[int, Item]], capacity: int, max_open: int
) -> Iterator[list[Item]]:
    """Pack items of size 1 to ``capacity`` in arrival order, yielding each bin as it closes.

    Each item goes into the open bin with the tightest fit. If a new bin must be opened and ``max_open`` bins are
    already open, the fullest is closed first. A full bin closes immediately.
    """
    bins: OpenBins[Item] = OpenBins()
    for size, item in sized_items:
        free_space = bins.least_free(size)
        free_space, items = (
            (capacity, [])
            if free_space is None
            else (free_space, bins.take(free_space))
        )
        items.append(item)
        if free_space == size:
            yield items
            continue
        if len(bins) == max_open:
            yield bins.take(bins.least_free())
        bins.put(free_space - size, items)
    while bins:
        yield bins.take(bins.least_free())
