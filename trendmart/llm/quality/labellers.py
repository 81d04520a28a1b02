"""Heuristic labelling functions. They overlap on purpose, since their accuracy is estimated from their agreement."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf

import numpy as np

from trendmart.llm.quality.signals import Signals

GOOD, ABSTAIN, BAD = 1, 0, -1


@dataclass(frozen=True)
class Labeller:
    """Votes ``GOOD`` if a measure is within the ``usual`` range and ``BAD`` if it is outside ``tolerable``.

    Abstains in between, and on texts with fewer than ``min_words`` words.
    """

    measure: str
    usual: tuple[float, float]
    tolerable: tuple[float, float]
    min_words: int = 1


LABELLERS = (
    Labeller("words", usual=(50, inf), tolerable=(15, inf)),
    Labeller("word_length", usual=(3, 10), tolerable=(2.5, 15), min_words=10),
    Labeller("stop_words", usual=(0.1, 0.7), tolerable=(0.03, 0.85), min_words=20),
    Labeller("plain_words", usual=(0.55, 0.97), tolerable=(0.45, 0.995), min_words=20),
    Labeller("short_words", usual=(0.2, 0.8), tolerable=(0.1, 0.9), min_words=20),
    Labeller("capitals", usual=(0, 0.1), tolerable=(0, 0.35), min_words=5),
    Labeller("symbols", usual=(0, 0.05), tolerable=(0, 0.2)),
    Labeller("exclamations", usual=(0, 0.05), tolerable=(0, 0.25)),
    Labeller("no_letters", usual=(0, 0.1), tolerable=(0, 0.25)),
    Labeller("sentence_ends", usual=(0.03, 0.3), tolerable=(0.015, 0.6), min_words=30),
    Labeller("stutters", usual=(0, 0.05), tolerable=(0, 0.25)),
    Labeller("echoes", usual=(0, 0.2), tolerable=(0, 0.45)),
)


def apply_labellers(signals: Signals, labellers: Sequence[Labeller]) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labeller."""
    measures = signals.measures()

    def vote(labeller: Labeller) -> np.ndarray:
        values = measures[labeller.measure]
        is_usual, is_tolerable = (
            (low <= values) & (values <= high)
            for low, high in (labeller.usual, labeller.tolerable)
        )
        return np.select(
            [signals.n_words < labeller.min_words, is_usual, is_tolerable],
            [ABSTAIN, GOOD, ABSTAIN],
            BAD,
        )

    return np.column_stack([vote(labeller) for labeller in labellers]).astype(np.int8)
