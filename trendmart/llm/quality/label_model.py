"""Estimate labeller accuracies from their votes by expectation-maximisation (Dawid and Skene, 1979)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from trendmart.llm.quality.labellers import BAD, GOOD
from trendmart.llm.quality.logistic import sigmoid

# Assume every labeller is better than chance but never perfect. Without these bounds, the two latent classes could
# capture something other than quality on a clean corpus, such as long versus short texts.
ACCURACY_ON_GOOD = (0.85, 0.999)
ACCURACY_ON_BAD = (0.16, 0.99)

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a text is good, and each labeller's accuracy on good and on bad texts."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit the model to the distinct vote patterns and their counts, which are sufficient statistics."""
        p_good = 0.9 * 0.3 ** (patterns == BAD).sum(axis=1)
        for _ in range(_MAX_ITERATIONS):
            model = cls(
                float((counts @ p_good + 1) / (counts.sum() + 2)),
                _estimate_accuracy(patterns, GOOD, counts * p_good).clip(
                    *ACCURACY_ON_GOOD
                ),
                _estimate_accuracy(patterns, BAD, counts * (1 - p_good)).clip(
                    *ACCURACY_ON_BAD
                ),
            )
            p_good, prev_p_good = model.posterior(patterns), p_good
            if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a text is good, for each row of votes."""
        good_vote_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_vote_weights = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_vote_weights
            - (votes == BAD) @ bad_vote_weights
        )


def _estimate_accuracy(
    patterns: np.ndarray, true_label: int, weights: np.ndarray
) -> np.ndarray:
    correct = weights @ (patterns == true_label)
    incorrect = weights @ (patterns == -true_label)
    return (correct + 0.9) / (correct + incorrect + 1)
