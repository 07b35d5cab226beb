"""Estimate labeler reliability from agreement between labelers, without ground truth.

Based on Dawid and Skene (1979): each item has a latent true label, and labelers make independent errors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lakeload.llm.logistic import sigmoid

# Prior labeler accuracy and its weight in pseudo-votes. Assuming that labelers are better than chance also
# breaks the symmetry between the true labels and their inverses.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.8, 10
_RELIABILITY_RANGE = (0.55, 0.99)
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class LabelModel:
    """The estimated accuracy of each labeler, excluding abstentions."""

    reliabilities: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit by expectation-maximization on distinct ``votes`` rows (1, -1, or 0 to abstain) and their ``counts``."""
        model = cls(np.full(votes.shape[1], _PRIOR_RELIABILITY))
        n_votes = counts @ (votes != 0) + _PRIOR_VOTES
        for _ in range(_MAX_ITERATIONS):
            positives = counts * model.probabilities(votes)
            n_correct = (
                positives @ (votes > 0)
                + (counts - positives) @ (votes < 0)
                + _PRIOR_RELIABILITY * _PRIOR_VOTES
            )
            previous_model = model
            model = cls(np.clip(n_correct / n_votes, *_RELIABILITY_RANGE))
            if np.allclose(model.reliabilities, previous_model.reliabilities):
                break
        return model

    def probabilities(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the true label is positive for each row of ``votes``."""
        return sigmoid(votes @ np.log(self.reliabilities / (1 - self.reliabilities)))
