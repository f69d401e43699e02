"""Estimate the accuracy of weak labelers from their agreement, without ground truth.

Each labeler has its own probability of being correct when it votes (Dawid and Skene, 1979).
Abstentions are not treated as evidence (Ratner et al., 2016), as a short gazetteer misses most names.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from ratehouse.llm.logistic import sigmoid

# Accuracy prior and its pseudo-count. A labeler that shares no spans with others keeps the prior.
PRIOR_ACCURACY = 0.85
PRIOR_VOTES = 20.0
TOLERANCE = 1e-7


class LabelModel(NamedTuple):
    """Per-labeler accuracies and the positive-class posterior for each vote pattern."""

    accuracies: np.ndarray
    posteriors: np.ndarray


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the label model by running expectation-maximization (EM) until convergence.

    Each row of ``votes`` is a vote pattern whose frequency is in ``counts``. Each labeler votes 1
    (positive), -1 (negative) or 0 (abstain). Patterns with no positive vote get probability 0.
    """
    accuracies = np.full(votes.shape[1], PRIOR_ACCURACY)
    smoothed_vote_counts = counts @ (votes != 0) + PRIOR_VOTES
    while True:
        posteriors = sigmoid(votes @ np.log(accuracies / (1 - accuracies)))
        expected_correct = counts * posteriors @ (votes > 0) + counts * (
            1 - posteriors
        ) @ (votes < 0)
        prev_accuracies = accuracies
        accuracies = (
            expected_correct + PRIOR_VOTES * PRIOR_ACCURACY
        ) / smoothed_vote_counts
        if np.abs(accuracies - prev_accuracies).max(initial=0.0) < TOLERANCE:
            return LabelModel(accuracies, posteriors * (votes > 0).any(axis=1))
