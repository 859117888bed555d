"""Weak supervision: learn from labeler votes without ground-truth labels.

Both models are fitted on the counts of distinct vote and trait patterns. These counts are
sufficient statistics, and their number doesn't depend on corpus size. The approach follows Dawid
and Skene (1979) and Ratner et al., "Data programming" (2016).
"""

from collections.abc import Sequence

import numpy as np

# Prior accuracy of a labeler, and the weight of that prior as a pseudo-count of votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.8, 20
_MAX_RELIABILITY = 0.99

# Probability that a candidate is positive when all labelers abstain.
_NO_VOTE_PROBABILITY = 0.1

_L2_PENALTY = 10.0
_MAX_ITERATIONS = 2000
_CONVERGENCE_TOLERANCE = 1e-7


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate the accuracy of each labeler's votes by expectation-maximization.

    ``votes`` has a row per pattern and a column per labeler. Only candidates with multiple votes
    are informative. A labeler no better than chance is clipped to 0.5, which gives it zero weight.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    total_votes = counts @ np.abs(votes) + _PRIOR_VOTES
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_MAX_ITERATIONS):
        posterior = _sigmoid(votes @ _log_odds(reliabilities))[:, None]
        expected_correct = counts @ (
            (votes > 0) * posterior + (votes < 0) * (1 - posterior)
        )
        estimate = (expected_correct + _PRIOR_RELIABILITY * _PRIOR_VOTES) / total_votes
        estimate = np.clip(estimate, 0.5, _MAX_RELIABILITY)
        reliabilities, max_delta = estimate, np.abs(estimate - reliabilities).max()
        if max_delta < _CONVERGENCE_TOLERANCE:
            break
    return reliabilities


def train_classifier(
    votes: np.ndarray,
    traits: np.ndarray,
    counts: np.ndarray,
    reliabilities: np.ndarray,
    masked_labelers: Sequence[int],
) -> np.ndarray:
    """Fit logistic regression weights for the votes, a no-vote indicator and the traits.

    The targets are soft labels from the weighted vote. Each candidate is included a second time
    without the votes of ``masked_labelers``, so that the classifier learns to detect from traits
    the cases those labelers would have caught. With little data, regularization keeps it close to
    the weighted vote.
    """
    vote_weights = _log_odds(reliabilities)
    targets = np.where(
        votes.any(axis=1), _sigmoid(votes @ vote_weights), _NO_VOTE_PROBABILITY
    )
    masked = votes.copy()
    masked[:, masked_labelers] = 0
    features = np.vstack(
        [np.column_stack([v, ~v.any(axis=1), traits]) for v in (votes, masked)]
    )
    targets = np.tile(targets, 2)
    counts = np.tile(counts, 2)

    prior = np.array(
        [*vote_weights, _log_odds(_NO_VOTE_PROBABILITY), *[0] * traits.shape[1]]
    )
    # Use an upper bound on the Hessian of the logistic loss so that steps can't overshoot.
    hessian_bound = features.T * counts @ features / 4 + _L2_PENALTY * np.eye(
        len(prior)
    )
    preconditioner = np.linalg.inv(hessian_bound)
    weights = prior
    for _ in range(_MAX_ITERATIONS):
        errors = counts * (_sigmoid(features @ weights) - targets)
        step = preconditioner @ (features.T @ errors + _L2_PENALTY * (weights - prior))
        weights = weights - step
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            break
    return weights


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
