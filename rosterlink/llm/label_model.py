"""Generative label model for combining noisy, correlated labeling functions (LFs).

Each document belongs to class 0 or 1, and each LF fires with a probability conditioned on that class
and on at most one other LF. Expectation-maximization fits these probabilities to the vote pattern
counts, initially assuming independent LFs. Pairs with remaining mutual information are then added
to a dependency forest (Chow and Liu, 1968), refitting after each one, so that correlated votes are
not double counted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from rosterlink.llm.fitting import sigmoid

_STEPS_PER_FIT = 40
_SMOOTHING = 0.05


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model parameters.

    `fire_rates[c, v, p]` is the probability that LF v fires given class c and parent vote p. An LF
    with no dependency has parent -1. `accuracies` holds the probability that each LF is correct
    when it fires, and `correlations` holds the within-class correlations between LFs.
    """

    prior: float
    parents: np.ndarray
    fire_rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each pattern, a bitmask where bit v is LF v's vote."""
        votes = _unpack_votes(patterns, len(self.parents))
        return _posterior(votes, self.parents, self.prior, self.fire_rates)


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray, labels: np.ndarray, lf_classes: np.ndarray
) -> LabelModel:
    """Fit the model to document `counts` by vote pattern and label (NaN if unlabelled).

    `lf_classes` is the class that each LF votes for. Labelled documents, however few, are upweighted
    to at least the total weight of the unlabelled ones. As a prior, each LF gets one pseudo-document
    on which it alone fired and was correct, so that other LFs abstaining does not cancel its vote.
    """
    is_unlabelled = np.isnan(labels)
    pseudo_counts = np.ones(len(lf_classes))
    labelled_weight = max(
        counts[is_unlabelled].sum() / max(counts[~is_unlabelled].sum(), 1), 1
    )
    weights = np.append(
        counts * np.where(is_unlabelled, 1, labelled_weight), pseudo_counts
    )
    counts = np.append(counts, pseudo_counts)
    labels = np.append(labels, lf_classes)
    votes = _unpack_votes(
        np.append(patterns, 1 << np.arange(len(lf_classes))), len(lf_classes)
    )
    is_labelled = ~np.isnan(labels)
    posterior = np.where(
        is_labelled, labels, np.where(votes @ (2 * lf_classes - 1) > 0, 0.95, 0.001)
    )

    def get_class_weights() -> np.ndarray:
        return weights * np.stack([1 - posterior, posterior])

    parents = np.full(len(lf_classes), -1)
    for max_edges in range(1, len(lf_classes) + 1):
        for _ in range(_STEPS_PER_FIT):
            prior = (counts @ posterior + _SMOOTHING) / (counts.sum() + 2 * _SMOOTHING)
            fire_rates = _estimate_fire_rates(votes, parents, get_class_weights())
            posterior = np.where(
                is_labelled, labels, _posterior(votes, parents, prior, fire_rates)
            )
        new_parents = _learn_dependency_forest(
            _pair_counts(votes, get_class_weights()), max_edges
        )
        if np.count_nonzero(new_parents >= 0) < max_edges:
            break
        parents = new_parents

    fire_counts = get_class_weights() @ votes + _SMOOTHING
    accuracies = np.where(lf_classes, fire_counts[1], fire_counts[0]) / fire_counts.sum(
        axis=0
    )
    return LabelModel(
        prior,
        parents,
        fire_rates,
        accuracies,
        _correlations(votes, get_class_weights()),
    )


def _unpack_votes(patterns: np.ndarray, num_lfs: int) -> np.ndarray:
    return (patterns[:, None] >> np.arange(num_lfs) & 1).astype(np.int8)


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] * (parents >= 0)


def _estimate_fire_rates(
    votes: np.ndarray, parents: np.ndarray, class_weights: np.ndarray
) -> np.ndarray:
    """Estimate per-class fire rates, shrinking toward the pooled rate when a class has few examples."""
    parent_votes = _parent_votes(votes, parents)
    totals = np.stack(
        [class_weights @ (parent_votes == vote) for vote in (0, 1)], axis=-1
    )
    fire_counts = np.stack(
        [class_weights @ (votes * (parent_votes == vote)) for vote in (0, 1)], axis=-1
    )
    pooled_rates = (fire_counts.sum(axis=0) + _SMOOTHING) / (
        totals.sum(axis=0) + 2 * _SMOOTHING
    )
    return (fire_counts + pooled_rates) / (totals + 1)


def _posterior(
    votes: np.ndarray, parents: np.ndarray, prior: float, fire_rates: np.ndarray
) -> np.ndarray:
    rates = fire_rates[:, np.arange(len(parents)), _parent_votes(votes, parents)]
    log_likelihood_0, log_likelihood_1 = np.log(np.where(votes, rates, 1 - rates)).sum(
        axis=-1
    )
    return sigmoid(np.log(prior / (1 - prior)) + log_likelihood_1 - log_likelihood_0)


def _pair_counts(votes: np.ndarray, class_weights: np.ndarray) -> np.ndarray:
    """Return weighted co-occurrence counts indexed by [class, vote of LF i, vote of LF j, i, j]."""
    indicators = (1 - votes, votes)
    counts = [
        [[(a.T * weights) @ b for b in indicators] for a in indicators]
        for weights in class_weights
    ]
    return np.array(counts) + 1e-9


def _learn_dependency_forest(counts: np.ndarray, max_edges: int) -> np.ndarray:
    """Return each LF's parent in the maximum spanning forest, keeping at most `max_edges` edges.

    Edges are scored by conditional mutual information and kept only if it exceeds a complexity penalty.
    """
    total = counts.sum(axis=(1, 2), keepdims=True)
    expected = (
        counts.sum(axis=1, keepdims=True) * counts.sum(axis=2, keepdims=True) / total
    )
    gain = (counts * np.log(counts / expected)).sum(axis=(0, 1, 2))
    gain -= np.log(2 + total.sum(axis=(0, 1, 2)))
    parents = np.full(len(gain), -1)
    best_gain = np.zeros(len(gain))
    visited = np.zeros(len(gain), dtype=bool)
    while not visited.all():
        node = np.argmax(np.where(visited, -1, best_gain))
        visited[node] = True
        improved = ~visited & (gain[node] > best_gain)
        parents[improved], best_gain[improved] = node, gain[node][improved]
    parents[np.argsort(-best_gain)[max_edges:]] = -1
    return parents


def _correlations(votes: np.ndarray, class_weights: np.ndarray) -> np.ndarray:
    covariance = 0
    for weights in class_weights:
        centered = votes - weights @ votes / max(weights.sum(), 1e-9)
        covariance = covariance + (centered.T * weights) @ centered
    std = np.sqrt(np.maximum(np.diag(covariance), 1e-9))
    return covariance / np.outer(std, std)
