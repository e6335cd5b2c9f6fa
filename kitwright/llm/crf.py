"""A linear-chain conditional random field (CRF) over named binary features.

Chains are processed in batches: each step of the forward, backward and Viterbi recursions is vectorised over all
chains long enough to have that position.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np

# The feature names at each position. Every position must have at least one feature.
Chain = Sequence[Sequence[str]]


class _ChainBatch:
    """A batch of chains flattened into consecutively indexed positions. Unknown features map to index 0."""

    def __init__(self, chains: Sequence[Chain], numbers: Mapping[str, int]) -> None:
        positions = list(chain.from_iterable(chains))
        self.features = np.fromiter(
            map(numbers.get, chain.from_iterable(positions), repeat(0)), np.int64
        )
        self.feature_counts = np.fromiter(map(len, positions), np.int64)
        lengths = np.array([len(seq) for seq in chains if seq])
        self.lasts = lengths.cumsum() - 1
        timesteps = np.arange(len(positions)) - np.repeat(
            self.lasts + 1 - lengths, lengths
        )
        self.firsts, *self.steps = np.split(
            np.argsort(timesteps, kind="stable"), np.bincount(timesteps).cumsum()[:-1]
        )
        self.laters = np.flatnonzero(timesteps)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return emission scores: the sum of feature weights for each position and label."""
        return np.add.reduceat(
            weights.take(self.features, axis=0),
            self.feature_counts.cumsum() - self.feature_counts,
        )


@dataclass(frozen=True, eq=False)
class ChainModel:
    """A CRF with ``weights[feature, label]`` and ``transitions[label, next_label]``, whose last row holds start scores."""

    numbers: Mapping[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, chains: Sequence[Chain]) -> list[np.ndarray]:
        """Return the most likely labels for each chain using Viterbi decoding. Ties go to the lower label."""
        if not any(chains):
            return [np.zeros(0, np.int64) for _ in chains]
        batch = _ChainBatch(chains, self.numbers)
        best_scores = batch.scores(self.weights)
        best_scores[batch.firsts] += self.transitions[-1]
        backpointers = np.zeros(best_scores.shape, np.int64)
        for step in batch.steps:
            path_scores = best_scores[step - 1, :, None] + self.transitions[:-1]
            backpointers[step] = path_scores.argmax(axis=1)
            best_scores[step] += path_scores.max(axis=1)
        labels = best_scores.argmax(axis=1)
        for step in reversed(batch.steps):
            labels[step - 1] = backpointers[step, labels[step]]
        return np.split(labels, np.cumsum([len(seq) for seq in chains])[:-1])

    @classmethod
    def fit(
        cls,
        chains: Sequence[Chain],
        labels: Sequence[Sequence[int]],
        num_labels: int,
        l2_penalty: float = 1.0,
        steps: int = 90,
    ) -> ChainModel:
        """Fit by maximising the L2-regularised log-likelihood with Adam. Labels range from 0 to ``num_labels`` - 1."""
        feature_names = sorted(
            {name for seq in chains for position in seq for name in position}
        )
        if not feature_names:
            raise ValueError("there is nothing to learn from")
        feature_ids = {name: index for index, name in enumerate(feature_names, 1)}
        batch = _ChainBatch(chains, feature_ids)
        targets = np.eye(num_labels)[np.fromiter(chain.from_iterable(labels), np.int64)]
        parameters = np.zeros((len(feature_names) + 1 + num_labels + 1, num_labels))
        weights, transitions = np.split(parameters, [len(feature_names) + 1])
        moment1 = np.zeros_like(parameters)
        moment2 = np.zeros_like(parameters)
        for step in range(1, steps + 1):
            gradient = (
                _compute_gradient(batch, targets, weights, transitions)
                + l2_penalty * parameters
            )
            moment1 = 0.8 * moment1 + 0.2 * gradient
            moment2 = 0.9 * moment2 + 0.1 * gradient**2
            learning_rate = 0.3 * (1 - step / (steps + 1))
            parameters -= (
                learning_rate
                * moment1
                / (1 - 0.8**step)
                / (np.sqrt(moment2 / (1 - 0.9**step)) + 1e-8)
            )
        return cls(feature_ids, weights, transitions)


def _compute_gradient(
    batch: _ChainBatch,
    targets: np.ndarray,
    weights: np.ndarray,
    transitions: np.ndarray,
) -> np.ndarray:
    """Return the negative log-likelihood gradient (expected minus observed counts) for weights, then transitions."""
    scores = batch.scores(weights)
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions[:-1])
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    forward[batch.firsts] *= np.exp(transitions[-1])
    for step in batch.steps:
        forward[step] = _normalise_rows(
            forward[step - 1] @ exp_transitions * exp_scores[step]
        )
    for step in reversed(batch.steps):
        backward[step - 1] = _normalise_rows(
            backward[step] * exp_scores[step] @ exp_transitions.T
        )

    errors = _normalise_rows(forward * backward) - targets
    prefix = forward[batch.laters - 1]
    suffix = (backward * exp_scores)[batch.laters]
    expected_transitions = (
        (prefix / (prefix @ exp_transitions * suffix).sum(axis=1, keepdims=True)).T
        @ suffix
        * exp_transitions
    )
    weight_grads = [
        np.bincount(
            batch.features, np.repeat(error, batch.feature_counts), len(weights)
        )
        for error in errors.T
    ]
    observed_transitions = targets[batch.laters - 1].T @ targets[batch.laters]
    return np.vstack(
        [
            np.transpose(weight_grads),
            expected_transitions - observed_transitions,
            errors[batch.firsts].sum(axis=0),
        ]
    )


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
