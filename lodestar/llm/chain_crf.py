"""A linear-chain conditional random field in numpy, run over many sequences at once.

Sequences lie one after the other in flat arrays. Every step advances all sequences
that are long enough, so the cost in Python follows the longest one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


def _steps(lengths: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """First positions of the sequences, longest first, and how many last to each step."""
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    longest = int(lengths.max(initial=0))
    return starts, np.searchsorted(-lengths[order], -np.arange(longest), "left").tolist()


@dataclass
class ChainCrf:
    """Weights of features and transitions; a feature is a row number of ``emission``."""

    emission: np.ndarray
    transition: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Score of each state per position, from its feature rows."""
        return sum(self.emission[column] for column in features.T)

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probability of each state at every position, by forward and backward passes."""
        return self._passes(features, lengths)[0]

    def _passes(self, features: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Marginals, and the expected number of each transition."""
        scores = self.scores(features)
        local = np.exp(scores - scores.max(axis=1, keepdims=True))
        move = np.exp(self.transition)
        starts, active = _steps(lengths)
        forward, backward = np.empty_like(local), np.ones_like(local)
        state = None
        for step, n in enumerate(active):
            at = starts[:n] + step
            state = local[at] if state is None else state[:n] @ move * local[at]
            state /= state.sum(axis=1, keepdims=True)
            forward[at] = state
        moves = np.zeros_like(move)
        for step in range(len(active) - 1, 0, -1):
            at = starts[:active[step]] + step
            ahead = local[at] * backward[at]
            state = ahead @ move.T
            total = (forward[at - 1] * state).sum(axis=1, keepdims=True)
            moves += (forward[at - 1] / total).T @ ahead * move
            backward[at - 1] = state / state.sum(axis=1, keepdims=True)
        both = forward * backward
        return both / both.sum(axis=1, keepdims=True), moves

    def best_states(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The most likely state sequence of each sequence, by Viterbi's algorithm."""
        scores = self.scores(features)
        starts, active = _steps(lengths)
        came_from = np.zeros(scores.shape, np.int8)
        best = scores.copy()
        for step, n in enumerate(active[1:], 1):
            at = starts[:n] + step
            options = best[at - 1][:, :, None] + self.transition
            came_from[at] = options.argmax(axis=1)
            best[at] += options.max(axis=1)
        states = np.zeros(len(scores), np.int64)
        active.append(0)
        for step in range(len(active) - 2, -1, -1):
            ending = starts[active[step + 1]:active[step]] + step
            states[ending] = best[ending].argmax(axis=1)
            at = starts[:active[step + 1]] + step
            states[at] = came_from[at + 1, states[at + 1]]
        return states


def fit_chain(
    features: np.ndarray, states: np.ndarray, lengths: np.ndarray, n_features: int, n_states: int,
    rounds: int = 200, rate: float = 0.1, decay: float = 1e-3,
) -> ChainCrf:
    """Maximise the likelihood of the labelled states with a small penalty on weights."""
    crf = ChainCrf(np.zeros((n_features, n_states)), np.zeros((n_states, n_states)))
    truth = np.eye(n_states)[states]
    inner = np.ones(len(states), bool)
    inner[(np.cumsum(lengths) - lengths)[lengths > 0]] = False
    later = np.flatnonzero(inner)
    seen = np.zeros_like(crf.transition)
    np.add.at(seen, (states[later - 1], states[later]), 1)
    weights = (crf.emission, crf.transition)
    memory = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for turn in range(1, rounds + 1):
        expected, moves = crf._passes(features, lengths)
        slope = np.zeros_like(crf.emission)
        for column in features.T:
            for state in range(n_states):
                slope[:, state] += np.bincount(
                    column, weights=(truth - expected)[:, state], minlength=n_features)
        for weight, gradient, (mean, square) in zip(weights, (slope, seen - moves), memory):
            gradient = gradient / max(1, len(lengths)) - decay * weight
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient ** 2 - square)
            weight += rate * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.99 ** turn)) + 1e-8)
    return crf


def runs(states: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(sequence, first, last, state) of each unbroken run of one state but 0; places count from its start."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    begin = np.cumsum(lengths) - lengths
    change = np.flatnonzero((np.diff(states, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
    for first, stop in zip(change.tolist(), np.append(change[1:], len(states)).tolist()):
        if states[first]:
            sequence = int(owner[first])
            yield sequence, first - int(begin[sequence]), stop - 1 - int(begin[sequence]), int(states[first])
