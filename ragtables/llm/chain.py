"""A linear-chain conditional random field over many ragged sequences at once.

Sequences lie end to end. They are worked through in step, longest first, so that each step is one
array operation over all sequences that are still going.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


class Steps:
    """The rows of each step through sequences of the given lengths (none of them 0)."""

    def __init__(self, lengths: np.ndarray):
        order = np.argsort(-lengths, kind="stable")
        self.starts = (np.cumsum(lengths) - lengths)[order]
        self.lengths = lengths[order]
        self.going = np.searchsorted(-self.lengths, -np.arange(self.lengths[0] if len(lengths) else 0))

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.starts[:n] + t for t, n in enumerate(self.going))

    def __reversed__(self) -> Iterator[np.ndarray]:
        return (self.starts[:self.going[t]] + t for t in range(len(self.going) - 1, -1, -1))


def marginals(scores: np.ndarray, moves: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: each row's label probabilities, and the expected label changes in total."""
    steps, change = Steps(lengths), np.exp(moves)
    local = np.exp(scores - scores.max(axis=1, keepdims=True)) if len(scores) else scores
    forward, backward, expected = local.copy(), np.ones_like(local), np.zeros_like(moves)
    before = None
    for rows in steps:
        now = local[rows] if before is None else (before[:len(rows)] @ change) * local[rows]
        before = forward[rows] = now / now.sum(axis=1, keepdims=True)
    for rows in reversed(steps):
        rows = rows[steps.lengths[:len(rows)] > rows[0] - steps.starts[0] + 1]
        if len(rows):
            ahead = local[rows + 1] * backward[rows + 1]
            back = ahead @ change.T
            weight = 1 / np.einsum("ij,ij->i", forward[rows], back)
            expected += change * ((forward[rows] * weight[:, None]).T @ ahead)
            backward[rows] = back / back.sum(axis=1, keepdims=True)
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True) if len(both) else both, expected


def best_labels(scores: np.ndarray, moves: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Viterbi decoding: the likeliest labels of every sequence."""
    steps = Steps(lengths)
    total, came = scores.copy(), np.zeros(scores.shape, np.int64)
    for rows in steps:
        if rows[0] > steps.starts[0]:
            via = total[rows - 1][:, :, None] + moves
            came[rows] = via.argmax(axis=1)
            total[rows] += via.max(axis=1)
    labels = total.argmax(axis=1)
    for rows in reversed(steps):
        rows = rows[steps.lengths[:len(rows)] > rows[0] - steps.starts[0] + 1]
        labels[rows] = came[rows + 1, labels[rows + 1]]
    return labels


def fit(features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, size: int, kinds: int,
        rounds: int = 40, rate: float = 0.3, decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights (size x kinds) and label changes (kinds x kinds) of greatest likelihood, by gradient steps.

    Row i has the features ``features[i]`` (numbers below ``size``) and the right label ``labels[i]``.
    """
    weights, moves = np.zeros((size, kinds)), np.zeros((kinds, kinds))
    squares, move_squares = np.full((size, kinds), 1e-8), np.full((kinds, kinds), 1e-8)
    ends = np.cumsum(lengths) - 1
    inner = np.setdiff1d(np.arange(len(labels)), ends)
    seen = np.zeros((kinds, kinds))
    np.add.at(seen, (labels[inner], labels[inner + 1]), 1)
    right = np.eye(kinds)[labels]
    for _ in range(rounds if len(labels) else 0):
        chance, expected = marginals(weights[features].sum(axis=1), moves, lengths)
        off = right - chance
        slope = np.stack([np.bincount(features.ravel(), np.repeat(off[:, k], features.shape[1]), size) for k in range(kinds)], axis=1)
        slope = slope / len(labels) - decay * weights
        move_slope = (seen - expected) / len(labels) - decay * moves
        squares += slope**2
        move_squares += move_slope**2
        weights += rate * slope / np.sqrt(squares)
        moves += rate * move_slope / np.sqrt(move_squares)
    return weights, moves
