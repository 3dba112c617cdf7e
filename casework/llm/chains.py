"""Linear-chain conditional random fields over sequences of categorical features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Chain:
    """``weights[feature, state]`` and ``moves[state, next state]``, in log space."""

    weights: np.ndarray
    moves: np.ndarray


def marginals(emissions: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over padded sequences: state marginals and expected moves.

    ``emissions`` is [sequence, position, state]; the first ``lengths`` positions count.
    """
    n, steps, states = emissions.shape
    local = np.exp(emissions - emissions.max(axis=2, keepdims=True))
    step = np.exp(moves)
    ahead, back = np.empty_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, steps):
        a = (ahead[:, t - 1] @ step) * local[:, t]
        ahead[:, t] = a / a.sum(axis=1, keepdims=True)
    inside = np.arange(steps)[None, :] < lengths[:, None]
    for t in range(steps - 2, -1, -1):
        b = (local[:, t + 1] * back[:, t + 1]) @ step.T
        back[:, t] = np.where(inside[:, t + 1, None], b / b.sum(axis=1, keepdims=True), 1)
    node = ahead * back
    node /= node.sum(axis=2, keepdims=True)
    right = local[:, 1:] * back[:, 1:]
    total = np.einsum("nti,ij,ntj->nt", ahead[:, :-1], step, right)
    scale = np.where(inside[:, 1:], 1 / np.maximum(total, 1e-300), 0)
    pairs = np.einsum("nti,ntj->ij", ahead[:, :-1] * scale[:, :, None], right) * step
    return node, pairs


def fit_chain(features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, size: int, states: int,
              steps: int = 60, rate: float = 0.1, l2: float = 1e-3) -> Chain:
    """Fit to padded sequences: ``features`` [sequence, position, slot] below ``size``, ``labels`` [sequence, position]."""
    n, longest, slots = features.shape
    inside = np.arange(longest)[None, :] < lengths[:, None]
    cells = features[inside]
    truth = np.eye(states)[labels]
    both = inside[:, 1:]
    seen = np.einsum("nti,ntj->ij", truth[:, :-1] * both[:, :, None], truth[:, 1:])
    w = np.zeros(size * states + states * states)
    first, second = np.zeros_like(w), np.zeros_like(w)
    count = max(1, int(inside.sum()))
    for step in range(1, steps + 1):
        weights, moves = w[:size * states].reshape(size, states), w[size * states:].reshape(states, states)
        emissions = np.zeros((n, longest, states))
        emissions[inside] = weights[cells].sum(axis=1)
        node, pairs = marginals(emissions, lengths, moves)
        error = (node - truth)[inside]
        gradient = np.column_stack([np.bincount(cells.ravel(), np.repeat(error[:, s], slots), size)
                                    for s in range(states)]).ravel()
        gradient = np.concatenate([gradient, (pairs - seen).ravel()]) / count + l2 * w / 100
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        w = w - rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return Chain(w[:size * states].reshape(size, states), w[size * states:].reshape(states, states))
