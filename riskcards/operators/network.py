"""A one-hidden-layer network of sigmoid units, fitted to all rows in every step.

The rows come as a summary: distinct inputs, how many rows each stands for and how many of those
are events. Loss and gradient are the same as over the rows themselves, so the cost of a step depends
on the number of distinct inputs only. The seed fixes the initial weights, so the same data and
seed give the same network.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

OUTPUTS = 2  # classes 0 and 1
TOLERANCE = 1e-6  # relative gain, or length of a step, at which a fit has converged
MEMORY = 10  # steps from which L-BFGS estimates the curvature


def _layers(weights: np.ndarray, inputs: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights into the hidden and into the output units; the last row of each holds the biases."""
    hidden = (len(weights) - OUTPUTS) // (inputs + 1 + OUTPUTS)
    first = (inputs + 1) * hidden
    return weights[:first].reshape(inputs + 1, hidden), weights[first:].reshape(hidden + 1, OUTPUTS)


def _forward(weights: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Activity of the hidden units, and the log probability of each class."""
    into, out = _layers(weights, x.shape[1])
    active = 1 / (1 + np.exp(-np.clip(x @ into[:-1] + into[-1], -500, 500)))
    raw = active @ out[:-1] + out[-1]
    return active, raw - np.logaddexp(raw[:, :1], raw[:, 1:])


def loss_and_gradient(weights: np.ndarray, x: np.ndarray, n: np.ndarray, events: np.ndarray) -> tuple[float, np.ndarray]:
    """Mean log loss over the rows behind ``x``, and its gradient."""
    out = _layers(weights, x.shape[1])[1]
    active, log_p = _forward(weights, x)
    seen, total = np.column_stack([n - events, events]), n.sum()
    off = (np.exp(log_p) * n[:, None] - seen) / total
    back = off @ out[:-1].T * active * (1 - active)
    return float(-(seen * log_p).sum() / total), np.concatenate([(x.T @ back).ravel(), back.sum(0), (active.T @ off).ravel(), off.sum(0)])


def _descend(f: Callable, weights: np.ndarray, max_iter: int, step_size: float) -> np.ndarray:
    """Gradient descent whose steps shrink with the root of their number."""
    for i in range(1, max_iter + 1):
        step = step_size / np.sqrt(i) * f(weights)[1]
        weights = weights - step
        if np.linalg.norm(step) < TOLERANCE * max(np.linalg.norm(weights), 1.0):
            break
    return weights


def _lbfgs(f: Callable, weights: np.ndarray, max_iter: int) -> np.ndarray:
    """L-BFGS; each step is halved until the loss falls enough."""
    loss, slope = f(weights)
    known: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=MEMORY)
    for _ in range(max_iter):
        way, shares = -slope, []
        for s, y in reversed(known):
            shares.append(s @ way / (s @ y))
            way = way - shares[-1] * y
        way = way * (known[-1][0] @ known[-1][1] / (known[-1][1] @ known[-1][1]) if known else 1 / max(np.linalg.norm(slope), 1e-12))
        for (s, y), share in zip(known, reversed(shares)):
            way = way + (share - y @ way / (s @ y)) * s
        size = 1.0
        while (found := f(weights + size * way))[0] > loss + 1e-4 * size * (slope @ way):
            size /= 2
            if size < 1e-10:
                return weights
        s, y, gain = size * way, found[1] - slope, loss - found[0]
        if s @ y > 1e-12 * (y @ y):
            known.append((s, y))
        weights, (loss, slope) = weights + s, found
        if gain <= TOLERANCE * max(abs(loss), 1e-12):
            break
    return weights


def fit_network(
    x: np.ndarray, n: np.ndarray, events: np.ndarray, hidden: int = 100, max_iter: int = 100, seed: int = 42, step_size: float = 0.03, solver: str = "l-bfgs",
) -> np.ndarray:
    """Weights of ``inputs -> hidden sigmoid units -> softmax over {0, 1}``, fitted by ``l-bfgs`` or ``gd``."""
    inputs, draw = x.shape[1], np.random.default_rng(seed)
    weights = np.concatenate([draw.uniform(-2.4, 2.4, (i + 1) * o) / max(i, 1) for i, o in ((inputs, hidden), (hidden, OUTPUTS))])
    if not n.sum():
        return weights

    def f(at: np.ndarray) -> tuple[float, np.ndarray]:
        return loss_and_gradient(at, x, n, events)

    return _lbfgs(f, weights, max_iter) if solver == "l-bfgs" else _descend(f, weights, max_iter, step_size)


def network_prob(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The network's probability of class 1 for each row of ``x``."""
    return np.exp(_forward(weights, x)[1][:, 1])
